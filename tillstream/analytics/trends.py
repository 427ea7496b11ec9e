"""Sales trends. Window functions here run over per-period aggregates, never raw transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    first,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    weekday,
    when,
)

from tillstream.functions.calendar import HOUR, day_of, month_start, slot_number
from tillstream.functions.logic import all_not_null
from tillstream.functions.money import to_cents, total
from tillstream.operators.totals import to_sales
from tillstream.storage import materialize

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24


def compute_daily_totals_by_zone(
    transactions: DataFrame, time_zones: Sequence[str]
) -> DataFrame:
    """Compute daily totals for each business time zone in a single scan."""
    local_days = (
        struct(
            lit(zone).alias("time_zone"), day_of("sold_at", zone).alias("local_date")
        )
        for zone in time_zones
    )
    return (
        to_sales(transactions)
        .select(inline(array(*local_days)), "total_amount")
        .groupBy("time_zone", "local_date")
        .agg(count("*").alias("transactions"), total().alias("total_sales"))
    )


def compute_monthly_totals_by_currency(transactions: DataFrame) -> DataFrame:
    """Compute monthly totals, gross sales and refunds per currency, without currency conversion."""
    sign = signum("total_amount")
    return (
        to_sales(transactions)
        .groupBy("year", "month", "currency")
        .agg(
            count("*").alias("transactions"),
            total(where=sign == 1).alias("gross_sales"),
            total(where=sign == -1).alias("refunds"),
            total().alias("total_sales"),
        )
    )


def compute_daily_trend(transactions: DataFrame) -> DataFrame:
    """Compute gap-filled daily sales with a 7-day moving average and a month-to-date total."""
    daily_totals = materialize(
        transactions.filter(all_not_null("transaction_date"))
        .groupBy(day_of("transaction_date").alias("day"))
        .agg(count("*").alias("transactions"), total().alias("sales"))
    )
    day_offsets = daily_totals.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    ).select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("elapsed")
    )
    date_spine = day_offsets.select(date_add("first", "elapsed").alias("day"))
    # Explode each day's sales onto the next six days to avoid an unpartitioned window.
    is_current_day = col("age") == 0
    month_to_date_window = Window.partitionBy(month_start("sales_date")).orderBy(
        "sales_date"
    )
    return (
        date_spine.join(daily_totals, "day", "left")
        .withColumn("age", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1))))
        .groupBy(date_add("day", "age").alias("sales_date"))
        .agg(
            F.sum(when(is_current_day, coalesce("transactions", lit(0)))).alias(
                "transactions"
            ),
            total("sales", where=is_current_day).alias("total_sales"),
            (total("sales") / count("*")).alias("average_7_days"),
        )
        .filter(isnotnull("transactions"))
        .withColumn("month_to_date", F.sum("total_sales").over(month_to_date_window))
    )


def compute_category_growth(transactions: DataFrame) -> DataFrame:
    """Compute monthly sales per category with month-over-month and year-over-year ratios."""
    month_window = Window.partitionBy("category").orderBy(
        col("year") * 12 + col("month")
    )

    def growth_ratio(lag_months: int) -> Column:
        baseline = first("total_sales").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return when(signum(baseline) == 1, col("total_sales") / baseline)

    return (
        to_sales(transactions)
        .groupBy("category", "year", "month")
        .agg(to_cents(total()).alias("total_sales"))
        .withColumns({"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)})
    )


def aggregate_by_weekday_hour(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions, buyers and sales for all 168 hours of the week (Monday = 1)."""
    hour = pmod(slot_number("transaction_date", HOUR), lit(_HOURS_PER_DAY))
    hour_of_week = weekday(day_of("transaction_date")) * _HOURS_PER_DAY + hour
    all_hours = transactions.sparkSession.range(
        _DAYS_PER_WEEK * _HOURS_PER_DAY, numPartitions=1
    ).toDF("cell")
    return (
        transactions.filter(all_not_null("transaction_date"))
        .withColumn("cell", hour_of_week)
        .unionByName(all_hours, allowMissingColumns=True)
        .groupBy(
            (floor(col("cell") / _HOURS_PER_DAY) + 1).cast("int").alias("weekday"),
            (col("cell") % _HOURS_PER_DAY).cast("int").alias("hour"),
        )
        .agg(
            count("transaction_date").alias("transactions"),
            count_distinct("customer_id").alias("buyers"),
            total().alias("total_sales"),
        )
    )


def detect_spike_days(
    transactions: DataFrame, factor: int, weeks: int = 7
) -> DataFrame:
    """Return days when a category's sales count is at least `factor` times above or below baseline.

    The baseline is the median for the same weekday over the preceding `weeks`, including days
    without sales.
    """
    counts = materialize(
        to_sales(transactions).groupBy("category", "transaction_date").count()
    )
    start_date = counts.agg(
        date_add(F.min("transaction_date"), weeks * _DAYS_PER_WEEK)
    ).scalar()
    end_date = counts.agg(F.max("transaction_date")).scalar()

    # Only days with sales are collected, so an out-of-bounds median index means the median is zero.
    is_current_day = col("weeks_on") == 0
    prior_counts = sort_array(
        collect_list(when(~is_current_day, col("count"))), asc=False
    )
    actual = col("transactions")
    baseline = col("usual")
    finding = when(actual >= factor * baseline, "spike").when(
        factor * actual <= baseline, "drop"
    )
    return (
        counts.withColumn("weeks_on", explode(sequence(lit(0), lit(weeks))))
        .withColumn(
            "sales_date", date_add("transaction_date", col("weeks_on") * _DAYS_PER_WEEK)
        )
        .filter(col("sales_date").between(start_date, end_date))
        .groupBy("category", "sales_date")
        .agg(
            F.sum(when(is_current_day, col("count")).otherwise(0)).alias(
                "transactions"
            ),
            get(prior_counts, weeks // 2).alias("usual"),
        )
        .withColumn("finding", finding)
        .filter(isnotnull("finding"))
    )
