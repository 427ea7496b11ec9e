"""Customer RFM scoring and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    lit,
    unix_date,
    when,
)

from tillstream.functions.calendar import day_of, month_number, month_start
from tillstream.functions.logic import all_not_null
from tillstream.functions.money import finite_or_zero, to_cents, total
from tillstream.operators.ordered import OrderedGroups
from tillstream.storage import materialize

_NUM_GRADES = 5


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Grade each customer's recency, frequency and spend from 1 to 5 relative to all customers.

    Grades are exact quintiles based on the fraction of customers with a strictly smaller value, so
    ties get the same grade.
    """
    customers = materialize(
        _filter_with_customer_and_date(transactions)
        .groupBy("customer_id")
        .agg(
            day_of(F.max("transaction_date")).alias("last_day"),
            count("*").alias("transactions"),
            to_cents(F.sum(finite_or_zero("total_amount"))).alias("total_spent"),
        )
    )
    measures = {
        "recency_score": unix_date("last_day").cast("double"),
        "frequency_score": col("transactions").cast("double"),
        "spend_score": col("total_spent"),
    }
    # Safe to collect: at most five rows per measure.
    thresholds = _compute_grade_thresholds(customers, measures).collect()

    def assign_grade(name: str) -> Column:
        qualifying_grades = (
            when(measures[name] >= row.lowest, row.grade)
            for row in thresholds
            if row.measure == name
        )
        return array_max(array(lit(1), *qualifying_grades))

    return customers.withColumns({name: assign_grade(name) for name in measures})


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales by month of first purchase."""
    customer_months = (
        _filter_with_customer_and_date(transactions)
        .groupBy("customer_id", month_start(day_of("transaction_date")).alias("month"))
        .agg(total().alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(
            count("*").alias("active_customers"),
            to_cents(F.sum("sales")).alias("total_sales"),
        )
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (col("active_customers") / cohort_size).alias("retention"),
            "total_sales",
        )
    )


def _filter_with_customer_and_date(transactions: DataFrame) -> DataFrame:
    return transactions.filter(all_not_null("customer_id", "transaction_date"))


def _compute_grade_thresholds(
    customers: DataFrame, measures: dict[str, Column]
) -> DataFrame:
    """Return the minimum value (`lowest`) for each `measure` and `grade`."""
    value_counts = (
        customers.withColumns(measures)
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    count_below = col("so_far") - col("count")
    grade = 1 + call_function("div", _NUM_GRADES * count_below, lit(customers.count()))
    return (
        OrderedGroups(value_counts, ["measure"], ["value"])
        .with_running_sum(value_counts, "so_far", col("count"))
        .groupBy("measure", grade.cast("int").alias("grade"))
        .agg(F.min("value").alias("lowest"))
    )
