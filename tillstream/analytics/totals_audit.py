"""Audits of sales totals: incorrect grouping keys, duplicates and mismatches between tables.

Totals written by a record-at-a-time job have two common failure modes. If the running sum is keyed
by category alone, the all-time total is stored under a single date. If it is keyed by a timestamp
instead of a date, each millisecond's total overwrites the daily total.
`compute_category_keyed_totals` and `compute_millisecond_keyed_totals` reproduce such tables so that
they can be reconciled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    month,
    when,
    year,
)

from tillstream.functions.money import HALF_CENT, total
from tillstream.functions.ordering import arrival
from tillstream.operators.joins import join_summary
from tillstream.operators.ordered import OrderedGroups
from tillstream.operators.totals import DAY, MONTH, AggregationLevel
from tillstream.schemas import ARRIVAL_ORDER, POSITION
from tillstream.storage import materialize

# Grouping columns for each running total in the changelog.
_RUNNING_TOTALS = {
    "category_total": ["category"],
    "month_total": ["year", "month"],
    "millisecond_total": ["sold_at"],
}


def compute_category_keyed_totals(sales: DataFrame) -> DataFrame:
    """Return each category's all-time total, with the sale date of its first message to arrive."""
    return sales.groupBy("category").agg(
        min_by("transaction_date", arrival()).alias("transaction_date"),
        total().alias("total_sales"),
    )


def compute_millisecond_keyed_totals(sales: DataFrame) -> DataFrame:
    """Return each day's most recently updated millisecond total, alongside the correct total."""
    return (
        sales.groupBy("transaction_date", "sold_at")
        .agg(total().alias("sales"), F.max(arrival()).alias("last_arrival"))
        .groupBy("transaction_date")
        .agg(
            max_by("sales", "last_arrival").alias("total_sales"),
            F.sum("sales").alias("declared_sales"),
        )
    )


def build_changelog(sales: DataFrame) -> DataFrame:
    """Return the running category, month and millisecond totals after each message."""
    all_key_cols = [name for key_cols in _RUNNING_TOTALS.values() for name in key_cols]
    amounts = result = materialize(
        sales.select(*ARRIVAL_ORDER, *all_key_cols, "total_amount")
    )
    for name, key_cols in _RUNNING_TOTALS.items():
        groups = OrderedGroups(amounts, key_cols, ARRIVAL_ORDER)
        result = groups.with_running_sum(
            result, name, col("total_amount"), summed=amounts
        )
    return result.select(*POSITION, "category", *_RUNNING_TOTALS)


def compute_overcount(sales: DataFrame) -> DataFrame:
    """Compute how much of each daily total comes from superseded messages.

    Superseded and net sales are summed separately, because deriving a small amount by subtracting
    from a large one would lose floating-point precision.
    """
    versions = materialize(
        sales.select(
            "transaction_id", "transaction_date", "total_amount", arrival().alias("at")
        )
    )
    duplicate_ids = (
        versions.filter(isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(F.max("at").alias("last_at"), count("*").alias("versions"))
        .filter(col("versions") > 1)
    )
    is_superseded = coalesce(col("at") < col("last_at"), lit(False))
    return (
        join_summary(versions, duplicate_ids, "transaction_id", "left")
        .groupBy("transaction_date")
        .agg(
            count("*").alias("messages"),
            total().alias("counted_sales"),
            count_if(is_superseded).alias("superseded_messages"),
            total(where=is_superseded).alias("superseded_sales"),
            total(where=~is_superseded).alias("net_sales"),
        )
    )


def reconcile_totals(
    by_category: DataFrame, daily: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Return mismatches between daily and category totals, and between monthly and daily totals."""
    daily_with_month = daily.withColumns(
        {"year": year("transaction_date"), "month": month("transaction_date")}
    )
    return _compare_totals(DAY, daily, by_category).unionByName(
        _compare_totals(MONTH, monthly, daily_with_month)
    )


def _compare_totals(
    level: AggregationLevel, summary: DataFrame, details: DataFrame
) -> DataFrame:
    def select_amounts(df: DataFrame, alias: str) -> DataFrame:
        amount = coalesce("total_sales", lit(0.0))
        return df.select(level.key_text().alias("period"), amount.alias(alias))

    stored_total = col("stored_total")
    detail_total = col("detail_total")
    finding = (
        when(stored_total.isNull(), "no_total")
        .when(detail_total.isNull(), "no_detail")
        .when(F.abs(stored_total - detail_total) > HALF_CENT, "differs")
    )
    return (
        select_amounts(summary, "stored_total")
        .unionByName(select_amounts(details, "detail_total"), allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum(stored_total).alias("stored_total"),
            F.sum(detail_total).alias("detail_total"),
        )
        .withColumns({"level": lit(level.name), "finding": finding})
        .select("level", "period", "finding", stored_total, detail_total)
        .filter(isnotnull("finding"))
    )
