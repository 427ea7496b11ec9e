"""Sales totals by day and category, by day and by month, for both batch and streaming jobs.

Amounts are summed as is: without rounding, including refunds, and across currencies.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, isnotnull, month, when, year

from tillstream.functions.calendar import UTC, day_of, format_day, format_year_month
from tillstream.functions.logic import all_not_null
from tillstream.functions.money import total


@dataclass(frozen=True)
class AggregationLevel:
    """One of the three grains at which sales are aggregated."""

    name: str
    key: tuple[str, ...]

    def rows_of(self, totals: DataFrame) -> DataFrame:
        """Select this level's rows from the output of `aggregate_all_levels`."""
        return totals.filter(col("level") == self.name).select(*self.key, "total_sales")

    def key_text(self) -> Column:
        """Format the key as a string: yyyy-MM-dd|category, yyyy-MM-dd or yyyy-MM."""
        if "month" in self.key:
            return format_year_month("year", "month")
        return concat_ws("|", format_day("transaction_date"), *self.key[1:])


CATEGORY = AggregationLevel("category", ("transaction_date", "category"))
DAY = AggregationLevel("day", ("transaction_date",))
MONTH = AggregationLevel("month", ("year", "month"))
LEVELS = (CATEGORY, DAY, MONTH)


def to_sales(transactions: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Filter to transactions with a date and a category, and add the key columns of all levels.

    `transaction_date` becomes the calendar day in `time_zone`; the timestamp is kept as `sold_at`.
    """
    day = day_of("transaction_date", time_zone)
    return transactions.filter(
        all_not_null("transaction_date", "product_category")
    ).withColumns(
        {
            "sold_at": col("transaction_date"),
            "transaction_date": day,
            "category": col("product_category"),
            "year": year(day),
            "month": month(day),
        }
    )


def aggregate_all_levels(sales: DataFrame) -> DataFrame:
    """Compute totals at all three levels with one scan and one shuffle of partial sums."""
    keys = (*CATEGORY.key, *MONTH.key)
    level_name = (
        when(isnotnull("category"), CATEGORY.name)
        .when(isnotnull("transaction_date"), DAY.name)
        .otherwise(MONTH.name)
    )
    return (
        sales.groupingSets([list(level.key) for level in LEVELS], *keys)
        .agg(total().alias("total_sales"), count("*").alias("transactions"))
        .select(level_name.alias("level"), *keys, "total_sales", "transactions")
    )
