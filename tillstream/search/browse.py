"""Index browsing: first-page preview, paginated filter results and facets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from tillstream.operators.decode import decode
from tillstream.operators.ordered import with_global_row_number
from tillstream.operators.ranking import top_per_group
from tillstream.schemas import TEXT_COLUMNS, json_name
from tillstream.storage import materialize

PAGE_SIZE = 10


def parse_documents(
    index_df: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return the `doc_id`, numeric columns, date and `text_columns` of each decodable document."""
    return decode(index_df, text_columns, "doc_source").drop(
        "doc_source", "outcome", "field_name"
    )


def get_first_page(index_df: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return the first `size` raw documents in ID order, with the total document count.

    The IDs are collected first so that only the row groups containing them are read in full.
    """
    ids = [row.doc_id for row in index_df.select("doc_id").orderBy("doc_id").take(size)]
    position = array_position(lit(ids).cast("array<string>"), col("doc_id"))
    return index_df.filter(col("doc_id").isin(ids)).select(
        position.cast("int").alias("position"),
        "doc_id",
        "doc_source",
        index_df.agg(count("*")).scalar().alias("total_hits"),
    )


def paginate_hits(
    documents: DataFrame, condition: Column, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Assign a position and page number to each document matching `condition`, newest first."""
    hits = documents.filter(condition).select(
        "doc_id", "transaction_date", "customer_id", "total_amount"
    )
    sort_keys = [
        isnull("transaction_date"),
        -unix_micros("transaction_date"),
        col("doc_id"),
    ]
    return with_global_row_number(hits, sort_keys, "position").select(
        "doc_id",
        "position",
        ceil(col("position") / page_size).alias("page"),
        "transaction_date",
        "customer_id",
        "total_amount",
    )


def compute_facets(
    documents: DataFrame, columns: Sequence[str], size: int = PAGE_SIZE
) -> DataFrame:
    """Return each text column's most frequent values, with counts of other and missing values."""
    counts = materialize(
        documents.select(*(col(name).alias(json_name(name)) for name in columns))
        .unpivot([], None, "field_name", "field_value")
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("documents"))
    )
    has_value = isnotnull("field_value")
    field_totals = counts.groupBy("field_name").agg(
        F.sum(when(has_value, col("documents"))).alias("with_value"),
        F.sum(when(has_value, 0).otherwise(col("documents"))).alias(
            "missing_documents"
        ),
    )
    sort_keys = [desc("documents"), "field_value"]
    top_values_total = F.sum("documents").over(Window.partitionBy("field_name"))
    return (
        top_per_group(counts.filter(has_value), ["field_name"], sort_keys, size)
        .join(field_totals, "field_name")
        .select(
            "field_name",
            "field_value",
            "rank",
            "documents",
            (col("with_value") - top_values_total).alias("other_documents"),
            "missing_documents",
        )
    )
