"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from tillstream.session import overridden
from tillstream.storage import HadoopPath, generate_dir_path, generate_unique_name

Store = Callable[[DataFrame], DataFrame]

# The version is a hash of the text, which distinguishes rows that share an id.
DOCUMENT_KEY = ("doc_id", "version")

_STEP_SETTINGS = {
    # Every step writes a table, so its shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared storage as Parquet and reads it back.

    Losing an executor then loses only its running tasks. The tables are deleted when the context
    exits, so the final result must be persisted with `materialize`.
    """
    scratch_dir = generate_dir_path(spark, "scratch")

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{generate_unique_name()}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with overridden(spark, _STEP_SETTINGS):
            yield store
    finally:
        HadoopPath(spark, scratch_dir).remove()


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` and `text` of rows with a non-null id and text."""
    return docs.dropna(subset=["doc_id", "text"]).select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results`, which has one row per `DOCUMENT_KEY`, and add columns derived from it.

    `build_columns` receives the document's result as a struct, which is null if there is no match.
    """
    temp_col = f"finding_{generate_unique_name()}"
    result = col(temp_col)
    join_condition = (result["doc_id"] == col("doc_id")) & (
        result["version"] == xxhash64("text")
    )
    result_structs = results.select(F.struct("*").alias(temp_col))
    return (
        docs.join(result_structs, join_condition, "left")
        .withColumns(build_columns(result))
        .drop(temp_col)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, evaluating it once per row."""
    temp_col = f"fields_{generate_unique_name()}"
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def sanitized_text() -> Column:
    """Return `text` with nulls made empty and invalid UTF-8 replaced, so Python can decode it."""
    return make_valid_utf8(coalesce("text", lit("")))
