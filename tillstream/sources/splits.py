"""Repartition inputs that have too few splits to use the available cores."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame

from tillstream.storage import HadoopPath

# Typical row group size. Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 * 2**20


def spread_if_few_splits(
    df: DataFrame, path: str, unique_key: Sequence[str] = ()
) -> DataFrame:
    """Repartition `df` across all cores if its input splits at `path` would leave most idle.

    Useful before expensive per-row work such as decoding. Large inputs are returned unchanged.
    Without a `unique_key` to hash, round-robin partitioning is used, which requires a sort.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = islice(HadoopPath(df.sparkSession, path).data_file_sizes(), num_cores)
    num_splits = sum(1 + size // _ROW_GROUP_BYTES for size in file_sizes)
    return (
        df.repartition(num_cores, *unique_key) if 0 < 2 * num_splits < num_cores else df
    )
