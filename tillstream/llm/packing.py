"""Bin-pack document chunks into as few training sequences as possible.

Chunks are hash-partitioned into pools of bounded size, each with a representative length
distribution. Each pool is optimized by several islands: Spark groups that run the genetic algorithm
in `bin_evolution`. Between epochs, a shuffle migrates a copy of each island's best packing to the
next island in its pool. Only lengths and bin assignments are shuffled during the search; the best
packing of each pool is joined back to its chunks at the end.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillstream.llm.bin_evolution import Island
from tillstream.llm.frames import scratch_tables
from tillstream.storage import materialize

_PACKINGS_SCHEMA = (
    "pool long, island int, sizes array<long>, bins array<long>, "
    "n_bins long, evenness double, elite boolean"
)


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search settings. Packing pools independently wastes about half a sequence each."""

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 3
    epochs: int = 3
    children_per_epoch: int = 8
    seed: int = 0


def pack_pieces(
    chunks_df: DataFrame,
    capacity: int,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Add a `sequence_id` and an `offset` to each row, so that no sequence exceeds `capacity`.

    Raises an error if `length` is null or not between 1 and `capacity`. Offsets within a sequence
    start at 0 and leave no gaps. Every row, including duplicates, gets its own position, and rows
    of equal length are interchangeable. No pool uses more sequences than best-fit decreasing would.
    """
    length = col("length").cast("long")
    length_error = raise_error(f"Each piece needs a length from 1 to {capacity}")
    indexed_df = materialize(
        chunks_df.select(
            monotonically_increasing_id().alias("item"),
            when(length.between(1, capacity), length)
            .otherwise(length_error)
            .alias("size"),
            struct("*").alias("piece"),
        )
    )
    with scratch_tables(chunks_df.sparkSession) as store:
        items_df = indexed_df.select("item", "size").filter(col("size") < capacity)
        n_pools = max(math.ceil(items_df.count() / config.pool_pieces), 1)
        pools_df = store(
            items_df.groupBy(pmod(xxhash64("item"), lit(n_pools)).alias("pool")).agg(
                sort_array(collect_list(struct("size", "item"))).alias("items")
            )
        )
        island_ids = explode(sequence(lit(0), lit(config.islands - 1)))
        null_bins = lit(None).cast("array<long>")
        packings_df = pools_df.select(
            "pool", island_ids, "items.size", null_bins, lit(False)
        ).toDF("pool", "island", "sizes", "bins", "elite")
        for epoch in range(config.epochs):
            packings_df = store(
                _run_epoch(packings_df, n_pools, capacity, config, epoch)
            )
        assignments_df = materialize(_assign_sequence_offsets(pools_df, packings_df))

    packed_chunk = (
        col("piece")
        .withField("sequence_id", coalesce("sequence_id", "item"))
        .withField("offset", coalesce("offset", lit(0)))
    )
    return (
        indexed_df.join(assignments_df, "item", "left")
        .select(packed_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids`, plus `doc_ids` and `lengths`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _run_epoch(
    packings_df: DataFrame,
    n_pools: int,
    capacity: int,
    config: GeneticSearchConfig,
    epoch: int,
) -> DataFrame:
    """Copy each island's best packing to the next island, then evolve every island."""

    def evolve_island(population: pa.Table) -> pa.Table:
        pool_id = population["pool"][0].as_py()
        island_id = population["island"][0].as_py()
        rng = np.random.default_rng([config.seed, epoch, pool_id, island_id])
        island = Island(population["sizes"][0].values.to_numpy(), capacity, rng)
        # Sort the parents so the result does not depend on row order after the shuffle.
        parents = [bins.values.to_numpy() for bins in population["bins"].drop_null()]
        parents.sort(key=np.ndarray.tobytes)
        fittest = island.evolve(parents, config.population, config.children_per_epoch)
        n_bins, evenness = zip(*map(island.cost, fittest))
        return (
            population.select(["pool", "island", "sizes"])
            .take([0] * len(fittest))
            .append_column("bins", pa.array(fittest))
            .append_column("n_bins", pa.array(n_bins))
            .append_column("evenness", pa.array(evenness))
            .append_column("elite", pa.array(np.arange(len(fittest)) == 0))
        )

    next_island = (col("island") + 1) % config.islands
    return (
        packings_df.union(packings_df.filter("elite").withColumn("island", next_island))
        .repartition(n_pools, "pool", "island")
        .groupBy("pool", "island")
        .applyInArrow(evolve_island, _PACKINGS_SCHEMA)
    )


def _assign_sequence_offsets(pools_df: DataFrame, packings_df: DataFrame) -> DataFrame:
    """Return each item's `sequence_id` (the id of the sequence's first item) and `offset`."""
    best_bins = min_by("bins", struct("n_bins", "evenness", "island")).alias("bins")
    bin_window = Window.partitionBy("pool", "bins").orderBy("item")
    return (
        pools_df.join(
            packings_df.filter("elite").groupBy("pool").agg(best_bins), "pool"
        )
        .select("pool", inline(arrays_zip("items", "bins")))
        .select("pool", "bins", "items.*")
        .select(
            "item",
            first("item").over(bin_window).alias("sequence_id"),
            (F.sum("size").over(bin_window) - col("size")).alias("offset"),
        )
    )
