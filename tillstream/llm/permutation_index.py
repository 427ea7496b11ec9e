"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Each vector is represented by a ranked list of its nearest pivots and added to the posting lists of
the first few. Similar vectors rank the pivots similarly, so a query probes the posting lists of its
own nearest pivots, ranks their entries by Spearman's footrule distance, and reranks the top
candidates by exact cosine similarity (Amato et al., "MI-File: using inverted files for scalable
approximate similarity search", 2014).

Posting lists are split into shards of bounded size, so skew from duplicate vectors cannot overload
a task. Queries are shuffled to the shards, and only the pivots are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillstream.llm import arrays
from tillstream.storage import materialize

# Limits matrix size within a task, which processes its vectors and queries in batches.
_BLOCK_CELLS = 2**20
# Pivots whose cosine similarity exceeds this threshold are nearly redundant.
_PIVOT_SIMILARITY_THRESHOLD = 0.9
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """L2-normalized `pivots`, their `postings`, and the number of `shards` per posting list."""

    pivots: np.ndarray
    postings: DataFrame
    shards: DataFrame


def build_index(
    vectors_df: DataFrame,
    pivots: int = 1024,
    depth: int = 64,
    posted: int = 8,
    shard_rows: int = 8192,
) -> PermutationIndex:
    """Index every row with a `vec_id` and an `embedding`.

    `pivots` is the number of pivots to select from a hash-based sample of four times as many
    distinct vectors. Each vector stores its `depth` nearest pivots and is added to the posting
    lists of the first `posted` of those.

    Rows are dropped if the id is null, or the vector is null or zero, has a null or non-finite
    component, or does not have the most common dimension. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    dimensions = valid_df.agg(mode(size("vector"), deterministic=True)).first()[0] or 1
    valid_df = valid_df.filter(size("vector") == dimensions)
    hash_ordered_df = (
        valid_df.select("vector").distinct().orderBy(xxhash64("vector"), "vector")
    )
    sample = np.array([row.vector for row in hash_ordered_df.take(4 * pivots)]).reshape(
        -1, dimensions
    )
    pivot_vectors = _order_by_diversity(_l2_normalize(sample))[:pivots]
    broadcast_pivots = vectors_df.sparkSession.sparkContext.broadcast(pivot_vectors)

    with_pivots_df = materialize(
        valid_df.withColumn("nearest", _find_nearest_pivots(broadcast_pivots, depth))
    )
    entries_df = with_pivots_df.withColumn(
        "pivot", explode(F.slice("nearest", 1, posted))
    )
    n_shards = ceil(count("*") / shard_rows).alias("shards")
    shard_counts_df = materialize(entries_df.groupBy("pivot").agg(n_shards))
    shard = pmod(xxhash64("vec_id"), "shards")
    postings_df = (
        entries_df.join(shard_counts_df, "pivot")
        .withColumn("shard", shard)
        .drop("shards")
    )
    return PermutationIndex(pivot_vectors, postings_df, shard_counts_df)


def search(
    index: PermutationIndex,
    queries_df: DataFrame,
    k: int = 5,
    probes: int = 64,
    rerank_share: float = 0.2,
) -> DataFrame:
    """Return each query's top `k` matches: `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Queries have the same schema as the indexed rows; invalid ones return no results. Each query
    probes the posting lists of its `probes` nearest pivots. In each list, the `rerank_share`
    fraction of entries with the smallest footrule distance is reranked, with a minimum of `4 * k`.
    The search is exact when all pivots are probed and `rerank_share` is 1.

    A query never matches its own id. Ties go to the smaller `vec_id`. Rows that share an id are
    deduplicated, keeping the best score.
    """
    broadcast_pivots = queries_df.sparkSession.sparkContext.broadcast(index.pivots)

    def search_shard(postings: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_shard(postings, queries, broadcast_pivots.value, k, rerank_share)

    probes_df = (
        _filter_valid_vectors(queries_df)
        .filter(size("vector") == index.pivots.shape[1])
        .withColumn("pivot", explode(_find_nearest_pivots(broadcast_pivots, probes)))
        .join(index.shards, "pivot")
        .withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
        .select(col("vec_id").alias("query_id"), "vector", "pivot", "shard")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        index.postings.groupBy("pivot", "shard")
        .cogroup(probes_df.groupBy("pivot", "shard"))
        .applyInArrow(search_shard, _MATCHES_SCHEMA)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors_df = df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors_df.dropna().filter(
        is_finite & exists("vector", lambda component: component != 0)
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in float64, first scaling by a power of two so squares cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _order_by_diversity(unit_vectors: np.ndarray) -> np.ndarray:
    """Move near-duplicates of earlier vectors to the end so no cluster dominates the pivots."""
    is_redundant = [
        (unit_vectors[:i] @ vector > _PIVOT_SIMILARITY_THRESHOLD).any()
        for i, vector in enumerate(unit_vectors)
    ]
    return unit_vectors[np.argsort(is_redundant, kind="stable")]


def _sort_pivots_by_distance(
    unit_vectors: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return all pivot indices for each vector, sorted from nearest to farthest."""
    index_bits = len(pivots).bit_length()
    distances = ((1 - unit_vectors @ pivots.T) * 2 ** (29 - index_bits)).astype(
        np.int32
    )
    return (
        np.sort(distances << index_bits | np.arange(len(pivots), dtype=np.int32))
        & 2**index_bits - 1
    )


def _find_nearest_pivots(pivots: Broadcast, n_nearest: int) -> Column:
    @arrow_udf("array<int>")
    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_size = max(_BLOCK_CELLS // (len(pivots.value) + 1), 1)
        for vectors in batches:
            for start in range(0, len(vectors), batch_size):
                unit_vectors = _l2_normalize(
                    _to_matrix(vectors[start : start + batch_size])
                )
                order = _sort_pivots_by_distance(unit_vectors, pivots.value)[
                    :, :n_nearest
                ]
                yield arrays.to_list_array(
                    order.ravel(), np.arange(len(order) + 1) * order.shape[1]
                )

    return find_nearest("vector")


def _search_shard(
    postings: pa.Table,
    queries: pa.Table,
    pivots: np.ndarray,
    k: int,
    rerank_share: float,
) -> pa.Table:
    """Return one shard's candidates for the top `k` matches of each query that probes it."""
    column_names = ["query_id", "vec_id", "score"]
    matches = [
        pa.table(
            [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)], column_names
        )
    ]
    if not len(postings) or not len(queries):
        return matches[0]
    postings = postings.sort_by("vec_id")
    ids = postings["vec_id"].to_numpy()
    unit_vectors = _l2_normalize(_to_matrix(postings["vector"]))
    nearest_pivots = _to_matrix(postings["nearest"])
    # Keep extra results to allow for self-matches and duplicate ids.
    n_results = k + 1 + len(ids) - len(arrays.run_starts(ids))
    n_candidates = max(math.ceil(rerank_share * len(ids)), 3 * k + n_results)
    batch_size = max(
        _BLOCK_CELLS
        // max(len(ids), len(pivots), n_candidates * unit_vectors.shape[1]),
        1,
    )

    for batch in queries.to_batches(batch_size):
        query_vectors = _l2_normalize(_to_matrix(batch["vector"]))
        distances = _footrule_distance(
            _sort_pivots_by_distance(query_vectors, pivots), nearest_pivots
        )
        footrule_order = np.sort(distances * len(ids) + np.arange(len(ids))) % len(ids)
        candidates = np.sort(footrule_order[:, :n_candidates])
        # Avoid a matrix product: its rounding can give identical vectors different scores.
        scores = (unit_vectors[candidates] * query_vectors[:, None, :]).sum(axis=2)
        top_indices = np.argsort(-scores, kind="stable")[:, :n_results]
        query_ids = np.repeat(batch["query_id"].to_numpy(), top_indices.shape[1])
        vec_ids = ids[np.take_along_axis(candidates, top_indices, axis=1)].ravel()
        scores = np.take_along_axis(scores, top_indices, axis=1).ravel()
        matches.append(
            pa.table([query_ids, vec_ids, scores], column_names).filter(
                query_ids != vec_ids
            )
        )
    return pa.concat_tables(matches)


def _footrule_distance(
    query_permutations: np.ndarray, nearest_pivots: np.ndarray
) -> np.ndarray:
    """Return Spearman's footrule distance for each query-entry pair, over the entry's pivots."""
    query_ranks = np.empty(query_permutations.shape[::-1], np.int32)
    np.put_along_axis(
        query_ranks, query_permutations.T, np.arange(len(query_ranks))[:, None], axis=0
    )
    distances = np.zeros((len(nearest_pivots), len(query_permutations)), np.int32)
    for rank, pivots in enumerate(nearest_pivots.T):
        distances += np.abs(query_ranks[pivots] - rank)
    return distances.T.astype(np.int64)
