"""Connected components of similar items that share buckets, without an all-pairs comparison.

A bucket may hold millions of near duplicates, but a component needs only one edge per member. The
first pass therefore compares each member with its bucket's leader only. To avoid missing an edge
between components, the second pass compares members outside a bucket's largest component with that
bucket's members in other components. The result is identical to comparing all pairs in each bucket.

Entries have a `bucket`, a `node`, and any additional columns. Pairs have the structs `one` and
`other`, which hold all columns of the two entries except the bucket.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when

from tillstream.llm.components import find_connected_components
from tillstream.llm.frames import Store
from tillstream.operators.joins import join_summary


def connect(
    first_pairs: DataFrame,
    remaining_pairs: Callable[[DataFrame], DataFrame],
    contents: DataFrame,
    is_similar: Callable[[Column, Column], Column],
    store: Store,
) -> DataFrame:
    """Return the connected `component` of each `node`.

    A component's id is its smallest node, which has no row of its own in the result.
    `remaining_pairs` receives the components formed by the similar pairs in `first_pairs`.
    `is_similar` compares two rows of `contents`, which has one row per `node`.
    """

    def verify_edges(pairs: DataFrame) -> DataFrame:
        similar = with_contents(pairs, contents).filter(
            is_similar(col("one"), col("other"))
        )
        return store(similar.select("source", "target"))

    first_edges = store(to_canonical_edges(first_pairs))
    components = find_connected_components(verify_edges(first_edges), store)
    new_edges = to_canonical_edges(remaining_pairs(components)).join(
        first_edges, ["source", "target"], "anti"
    )
    return find_connected_components(
        verify_edges(store(new_edges)), store, known=components
    )


def to_canonical_edges(pairs: DataFrame) -> DataFrame:
    """Convert pairs to distinct edges from the smaller node (`source`) to the larger (`target`)."""
    node_cols = "one.node", "other.node"
    return (
        pairs.select(least(*node_cols), greatest(*node_cols))
        .toDF("source", "target")
        .distinct()
    )


def with_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join the `contents` rows for `source` and `target` as the structs `one` and `other`."""
    for join_key, name in (("source", "one"), ("target", "other")):
        pairs = pairs.join(
            contents.select("node", struct("*")).toDF(join_key, name), join_key
        )
    return pairs


def pair_with_leaders(entries: DataFrame) -> DataFrame:
    """Pair each entry with its bucket's leader: the max entry, comparing columns left to right."""
    members = _pack_entries(entries, "one")
    leaders = members.groupBy("bucket").agg(F.max("one").alias("other"))
    return join_summary(members, leaders, "bucket").filter(
        col("one.node") != col("other.node")
    )


def filter_mixed_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of buckets that contain more than one `component`.

    `stray` flags entries outside the bucket's largest component. `rivals` is an upper bound on the
    number of entries in the bucket that belong to other components.
    """
    return filter_mixed_buckets_with_size(entries).drop("all")


def filter_mixed_buckets_with_size(entries: DataFrame) -> DataFrame:
    """Return the same entries as `filter_mixed_buckets`, with the bucket size as `all`."""
    size = col("count")
    mixed_buckets = (
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct(size, "component")).alias("largest"), F.sum(size).alias("all")
        )
        .filter(col("all") > col("largest.count"))
    )
    is_minority = col("component") != col("largest.component")
    max_candidates = col("all") - when(is_minority, 1).otherwise(col("largest.count"))
    return join_summary(entries, mixed_buckets, "bucket").select(
        *entries.columns,
        is_minority.alias("stray"),
        max_candidates.alias("rivals"),
        "all"
    )


def pair_across_components(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each probe with the entries of other components in its bucket.

    Both inputs must come from `filter_mixed_buckets`.
    """
    left = _pack_entries(probes, "one")
    right = _pack_entries(entries, "other")
    minority_pairs = left.filter("one.stray").join(right, "bucket")
    majority_pairs = left.filter("not one.stray").join(
        right.filter("other.stray"), "bucket"
    )
    return minority_pairs.union(majority_pairs).filter(
        col("one.component") != col("other.component")
    )


def _pack_entries(entries: DataFrame, name: str) -> DataFrame:
    return entries.select("bucket", struct(*entries.drop("bucket").columns).alias(name))
