"""Connected components of similar texts, for buckets where most texts may be dissimilar.

Texts that share boilerplate collide in dozens of buckets at once, and only a direct comparison
shows which are similar. The components match those of `linking`, and each text is likewise first
compared with its bucket leaders. However, the remaining pairs are never materialized. Colliding
texts are grouped into blocks (`panel`), and a subset of a block is a bitmask with one bit per slot
(`seat`). A text is sent once to each block where it has candidates, however many buckets it shares
with them.

Each pair is compared once. Comparisons within a group of dissimilar texts are still quadratic in
its size, but are distributed over the group's blocks, whose size is bounded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_position,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    element_at,
    exists,
    explode_outer,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.functions.logic import let
from tillstream.llm import linking
from tillstream.llm.components import find_connected_components, with_components
from tillstream.llm.frames import Store
from tillstream.operators.joins import join_summary

PairPredicate = Callable[[Column, Column], Column]

_BLOCK_SLOTS = 32
# Texts longer than this occupy multiple slots.
_CHARACTERS_PER_SLOT = 1024
# Target number of texts per window partition, sorted so that similar lengths get adjacent slots.
_SORTED_TEXTS = 4096


def connect(
    entries: DataFrame,
    contents: DataFrame,
    is_candidate: PairPredicate,
    is_similar: PairPredicate,
    store: Store,
) -> DataFrame:
    """Map each `node` to its `component`, the smallest node connected to it. Roots are omitted.

    Two nodes are linked if `is_candidate` holds for their `length` and `anchors` in some `bucket`
    of `entries`, and `is_similar` holds for their rows in `contents`. When the anchors are 0,
    `is_candidate` must act only as a length filter.
    """
    left, right = col("one"), col("other")
    leader_pairs = linking.pair_with_leaders(entries).select(
        "bucket",
        *(left[name].alias(name) for name in ("node", "length", "anchors")),
        when(is_candidate(left, right), right["node"]).alias("leader"),
    )
    leader_pairs = store(leader_pairs)
    candidates = (
        leader_pairs.select("node", "leader")
        .toDF("source", "target")
        .dropna()
        .distinct()
    )
    edges = linking.with_contents(store(candidates), contents).filter(
        is_similar(left, right)
    )
    components = find_connected_components(
        store(edges.select("source", "target")), store
    )

    mixed_entries = store(
        linking.filter_mixed_buckets_with_size(
            with_components(leader_pairs, components)
        )
    )
    members = store(_assign_blocks(mixed_entries, leader_pairs))
    probes = store(_find_candidate_blocks(mixed_entries, members, is_candidate))
    edges = _find_similar_edges(probes, members, contents, is_candidate, is_similar)
    return find_connected_components(store(edges), store, known=components)


def _assign_blocks(mixed_entries: DataFrame, leader_pairs: DataFrame) -> DataFrame:
    """Assign a block (`panel`) and slot (`seat`) to each `node` in a mixed bucket.

    Nodes are grouped by their largest bucket. Each row also has the node's `buckets`, its `anchors`
    in them, and the `leaders` it has already been compared with.
    """
    leaders = leader_pairs.groupBy("node").agg(collect_set("leader").alias("leaders"))
    nodes = mixed_entries.groupBy("node", "component", "length").agg(
        F.max(struct("all", "bucket", "stray")).alias("home"),
        collect_list(struct("bucket", "anchors")).alias("entries"),
    )
    salt = pmod(xxhash64("node"), ceil(col("home.all") / _SORTED_TEXTS))
    padded_length = greatest("length", lit(_CHARACTERS_PER_SLOT))
    block_capacity = _BLOCK_SLOTS * _CHARACTERS_PER_SLOT
    start = (
        F.sum(padded_length).over(Window.partitionBy("crowd").orderBy("length", "node"))
        - padded_length
    )
    return (
        nodes.join(leaders, "node")
        .withColumn("crowd", xxhash64("home.bucket", "home.stray", salt))
        .withColumn("start", start)
        .select(
            "node",
            "component",
            "length",
            "leaders",
            col("entries.bucket").alias("buckets"),
            col("entries.anchors").alias("anchors"),
            xxhash64("crowd", floor(col("start") / block_capacity)).alias("panel"),
            floor(col("start") % block_capacity / _CHARACTERS_PER_SLOT)
            .cast("int")
            .alias("seat"),
        )
    )


def _find_candidate_blocks(
    mixed_entries: DataFrame, members: DataFrame, is_candidate: PairPredicate
) -> DataFrame:
    """Return the blocks (`panel`) that each `node` must probe, covering each pair once.

    `seats` is a bitmask of the block's members that share a bucket with the node.
    """
    assignments = members.select("node", "panel", "seat")
    block_summaries = (
        mixed_entries.join(assignments, "node")
        .groupBy("bucket", "panel")
        .agg(
            F.max("stray").alias("stray"),
            expr("bit_or(1L << seat)").alias("seats"),
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
        )
        .select("bucket", struct("panel", "stray", "seats", "shortest", "longest"))
    )
    left, right = col("one"), col("other")
    longer = greatest(left["shortest"], right["shortest"])
    shorter = least(left["longest"], right["longest"], longer)
    # Choose the build side by hash to balance the load across blocks.
    is_build_left = xxhash64(left["panel"], right["panel"]) < xxhash64(
        right["panel"], left["panel"]
    )
    build_side = when(is_build_left, left).otherwise(right)
    probe_side = when(is_build_left, right).otherwise(left)
    mask_pair = struct(
        probe_side["seats"].alias("guests"), build_side["seats"].alias("hosts")
    )
    block_pairs = (
        block_summaries.toDF("bucket", "one")
        .filter(left["stray"])
        .join(block_summaries.toDF("bucket", "other"), "bucket")
        .filter(~right["stray"] | (left["panel"] <= right["panel"]))
        .filter(is_candidate(_entry_struct(shorter), _entry_struct(longer)))
        .groupBy(probe_side["panel"].alias("panel"), build_side["panel"].alias("host"))
        .agg(collect_set(mask_pair).alias("meetings"))
    )

    def to_probe(member: Column) -> Column:
        matching_masks = F.filter(
            "meetings", lambda masks: getbit(masks["guests"], member["seat"]) == 1
        )
        candidate_mask = aggregate(
            matching_masks["hosts"],
            lit(0).cast("long"),
            lambda acc, mask: acc.bitwiseOR(mask),
        )
        lower_slots_mask = (
            call_function("shiftleft", lit(1).cast("long"), member["seat"]) - 1
        )
        eligible_mask = when(col("panel") == col("host"), lower_slots_mask).otherwise(
            -1
        )
        return struct(
            member["node"].alias("node"),
            candidate_mask.bitwiseAND(eligible_mask).alias("seats"),
        )

    block_members = assignments.groupBy("panel").agg(
        collect_list(struct("node", "seat")).alias("guests")
    )
    probes = F.filter(transform("guests", to_probe), lambda probe: probe["seats"] != 0)
    exploded = block_pairs.join(block_members, "panel").select("host", inline(probes))
    return exploded.withColumnRenamed("host", "panel")


def _find_similar_edges(
    probes: DataFrame,
    members: DataFrame,
    contents: DataFrame,
    is_candidate: PairPredicate,
    is_similar: PairPredicate,
) -> DataFrame:
    """Verify the candidates in `probes` and return each similar pair's `source` and `target`."""
    content_structs = contents.select("node", struct("*").alias("content"))
    members = members.join(content_structs, "node").select(
        "node", "panel", struct("*").alias("guest")
    )
    blocks = members.groupBy("panel").agg(collect_list("guest").alias("hosts"))
    source = col("guest")

    def is_match(target: Column) -> Column:
        def is_aligned(bucket: Column) -> Column:
            def get_entry(member: Column) -> Column:
                position = array_position(member["buckets"], bucket).cast("int")
                return _entry_struct(
                    member["length"], element_at(member["anchors"], position)
                )

            return let(
                array(get_entry(source), get_entry(target)),
                lambda pair: is_candidate(pair[0], pair[1]),
            )

        return (
            (getbit("seats", target["seat"]) == 1)
            & (source["component"] != target["component"])
            & is_candidate(
                _entry_struct(source["length"]), _entry_struct(target["length"])
            )
            & ~array_contains(source["leaders"], target["node"])
            & ~array_contains(target["leaders"], source["node"])
            & exists(array_intersect(source["buckets"], target["buckets"]), is_aligned)
            & is_similar(source["content"], target["content"])
        )

    joined = join_summary(probes.join(members.drop("panel"), "node"), blocks, "panel")
    targets = F.filter("hosts", is_match)["node"]
    # With a plain explode, Spark would repeat the comparisons to check that the array is non-empty.
    return (
        joined.select("node", explode_outer(targets)).toDF("source", "target").dropna()
    )


def _entry_struct(length: Column, anchors: Column | int = 0) -> Column:
    return struct(length.alias("length"), lit(anchors).alias("anchors"))
