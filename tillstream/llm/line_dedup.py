"""Exact and near-duplicate line removal across a corpus, in pure Spark SQL.

Each line is normalised to its lowercase alphanumeric tokens. Its fingerprint is a 64-bit SimHash
of its distinct words, weighted by length. The bits are split into blocks. By the pigeonhole
principle, two fingerprints within a small Hamming distance match on most blocks, so lines are
joined on every combination of that many blocks (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007). This only finds the closest duplicates, so lines are also joined on the blocking
keys from `generate_blocking_keys`. Candidate pairs are linked if their edit similarity meets the
threshold.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillstream.functions.logic import any_of, let
from tillstream.llm import crowds
from tillstream.llm.components import with_components
from tillstream.llm.edit_distance import is_within_edits
from tillstream.llm.frames import (
    DOCUMENT_KEY,
    Store,
    select_keyed_texts,
    scratch_tables,
    join_document_results,
)
from tillstream.llm.line_keys import (
    Fields,
    allowed_edits,
    extract_anchors,
    extract_bucket,
    edit_distance_lower_bound,
    generate_blocking_keys,
)
from tillstream.operators.joins import join_summary
from tillstream.session import overridden
from tillstream.storage import materialize

_LINE_POSITION = (*DOCUMENT_KEY, "line_no")
# Max random collisions per fingerprint on a route. Beyond this, adding routes is cheaper.
_CHANCE_MEETINGS = 64
# Bounds the per-task hash table size in the fingerprint join.
_POINTS_PER_TASK = 400_000
# Shuffled keys are several times larger than their lines, so they are joined in multiple passes.
_KEY_PASSES = 6
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
# Stop Spark from pushing a semi join below its left side's shuffle and shuffling the rows twice.
_SHUFFLE_REUSE_SETTINGS = {
    "spark.sql.optimizer.excludedRules": (
        "org.apache.spark.sql.catalyst.optimizer.PushDownLeftSemiAntiJoin"
    )
}
# Each sum accumulates the weights for three SimHash bits, packed into separate lanes.
_LANE_BITS = 21
_LANES = 1 + 2**_LANE_BITS + 4**_LANE_BITS


@dataclass(frozen=True)
class LineMatchConfig:
    """Criteria for treating two normalised lines as duplicates.

    Their edit similarity (1 - edit distance / longer length) must be at least `min_similarity`.
    For lines of up to 14 characters, every such pair is found. Longer lines are compared if they
    share one of about `bands` random blocking keys, at positions that can be aligned within the
    allowed edits. More keys improve recall, especially for pairs with typos in most words.

    Lines are also compared if their fingerprints match on all but `differing_blocks` of `blocks`
    blocks, which is guaranteed when at most that many bits differ. The defaults give a 32-bit join
    key; beyond a few billion distinct lines, increase `blocks` to keep random collisions rare.
    """

    min_similarity: float = 0.8
    blocks: int = 6
    differing_blocks: int = 3
    bands: int = 64

    def masks_by_route(self, num_fingerprints: int = 0) -> dict[int, list[int]]:
        """Return the bitmask of each block combination, grouped by route (its shuffle key mask).

        At least half of a combination's block indices have the same parity. Shuffling on only
        those needs far fewer routes, and suffices as long as they are selective enough.
        """

        def to_bitmask(block_ids: list[int] | tuple[int, ...]) -> int:
            mask = sum(1 << bit for bit in range(64) if bit % self.blocks in block_ids)
            return mask - (mask >> 63 << 64)

        routes = defaultdict(list)
        for combo in combinations(
            range(self.blocks), self.blocks - self.differing_blocks
        ):
            same_parity = max(
                ([n for n in combo if n % 2 == parity] for parity in (0, 1)), key=len
            )
            prefix = same_parity[: (len(combo) + 1) // 2]
            is_selective = num_fingerprints <= _CHANCE_MEETINGS * 2 ** (
                64 * len(prefix) // self.blocks
            )
            routes[to_bitmask(prefix if is_selective else combo)].append(
                to_bitmask(combo)
            )
        return routes

    def is_similar(self, one: Column, other: Column) -> Column:
        """Check whether the `line` fields of two structs are within the allowed edit distance."""
        max_length = greatest(length(one["line"]), length(other["line"]))
        max_edits = allowed_edits(max_length, self.min_similarity)
        # Bind the limit once to avoid recomputing both line lengths wherever it is used.
        return let(
            max_edits, lambda limit: is_within_edits(one["line"], other["line"], limit)
        )

    def is_possible(self, one: Fields, other: Fields) -> Column:
        """Check whether two lines in a bucket could match, given their `length` and `anchors`."""
        max_edits = allowed_edits(
            greatest(one["length"], other["length"]), self.min_similarity
        )
        return edit_distance_lower_bound(one, other) <= max_edits


def dedup_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate the lines in `text`, keeping one per connected component of matching lines.

    Keeps the first occurrence, ordered by `doc_id` and then line number. Adds `removed_lines`, the
    sorted zero-based numbers of the removed lines. Lines are split on line feeds.

    Lines with no letters or digits are always kept. Rows with a null id or text pass through
    unchanged. Duplicate rows count as one document and get the same result; different texts with
    the same id are ordered by hash. Long lines are compared in full.
    """
    with scratch_tables(docs.sparkSession) as store:
        positions, contents = _build_line_tables(select_keyed_texts(docs), store)
        nodes = store(_compute_fingerprints(contents))
        fingerprints = store(
            nodes.groupBy("fingerprint").agg((F.count("*") > 1).alias("mixed"))
        )
        with overridden(docs.sparkSession, _SHUFFLE_REUSE_SETTINGS):
            block_candidates = store(_block_join(fingerprints, match))
            key_candidates = _key_join(contents, match, store)
        block_buckets = store(_select_candidate_buckets(block_candidates, fingerprints))
        key_buckets = store(_dedup_anchored_buckets(key_candidates))
        unanchored = nodes.join(block_buckets, "fingerprint").withColumn(
            "anchors", lit(0)
        )
        entries = unanchored.unionByName(nodes.join(key_buckets, "node"))
        # The most frequent line becomes the bucket leader, since it is most likely the original.
        entries = store(entries.select("bucket", "copies", "node", "length", "anchors"))

        components = _cluster_similar_lines(contents, entries, match, store)
        duplicate_nodes = (
            nodes.filter(col("copies") > 1)
            .select("node")
            .union(components.select(explode(array("node", "component"))))
        )
        clusters = with_components(duplicate_nodes.distinct(), components)
        occurrences = store(join_summary(positions, clusters, "node"))
        canonical = occurrences.groupBy("component").agg(
            F.min(struct(*_LINE_POSITION)).alias("first")
        )
        removals = materialize(
            occurrences.join(canonical.select("first.*"), list(_LINE_POSITION), "anti")
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_set("line_no")).alias("line_numbers"))
        )
    return join_document_results(docs, removals, _line_removal_columns)


def fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return the document key, `line_no` and SimHash `fingerprint` of each line.

    Lines with no letters or digits are skipped. `node` is a hash of the normalised line, shared by
    all its exact duplicates. `length` is the character count of the normalised line.
    """
    return _compute_fingerprints(_with_node_and_length(_split_lines(texts)))


def _compute_fingerprints(lines: DataFrame) -> DataFrame:
    """Return the distinct rows, replacing the normalised `line` with its SimHash `fingerprint`."""
    group_cols = lines.drop("line").columns
    words = (
        # Count each word once; otherwise common words would make all long lines look alike.
        lines.withColumn("words", array_distinct(split("line", " ")))
        # Use explode_outer so Spark does not split each line again to check for an empty array.
        .select(*group_cols, explode_outer("words").alias("word")).withColumn(
            "hash", xxhash64("word")
        )
        # Down-weight short words, which are common, and cap the weight so no long word dominates.
        .withColumn("weight", least(greatest(octet_length("word") - 2, lit(1)), lit(4)))
    )
    lane_sums = [f"sum((hash >> {n} & {_LANES}) * weight)" for n in range(_LANE_BITS)]
    # Adding this bias sets a lane's top bit exactly when it holds over half of the total weight.
    bias = f"({2 ** (_LANE_BITS - 1) - 1} - (sum(weight) >> 1)) * {_LANES}"
    majority_bits = [
        f"(({expr} + {bias}) >> {_LANE_BITS - 1} & {_LANES})" for expr in lane_sums
    ]
    bit_exprs = [f"({expr} << {n})" for n, expr in enumerate(majority_bits)]
    bit_exprs.append("(sum(if(hash < 0, -weight, weight)) >> 63 << 63)")
    # On very long lines the lanes overflow into each other; adding the bias cancels this out.
    with overridden(lines.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        fingerprint = F.expr(" | ".join(bit_exprs)).alias("fingerprint")
        return words.groupBy(*group_cols).agg(fingerprint)


def _split_lines(texts: DataFrame) -> DataFrame:
    """Return the position and normalised `line` of each line that contains a letter or digit."""
    # Most word separators are already a single space, so the pattern skips those.
    separator_pattern = r"\P{IsAlnum}(?:\P{IsAlnum}+|(?<! ))"
    return (
        texts.select(
            *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(r"\p{IsAlnum}"))
        .withColumn("line", trim(regexp_replace(lower("line"), separator_pattern, " ")))
    )


def _with_node_and_length(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"node": xxhash64("line"), "length": length("line")})


def _build_line_tables(texts: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Build the line positions and line contents tables.

    The first maps each position to its `node`. The second holds the normalised `line`, `length`
    and number of `copies` of each node.
    """
    spark = texts.sparkSession
    with scratch_tables(spark) as temp_store, overridden(spark, _COMPRESSION_SETTINGS):
        lines = temp_store(_split_lines(texts))
        contents = store(
            _with_node_and_length(
                lines.groupBy("line").agg(F.count("*").alias("copies"))
            )
        )
        return (
            store(_with_node_and_length(lines).select(*_LINE_POSITION, "node")),
            contents,
        )


def _block_join(fingerprints: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return each `fingerprint` with a superset of the buckets it shares with another fingerprint.

    A `bucket` is the hash of one block combination. The semi join runs on distinct fingerprints
    and stops at the first match, so even a very large cluster of near duplicates is cheap.
    """
    count = fingerprints.count()
    routes, masks = map(list, zip(*match.masks_by_route(count).items()))
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    fingerprint = col("fingerprint")
    route = col("route")

    def hash_masked_bits(mask: Column) -> Column:
        return xxhash64(mask, fingerprint.bitwiseAND(mask))

    join_key = (
        shiftright(hash_masked_bits(lit(routes)[route]), 16) * len(routes) + route
    )
    keyed_df = (
        fingerprints.withColumn("route", explode(lit(list(range(len(routes))))))
        .select(fingerprint, join_key.alias("point"))
        .repartition(max(count * len(routes) // _POINTS_PER_TASK, parallelism), "point")
    )
    diff_bits = col("one.fingerprint").bitwiseXOR(col("other.fingerprint"))
    blocks_match = any_of(diff_bits.bitwiseAND(mask) == 0 for mask in chain(*masks))
    join_cond = (
        (col("one.point") == col("other.point")) & (diff_bits != 0) & blocks_match
    )
    return (
        keyed_df.alias("one")
        .join(keyed_df.alias("other").hint("shuffle_hash"), join_cond, "semi")
        .withColumn("route", pmod("point", lit(len(routes))).cast("int"))
        .withColumn("mask", explode(lit(masks)[route]))
        .select(fingerprint, hash_masked_bits(col("mask")).alias("bucket"))
    )


def _key_join(contents: DataFrame, match: LineMatchConfig, store: Store) -> DataFrame:
    """Return each `node` with every blocking `bucket` where another node has compatible `anchors`.

    Only one batch of keys is on disk at a time, and each shuffle covers a subset of its buckets.
    """
    spark = contents.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    pass_size = max(
        contents.count() * match.bands // _KEY_PASSES, parallelism * _POINTS_PER_TASK
    )
    bucket, results = extract_bucket(col("key")), []
    for key_batch in generate_blocking_keys(
        contents, match.min_similarity, match.bands
    ):
        with scratch_tables(spark) as temp_store:
            keys = temp_store(key_batch)
            num_keys = keys.count()
            num_passes = max(math.ceil(num_keys / pass_size), 1)
            num_tasks = max(num_keys // (num_passes * _POINTS_PER_TASK), parallelism)
            for pass_id in range(num_passes):
                pass_keys = keys.filter(pmod(bucket, lit(num_passes)) == pass_id)
                results.append(
                    store(_shared_keys(pass_keys.repartition(num_tasks, bucket), match))
                )
    return reduce(DataFrame.union, results)


def _shared_keys(keys: DataFrame, match: LineMatchConfig) -> DataFrame:
    def get_fields(side: str) -> dict[str, Column]:
        key = col(f"{side}.key")
        cols = {n: col(f"{side}.{n}") for n in ("node", "length")}
        return {**cols, "bucket": extract_bucket(key), "anchors": extract_anchors(key)}

    one = get_fields("one")
    other = get_fields("other")
    join_cond = (one["bucket"] == other["bucket"]) & (one["node"] != other["node"])
    other_keys = keys.alias("other").hint("shuffle_hash")
    matched = keys.alias("one").join(
        other_keys, join_cond & match.is_possible(one, other), "semi"
    )
    return matched.select(
        *(one[name].alias(name) for name in ("node", "bucket", "anchors"))
    )


def _select_candidate_buckets(buckets: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Deduplicate fingerprint buckets and add one for each fingerprint shared by distinct lines."""
    shared = fingerprints.filter("mixed").select(
        col("fingerprint").alias("bucket"), "fingerprint"
    )
    unique_buckets = _dedup_buckets(buckets, "fingerprint")
    return buckets.join(unique_buckets, "bucket", "semi").unionByName(shared)


def _dedup_anchored_buckets(buckets: DataFrame) -> DataFrame:
    """Keep one bucket per node set. Merged buckets get zero anchors to disable anchor pruning."""
    anchors = when(col("stands_for") == 1, col("anchors")).otherwise(0)
    deduped = buckets.join(_dedup_buckets(buckets, "node"), "bucket")
    return deduped.select("node", "bucket", anchors.alias("anchors"))


def _dedup_buckets(buckets: DataFrame, member_col: str) -> DataFrame:
    """Return one `bucket` per distinct set of `member_col` values, dropping singleton buckets.

    `stands_for` is the number of buckets that have that set of members.
    """
    return (
        buckets.groupBy("bucket")
        .agg(bit_xor(xxhash64(member_col)).alias("members"), F.count("*").alias("size"))
        .filter(col("size") > 1)
        .groupBy("members")
        .agg(F.min("bucket").alias("bucket"), F.count("*").alias("stands_for"))
        .drop("members")
    )


def _cluster_similar_lines(
    contents: DataFrame, entries: DataFrame, match: LineMatchConfig, store: Store
) -> DataFrame:
    """Return the connected `component` of each `node` that matches another node."""
    contents = store(contents.join(entries.select("node").distinct(), "node", "semi"))
    return crowds.connect(entries, contents, match.is_possible, match.is_similar, store)


def _line_removal_columns(removal: Column) -> dict[str, Column]:
    removed_indices = removal["line_numbers"]

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
        return array_join(transform(kept_indices, lambda line_no: lines[line_no]), "\n")

    deduped_text = let(split("text", "\n"), join_kept_lines)
    return {
        "text": when(removed_indices.isNull(), col("text")).otherwise(deduped_text),
        "removed_lines": coalesce(removed_indices, array().cast("array<int>")),
    }
