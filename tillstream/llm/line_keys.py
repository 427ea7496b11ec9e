"""Blocking keys that match lines even when 20% of their text differs, in pure Spark SQL.

Short lines have too few n-grams, so they use their deletion neighbourhood as keys: two lines within
k edits of each other become equal after deleting at most k characters from each.

For longer lines, the distinct character n-grams are randomly permuted, and a band of consecutive
n-grams in a permutation forms a key. As in MinHash, the probability that two lines share a band is
roughly their Jaccard similarity raised to the band size, regardless of where the n-grams occur.

Unrelated lines also share bands of common n-grams, and these false positives grow quadratically
with corpus size. To prune them, each key packs a bucket (the join key) with anchors (the positions
where its n-grams first occur). An edit shifts an n-gram by at most one position, whereas n-grams
shared by chance can occur anywhere.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_union,
    col,
    concat,
    encode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    overlay,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from tillstream.functions.logic import let

# A struct column, or a mapping from field name to column.
Fields = Column | Mapping[str, Column]

_MAX_SHORT_LINE_LENGTH = 14
# N-gram size by the (min, max) length of a pair's longer line. Long lines need larger n-grams,
# since even unrelated ones share most short n-grams.
_NGRAM_SIZES = {
    (_MAX_SHORT_LINE_LENGTH + 1, 31): 4,
    (32, 127): 6,
    (128, 319): 8,
    (320, 2**31 - 1): 8,
}
_NGRAMS_PER_BAND = 3
# An anchor is an n-gram's position as a fraction of the line length, quantised to this many bits.
_ANCHOR_BITS = 8
_ANCHOR_STEPS = 2**_ANCHOR_BITS
_BUCKET_SHIFT = _NGRAMS_PER_BAND * _ANCHOR_BITS


def allowed_edits(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance allowed for a pair whose longer line has this length."""
    return floor(length * (1 - min_similarity) + 1e-9).cast("int")


def generate_blocking_keys(
    lines: DataFrame, min_similarity: float, num_bands: int
) -> Iterator[DataFrame]:
    """Yield (`node`, `length`, `key`) rows for each `line`, in batches to be joined separately."""
    yield _build_deletion_keys(lines, min_similarity)
    for (min_len, max_len), size in _NGRAM_SIZES.items():
        # Include shorter lines that could still match a line in this length range.
        cutoff = min_len - allowed_edits(lit(min_len), min_similarity)
        yield _build_band_keys(
            lines.filter(col("length").between(cutoff, max_len)),
            size,
            num_bands,
            min_len,
        )


def extract_bucket(key: Column) -> Column:
    return shiftright(key, _BUCKET_SHIFT)


def extract_anchors(key: Column) -> Column:
    """Extract the packed n-gram positions from a key. Anchors of 0 never prune a pair."""
    return key.bitwiseAND(2**_BUCKET_SHIFT - 1)


def edit_distance_lower_bound(left: Fields, right: Fields) -> Column:
    """Return a lower bound on the edit distance of two lines from their `length` and `anchors`.

    An alignment starts at offset zero, must reach the offset implied by each anchor, and ends at
    an offset equal to the length difference.
    """

    def anchor_pos(line: Fields, index: int) -> Column:
        anchor = shiftright(line["anchors"], index * _ANCHOR_BITS).bitwiseAND(
            _ANCHOR_STEPS - 1
        )
        return anchor * line["length"]

    length_diff = (left["length"] - right["length"]).cast("long") * _ANCHOR_STEPS
    offsets = [
        lit(0),
        length_diff,
        *(anchor_pos(left, n) - anchor_pos(right, n) for n in range(_NGRAMS_PER_BAND)),
    ]
    rounding_error = 2 * greatest(left["length"], right["length"])
    round_trip_cost = 2 * (greatest(*offsets) - least(*offsets) - rounding_error)
    return (
        greatest(round_trip_cost - F.abs(length_diff), F.abs(length_diff))
        / _ANCHOR_STEPS
    )


def _build_deletion_keys(lines: DataFrame, min_similarity: float) -> DataFrame:
    def generate_single_deletions(text: Column) -> Column:
        positions = sequence(lit(1), F.length(text))
        return transform(positions, lambda pos: overlay(text, lit(""), pos, 1))

    def add_variants(variants: Column, _: Column) -> Column:
        return array_union(
            variants, flatten(transform(variants, generate_single_deletions))
        )

    deletions = array_repeat(lit(0), allowed_edits(F.length("line"), min_similarity))
    return (
        lines.filter(col("length") <= _MAX_SHORT_LINE_LENGTH)
        .withColumn(
            "rest", explode_outer(aggregate(deletions, array("line"), add_variants))
        )
        .select(
            "node", "length", shiftleft(xxhash64("rest"), _BUCKET_SHIFT).alias("key")
        )
    )


def _build_band_keys(
    lines: DataFrame, size: int, num_bands: int, seed: int
) -> DataFrame:
    # Lines with few n-grams use more permutations, so all lines get a similar number of bands.
    sample_size = num_bands * _NGRAMS_PER_BAND
    num_grams = F.size("grams")
    pos = col("place")
    perm_ids = sequence(lit(0), floor((sample_size - 1) / num_grams).cast("int"))
    perm_id = col("order")
    rehashed = transform(
        "grams",
        lambda gram: _pack_ngram(
            xxhash64(_ngram_hash(gram), perm_id), _ngram_start(gram)
        ),
    )
    permuted = when(perm_id == 0, col("grams")).otherwise(sort_array(rehashed))
    band = [get("ordered", pos + n) for n in range(_NGRAMS_PER_BAND)]
    key = shiftleft(xxhash64(lit(seed), *map(_ngram_hash, band)), _BUCKET_SHIFT)
    for index, gram in enumerate(band):
        anchor = floor(_ngram_start(gram) * (_ANCHOR_STEPS // 4) / col("length"))
        key = key.bitwiseOR(shiftleft(anchor, index * _ANCHOR_BITS))
    return (
        lines.select("node", "length", _sorted_ngrams(size).alias("grams"))
        .withColumn("grams", _dedup_ngrams(col("grams"), sample_size))
        .withColumn("order", explode_outer(perm_ids))
        .select(
            "node",
            "length",
            F.slice(permuted, 1, sample_size - perm_id * num_grams).alias("ordered"),
        )
        .select("*", posexplode_outer("ordered").alias("place", "gram"))
        # Choose band starts by n-gram hash rather than by position, since edits shift positions.
        .filter(_ngram_hash(col("gram")) % _NGRAMS_PER_BAND == 0)
        .filter(pos + _NGRAMS_PER_BAND <= F.size("ordered"))
        .select("node", "length", key.alias("key"))
    )


def _sorted_ngrams(size: int) -> Column:
    """Return all n-grams of `line`, sorted by hash."""

    def extract_ngrams(utf32_bytes: Column) -> Column:
        def ngram_at(start: Column) -> Column:
            return _pack_ngram(xxhash64(substring(utf32_bytes, start, 4 * size)), start)

        last_start = greatest(F.length(utf32_bytes) - 4 * size + 1, lit(1))
        return transform(sequence(lit(1), last_start, lit(4)), ngram_at)

    # UTF-32 has four bytes per character, so n-grams can be sliced without scanning from the start.
    return sort_array(
        let(encode(concat(lit(" "), "line", lit(" ")), "UTF-32"), extract_ngrams)
    )


def _dedup_ngrams(grams: Column, min_count: int) -> Column:
    """Deduplicate sorted `grams`, returning all distinct ones or at least the first `min_count`."""
    prefix_size = min_count + min_count // 8

    def is_first_occurrence(gram: Column, index: Column) -> Column:
        return ~_ngram_hash(gram).eqNullSafe(_ngram_hash(get(grams, index - 1)))

    def rescan_if_needed(deduped_prefix: Column) -> Column:
        is_sufficient = (F.size(deduped_prefix) >= min_count) | (
            F.size(grams) <= prefix_size
        )
        return when(is_sufficient, deduped_prefix).otherwise(
            F.filter(grams, is_first_occurrence)
        )

    return let(
        F.filter(F.slice(grams, 1, prefix_size), is_first_occurrence), rescan_if_needed
    )


def _pack_ngram(gram_hash: Column, start: Column) -> Column:
    """Pack an n-gram into a long: hash in the high 32 bits, start byte position in the low 32."""
    return shiftleft(gram_hash, 32).bitwiseOR(start)


def _ngram_hash(gram: Column) -> Column:
    return shiftright(gram, 32)


def _ngram_start(gram: Column) -> Column:
    return gram.bitwiseAND(2**32 - 1)
