"""Exact substring deduplication across documents, using suffix arrays.

Candidate passages are sharded so that identical windows are co-located (see `passages`). Each
shard's suffix array and longest common prefix (LCP) array are built column by column (see
`collection_bwt`). Adjacent suffixes that share a full window form an equivalence class, and within
each class only the document with the smallest id keeps its bytes.

A passage shared by many documents would skew its shard, so hot keys are salted across several
shards. A second pass deduplicates the few windows that remain in more than one of those shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstream.functions.logic import let
from tillstream.llm import arrays, collection_bwt
from tillstream.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    scratch_tables,
    join_document_results,
)
from tillstream.llm.passages import extract_candidate_passages
from tillstream.operators.joins import join_summary
from tillstream.storage import materialize

# A partition key (`home`) is salted once its passages alone would fill more than this many shards.
_SHARDS_PER_BUCKET = 2
_SHARDS_PER_TASK = 16
# `data` is null for a confirmed duplicate, and holds the bytes of a span that still needs the
# cross-shard check.
_SPANS_SCHEMA = "doc_id long, version long, start long, end long, data binary"


def dedup_substrings(
    docs: DataFrame, window: int = 50, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller `doc_id`.

    Matching runs on the UTF-8 bytes of the original texts and never crosses document boundaries.
    Adds `removed_spans`, the maximal removed ranges as `start` and `end` byte offsets, and
    `kept_bytes`, the remaining bytes. `text` is replaced by those bytes with any partial UTF-8
    characters dropped. `shard_bytes` is the target shard size and does not affect the result.

    A null text stays null and has empty `kept_bytes`. Rows with a null id are excluded from
    matching. Duplicates within one text, or between rows with the same id (identical or not), are
    kept. Texts shorter than the window are unchanged, and long texts are not truncated.
    """
    if window < 8:
        raise ValueError("The window must have at least 8 bytes")

    def find_spans(shard: pa.Table) -> pa.Table:
        return _find_shard_spans(shard, window)

    with scratch_tables(docs.sparkSession) as store:
        texts = select_keyed_texts(docs).withColumn("start", lit(0))
        # Anchors of about half a window are sparse, yet long enough to rarely match by chance.
        passages = store(
            extract_candidate_passages(texts, window, 8 * max(window // 16, 1), store)
        )
        shards = _assign_shards(passages, shard_bytes).groupBy("shard", "spread")
        spans = store(shards.applyInArrow(find_spans, _SPANS_SCHEMA))
        duplicates = spans.filter(col("data").isNull()).drop("data")
        unresolved = spans.dropna(subset="data").withColumnRenamed("data", "text")
        if not unresolved.isEmpty():
            candidates = store(
                extract_candidate_passages(unresolved, window, window, store)
            )
            duplicates = duplicates.unionByName(
                _find_cross_shard_duplicates(candidates, window)
            )
        removals = materialize(_merge_overlapping_spans(duplicates))
    return join_document_results(docs, removals, _remove_spans)


def _assign_shards(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each passage a `shard`, with `spread` set if its `home` key is salted."""
    total_bytes = F.sum(octet_length("data"))
    num_shards = math.ceil((passages.agg(total_bytes).first()[0] or 1) / shard_bytes)
    hot_keys = (
        passages.groupBy("home")
        .agg(ceil(total_bytes / (shard_bytes * _SHARDS_PER_BUCKET)).alias("salts"))
        .filter(col("salts") > 1)
    )
    is_salted = col("salts").isNotNull()
    salt = pmod(xxhash64(*DOCUMENT_KEY, "start"), "salts")
    unsalted_shard = pmod(xxhash64("home"), lit(num_shards))
    shard = when(is_salted, xxhash64("home", salt)).otherwise(unsalted_shard)
    parallelism = passages.sparkSession.sparkContext.defaultParallelism
    return (
        join_summary(passages, hot_keys, "home", "left")
        .select(
            *DOCUMENT_KEY,
            "start",
            "data",
            shard.alias("shard"),
            is_salted.alias("spread"),
        )
        .repartition(
            max(num_shards // _SHARDS_PER_TASK, parallelism), "shard", "spread"
        )
    )


def _find_shard_spans(shard: pa.Table, window: int) -> pa.Table:
    """Return a shard's duplicate spans and, if the shard is salted, its unresolved spans."""
    data, offsets = arrays.flatten_bytes(shard["data"])
    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    positions, is_duplicate = _find_duplicate_windows(data, offsets, doc_ranks, window)

    def build_spans(mask: np.ndarray, with_data: bool) -> pa.Table:
        flags = np.zeros(len(data), bool)
        flags[positions[mask]] = True
        starts, ends = arrays.true_runs(flags)
        ends = ends + window - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = shard["start"].to_numpy()[rows] - offsets[rows]
        contents = (
            _extract_byte_ranges(data, starts, ends)
            if with_data
            else pa.nulls(len(rows), pa.binary())
        )
        keys = shard.select(DOCUMENT_KEY).take(rows).columns
        names = [*DOCUMENT_KEY, "start", "end", "data"]
        return pa.table([*keys, starts + shift, ends + shift, contents], names)

    is_unresolved = ~is_duplicate & shard["spread"][0].as_py()
    return pa.concat_tables(
        [build_spans(is_duplicate, False), build_spans(is_unresolved, True)]
    )


def _find_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, doc_ranks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's offset in `data` and whether a document with a smaller id contains it.

    BWT construction takes one iteration per symbol of the longest string, so passages are split
    into overlapping chunks of about two windows. Identical chunks are inserted only once.
    """
    chunk_counts = np.diff(offsets) // window
    rows = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = offsets[rows] + window * arrays.concat_ranges(0, chunk_counts)
    ends = np.minimum(starts + 2 * window - 1, offsets[rows + 1])
    lengths = ends - starts
    doc_ranks = doc_ranks[rows]

    chunk_ids = (
        _extract_byte_ranges(data, starts, ends).dictionary_encode().indices.to_numpy()
    )
    sort_order = np.lexsort((doc_ranks, chunk_ids))
    first_idx = sort_order[arrays.run_starts(chunk_ids[sort_order])]
    columns = collection_bwt.columns_from_end(data, ends[first_idx], lengths[first_idx])
    min_docs = _min_doc_per_suffix(
        columns, lengths[first_idx], doc_ranks[first_idx], window
    )

    suffix_lengths = np.arange(window, len(columns))[:, None]
    in_bounds = suffix_lengths <= lengths
    return (ends - suffix_lengths)[in_bounds], (min_docs[:, chunk_ids] < doc_ranks)[
        in_bounds
    ]


def _min_doc_per_suffix(
    columns: np.ndarray, lengths: np.ndarray, doc_ranks: np.ndarray, window: int
) -> np.ndarray:
    """Return, per suffix, the minimum document rank among suffixes with the same first window.

    Row j holds the suffixes of length `window + j`, with one column per string.
    """
    bwt = collection_bwt.build_bwt(columns)
    suffix_ranks = collection_bwt.suffix_ranks(bwt, len(columns) - 1)[window:]
    classes = np.cumsum(bwt.common_prefixes < window, dtype=np.int32).take(suffix_ranks)
    in_bounds = np.arange(window, len(columns))[:, None] <= lengths
    min_docs = np.full(len(bwt.symbols) + 1, doc_ranks.max())
    np.minimum.at(
        min_docs,
        classes[in_bounds],
        np.broadcast_to(doc_ranks, in_bounds.shape)[in_bounds],
    )
    return min_docs.take(classes)


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    lengths = ends - starts
    return arrays.to_binary_array(
        data[arrays.concat_ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )


def _find_cross_shard_duplicates(candidates: DataFrame, window: int) -> DataFrame:
    offset = explode(sequence(lit(0), octet_length("data") - window))
    windows = candidates.withColumn("skipped", offset).select(
        *DOCUMENT_KEY,
        (col("start") + col("skipped")).alias("start"),
        substring("data", col("skipped") + 1, window).alias("content"),
    )
    shared_windows = (
        windows.groupBy("content")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(col("first") < col("last"))
    )
    return (
        join_summary(windows, shared_windows, "content")
        .filter(col("doc_id") > col("first"))
        .select(*DOCUMENT_KEY, "start", (col("start") + window).alias("end"))
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into one sorted `spans` array per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_first", col("start") > prev_max_end)
        .withColumn("run", count_if("is_first").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(removal: Column) -> dict[str, Column]:
    spans, text = removal["spans"], col("text")

    def extract_kept_segments(data: Column) -> Column:
        starts = array_prepend(spans["end"].cast("array<int>"), 0)
        ends = array_append(spans["start"].cast("array<int>"), octet_length(data))
        return zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )

    def trim_partial_chars(segment: Column) -> Column:
        trimmed = btrim(make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}"))
        return when(is_valid_utf8(segment), segment).otherwise(trimmed)

    segments = let(text.cast("binary"), extract_kept_segments)
    unchanged = when(spans.isNull(), text)
    kept_bytes = coalesce(unchanged.otherwise(array_join(segments, "")), lit(""))
    return {
        "text": unchanged.otherwise(
            array_join(transform(segments, trim_partial_chars), "")
        ),
        "removed_spans": coalesce(
            spans, array().cast("array<struct<start:long,end:long>>")
        ),
        "kept_bytes": kept_bytes.cast("binary"),
    }
