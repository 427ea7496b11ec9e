"""Find the fingerprints that occur more than once in a corpus.

A text has about as many fingerprints as words, and nearly all are unique, so shuffling them as rows
would move many times the corpus size. Instead, documents are hash-partitioned into blocks of
bounded size. Each block sends its distinct fingerprints, four bytes each and packed into one row
per bucket, and receives the duplicates. A block sends a fingerprint once, whatever its frequency.

Truncated fingerprints can collide. A collision inflates the count, but every block containing the
fingerprint sees the same count, and there are no false negatives.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tillstream.llm.arrays import to_binary_array, flatten_bytes, run_starts
from tillstream.llm.frames import DOCUMENT_KEY, Store

_BLOCK_BYTES = 8 * 2**20
# Per-row overhead in a task, excluding the text.
_ROW_BYTES = 64
_PACKET_FIELDS = ("keys", "counts", "tags")
_PACKET_SCHEMA = "block int, bucket int, keys binary, counts binary, tags binary"


class DuplicateFingerprints(NamedTuple):
    """One block's fingerprints that are duplicated in the corpus, sorted by `keys`."""

    buckets: int
    keys: np.ndarray
    counts: np.ndarray
    tags: np.ndarray

    def look_up(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's corpus count and minimum tag (valid only for duplicates)."""
        keys = _to_bucketed_keys(fingerprints, self.buckets)
        if not len(self.keys):
            return np.ones(len(keys), np.uint32), np.zeros(len(keys), np.uint32)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return (
            np.where(self.keys[indices] == keys, self.counts[indices], 1),
            self.tags[indices],
        )


def map_with_duplicates(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    transform: Callable[[pa.Table, DuplicateFingerprints], pa.Table],
    schema: str,
    store: Store,
) -> DataFrame:
    """Apply `transform` to each block of keyed texts together with its duplicate fingerprints.

    `fingerprint_fn` returns a block's 64-bit fingerprints, and a 32-bit tag for each or `None`.
    """
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / _BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def repartition_and_group(df: DataFrame, key: str):
        return df.repartition(num_partitions, key).groupBy(key)

    def fingerprint_block(block: pa.Table) -> pa.Table:
        fingerprints, tags = fingerprint_fn(block)
        return _build_packets(
            block["block"][0].as_py(),
            _to_bucketed_keys(fingerprints, num_partitions),
            tags,
        )

    def transform_block(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        duplicates = duplicates.sort_by("bucket")
        (keys, counts, tags), offsets = _deserialize_packets(duplicates)
        buckets = np.repeat(
            duplicates["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        return transform(
            block,
            DuplicateFingerprints(num_partitions, buckets << 32 | keys, counts, tags),
        )

    blocks = texts.withColumn(
        "block", pmod(xxhash64(*DOCUMENT_KEY), lit(num_partitions)).cast("int")
    )
    packets = repartition_and_group(blocks, "block").applyInArrow(
        fingerprint_block, _PACKET_SCHEMA
    )
    duplicates = store(
        repartition_and_group(packets, "bucket").applyInArrow(
            _count_duplicates, _PACKET_SCHEMA
        )
    )
    return (
        repartition_and_group(blocks, "block")
        .cogroup(repartition_and_group(duplicates, "block"))
        .applyInArrow(transform_block, schema)
    )


def _to_bucketed_keys(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each fingerprint with its bucket id."""
    return ((fingerprints >> 32) * num_buckets & 0xFFFFFFFF00000000) | (
        fingerprints & 0xFFFFFFFF
    )


def _build_packets(
    block_id: int, keys: np.ndarray, tags: np.ndarray | None
) -> pa.Table:
    """Build one row per bucket with a block's distinct keys, their counts and minimum tags."""
    if tags is None:
        keys, tags = np.sort(keys), np.zeros(len(keys), np.uint32)
    else:
        order = np.argsort(keys)
        keys, tags = keys[order], tags[order]
    key_starts = run_starts(keys)
    fields = (
        keys[key_starts],
        np.diff(key_starts, append=len(keys)),
        np.minimum.reduceat(tags, key_starts),
    )
    buckets = keys[key_starts] >> 32
    bucket_starts = run_starts(buckets)
    blocks = np.full(len(bucket_starts), block_id)
    return _serialize_packets(
        blocks,
        buckets[bucket_starts],
        fields,
        np.append(bucket_starts, len(key_starts)),
    )


def _count_duplicates(packets: pa.Table) -> pa.Table:
    """Filter one bucket's packets to duplicate keys, with their total counts and minimum tags."""
    (keys, counts, tags), offsets = _deserialize_packets(packets)
    # Sorting keys packed with their indices is much faster than argsort.
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = (indexed_keys & 0xFFFFFFFF).astype(np.int64)
    key_starts = run_starts(indexed_keys >> 32)
    totals = np.minimum(
        np.add.reduceat(counts[order], key_starts, dtype=np.int64), 0xFFFFFFFF
    )
    min_tags = np.minimum.reduceat(tags[order], key_starts)
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.repeat(
        np.arange(len(key_starts)), np.diff(key_starts, append=len(keys))
    )
    dup_indices = np.flatnonzero((totals > 1)[group_ids])
    fields = (
        keys[dup_indices],
        totals[group_ids[dup_indices]],
        min_tags[group_ids[dup_indices]],
    )
    blocks = packets["block"].to_numpy()
    buckets = packets["bucket"].to_numpy()
    dup_offsets = np.searchsorted(dup_indices, offsets)
    return _serialize_packets(blocks, buckets, fields, dup_offsets).filter(
        np.diff(dup_offsets) > 0
    )


def _serialize_packets(
    blocks: np.ndarray,
    buckets: np.ndarray,
    fields: tuple[np.ndarray, ...],
    offsets: np.ndarray,
) -> pa.Table:
    payload_columns = [
        to_binary_array(values.astype("<u4"), offsets) for values in fields
    ]
    id_columns = [blocks.astype(np.int32), buckets.astype(np.int32)]
    return pa.table(id_columns + payload_columns, ["block", "bucket", *_PACKET_FIELDS])


def _deserialize_packets(packets: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    columns = [flatten_bytes(packets[name]) for name in _PACKET_FIELDS]
    return [data.view("<u4") for data, _ in columns], columns[0][1] // 4
