"""Extract passages that may contain duplicate byte windows, bucketed to co-locate duplicates.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer), so identical
windows share an anchor and adjacent windows usually do. A window whose anchor appears in no other
text cannot be a duplicate. Every other window is assigned its anchor's bucket (`home`), which
identifies a few kilobytes of one document containing that anchor. Identical windows therefore share
a bucket, as do adjacent windows of a copied passage.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm import arrays
from tillstream.llm.census import DuplicateFingerprints, map_with_duplicates
from tillstream.llm.frames import DOCUMENT_KEY, Store

_PASSAGES_SCHEMA = "doc_id long, version long, start long, home long, data binary"
_BYTES_PER_BUCKET = 2048
# Windows per batch when computing anchors. A passage has at most twice this many windows.
_STRIDE = 2**15


class _WindowRuns(NamedTuple):
    """Runs of windows sharing an anchor, as ranges of window start offsets in a batch's bytes."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def extract_candidate_passages(
    texts_df: DataFrame, window_size: int, anchor_size: int, store: Store
) -> DataFrame:
    """Return the document key, `start`, `home` and bytes (`data`) per run of same-bucket windows.

    Each `text` is the part of a document beginning at `start`, and `anchor_size` is the length of
    the hashed substrings. Every occurrence of a window shared by two texts is in exactly one
    passage.
    """

    def compute_fingerprints(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(batch["text"])
        rows, starts, _, anchors = _find_window_runs(
            data, offsets, window_size, anchor_size
        )
        base_buckets = arrays.mix64(
            batch["doc_id"].to_numpy().astype(np.uint64)
        ).astype(np.uint32)
        buckets = base_buckets[rows] + (
            (starts - offsets[rows]) // _BYTES_PER_BUCKET
        ).astype(np.uint32)
        # Count each anchor once per text, since repeats within a text are not duplicates.
        unique_indices = np.unique(
            anchors + arrays.mix64(rows.astype(np.uint64)), return_index=True
        )[1]
        return anchors[unique_indices], buckets[unique_indices]

    def extract_passages(
        batch: pa.Table, duplicates: DuplicateFingerprints
    ) -> pa.Table:
        return _extract_block_passages(batch, duplicates, window_size, anchor_size)

    return map_with_duplicates(
        texts_df, compute_fingerprints, extract_passages, _PASSAGES_SCHEMA, store
    )


def _extract_block_passages(
    batch: pa.Table,
    duplicates: DuplicateFingerprints,
    window_size: int,
    anchor_size: int,
) -> pa.Table:
    data, offsets = arrays.flatten_bytes(batch["text"])
    runs = _find_window_runs(data, offsets, window_size, anchor_size)
    counts, buckets = duplicates.look_up(runs.anchors)
    rows, starts, ends, buckets = (
        values[counts > 1] for values in (*runs[:3], buckets)
    )
    strides = (starts - offsets[rows]) // _STRIDE
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (
        (starts[1:] != ends[:-1]) | (np.diff(buckets) != 0) | (np.diff(strides) != 0)
    )
    ends = ends[np.roll(is_first, -1)] + window_size - 1
    rows, starts, buckets = rows[is_first], starts[is_first], buckets[is_first]
    contents = [
        data[start:end].tobytes() for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (
        batch.select(DOCUMENT_KEY)
        .take(rows)
        .append_column(
            "start", pa.array(batch["start"].to_numpy()[rows] + starts - offsets[rows])
        )
        .append_column("home", pa.array(buckets.astype(np.int64)))
        .append_column("data", pa.array(contents, pa.binary()))
    )


def _find_window_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> _WindowRuns:
    n_windows = len(data) - window_size + 1
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[::_STRIDE] = True
    starts, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, n_windows, _STRIDE):
        min_hashes = _compute_anchors(
            data[start : start + _STRIDE + window_size - 1], window_size, anchor_size
        )
        is_run_start = is_start[start : start + len(min_hashes)]
        is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
        positions = np.flatnonzero(is_run_start)
        starts.append(start + positions)
        anchors.append(arrays.mix64(min_hashes[positions]))
    starts, anchors = np.concatenate(starts), np.concatenate(anchors)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, n_windows)[1:], offsets[rows + 1] - window_size + 1
    )
    return _WindowRuns(
        *(values[starts < ends] for values in (rows, starts, ends, anchors))
    )


def _compute_anchors(
    data: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the anchor (minimizer hash) of each complete window in `data`."""
    n_substrings = len(data) - anchor_size + 1
    chunk_hashes = arrays.sliding_uint64(data) * arrays.MIX_A
    chunk_hashes ^= chunk_hashes >> 32
    hashes = np.zeros(n_substrings, np.uint64)
    for offset in (*range(0, anchor_size - 8, 8), anchor_size - 8):
        hashes += chunk_hashes[offset : offset + n_substrings]
        hashes *= arrays.MIX_B
    covered = anchor_size
    while covered < window_size:
        step = min(covered - anchor_size + 1, window_size - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes
