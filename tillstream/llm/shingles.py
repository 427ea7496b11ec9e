"""Build each document's word shingle set, pruned to what a Jaccard similarity join needs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm import arrays
from tillstream.llm.census import DuplicateFingerprints, map_with_duplicates
from tillstream.llm.frames import DOCUMENT_KEY, Store

_SHINGLE_SETS_SCHEMA = "doc_id long, version long, size long, node long, typicality double, shared array<long>"


def build_shingle_sets(
    texts_df: DataFrame, shingle_size: int, min_percent: int, store: Store
) -> DataFrame:
    """Return one row per keyed text, with the `size` of its set of `shingle_size`-word shingles.

    A set can only match another if at least `min_percent` of its shingles occur in other texts.
    Most sets fail this filter and have nulls in the remaining columns. `node` is a fingerprint of
    the set, so identical sets share it. `shared` lists the 64-bit hashes of the shingles that occur
    in other texts, rarest first, in a globally consistent order. `typicality` is higher for sets
    with more frequent shingles.
    """

    def compute_fingerprints(batch: pa.Table) -> tuple[np.ndarray, None]:
        return np.concatenate(_compute_distinct_shingles(batch, shingle_size)), None

    def summarize_sets(batch: pa.Table, duplicates: DuplicateFingerprints) -> pa.Table:
        shingle_sets = _compute_distinct_shingles(batch, shingle_size)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = arrays.lengths_to_offsets(sizes)
        shingles = np.concatenate(shingle_sets)
        counts, _ = duplicates.look_up(shingles)
        shared_sizes = arrays.row_sums((counts > 1).astype(np.int64), offsets)
        is_pruned = (sizes == 0) | (100 * shared_sizes < min_percent * sizes)
        shared = [None] * len(shingle_sets)
        typicality = [None] * len(shingle_sets)
        for row in np.flatnonzero(~is_pruned):
            row_counts = counts[offsets[row] : offsets[row + 1]]
            rarest_first = np.argsort(row_counts, kind="stable")[-shared_sizes[row] :]
            shared[row] = shingle_sets[row][rarest_first].view(np.int64)
            typicality[row] = np.log(row_counts).mean()
        node_ids = arrays.row_sums(shingles, offsets).view(np.int64)
        return (
            batch.select(DOCUMENT_KEY)
            .append_column("size", pa.array(sizes))
            .append_column("node", pa.array(node_ids, mask=is_pruned))
            .append_column("typicality", pa.array(typicality, pa.float64()))
            .append_column("shared", pa.array(shared, pa.list_(pa.int64())))
        )

    return map_with_duplicates(
        texts_df, compute_fingerprints, summarize_sets, _SHINGLE_SETS_SCHEMA, store
    )


def _compute_distinct_shingles(batch: pa.Table, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    shingle_sets = []
    for chunk in arrays.iter_text_chunks(batch["text"].chunks):
        hashes, offsets = _hash_shingles(*arrays.flatten_bytes(chunk), shingle_size)
        for row_hashes in np.split(hashes, offsets[1:-1]):
            row_hashes.sort()
            shingle_sets.append(row_hashes[arrays.run_starts(row_hashes)])
    return shingle_sets


def _hash_shingles(
    data: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's shingles. If a text has too few words, any it has form a single shingle."""
    data = np.insert(data, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    data |= (data - ord("A") < 26).view(np.uint8) * 32
    starts, ends = arrays.true_runs((data != ord(" ")) & (data - ord("\t") > 4))
    word_hashes = arrays.span_hashes(data, starts, ends - starts)
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)

    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_size - 1), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for position in range(shingle_size):
        hashes = (
            hashes * arrays.GOLDEN_GAMMA + padded[position : position + len(hashes)]
        )
    counts = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    row_starts = word_offsets[:-1] + (shingle_size - 1) * np.arange(len(counts))
    return arrays.mix64(
        hashes[arrays.concat_ranges(row_starts, counts)]
    ), arrays.lengths_to_offsets(counts)
