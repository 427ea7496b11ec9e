"""SentencePiece encoding with seeded BPE-dropout, and decoding.

Byte-pair encoding keeps a priority queue of mergeable adjacent pieces and always applies the
best-ranked merge, choosing the leftmost on ties. Randomly dropping merges produces alternative
segmentations of the same text, which makes a model robust to them (Provilkov et al., "BPE-Dropout",
2020). Here, dropout is determined by a hash of the seed, document, position and merged piece. The
ids are therefore stable across task retries and repartitioning, and each epoch can use its own
seed.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
    xxhash64,
)

from tillstream.llm import arrays
from tillstream.llm.frames import sanitized_text
from tillstream.llm.piece_vocabulary import NO_PIECE, PieceVocabulary

# A merge priority packs the rank in the high bits and the in-word position in this many low bits.
_PLACE_BITS = 6
_NO_CANDIDATE = np.iinfo(np.int32).max
_UINT64_MASK = 2**64 - 1
_CHUNK_BYTES = 2**16


def encode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add `piece_ids` for the full `text`, dropping each merge with probability `dropout`.

    Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded as bytes
    so it does not decode to a space. A null text gives null, and an empty text an empty array. Rows
    with the same text and `doc_id` (including null) get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must be between 0 and 1")
    threshold = round(dropout * 2**32)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, doc_seeds in batches:
            doc_seeds = doc_seeds.to_numpy()
            for rows in arrays.iter_row_slices(
                arrays.flatten_bytes(texts)[1], _CHUNK_BYTES
            ):
                yield _encode(texts[rows], doc_seeds[rows], vocabulary, threshold)

    doc_seed = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    ids = encode.asNondeterministic()(sanitized_text(), doc_seed)
    return docs.withColumn("piece_ids", when(col("text").isNotNull(), ids))


def decode_pieces(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Decode each array of piece ids to text, returning null for a null array.

    Null, unknown and reserved ids are skipped. Invalid UTF-8 byte sequences are replaced with
    U+FFFD.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encodings in batches:
            for rows in arrays.iter_row_slices(
                encodings.offsets.to_numpy().astype(np.int64)
            ):
                yield vocabulary.spell(encodings[rows])

    decoded = make_valid_utf8(decode(ids).cast("string"))
    return when(ids.isNotNull(), regexp_replace(decoded, r"\A ", ""))


def _is_merge_dropped(
    salt: np.ndarray | int, piece: np.ndarray | int, threshold: int
) -> np.ndarray | bool:
    """Check whether the merge into `piece` is dropped at the position identified by `salt`.

    Accepts integers or unsigned arrays.
    """
    hashed = (salt * arrays.GOLDEN_GAMMA + piece) & _UINT64_MASK
    hashed = (hashed ^ hashed >> 30) * arrays.MIX_A & _UINT64_MASK
    hashed = (hashed ^ hashed >> 27) * arrays.MIX_B & _UINT64_MASK
    return hashed >> 32 < threshold


def _encode(
    texts: pa.Array, doc_seeds: np.ndarray, vocabulary: PieceVocabulary, threshold: int
) -> pa.Array:
    symbols, offsets = vocabulary.symbols(texts)
    salts = arrays.concat_ranges(doc_seeds, np.diff(offsets)).view(np.uint64)
    is_space = symbols == vocabulary.space_id
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    for words in arrays.iter_row_slices(word_offsets, 2 * _CHUNK_BYTES):
        bounds = word_offsets[words.start : words.stop + 1]
        chunk = slice(bounds[0], bounds[-1])
        _merge_words(
            symbols[chunk], salts[chunk], bounds - bounds[0], vocabulary, threshold
        )
    piece_positions = np.flatnonzero(symbols != NO_PIECE)
    return arrays.to_list_array(
        symbols[piece_positions], np.searchsorted(piece_positions, offsets)
    )


def _merge_words(
    symbols: np.ndarray,
    salts: np.ndarray,
    word_offsets: np.ndarray,
    vocabulary: PieceVocabulary,
    threshold: int,
) -> None:
    """Apply BPE merges to `symbols` in place.

    Each merged piece overwrites its left symbol, and its right symbol is set to `NO_PIECE`.
    """
    starts, ends = word_offsets[:-1], word_offsets[1:]
    is_short = ends - starts <= 2**_PLACE_BITS
    _merge_words_vectorized(
        symbols, salts, starts[is_short], ends[is_short], vocabulary, threshold
    )
    for word in map(slice, starts[~is_short], ends[~is_short]):
        word_inputs = symbols[word].tolist(), salts[word].tolist()
        symbols[word] = _merge_word_with_heap(*word_inputs, vocabulary, threshold)


def _merge_words_vectorized(
    symbols: np.ndarray,
    salts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    vocabulary: PieceVocabulary,
    threshold: int,
) -> None:
    """Apply BPE merges to many short words at once, with one merge per word per iteration."""
    next_pos = np.arange(1, len(symbols) + 2)
    prev_pos = next_pos - 2
    priorities = np.full(len(symbols) + 1, _NO_CANDIDATE, np.int32)
    candidates = np.empty_like(symbols)

    def update_candidates(positions: np.ndarray, word_starts: np.ndarray) -> None:
        pieces = vocabulary.merged(
            symbols.take(positions), symbols.take(next_pos.take(positions))
        )
        is_dropped = _is_merge_dropped(
            salts.take(positions), pieces.astype(np.uint64), threshold
        )
        entries = vocabulary.ranks.take(pieces) << _PLACE_BITS | positions - word_starts
        priorities[positions] = np.where(
            is_dropped | (pieces == NO_PIECE), _NO_CANDIDATE, entries
        )
        candidates[positions] = pieces

    update_candidates(
        arrays.concat_ranges(starts, ends - starts - 1),
        np.repeat(starts, ends - starts - 1),
    )
    while len(starts):
        best = arrays.range_minima(priorities, starts, ends)
        active = np.flatnonzero(best != _NO_CANDIDATE)
        starts = starts.take(active)
        ends = ends.take(active)
        left = starts + (best.take(active) & 2**_PLACE_BITS - 1)
        right = next_pos.take(left)
        successor = next_pos.take(right)
        symbols[left], symbols[right] = candidates.take(left), NO_PIECE
        priorities[left] = priorities[right] = _NO_CANDIDATE
        next_pos[left], prev_pos[successor] = successor, left
        in_bounds = np.flatnonzero(successor < ends)
        update_candidates(left.take(in_bounds), starts.take(in_bounds))
        in_bounds = np.flatnonzero(left > starts)
        update_candidates(prev_pos.take(left.take(in_bounds)), starts.take(in_bounds))


def _merge_word_with_heap(
    symbols: list[int], salts: list[int], vocabulary: PieceVocabulary, threshold: int
) -> list[int]:
    """Apply BPE merges to a single word of any length in O(n log n) time."""
    next_pos = list(range(1, len(symbols) + 2))
    prev_pos = list(range(-1, len(symbols)))
    heap = []

    def get_candidate(left: int) -> int | None:
        if left < 0 or next_pos[left] >= len(symbols):
            return None
        return vocabulary.merges.get((symbols[left], symbols[next_pos[left]]))

    def push_candidate(left: int) -> None:
        if (piece := get_candidate(left)) is not None:
            heapq.heappush(heap, (int(vocabulary.ranks[piece]), left, piece))

    for pos in range(len(symbols)):
        push_candidate(pos)
    while heap:
        _, left, piece = heapq.heappop(heap)
        if get_candidate(left) == piece and not _is_merge_dropped(
            salts[left], piece, threshold
        ):
            right = next_pos[left]
            symbols[left], symbols[right] = piece, NO_PIECE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_candidate(prev_pos[left])
            push_candidate(left)
    return symbols
