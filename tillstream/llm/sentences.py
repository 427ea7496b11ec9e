"""Split texts into sentences and extract hashed word and stem features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm import arrays

# Prefix lengths in bytes. Prefixes approximate stems, so inflected forms share features.
_STEM_BYTES = (4, 5, 6, 7, 8)


class Sentences(NamedTuple):
    """The sentences in a batch of texts. Concatenating them reproduces the texts.

    `features` has one row per word: the word's hash followed by its stem hashes, with 0 for stems
    longer than the word. `text_offsets` maps texts to sentences, and `word_offsets` maps sentences
    to words.
    """

    texts: pa.Array
    text_offsets: np.ndarray
    word_offsets: np.ndarray
    features: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences ending in a line feed, or in whitespace after `.`, `!` or `?`."""
    data, offsets = arrays.flatten_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:] = data == ord("\n")
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_start[2:] |= is_terminator[:-1] & (data[1:] <= ord(" "))
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    sentences = arrays.to_binary_array(data, boundaries).view(pa.string())
    word_offsets, features = _extract_word_features(
        *arrays.flatten_bytes(pc.utf8_lower(sentences))
    )
    return Sentences(
        sentences, np.searchsorted(boundaries, offsets), word_offsets, features
    )


def _extract_word_features(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    data = np.insert(data, offsets[1:], ord(" "))
    starts, ends = arrays.true_runs(_is_word_byte(data))
    lengths = ends - starts
    features = np.empty((len(starts), 1 + len(_STEM_BYTES)), np.uint64)
    features[:, 0] = arrays.span_hashes(data, starts, lengths)
    prefixes = arrays.sliding_uint64(data)[starts]
    for column, size in enumerate(_STEM_BYTES, 1):
        features[:, column] = np.where(
            lengths >= size, arrays.mix64(prefixes << 64 - 8 * size), 0
        )
    return np.searchsorted(starts, offsets + np.arange(len(offsets))), features


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag bytes of a-z, 0-9 and non-ASCII characters, except Latin-1 symbols and U+2000-U+2FFF."""
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = False
    return in_word
