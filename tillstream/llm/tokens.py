"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from tillstream.llm import arrays
from tillstream.llm.frames import sanitized_text

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CHUNK_BYTES = 4 * 2**20
_MAX_REMEMBERED_WORDS = 2**20
_WORDS_PER_CALL = 100
# Lowercase Latin letters, which normalisation leaves unchanged and pre-tokenization never splits.
_PLAIN_WORD_PATTERN = "^[a-zß-öø-ÿ]+$"
_PROBE_TEXT = (
    "It's 42 Große\tÉtés,  naïve.Words,,\n(ΟΔΟΣ) e\u0301 <|endoftext|> x.y… 😀"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and return one row per zero-based `piece`.

    Only documents longer than `max_length` tokens are split, into pieces of that length plus a
    remainder. Each piece has its `doc_id`, its token offset `start`, its `length`, and its `ids` as
    little-endian unsigned 32-bit integers. The tokenizer file is read on the driver and broadcast.

    A null or empty text yields only `eos_id`. Every row is tokenized, including duplicates and rows
    with a null id. Other columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _select_encoder(tokenizer_json.value)
        for batch in batches:
            for rows in arrays.iter_row_slices(
                arrays.flatten_bytes(batch["text"])[1], _CHUNK_BYTES
            ):
                encoded = encoder.encode(batch["text"][rows])
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids, np.diff(offsets) + 1, max_length
                )

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // max_length)
    rows = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_idx = arrays.concat_ranges(0, counts)
    lengths = np.minimum(doc_lengths[rows] - piece_idx * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": lengths,
            "ids": arrays.to_binary_array(
                ids.astype("<u4"), arrays.lengths_to_offsets(lengths)
            ),
        }
    )


class _TextEncoder:
    """Encoder that passes each text to the tokenizer unchanged."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [_encode_text(self._tokenizer, text) for text in texts.to_pylist()],
            _TOKEN_IDS_TYPE,
        )


class _CachedWordEncoder(_TextEncoder):
    """Encoder that caches token ids per distinct word, giving the same ids several times faster.

    Requires a lowercasing tokenizer that splits on punctuation and uses an end-of-word suffix.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        model = tokenizer.model
        whitespace_split = pre_tokenizers.WhitespaceSplit()
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare = Tokenizer(model)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [whitespace_split, byte_level]
        )
        vocabulary = tokenizer.get_vocab()
        suffix = model.end_of_word_suffix
        self._last_ids = np.array(
            [n for token, n in vocabulary.items() if token.endswith(suffix)]
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(_normalize_texts(texts))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return arrays.to_list_array(
            ids.flatten(), ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
        )
        plain = words.take(misses[is_plain])
        others = words.take(misses[~is_plain])
        cache_idx[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._word_ids, self._encode_plain(plain), super().encode(others)]
        )
        self._words = pa.concat_arrays([self._words, plain, others])[
            :_MAX_REMEMBERED_WORDS
        ]
        self._word_ids = ids[:_MAX_REMEMBERED_WORDS]
        return ids.take(cache_idx)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Batch-encode words that need no normalisation, splitting the ids at end-of-word tokens."""
        batches = (
            words[n : n + _WORDS_PER_CALL]
            for n in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            _encode_text(self._bare, " ".join(np.asarray(batch))) for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return arrays.to_list_array(
            ids, np.flatnonzero(np.append(True, np.isin(ids, self._last_ids)))
        )


def _select_encoder(tokenizer_json: str) -> _TextEncoder:
    """Return the cached word encoder if the tokenizer is compatible, otherwise the text encoder.

    Compatibility is verified by comparing both encoders on a probe text of edge cases.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fallback = _TextEncoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return fallback
    word_encoder = _CachedWordEncoder(tokenizer)
    return (
        word_encoder
        if word_encoder.encode(probe) == fallback.encode(probe)
        else fallback
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase each word's first letter; insert a space between a letter and a period or comma."""
    data, offsets = arrays.flatten_bytes(texts)
    data = data.copy()
    previous, current = data[:-1], data[1:]
    current |= ((previous <= ord(" ")) & (current - ord("A") < 26)).view(np.uint8) * 32
    is_punct = (current == ord(".")) | (current == ord(","))
    punct_idx = 1 + np.flatnonzero(is_punct & (previous - ord("a") < 26))
    spaced = np.insert(data, punct_idx, ord(" "))
    return arrays.to_binary_array(
        spaced, offsets + np.searchsorted(punct_idx, offsets)
    ).view(pa.string())
