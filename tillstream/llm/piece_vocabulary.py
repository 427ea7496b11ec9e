"""An array-backed SentencePiece BPE vocabulary for vectorized batch encoding and decoding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tillstream.llm import arrays

NO_PIECE = -1

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceVocabulary:
    """Lookup tables for character piece ids, BPE merges and merge ranks.

    The model must have byte fallback and no pieces that cross word boundaries. Text is not
    normalized, so every encoding decodes to exactly the original text.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_WORD_BOUNDARY_MARKER, " "): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        if model.unk_id() in self.byte_ids or any(
            " " in text.lstrip(" ") for text in piece_to_id
        ):
            raise ValueError(
                f"{model_path} lacks byte fallback, or has pieces across words"
            )

        self.space_id = piece_to_id[" "]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        self.ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.merges = {
            (piece_to_id[text[:split]], piece_to_id[text[split:]]): piece_id
            for text, piece_id in piece_to_id.items()
            for split in range(1, len(text))
            if text[:split] in piece_to_id and text[split:] in piece_to_id
        }
        code_point_to_id = {
            ord(text): piece_id
            for text, piece_id in piece_to_id.items()
            if len(text) == 1
        }
        self._character_ids = np.full(max(code_point_to_id) + 2, NO_PIECE, np.int32)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        id_to_bytes = {
            piece_id: text.encode() for text, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        self._index_merges()

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged piece ids of the texts and the offsets that delimit each text.

        Non-empty texts get a leading space. Out-of-vocabulary characters fall back to their UTF-8
        bytes.
        """
        prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
        offsets = arrays.lengths_to_offsets(
            np.array([len(text) for text in prefixed_texts])
        )
        code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
        symbols = self._character_ids.take(code_points, mode="clip")
        oov_indices = np.flatnonzero(symbols == NO_PIECE)
        fallback_bytes = code_points[oov_indices].tobytes().decode("utf-32-le").encode()
        n_extra_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[oov_indices], "right"
        )
        symbols = np.insert(symbols, np.repeat(oov_indices, n_extra_bytes), NO_PIECE)
        symbols[symbols == NO_PIECE] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return (
            symbols,
            offsets
            + arrays.lengths_to_offsets(n_extra_bytes)[
                np.searchsorted(oov_indices, offsets)
            ],
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or `NO_PIECE` if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._slots(pairs)
        stored_pairs = self._pairs.take(slots)
        collisions = np.flatnonzero(
            (stored_pairs != pairs) & (stored_pairs != NO_PIECE)
        )
        while len(collisions):
            slots[collisions] += 1
            stored_pairs = self._pairs[slots[collisions]]
            collisions = collisions[
                (stored_pairs != pairs[collisions]) & (stored_pairs != NO_PIECE)
            ]
        return self._merged.take(slots)

    def spell(self, encodings: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, skipping null, unknown and reserved ids."""
        ids = encodings.flatten().fill_null(NO_PIECE).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        data, offsets = arrays.flatten_bytes(self._spellings.take(masked_ids))
        lengths = pc.list_value_length(encodings).fill_null(0).to_numpy()
        return arrays.to_binary_array(data, offsets[arrays.lengths_to_offsets(lengths)])

    def _index_merges(self) -> None:
        """Build a linear-probing hash table of the merges for vectorized NumPy lookups."""
        self._slot_bits = (4 * len(self.merges) + 1).bit_length()
        pairs = np.array([left << 32 | right for left, right in self.merges], np.int64)
        order = np.argsort(self._slots(pairs))
        positions = np.arange(len(pairs))
        slots = np.maximum.accumulate(self._slots(pairs)[order] - positions) + positions
        self._pairs = np.full(2**self._slot_bits + len(pairs) + 1, NO_PIECE, np.int64)
        self._merged = np.full(len(self._pairs), NO_PIECE, np.int32)
        self._pairs[slots] = pairs[order]
        self._merged[slots] = np.array(list(self.merges.values()))[order]

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * arrays.GOLDEN_GAMMA >> 64 - self._slot_bits
        ).view(np.int64)
