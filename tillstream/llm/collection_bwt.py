"""The Burrows-Wheeler transform (BWT) of a string collection, built column by column.

All strings are scanned right to left in lockstep. Iteration j inserts one symbol per string, which
adds its suffix of length j to the sorted suffixes, and updates the adjacent longest common prefix
(LCP) values. Suffixes are never compared directly (Bauer, Cox and Rosone, "Lightweight algorithms
for constructing and inverting the BWT of string collections", 2013; Cox et al., "Lightweight LCP
construction for very large collections of strings", 2016).

Each iteration sequentially copies the partial BWT and LCP values into new sequences with the
insertions merged in. The papers keep those sequences on disk. Here they are in-memory arrays, since
Spark's own files partition the corpus into collections that fit in a core's cache.
"""

from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import range_minima

END_MARKER = 0


class CollectionBwt(NamedTuple):
    """BWT and LCP arrays, with one entry per suffix in sorted order and empty suffixes first.

    `symbols` holds the symbol preceding the suffix, or `END_MARKER` if it is a whole string.
    `common_prefixes` holds the length of its LCP with the previous suffix in sorted order.
    """

    symbols: np.ndarray
    common_prefixes: np.ndarray


def columns_from_end(
    data: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a matrix whose row j holds each string's symbol at offset j from its last.

    A symbol is the byte value plus one, or `END_MARKER` once the string is exhausted.
    """
    depths = np.arange(lengths.max(initial=0) + 1)[:, None]
    symbols = data.astype(np.min_scalar_type(int(data.max(initial=0)) + 1)) + 1
    return np.where(
        depths < lengths, symbols.take(ends - 1 - depths, mode="clip"), END_MARKER
    )


def build_bwt(columns: np.ndarray) -> CollectionBwt:
    """Build the BWT from the output of `columns_from_end`. Equal suffixes sort by string index."""
    num_strings = columns.shape[1]
    symbols = columns[0]
    # A trailing padding entry lets a range query extend past the last suffix.
    lcp = np.zeros(num_strings + 1, np.min_scalar_type(len(columns)))
    string_ids = positions = np.arange(num_strings)
    for column in columns[1:]:
        is_active = symbols[positions] != END_MARKER
        string_ids = string_ids[is_active]
        positions = positions[is_active]
        head_symbols = symbols[positions]

        # A stable sort by preceding symbol gives the order of the left-extended suffixes.
        extension_order = np.argsort(symbols, kind="stable")
        is_newest = np.zeros(len(symbols), bool)
        is_newest[positions] = True
        head_order = np.argsort(head_symbols, kind="stable")
        ranks = np.empty_like(positions)
        ranks[head_order] = np.flatnonzero(is_newest.take(extension_order))

        # If a neighbour has the same head symbol, the LCP is one plus the LCP of the two tails.
        predecessors = extension_order.take(ranks - 1, mode="clip")
        successors = extension_order.take(ranks + 1, mode="clip")
        predecessor_lcp = _common_prefix_lengths(
            lcp, predecessors, positions, symbols[predecessors] == head_symbols
        )
        successor_lcp = _common_prefix_lengths(
            lcp, positions, successors, symbols[successors] == head_symbols
        )

        insert_positions = ranks + len(string_ids)
        is_old = np.ones(len(lcp) + len(string_ids), bool)
        is_old[insert_positions] = False
        symbols = _merged(symbols, is_old[:-1], insert_positions, column[string_ids])
        lcp = _merged(lcp, is_old, insert_positions, predecessor_lcp)
        lcp[insert_positions + 1] = successor_lcp
        string_ids = string_ids[head_order]
        positions = insert_positions[head_order]
    return CollectionBwt(symbols, lcp[:-1])


def suffix_ranks(bwt: CollectionBwt, max_length: int) -> np.ndarray:
    """Return the inverse suffix array: row j holds the rank of each string's suffix of length j.

    Entries are undefined where j exceeds the string's length.
    """
    symbols = bwt.symbols
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        len(symbols), dtype=np.int32
    )
    ranks = [np.arange(np.count_nonzero(symbols == END_MARKER), dtype=np.int32)]
    for _ in range(max_length):
        ranks.append(lf_mapping.take(ranks[-1]))
    return np.stack(ranks)


def _common_prefix_lengths(
    lcp: np.ndarray, left: np.ndarray, right: np.ndarray, same_head: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of the suffixes at `left` and `right`, each extended by one symbol."""
    lengths = np.zeros(len(left), lcp.dtype)
    matches = np.flatnonzero(same_head & (left < right))
    lengths[matches] = 1 + range_minima(lcp, left[matches] + 1, right[matches] + 1)
    return lengths


def _merged(
    old: np.ndarray, is_old: np.ndarray, positions: np.ndarray, new: np.ndarray
) -> np.ndarray:
    merged = np.empty(len(is_old), old.dtype)
    merged[is_old] = old
    merged[positions] = new
    return merged
