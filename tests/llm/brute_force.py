"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter
from itertools import combinations, groupby

import numpy as np

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(nodes, has_edge):
    """Map each node to the smallest node in its component, using an all-pairs comparison."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingles(text, size=5):
    words = split_words((text or "").translate(_LOWER_CASE))
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, 1))
        if words
    }


def jaccard_components(texts, size=5, threshold_percent=80):
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    return connected_components(sorted(shingle_sets), is_similar)


def substring_removals(texts, window_size=50):
    """Return the removed duplicate spans and the remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[n : n + window_size] for n in range(len(data) - window_size + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def nearest_neighbors(vectors, query_id, k=5):
    """Return the top `k` (ID, cosine similarity) pairs, excluding the query itself."""
    query = np.array(vectors[query_id], np.float64)
    similarities = {
        vec_id: float(query @ vector / np.linalg.norm(query) / np.linalg.norm(vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(similarities.items(), key=lambda item: (-item[1], item[0]))[:k]


def best_fit_decreasing_bins(sizes, capacity):
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= size
        ]
        if candidates:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - size)
    return len(remaining_capacities)


def sequence_lengths(placements):
    """Return the length of each packed sequence, asserting that its chunks are contiguous."""
    lengths = []
    ordered = sorted(placements, key=lambda row: (row["sequence_id"], row["offset"]))
    for _, chunks in groupby(ordered, lambda row: row["sequence_id"]):
        lengths.append(0)
        for chunk in chunks:
            assert chunk["offset"] == lengths[-1]
            lengths[-1] += chunk["length"]
    return lengths
