"""Test the column-wise BWT against sorted suffixes, and deduplication against brute force."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    random_text,
    collect_records,
    load_sample_texts,
)
from tillstream.llm import collection_bwt, jobs
from tillstream.llm.substring_dedup import dedup_substrings

BYTE_STRINGS = st.lists(
    st.sampled_from([0, 1, 1, 2, 255]), min_size=1, max_size=14
).map(bytes)


@settings(deadline=None, database=None)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=9))
def test_bwt_and_lcp_array_match_sorted_suffixes(strings):
    lengths = np.array([len(string) for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    bwt = collection_bwt.build_bwt(
        collection_bwt.columns_from_end(data, np.cumsum(lengths), lengths)
    )
    ranks = collection_bwt.suffix_ranks(bwt, lengths.max())

    suffixes = sorted(
        (s[start:], n, start)
        for n, s in enumerate(strings)
        for start in range(len(s) + 1)
    )
    for rank, (suffix, string_id, start) in enumerate(suffixes):
        lcp = len(commonprefix([suffix, suffixes[rank - 1][0]]))
        assert bwt.symbols[rank] == (
            strings[string_id][start - 1] + 1 if start else collection_bwt.END_MARKER
        )
        assert (bwt.common_prefixes[rank], ranks[len(suffix), string_id]) == (lcp, rank)


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 2**18), (50, 64), (9, 512), (140, 512)]
)
def test_dedup_is_exact_regardless_of_shard_size(spark, window, shard_bytes):
    rng = random.Random(window)
    shared_text = random_text("common", 40)
    texts = {
        0: "a" * 400,
        90: "b" + "a" * 170,
        5: "ab" * 200,
        3: "ba" * 90,
        4: "\0" * 160,
    }
    for doc_id in range(10, 70):
        source_text = rng.choice(list(texts.values()))
        parts = [
            random_text(doc_id, 20),
            shared_text,
            apply_random_edits(source_text, doc_id)[: rng.randrange(400)],
        ]
        texts[doc_id * 7 % 61 + 10] = " ".join(rng.sample(parts, rng.randint(1, 3)))
    actual = {
        row["doc_id"]: (
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in collect_records(
            dedup_substrings(make_documents_df(spark, texts), window, shard_bytes)
        )
    }
    assert actual == brute_force.substring_removals(texts, window)


def test_dedup_handles_edge_case_rows(spark):
    passage = random_text(1, 20, "abcdefgh")[:50]
    long_text = random_text(2, 60_000)
    rows = [
        (None, passage),
        *[(1, f"{passage}é{passage}")] * 2,
        (1, passage),
        # The duplicate span ends on the first byte of a two-byte UTF-8 character.
        (2, f"<{passage}è>"),
        (3, passage[:49]),
        (4, None),
        (5, ""),
        (6, long_text),
        (7, f"[{long_text}]"),
    ]
    conflicting_columns = dict.fromkeys(
        ["start", "data", "spans", "kept_bytes"], lit("own")
    )
    result_df = dedup_substrings(
        make_documents_df(spark, rows).withColumns(conflicting_columns)
    )
    expected_changes = {2: ("<>", b"<\xa8>"), 7: ("[]", b"[]")}
    assert_rows_equal(
        result_df.select("doc_id", "text", "kept_bytes", "data"),
        [
            (n, *expected_changes.get(n, (text, (text or "").encode())), "own")
            for n, text in rows
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, "short")]])
def test_corpus_without_a_full_window_is_unchanged(spark, rows):
    assert_rows_equal(
        dedup_substrings(make_documents_df(spark, rows)).select("doc_id", "text"), rows
    )


def test_job_matches_brute_force_on_sample_documents(spark, data_dir):
    texts = load_sample_texts(data_dir)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.substring_removals(texts).items()
        for size in [len((texts[doc_id] or "").encode())]
    ]
    assert_rows_equal(jobs.repeated_substrings(spark, data_dir), expected)
