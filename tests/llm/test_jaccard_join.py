"""Tests for the size-aware Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tests.build import make_df
from tests.compare import assert_rows_equal, query_tables, rows_of
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tillstream.llm import jobs, linking, sql
from tillstream.llm.jaccard_join import (
    choose_size_boundary,
    group_near_duplicates,
    find_similar_pairs,
)
from tillstream.schemas import INT, LONG, build_schema


@pytest.mark.parametrize("boundary", [None, 0, 3, 1000])
def test_components_match_brute_force_for_any_size_boundary(spark, boundary):
    # Small sets from a small vocabulary produce many ties and pairs right at the threshold.
    rng = random.Random(3)
    words = random_text(0, 17).split()
    texts = {n: " ".join(rng.sample(words, rng.randint(1, 12))) for n in range(400)}
    expected = brute_force.jaccard_components(texts, size=1)
    result = group_near_duplicates(
        make_documents_df(spark, texts), words=1, boundary=boundary
    )
    assert collect_by_id(result, "component_id") == expected
    assert 100 < len(set(expected.values())) < 380


@pytest.mark.parametrize(
    ("boundary", "percent"), [(None, 80), (0, 60), (4, 60), (1000, 80)]
)
def test_join_returns_all_similar_distinct_sets_and_exact_duplicates(
    spark, boundary, percent
):
    rng = random.Random(5)
    words = random_text(0, 15).split()
    word_sets = {
        n: frozenset(rng.sample(words, rng.randint(1, 13))) for n in range(200)
    }
    canonical_ids = {
        word_set: doc_id for doc_id, word_set in reversed(word_sets.items())
    }
    expected = [
        (canonical_ids[word_set], doc_id, 1.0)
        for doc_id, word_set in word_sets.items()
        if canonical_ids[word_set] < doc_id
    ]
    for left, right in combinations(canonical_ids, 2):
        if 100 * len(left & right) >= percent * len(left | right):
            ids = sorted([canonical_ids[left], canonical_ids[right]])
            expected.append((*ids, len(left & right) / len(left | right)))
    rows = [(doc_id, " ".join(word_set)) for doc_id, word_set in word_sets.items()]
    docs = make_documents_df(
        spark, [*rows, *rows[:50], (None, rows[0][1]), (-1, None), (-2, "")]
    )
    assert_rows_equal(find_similar_pairs(docs, 1, percent, boundary), expected)


def test_groups_near_duplicates_transitively(spark):
    rng = random.Random(4)
    texts = {500: random_text(1, 120), 501: random_text(2, 70)}
    for doc_id in rng.sample(range(500), 120):
        source_text = rng.choice(list(texts.values())[-6:])
        texts[doc_id] = apply_random_edits(source_text, doc_id, rng.randint(0, 3))
    result = group_near_duplicates(make_documents_df(spark, texts))
    assert collect_by_id(result, "component_id") == brute_force.jaccard_components(
        texts
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_connect = linking.connect

    def record_pair_count(candidates):
        pair_counts.append(
            candidates.select("one.node", "other.node").distinct().count()
        )
        return candidates

    def connect_spy(initial_pairs, get_remaining_pairs, *args):
        return original_connect(
            record_pair_count(initial_pairs),
            lambda components: record_pair_count(get_remaining_pairs(components)),
            *args,
        )

    monkeypatch.setattr(linking, "connect", connect_spy)
    texts = {n: apply_random_edits(random_text(0, 200), n) for n in range(600)}
    result = group_near_duplicates(make_documents_df(spark, texts))
    assert set(collect_by_id(result, "component_id").values()) == {0}
    assert sum(pair_counts) < 6 * len(texts)


def test_size_boundary_is_chosen_where_scanning_becomes_cheaper(spark):
    def compute_boundary(*rows):
        return choose_size_boundary(
            make_df(spark, rows, build_schema(length=INT, scan=LONG))
        )

    assert compute_boundary((3, 50), (10, 50), (20, 50)) == 10
    assert compute_boundary((3, 2), (10, 40)) == compute_boundary() == 0
    assert compute_boundary((3, 2), (10, 4000), (9000, 10**12)) == 10


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 100_000)
    rows = [
        (9, "Two\vWORDS", 1, 8, 2),
        *[(8, " two  words\n", 1, 8, 2)] * 2,
        (None, "two words", None, None, None),
        (7, "two\xa0words", 1, 7, 1),
        (10, "É", 1, 10, 1),
        (11, "é", 1, 11, 1),
        (1, None, 0, 1, 1),
        *[(n, " \t", 0, n, 1) for n in (2, 3)],
        (4, "", 0, 4, 1),
        (5, long_text, 99_996, 5, 2),
        (6, f"{long_text} more", 99_997, 5, 2),
    ]
    conflicting_columns = dict.fromkeys(
        ["size", "node", "component", "component_id"], lit("own")
    )
    docs = make_documents_df(spark, [row[:2] for row in rows])
    result = group_near_duplicates(docs.withColumns(conflicting_columns))
    columns = ("doc_id", "text", "n_shingles", "component_id", "component_size", "size")
    assert_rows_equal(result.select(*columns), [(*row, "own") for row in rows])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(group_near_duplicates(make_documents_df(spark, [])), [])


def test_job_matches_reference_sql(spark, data_dir):
    expected = query_tables(data_dir, sql.NEAR_DUPLICATE_GROUPS)
    assert_rows_equal(jobs.near_duplicate_groups(spark, data_dir), rows_of(expected))
