"""Test the permutation index against brute-force nearest neighbor search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from tests.build import make_df
from tests.compare import assert_rows_equal, rows_of
from tests.llm import brute_force
from tests.llm.corpus import table
from tillstream.llm import jobs
from tillstream.llm.permutation_index import build_index, search
from tillstream.schemas import DOUBLE, LONG, build_schema

VECTOR_SCHEMA = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def exact_neighbors(vectors, query_stride):
    return [
        (query_id, rank, *neighbor)
        for query_id in vectors
        if query_id % query_stride == 0
        for rank, neighbor in enumerate(
            brute_force.nearest_neighbors(vectors, query_id), 1
        )
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, data_dir, scale):
    scale_dir = data_dir.removesuffix("sf0.01") + scale
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in table(scale_dir, "embeddings")
    }
    exact_scores = {
        (query, neighbor): score
        for query, _, neighbor, score in exact_neighbors(vectors, 20)
    }
    actual = rows_of(jobs.nearest_neighbours(spark, scale_dir, every=20))
    hits = [
        (score, exact_scores[q, neighbor])
        for q, _, neighbor, score in actual
        if (q, neighbor) in exact_scores
    ]
    assert len(actual) == len(exact_scores)
    assert len(hits) >= 0.9 * len(exact_scores)
    assert all(math.isclose(*scores, abs_tol=1e-12) for scores in hits)


def test_search_is_exact_with_full_probing_and_reranking(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(300, 6))))
    vectors_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = build_index(vectors_df, pivots=8, depth=4, posted=1, shard_rows=20)
    result_df = search(
        index, vectors_df.filter("vec_id % 20 = 0"), probes=8, rerank_share=1
    )
    assert_rows_equal(result_df, exact_neighbors(vectors, 20))


def test_duplicate_vectors_are_sharded_and_ties_break_by_smaller_id(spark):
    noise = np.random.default_rng(2).normal(size=(900, 5))
    vectors_df = make_df(
        spark, [(n, noise[n if n % 3 else 0]) for n in range(900)], VECTOR_SCHEMA
    )
    index = build_index(vectors_df, pivots=32, shard_rows=50)
    assert (
        max(row[2] for row in rows_of(index.postings.groupBy("pivot", "shard").count()))
        < 90
    )
    assert_rows_equal(
        search(index, vectors_df.filter("vec_id = 6")),
        [(6, rank, vec_id, 1.0) for rank, vec_id in enumerate([0, 3, 9, 12, 15], 1)],
    )


def test_near_duplicate_cluster_contributes_one_pivot(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 32))
    vectors[::3] = 1 + vectors[::3] / 100
    index = build_index(make_df(spark, enumerate(vectors), VECTOR_SCHEMA), pivots=60)
    assert (len(index.pivots), (index.pivots > 0).all(axis=1).sum()) == (60, 1)


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(1, [1e200, 0.0]), *[(2, [3e-200, 4e-200])] * 9, (3, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    vectors_df = make_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 0.0])],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["vector", "pivot", "score"], lit("own"))
    )
    assert_rows_equal(
        search(build_index(vectors_df), vectors_df),
        [
            *[(1, 1, 2, 0.6), (1, 2, 3, -1.0)],
            *[(2, 1, 1, 0.6), (2, 2, 3, -0.6)],
            *[(3, 1, 2, -0.6), (3, 2, 1, -1.0)],
        ],
    )
    assert_rows_equal(search(build_index(vectors_df.limit(0)), vectors_df), [])
