"""Tests for ad hoc search requests and BM25 full-text search."""

import json

import pytest

from tests.build import time_at, make_df, make_payload
from tests.compare import assert_rows_equal, rows_of
from tillstream.plans.search import search_any_request
from tillstream.search.browse import parse_documents
from tillstream.search.console import SearchRequest, execute_requests
from tillstream.search.json_requests import execute_json_requests
from tillstream.search.relevance import search_bm25
from tillstream.sources.tables import INDEX_DOCUMENTS, read_search_requests

DOCUMENTS = {
    "a": make_payload(product_name="Copper-KETTLE, large", total_amount=30),
    "b": make_payload(
        product_name="kettle of copper", currency=None, transaction_date=time_at(days=1)
    ),
    "c": make_payload(
        product_name="copper kettles", total_amount=-5, transaction_date=None
    ),
    "d": make_payload(product_name="Lantern", currency="GBP"),
    "e": make_payload(product_name=None),
    "broken": '{"productName": "copper kettle"',
}


@pytest.fixture
def documents(spark):
    return parse_documents(make_df(spark, DOCUMENTS.items(), INDEX_DOCUMENTS))


def test_word_phrase_fuzzy_and_nested_predicates_match_expected_documents(documents):
    expected = {
        "true": "abcde",
        "has_words(product_name, 'KETTLE copper')": "ab",
        "has_phrase(product_name, 'copper kettle')": "a",
        "has_similar_word(product_name, 'Ketle', 1)": "ab",
        "has_similar_word(product_name, 'ketle', 2)": "abc",
        "currency = 'GBP' OR (has_words(product_name, 'copper') AND NOT total_amount > 0)": "cd",
        "has_phrase(product_name, 'oak easel')": "",
    }
    rows = rows_of(
        execute_requests(
            documents, [SearchRequest(predicate, predicate) for predicate in expected]
        )
    )
    for predicate, ids in expected.items():
        assert sorted(row[2] for row in rows if row[:2] == (predicate, "hit")) == list(
            ids
        )
        assert (predicate, "total", None, "hits", len(ids)) in rows


def test_aggregations_cover_all_hits_regardless_of_page_size(documents):
    request = SearchRequest(
        name="copper",
        where="has_words(product_name, 'copper')",
        score="total_amount",
        size=1,
        group_by={"unit": "lower(currency)"},
        metrics={"sales": "sum(total_amount)"},
    )
    assert_rows_equal(
        execute_requests(documents, [request]).drop("request"),
        [
            ("total", None, "hits", 3.0),
            ("hit", "a", "score", 30.0),
            ("bucket", '{"unit":"eur"}', "hits", 2.0),
            ("bucket", '{"unit":"eur"}', "sales", 25.0),
            ("bucket", '{"unit":null}', "hits", 1.0),
            ("bucket", '{"unit":null}', "sales", 10.0),
        ],
    )


@pytest.mark.parametrize(
    "unsafe",
    [
        "reflect('java.lang.Math', 'abs', 1) = '1'",
        "exists(array(1), n -> `JAVA_METHOD`/**/('java.lang.Math', 'abs', n) = '1')",
        "identifier('ref' || 'lect')('java.lang.Math', 'abs', 1) = '1'",
        "(SELECT true)",
        "doc_id IN (SELECT 'a')",
        "EXISTS (SELECT 1)",
    ],
)
def test_rejects_reflection_and_subqueries(documents, unsafe):
    for request_kwargs in (
        {"where": unsafe},
        {"metrics": {"n": f"count_if({unsafe})"}},
    ):
        with pytest.raises(ValueError, match="subqueries or reflection"):
            execute_requests(documents, [SearchRequest("unsafe", **request_kwargs)])


def test_json_queries_match_expected_documents(documents):
    copper_query = {"match": {"productName": "COPPER, oak"}}
    eur_query = {"term": {"currency": "EUR"}}
    cases = [
        ({"bool": {}}, "abcde"),
        (copper_query, "abc"),
        ({"match_phrase": {"productName": "copper  kettle"}}, "a"),
        ({"match_phrase": {"productName": ""}}, ""),
        ({"fuzzy": {"productName": {"value": "Ketle", "fuzziness": 1}}}, "ab"),
        ({"term": {"totalAmount": 30}}, "a"),
        ({"range": {"totalAmount": {"gt": -5, "lte": 10}}}, "bde"),
        ({"bool": {"must_not": [{"range": {"transactionDate": {"gte": 0}}}]}}, "c"),
        ({"bool": {"must": [copper_query], "should": [eur_query]}}, "abc"),
        (
            {
                "bool": {
                    "should": [copper_query, eur_query],
                    "must_not": [{"bool": {"must": [eur_query]}}],
                }
            },
            "b",
        ),
    ]
    bodies = {
        str(n): json.dumps({"query": query}) for n, (query, _) in enumerate(cases)
    }
    rows = rows_of(execute_json_requests(documents, bodies))
    for name, (_, ids) in zip(bodies, cases, strict=True):
        assert sorted(row[2] for row in rows if row[:2] == (name, "hit")) == list(ids)
        assert (name, "total", None, "hits", len(ids)) in rows


def test_malformed_json_requests_return_errors_without_affecting_valid_requests(
    documents,
):
    # All but the last request are intentionally malformed.
    bodies = [
        "{",
        "[]",
        '{"size": 1.0}',
        '{"size": true}',
        '{"group_by": [["currency"]]}',
        '{"query": {"term": {"totalAmount": NaN}}}',
        '{"query": {"term": {"currency": "\\ud800"}}}',
        '{"query": {"term": {"currency": "EUR", "productId": "p1"}}}',
        '{"size": 2, "group_by": ["transactionDate"]}',
    ]
    result = execute_json_requests(documents, dict(zip(bodies, bodies, strict=True)))
    assert_rows_equal(
        result.filter("part = 'error'").select("request"),
        [(body,) for body in bodies[:-1]],
    )
    assert_rows_equal(
        result.filter("part <> 'error'").select("part", "key", "value"),
        [
            ("total", None, 5.0),
            ("hit", "b", time_at(days=1).timestamp() * 1000),
            ("hit", "a", time_at().timestamp() * 1000),
            ("bucket", '{"transactionDate":"2024-11-01"}', 3.0),
            ("bucket", '{"transactionDate":"2024-11-02"}', 1.0),
            ("bucket", '{"transactionDate":null}', 1.0),
        ],
    )
    assert execute_json_requests(documents, {"only": "{"}).count() == 1


def test_hit_and_bucket_counts_are_consistent_with_total_for_saved_requests(
    spark, data_dir
):
    result = search_any_request(spark, data_dir).collect()
    for request_id, body in rows_of(read_search_requests(spark, data_dir)):
        request_rows = [row for row in result if row.request == str(request_id)]
        if [row.part for row in request_rows] != ["error"]:
            [total], request = [
                row.value for row in request_rows if row.part == "total"
            ], json.loads(body)
            bucket_total = sum(
                row.value for row in request_rows if row.part == "bucket"
            )
            assert bucket_total == (total if request.get("group_by") else 0)
            assert sum(row.part == "hit" for row in request_rows) == min(
                total, request.get("size", 10)
            )
    assert sum(row.part == "error" for row in result) == 7


def test_bm25_deduplicates_query_terms_and_scores_shorter_names_higher(documents):
    hits = search_bm25(documents, "product_name", ["copper COPPER", "...", "oak"])
    scores = {doc_id: (terms, score) for _, doc_id, terms, score in rows_of(hits)}
    assert scores["a"] == scores["b"] < scores["c"] < (2, 0)
    assert len(scores) == 3


def test_empty_index_returns_no_hits(spark):
    empty_index = parse_documents(make_df(spark, [], INDEX_DOCUMENTS))
    assert_rows_equal(search_bm25(empty_index, "product_name", ["copper"]), [])
