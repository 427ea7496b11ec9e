"""Test URL rules, canonicalization and the exact join's Bloom prefilter. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.build import make_df
from tests.compare import assert_rows_equal, get_physical_plan
from tillstream.llm.bloom import BlockedBloomFilter
from tillstream.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillstream.schemas import STRING, build_schema


def make_urls_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], build_schema(url=STRING))


def make_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).select(
        concat(lit("http://a.example/"), "id").alias("url")
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule(BLOCK, "net"),
        UrlRule(ALLOW, "example.net", "/en/"),
        UrlRule(ALLOW, "a.org", "/"),
        UrlRule(BLOCK, "org", "/x/"),
    ]
    cases = [
        (
            "HTTP://M.Example.NET/en/1?a=/b#c",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?to=http://b.net/", "example.net", "", None, ALLOW),
        ("http://Ä.planet/\n", "Ä.planet", "/\n", None, ALLOW),
        ("http://a.org/x/", "a.org", "/x/", "org/x/", BLOCK),
        *[(url, "", "", None, ALLOW) for url in (None, None, "", "example.net/")],
    ]
    result_df = classify_urls(
        make_urls_df(spark, [case[0] for case in cases]),
        make_urls_df(spark, [cases[0][0]]),
        rules,
    )
    assert_rows_equal(result_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_blocklist_matches_only_canonically_equivalent_urls(spark):
    blocked_url = "https://shop.example/cart?a=1&b=2"
    equivalent_urls = [
        blocked_url,
        blocked_url,
        "HTTP://me@WWW.Shop.example.:443/cart/?b=2&utm_source=x&a=1#top",
    ]
    other_urls = [
        "https://shop.example/cart?a=1",
        "https://shop.example/Cart?a=1&b=2",
        None,
        "x",
    ]
    other_urls.append(f"https://shop.example/{'long' * 100_000}")
    conflicting_columns = dict.fromkeys(
        ["key", "page", "possible", "listed", "verdict"], lit("own")
    )
    pages_df = make_urls_df(spark, equivalent_urls + other_urls).withColumns(
        conflicting_columns
    )
    result_df = classify_urls(
        pages_df, make_urls_df(spark, [blocked_url, blocked_url, None, "x"])
    )
    assert_rows_equal(
        result_df.select("url", "verdict", "key", "page"),
        [
            (url, BLOCK if url in equivalent_urls else ALLOW, "own", "own")
            for url in equivalent_urls + other_urls
        ],
    )


@pytest.mark.parametrize(("bits", "least", "most"), [(12, 0.0005, 0.01), (1, 0.9, 1)])
def test_join_removes_all_bloom_filter_false_positives(spark, bits, least, most):
    pages_df = make_numbered_urls_df(spark, 30_000)
    blocklist_df = make_numbered_urls_df(spark, 0, 30_000, 3)
    flagged_df = BlockedBloomFilter.of(blocklist_df, bits).flag(
        pages_df, col("url"), "possible"
    )
    assert least <= (flagged_df.filter("possible").count() - 10_000) / 20_000 <= most
    result_df = classify_urls(pages_df, blocklist_df, bits_per_url=bits)
    assert "ShuffledHashJoin" in get_physical_plan(result_df)
    assert_rows_equal(
        result_df.filter(col("verdict") == BLOCK).select("url"), blocklist_df
    )


def test_bloom_filter_respects_max_bytes(spark):
    assert (
        BlockedBloomFilter.of(
            make_numbered_urls_df(spark, 9000), max_bytes=640
        ).blocks.count()
        == 10
    )


def test_handles_empty_input_and_empty_blocklist(spark):
    page_df = make_urls_df(spark, ["http://a.example/"])
    empty_df = make_urls_df(spark, [])
    assert_rows_equal(classify_urls(page_df, empty_df).select("verdict"), [(ALLOW,)])
    assert_rows_equal(classify_urls(empty_df, page_df), [])
