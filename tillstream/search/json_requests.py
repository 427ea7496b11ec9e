"""Parse JSON search console requests and execute them in a single scan.

A request may specify a `query`, a page `size`, and fields to `group_by`. The following query types
are supported, with tokens compared in lower case:

- `match_all`: matches every document.
- `term`: the field exactly equals the given text or number.
- `range`: the number is within the `gt`, `gte`, `lt` and `lte` bounds; dates use epoch milliseconds.
- `match`: the field contains any of the query tokens.
- `match_phrase`: the field contains the query tokens consecutively and in order.
- `fuzzy`: the field contains a token within edit distance `fuzziness` of `value`.
- `bool`: all `must` clauses match and no `must_not` clause does. If there is no `must`, at least
  one of any `should` clauses must match.

Null fields never match a field query. A request with unsupported content returns an error without
affecting the other requests.
"""

import json
import operator
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NoReturn

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    lower,
    stack,
    struct,
    to_json,
    unix_millis,
    when,
)

from tillstream.functions.calendar import day_of, format_day
from tillstream.functions.logic import all_of, any_of
from tillstream.functions.text import tokenize
from tillstream.operators.frames import union_all
from tillstream.operators.ordered import OrderedGroups
from tillstream.operators.ranking import top_per_group
from tillstream.schemas import NUMBER_COLUMNS, TEXT_COLUMNS, json_name
from tillstream.search.browse import PAGE_SIZE
from tillstream.storage import materialize

_DATE_FIELD = "transactionDate"
_TEXT_FIELDS = {json_name(name): name for name in TEXT_COLUMNS}
_NUMERIC_FIELDS = {json_name(name): name for name in NUMBER_COLUMNS} | {
    _DATE_FIELD: "date_millis"
}
_RANGE_OPERATORS = {
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}
_MAX_SIZE = 2**31 - 1
# Up to this many rows per group, Spark applies a window group limit before the shuffle.
_SMALL_PAGE_THRESHOLD = 1000
_RESPONSE_SCHEMA = (
    "request string, part string, key string, metric string, value double"
)


@dataclass(frozen=True)
class _ParsedRequest:
    condition: Column
    size: int
    group: Column


def execute_json_requests(
    documents: DataFrame, request_bodies: Mapping[str, str]
) -> DataFrame:
    """Execute JSON requests keyed by name, returning rows in the `console.execute_requests` format.

    Hits are the latest documents, with ties broken by ascending ID, and their score is the date in
    epoch milliseconds. Dates are grouped by UTC day. A malformed request produces a single row
    with `part` set to `error` and the error message in `key`.
    """
    match_exprs, default_rows = [], []
    for name, body in request_bodies.items():
        try:
            request = _parse_request(
                json.loads(body, parse_constant=_raise_invalid_value)
            )
        except (ValueError, OverflowError, RecursionError) as error:
            default_rows.append((name, "error", str(error), None, None))
            continue
        default_rows.append((name, "total", None, "hits", 0.0))
        request_cols = lit(name).alias("request"), lit(request.size).alias("size")
        match_exprs.append(
            when(request.condition, struct(*request_cols, request.group.alias("group")))
        )

    match_array = array(*match_exprs).cast(
        "array<struct<request:string,size:int,group:string>>"
    )
    hits = materialize(
        documents.withColumn("date_millis", unix_millis("transaction_date"))
        .withColumns({f"{name}_words": tokenize(name) for name in TEXT_COLUMNS})
        .select("doc_id", "date_millis", inline(array_compact(match_array)))
    )
    count_keys = stack(lit(2), lit("total"), lit(None), lit("bucket"), "group")
    counts = (
        hits.select("request", count_keys.alias("part", "key"))
        .filter((col("part") == "total") | isnotnull("key"))
        .withColumns({"metric": lit("hits"), "value": lit(1.0)})
        .unionByName(
            documents.sparkSession.createDataFrame(default_rows, _RESPONSE_SCHEMA)
        )
        .groupBy("request", "part", "key", "metric")
        .agg(F.sum("value").alias("value"))
    )
    top_hits = _get_top_hits(hits).select(
        "request", lit("hit"), "doc_id", lit("score"), "date_millis"
    )
    return counts.union(top_hits)


def _get_top_hits(hits: DataFrame) -> DataFrame:
    """Return the top `size` hits per request. Large pages are ranked across multiple tasks."""
    sort_cols = ["undated", "age", "doc_id"]
    hits = hits.withColumns(
        {"undated": isnull("date_millis"), "age": -col("date_millis")}
    )
    small_pages = hits.filter(col("size") <= _SMALL_PAGE_THRESHOLD)
    large_pages = hits.filter(col("size") > _SMALL_PAGE_THRESHOLD)
    ranked_dfs = [
        top_per_group(small_pages, ["request"], sort_cols, _SMALL_PAGE_THRESHOLD),
        OrderedGroups(large_pages, ["request"], sort_cols).with_running_sum(
            large_pages, "rank", lit(1)
        ),
    ]
    return union_all(ranked_dfs).filter(col("rank") <= col("size"))


def _parse_request(body: object) -> _ParsedRequest:
    params = _parse_object(
        body, {"query": {"match_all": {}}, "size": PAGE_SIZE, "group_by": []}
    )
    size = params["size"]
    group_fields = _require_list(params["group_by"])
    if type(size) is not int or not 0 <= size <= _MAX_SIZE:
        _raise_invalid_value(size)
    if not all(name in (*_TEXT_FIELDS, _DATE_FIELD) for name in group_fields) or len(
        set(group_fields)
    ) < len(group_fields):
        _raise_invalid_value(group_fields)
    day = format_day(day_of("transaction_date"))
    group_cols = [
        (day if name == _DATE_FIELD else col(_TEXT_FIELDS[name])).alias(name)
        for name in group_fields
    ]
    group_key = (
        to_json(struct(*group_cols), {"ignoreNullFields": "false"})
        if group_fields
        else lit(None)
    )
    return _ParsedRequest(_parse_query(params["query"]), size, group_key.cast("string"))


def _parse_query(query: object) -> Column:
    """Build a predicate that is never null, so `must_not` matches documents with a missing field."""
    query_type, body = _require_single_entry(query)
    if query_type == "match_all" and body == {}:
        return lit(True)
    if query_type != "bool":
        return coalesce(
            _parse_field_query(query_type, *_require_single_entry(body)), lit(False)
        )
    bool_clauses = _parse_object(body, {"must": [], "should": [], "must_not": []})
    must, should, must_not = (
        [*map(_parse_query, _require_list(clauses))]
        for clauses in bool_clauses.values()
    )
    return (any_of(should) if should and not must else all_of(must)) & ~any_of(must_not)


def _parse_field_query(query_type: str, field: str, value: object) -> Column:
    if field in _NUMERIC_FIELDS:
        numeric_col = col(_NUMERIC_FIELDS[field])
        if query_type == "term":
            return numeric_col == _parse_number(value)
        if (
            query_type == "range"
            and isinstance(value, dict)
            and value
            and value.keys() <= _RANGE_OPERATORS.keys()
        ):
            return all_of(
                _RANGE_OPERATORS[op](numeric_col, _parse_number(bound))
                for op, bound in value.items()
            )
    if field in _TEXT_FIELDS:
        tokens = col(f"{_TEXT_FIELDS[field]}_words")
        match query_type, value:
            case "term", str():
                return col(_TEXT_FIELDS[field]) == _parse_text(value)
            case "match", str():
                return arrays_overlap(tokens, tokenize(_parse_text(value)))
            case "match_phrase", str():
                return (F.size(tokens) > 0) & _join_and_pad_words(tokens).contains(
                    _join_and_pad_words(tokenize(_parse_text(value)))
                )
            case "fuzzy", {
                "value": str(word),
                "fuzziness": 0 | 1 | 2 as edits,
                **others,
            }:
                if type(edits) is int and not others:
                    search_term = lower(_parse_text(word))
                    return exists(
                        tokens,
                        lambda token: levenshtein(token, search_term, edits) >= 0,
                    )
    return _raise_invalid_value({query_type: {field: value}})


def _join_and_pad_words(words: Column) -> Column:
    return concat(lit(" "), array_join(words, " "), lit(" "))


def _parse_object(value: object, defaults: dict) -> dict:
    is_valid = isinstance(value, dict) and value.keys() <= defaults.keys()
    return defaults | value if is_valid else _raise_invalid_value(value)


def _require_single_entry(value: object) -> tuple[str, object]:
    is_valid = isinstance(value, dict) and len(value) == 1
    return next(iter(value.items())) if is_valid else _raise_invalid_value(value)


def _require_list(value: object) -> list:
    return value if isinstance(value, list) else _raise_invalid_value(value)


def _parse_number(value: object) -> float:
    return float(value) if type(value) in (int, float) else _raise_invalid_value(value)


def _parse_text(value: str) -> Column:
    """Return a string literal, rejecting unpaired surrogates (valid JSON but invalid Unicode)."""
    return (
        _raise_invalid_value(value)
        if re.search("[\ud800-\udfff]", value)
        else lit(value)
    )


def _raise_invalid_value(value: object) -> NoReturn:
    raise ValueError(f"Not allowed here: {json.dumps(value)}")
