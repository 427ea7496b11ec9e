"""Ad hoc search requests written as Spark SQL expressions over the transaction columns.

Requests use Spark's parser, so they support arbitrarily nested conditions and any aggregate.
Three additional functions provide full-text search:

- `has_words(text, 'oak easel')`: matches all the words, in any order.
- `has_phrase(text, 'copper kettle')`: matches the words consecutively and in order.
- `has_similar_word(text, 'lantren', 2)`: matches a word within the given edit distance.

Requests can only access the documents: subqueries and JVM reflection are rejected.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, to_json

from tillstream.functions.logic import any_of
from tillstream.functions.text import WORD_PATTERN
from tillstream.operators.frames import union_all
from tillstream.search.browse import PAGE_SIZE
from tillstream.storage import materialize

NEWEST_FIRST = "unix_millis(transaction_date)"

_REFLECTION_FUNCTIONS = {"reflect", "try_reflect", "java_method"}
# Expression node types that read another table or hide an identifier until it is resolved.
_FORBIDDEN_EXPRESSION_PATTERN = re.compile(
    "Subquery|ListQuery|Exists|UnresolvedIdentifier"
)
_SQL_FUNCTIONS = {
    "words_of(text STRING)": f"transform(regexp_extract_all(text, r'{WORD_PATTERN}', 0), w -> lower(w))",
    "has_words(text STRING, wanted STRING)": (
        "array_size(array_except(words_of(wanted), words_of(text))) = 0"
    ),
    "has_phrase(text STRING, phrase STRING)": (
        "contains(' ' || array_join(words_of(text), ' ') || ' ',"
        " ' ' || array_join(words_of(phrase), ' ') || ' ')"
    ),
    "has_similar_word(text STRING, word STRING, edits INT)": (
        "exists(words_of(text), w -> levenshtein(w, lower(word), edits) >= 0)"
    ),
}


@dataclass(frozen=True)
class SearchRequest:
    """A search filter with its ranking and optional aggregations over all matching documents.

    The top `size` hits by `score` are returned. `metrics` maps names to aggregate expressions,
    which are computed for each combination of the `group_by` expressions.
    """

    name: str
    where: str = "true"
    score: str = NEWEST_FIRST
    size: int = PAGE_SIZE
    group_by: Mapping[str, str] = field(default_factory=dict)
    metrics: Mapping[str, str] = field(default_factory=dict)


def execute_requests(
    documents: DataFrame, requests: Sequence[SearchRequest]
) -> DataFrame:
    """Execute all requests in a single scan of the documents.

    The result has the columns `request`, `part`, `key`, `metric` and `value`. Part `total` holds
    the hit count, part `hit` holds a returned document's ID and score, and part `bucket` holds a
    metric for one group, with the group's values encoded as JSON in `key`.
    """
    parser = documents.sparkSession._jsparkSession.sessionState().sqlParser()
    for req in requests:
        for text in (
            req.where,
            req.score,
            *req.group_by.values(),
            *req.metrics.values(),
        ):
            try:
                expression = parser.parseExpression(text)
            except ParseException as error:
                raise ValueError(
                    f"A search must be a valid expression without subqueries or reflection: {text}"
                ) from error
            if not _is_allowed_expression(expression):
                raise ValueError(
                    f"A search may not use subqueries or reflection: {text}"
                )
    register_functions(documents.sparkSession)
    conditions = {f"_matches_{i}": F.expr(req.where) for i, req in enumerate(requests)}
    hits = materialize(
        documents.withColumns(conditions).filter(any_of(map(col, conditions)))
    )
    return union_all(
        part.select(lit(request.name).alias("request"), "*")
        for request, match_column in zip(requests, conditions, strict=True)
        for part in _build_response_parts(hits.filter(match_column), request)
    )


def register_functions(spark: SparkSession) -> None:
    """Register the search functions as temporary SQL functions in this session."""
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _is_allowed_expression(expression: JavaObject) -> bool:
    node_name = expression.nodeName()
    children = expression.children()
    if (
        node_name == "UnresolvedFunction"
        and expression.nameParts().last().lower() in _REFLECTION_FUNCTIONS
    ):
        return False
    child_nodes = (children.apply(i) for i in range(children.size()))
    return not _FORBIDDEN_EXPRESSION_PATTERN.search(node_name) and all(
        map(_is_allowed_expression, child_nodes)
    )


def _build_response_parts(hits: DataFrame, request: SearchRequest) -> list[DataFrame]:
    top_hits = (
        hits.select("doc_id", F.expr(request.score).alias("score"))
        .orderBy(desc("score"), "doc_id")
        .limit(request.size)
    )
    parts = [
        hits.select(
            *_build_response_columns("total", lit(None), lit("hits"), count("*"))
        ),
        top_hits.select(
            *_build_response_columns("hit", col("doc_id"), lit("score"), col("score"))
        ),
    ]
    if request.group_by or request.metrics:
        parts.append(_aggregate_buckets(hits, request))
    return parts


def _aggregate_buckets(hits: DataFrame, request: SearchRequest) -> DataFrame:
    group_columns = (
        F.expr(expr).alias(name) for name, expr in request.group_by.items()
    )
    metrics = {"hits": "count(*)", **request.metrics}
    key = to_json(
        struct(*request.group_by), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return (
        hits.groupBy(*group_columns)
        .agg(
            *(F.expr(expr).cast("double").alias(name) for name, expr in metrics.items())
        )
        .unpivot([key.alias("key")], list(metrics), "metric", "value")
        .select(
            *_build_response_columns("bucket", col("key"), col("metric"), col("value"))
        )
    )


def _build_response_columns(
    part: str, key: Column, metric: Column, value: Column
) -> list[Column]:
    return [
        lit(part).alias("part"),
        key.cast("string").alias("key"),
        metric.alias("metric"),
        value.cast("double").alias("value"),
    ]
