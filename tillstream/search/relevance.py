"""Full-text search with BM25 relevance scoring (Robertson and Zaragoza, 2009)."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    avg,
    col,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    transform,
)

from tillstream.functions.logic import any_of
from tillstream.functions.text import tokenize
from tillstream.storage import materialize

# Term frequency saturation: controls how quickly repeated terms stop increasing the score.
_BM25_K1 = 1.2
# Length normalization: controls how strongly long documents are penalized.
_BM25_B = 0.75


def search_bm25(documents: DataFrame, column: str, queries: Sequence[str]) -> DataFrame:
    """For each query, score every document whose `column` contains at least one query term.

    A single scan finds the hits for all queries and collects the corpus statistics for scoring.
    """
    tokenized_queries = transform(
        lit(list(queries)), lambda text: array_distinct(tokenize(text))
    )
    terms_by_query = (
        documents.sparkSession.range(1).select(tokenized_queries).first()[0]
    )
    terms = sorted({term for query_terms in terms_by_query for term in query_terms})
    tf_columns = {term: f"term_{i}" for i, term in enumerate(terms)}

    observation = Observation()
    hits = materialize(
        _compute_term_frequencies(documents, column, tf_columns)
        .observe(
            observation,
            count_if(col("length") > 0).alias("documents"),
            avg(nullif("length", lit(0))).alias("mean_length"),
            *(
                count_if(col(tf_column) > 0).alias(tf_column)
                for tf_column in tf_columns.values()
            ),
        )
        .filter(any_of(col(tf_column) > 0 for tf_column in tf_columns.values()))
    )
    corpus_stats = observation.get

    def build_result(query: str, query_terms: Sequence[str]) -> Column:
        matches = ((col(tf_columns[term]) > 0).cast("int") for term in query_terms)
        scores = (_term_score(tf_columns[term], corpus_stats) for term in query_terms)
        return struct(
            lit(query).alias("search_text"),
            "doc_id",
            sum(matches, lit(0)).alias("matched_terms"),
            sum(scores, lit(0.0)).alias("score"),
        )

    results = array(*map(build_result, queries, terms_by_query))
    return hits.select(inline(results)).filter(col("matched_terms") > 0)


def _compute_term_frequencies(
    documents: DataFrame, column: str, tf_columns: Mapping[str, str]
) -> DataFrame:
    """Return each document's `length` in tokens and one term frequency column per term."""
    length = array_size("words")
    return documents.withColumn("words", tokenize(column)).select(
        "doc_id",
        length.alias("length"),
        *(
            (length - array_size(array_remove("words", term))).alias(tf_column)
            for term, tf_column in tf_columns.items()
        ),
    )


def _term_score(tf_column: str, corpus_stats: Mapping[str, float]) -> Column:
    doc_freq = corpus_stats[tf_column]
    term_freq = col(tf_column)
    idf = math.log(1 + (corpus_stats["documents"] - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = 1 - _BM25_B + _BM25_B * col("length") / corpus_stats["mean_length"]
    return idf * (_BM25_K1 + 1) * term_freq / (term_freq + _BM25_K1 * length_norm)
