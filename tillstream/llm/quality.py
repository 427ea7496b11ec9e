"""Heuristic quality filters for prose, compiled from a rule table into one Spark projection.

The default thresholds follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights
from Training Gopher", 2021. No shuffles or UDFs are needed.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.functions.logic import let
from tillstream.llm.frames import with_struct_fields


class Threshold(NamedTuple):
    """A rule requiring `count`, or its ratio to `per`, to be between `least` and `most`.

    `count` and `per` name counts documented in `apply_quality_rules`. Bounds are inclusive.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("too_long", "n_words", most=100_000),
    Threshold("word_length", "word_chars", "n_words", least=3, most=10),
    Threshold("symbols", "n_symbols", "n_words", most=0.1),
    Threshold("few_letters", "n_letterless_words", "n_words", most=0.2),
    Threshold("shouting", "n_capitals", "word_chars", most=0.5),
    Threshold("few_stop_words", "n_stop_words", "n_words", least=0.04),
    Threshold("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    Threshold("bullets", "n_bullet_lines", "n_lines", most=0.9),
    Threshold("ellipses", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this are at from have
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als
    de la le et les en un du une que pour est par qui dans avec sur pas au
    el y los se del las por con no su una para es al lo
    """.split())

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_NGRAM_SIZE = 3
_LOW_32_BITS_MASK = 2**32 - 1


def apply_quality_rules(
    docs_df: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts below, the names of the `failed_rules`, and `kept` (true if no rule failed).

    Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.

    - `n_words`; `word_chars`: total code points in those words
    - `n_symbols`: characters among `#*$%&|<>`; `n_capitals`: uppercase letters
    - `n_letterless_words`; `n_stop_words`: words that are in `stop_words` when lowercased
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text
    - `n_lines`; `n_dup_lines`: lines that duplicate an earlier line
    - `n_bullet_lines` start with a bullet, and `n_ellipsis_lines` end with an ellipsis

    Null text is treated as empty, with all counts 0. A 0/0 ratio passes. Rows are evaluated
    independently, in O(n log n) time for a text of n words, however repetitive it is.
    """
    text = coalesce("text", lit(""))
    words_and_lines = struct(
        _words(text).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )

    def add_rule_results(counts: Column) -> Column:
        violations = [
            when(_violates_rule(rule, counts), rule.name) for rule in thresholds
        ]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    counts = let(
        words_and_lines,
        lambda parts: _compute_text_counts(
            text, parts["words"], parts["lines"], stop_words
        ),
    )
    return with_struct_fields(docs_df, let(counts, add_rule_results))


def _violates_rule(rule: Threshold, counts: Column) -> Column:
    def scale_bound(bound: float | None) -> Column:
        """Convert a bound to a count, using decimals to avoid rounding errors at the boundary."""
        return lit(bound).cast("decimal(18,6)") * (counts[rule.per] if rule.per else 1)

    return (counts[rule.count] < scale_bound(rule.least)) | (
        counts[rule.count] > scale_bound(rule.most)
    )


def _words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": count_if(words, lambda word: ~word.rlike(r"\p{L}")),
        "n_stop_words": count_if(words, lambda word: lower(word).isin(*stop_words)),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_if(
            lines, lambda line: ltrim(line).substr(1, 1).isin(*"-*•‣◦")
        ),
        "n_ellipsis_lines": count_if(
            lines, lambda line: rtrim(line).endswith("...") | rtrim(line).endswith("…")
        ),
    }
    return struct(*(value.cast("long").alias(name) for name, value in counts.items()))


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated n-grams, sorting by hash to prefilter and then by text to verify."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return sequence(ngram["start"], ngram["start"] + _NGRAM_SIZE - 1)

    starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    candidates = _keep_items_with_duplicate_keys(
        transform(starts, pack_hash_and_start), lambda item: shiftright(item, 32)
    )
    duplicates = _keep_items_with_duplicate_keys(
        transform(candidates, unpack_ngram), lambda item: item["phrase"]
    )
    covered_positions = array_distinct(
        flatten(transform(duplicates, get_word_positions))
    )
    return when(size(words) > _NGRAM_SIZE, size(covered_positions)).otherwise(0)


def _keep_items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_equal_neighbour(item: Column, index: Column) -> Column:
            prev_key = key(get(sorted_items, index - 1))
            next_key = key(get(sorted_items, index + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_equal_neighbour)

    return let(sort_array(items), filter_duplicates)
