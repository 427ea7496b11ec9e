"""An exact edit distance check in Spark SQL that runs in linear time for most near-duplicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    call_function,
    ceil,
    coalesce,
    equal_null,
    exists,
    expr,
    get,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tillstream.functions.logic import all_of, let

CHUNK_WORDS = 512

_SHORT_CHUNK_WORDS = 8
# The initial search for a matching chunk allows at most this many extra words.
_NEARBY_WORDS = 64
# Up to this length, computing the distance directly is cheaper than the heuristics.
_DIRECT_CHARACTERS = 256
# Unrelated texts differ by about 0.7 edits per character, so a prefix or suffix with this many
# characters per allowed edit usually exceeds the threshold.
_END_CHARACTERS_PER_EDIT = 1.6


def is_within_edits(one: Column, other: Column, allowed: Column) -> Column:
    """Return whether the Levenshtein distance between two texts is at most `allowed`.

    The distance takes quadratic time, so long texts first try cheaper upper bounds: word by word,
    and in chunks split at matching words. These can only accept a pair. A pair is rejected early
    only if its prefixes or suffixes alone provably exceed the threshold. Remaining pairs fall back
    to the exact distance of the span between the first and last difference.
    """

    def check_by_words(pair: Column) -> Column:
        edits = zip_with(pair[0], pair[1], _word_edit_cost)
        total = aggregate(edits, lit(0), lambda acc, cost: acc + cost)
        return when(total <= allowed, True).otherwise(
            let(_trim_common_affixes(pair), check_by_chunks)
        )

    def check_by_chunks(pair: Column) -> Column:
        short_chunks_pass, long_chunks_pass = (
            _is_within_edits_chunked(pair, n, allowed)
            for n in (_SHORT_CHUNK_WORDS, CHUNK_WORDS)
        )
        is_long = F.size(pair[0]) > CHUNK_WORDS

        def check_texts(texts: Column) -> Column:
            return (
                when(_prefix_or_suffix_exceeds_edits(texts, allowed), False)
                .when(short_chunks_pass, True)
                .when(is_long & long_chunks_pass, True)
                .otherwise(_fits_whole(texts[0], texts[1], allowed))
            )

        return let(transform(pair, _join_words), check_texts)

    passes_length_filter = F.abs(F.length(one) - F.length(other)) <= allowed
    words = array(split(least(one, other), " "), split(greatest(one, other), " "))
    is_short = greatest(F.length(one), F.length(other)) <= _DIRECT_CHARACTERS
    within_threshold = when(is_short, _fits_whole(one, other, allowed)).otherwise(
        let(words, check_by_words)
    )
    return when(passes_length_filter, within_threshold).otherwise(False)


def _fits_whole(one: Column, other: Column, allowed: Column) -> Column:
    return call_function("levenshtein", one, other, allowed) >= 0


def _prefix_or_suffix_exceeds_edits(texts: Column, allowed: Column) -> Column:
    """Return true only if the texts' prefixes or suffixes alone need more than `allowed` edits.

    Trimming equally many characters from the same side of both never increases their distance.
    The side with more unshared words is checked first, as it usually suffices to reject the pair.
    """
    affix_length = ceil(allowed * _END_CHARACTERS_PER_EDIT).cast("int")
    excess_length = (
        greatest(F.length(texts[0]), F.length(texts[1]), affix_length) - affix_length
    )

    def score_affixes(affixes: Column) -> Column:
        unshared_words = array_except(split(affixes[1], " "), split(affixes[0], " "))
        return struct(
            F.length(_join_words(unshared_words)).alias("own"), affixes.alias("texts")
        )

    def exceeds_threshold(scored: Column) -> Column:
        should_check = 2 * scored["own"] > allowed
        return should_check & (
            levenshtein(scored["texts"][0], scored["texts"][1]) > allowed
        )

    def check_affixes(trim_length: Column) -> Column:
        prefixes = transform(
            texts, lambda text: left(text, F.length(text) - trim_length)
        )
        suffixes = transform(texts, lambda text: substr(text, trim_length + 1))
        ranked_affixes = sort_array(
            transform(array(prefixes, suffixes), score_affixes), asc=False
        )
        return exists(ranked_affixes, exceeds_threshold)

    return let(excess_length, check_affixes)


def _join_words(words: Column) -> Column:
    """Concatenate the words, each followed by a space."""
    return array_join(array_append(words, ""), " ")


def _word_edit_cost(one: Column, other: Column) -> Column:
    """Return the edit distance of two words. An unpaired word costs its length plus a space."""
    edits = coalesce(levenshtein(one, other), F.length(coalesce(one, other)) + 1)
    return when(one == other, 0).otherwise(edits)


def _trim_common_affixes(pair: Column) -> Column:
    """Strip the common prefix and suffix of two different word arrays; return the shorter first."""

    def common_prefix_length(one: Column, other: Column) -> Column:
        return array_position(zip_with(one, other, equal_null), False).cast("int") - 1

    def trim(affix_lengths: Column) -> Column:
        common_length = least(
            affix_lengths[0] + affix_lengths[1], F.size(pair[0]), F.size(pair[1])
        )
        ordered = when(F.size(pair[0]) <= F.size(pair[1]), pair).otherwise(
            reverse(pair)
        )
        return transform(
            ordered,
            lambda words: F.slice(
                words, affix_lengths[0] + 1, F.size(words) - common_length
            ),
        )

    prefix_length = common_prefix_length(pair[0], pair[1])
    suffix_length = common_prefix_length(reverse(pair[0]), reverse(pair[1]))
    return let(array(prefix_length, suffix_length), trim)


def _is_within_edits_chunked(pair: Column, size: int, allowed: Column) -> Column:
    """Return whether `allowed` edits suffice, aligning the first array in `size`-word chunks."""
    one, other = pair[0], pair[1]
    nearby_lengths = sorted(
        range(size + _NEARBY_WORDS + 1), key=lambda length: abs(length - size)
    )

    def slice_text(words: Column, start: Column, end: Column) -> Column:
        return _join_words(F.slice(words, start + 1, end - start))

    def align_chunk(state: Column, start: Column) -> Column:
        other_start = state["place"]
        budget = state["left"]
        end = start + size

        def next_words_match(length: Column) -> Column:
            return all_of(
                get(one, end + n) == get(other, other_start + length + n)
                for n in (0, 1)
            )

        def advance_state(other_end: Column) -> Column:
            chunks = slice_text(one, start, end), slice_text(
                other, other_start, other_end
            )
            distance = call_function("levenshtein", *chunks, budget)
            # Spark returns -1 once `budget` is exceeded, which pmod maps to `budget + 1`.
            edits = when(chunks[0] == chunks[1], 0).otherwise(
                pmod(distance, budget + 2)
            )
            return struct(other_end.alias("place"), (budget - edits).alias("left"))

        matched_length = get(
            F.filter(expr(f"array{tuple(nearby_lengths)}"), next_words_match), 0
        )
        if size == CHUNK_WORDS:
            fallback_lengths = sequence(
                lit(0), least(F.size(other) - other_start, size + budget)
            )
            matched_length = coalesce(
                matched_length, get(F.filter(fallback_lengths, next_words_match), 0)
            )
        length = coalesce(
            when(next_words_match(lit(size)), size), matched_length, lit(size)
        )
        other_end = least(when(end < F.size(one), other_start + length), F.size(other))
        return when(budget >= 0, let(other_end, advance_state)).otherwise(state)

    chunk_starts = sequence(lit(0), greatest(F.size(one) - 1, lit(0)), lit(size))
    initial_state = struct(lit(0).alias("place"), allowed.alias("left"))
    return aggregate(chunk_starts, initial_state, align_chunk)["left"] >= 0
