"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    levenshtein,
    lit,
    raise_error,
    split,
    when,
)

from tests.build import make_df
from tests.compare import assert_rows_equal, get_physical_plan, rows_of
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    collect_records,
)
from tillstream.llm import edit_distance, line_dedup, linking
from tillstream.llm.edit_distance import is_within_edits
from tillstream.llm.frames import select_keyed_texts
from tillstream.llm.line_dedup import LineMatchConfig, dedup_lines, fingerprint_lines
from tillstream.schemas import INT, STRING, build_schema
from tillstream.session import overridden


def test_fingerprints_at_hamming_distance_three_share_a_join_key():
    routes = LineMatchConfig().masks_by_route()
    masks = [mask for route_masks in routes.values() for mask in route_masks]
    assert (len(routes), len(masks)) == (6, 20)
    assert LineMatchConfig().masks_by_route(10**9) == {mask: [mask] for mask in masks}
    assert all(
        mask & route == route
        for route, route_masks in routes.items()
        for mask in route_masks
    )
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_fingerprint_matches_weighted_simhash(spark):
    texts = {
        n: random_text(n, num_words, "abc")
        for n, num_words in enumerate([1, 2, 7, 300, 20_000])
    }
    docs = make_documents_df(spark, texts)
    words = docs.select("doc_id", explode(split("text", " "))).distinct()
    weight_expr = "least(greatest(length(col) - 2, 1), 4)"
    features = words.selectExpr("doc_id", weight_expr, "xxhash64(col)")
    votes = {doc_id: [0] * 64 for doc_id in texts}
    for doc_id, weight, word_hash in rows_of(features):
        for bit in range(64):
            votes[doc_id][bit] += weight if word_hash >> bit & 1 else -weight
    for doc_id, fingerprint in collect_by_id(
        fingerprint_lines(select_keyed_texts(docs)), "fingerprint"
    ).items():
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            vote > 0 for vote in votes[doc_id]
        ]


def test_fingerprint_is_independent_of_word_order(spark):
    words = random_text(0, 3000).split()
    docs = make_documents_df(
        spark, {n: " ".join(words[n:] + words[:n]) for n in (0, 20, 100, 300)}
    )
    assert (
        len(
            set(
                collect_by_id(
                    fingerprint_lines(select_keyed_texts(docs)), "fingerprint"
                ).values()
            )
        )
        == 1
    )


def test_is_within_edits_is_exact_at_threshold(spark):
    rng = random.Random(1)
    pairs = [("a", "a b"), ("a b", "b"), ("a a", "a"), ("é😀", "e😀")]
    for seed in range(60):
        text = random_text(seed, rng.choice([2, 9, 70]), "abé")
        pairs.append(
            (text, apply_random_edits(text, seed, rng.randint(1, 1 + len(text) // 60)))
        )
    distances = [brute_force.edit_distance(*pair) for pair in pairs]
    rows = [
        (*pair, d - delta, delta)
        for pair, d in zip(pairs, distances)
        for delta in (0, 1)
        if d
    ]
    cases = make_df(
        spark, rows, build_schema(one=STRING, other=STRING, allowed=INT, less=INT)
    )
    within_limit = is_within_edits(col("one"), col("other"), col("allowed"))
    assert_rows_equal(cases.filter(within_limit != (col("less") == 0)), [])


def test_is_within_edits_is_exact_for_long_lines_with_block_and_distant_edits(spark):
    words = random_text(0, 1500).split()
    block = random_text(1, 600).split()
    variants = [
        [*words[:5], *block[:n], *words[5:-2], "changed", words[-1]] for n in (100, 600)
    ]
    variants += [
        [*words[:5], *words[5 + n : -2], "changed", words[-1]] for n in (100, 600)
    ]
    variants += [[*words[n:], *block[:n]] for n in (100, 600)]
    rows = [
        (" ".join(words), " ".join(variant), delta)
        for variant in variants
        for delta in (0, 1)
    ]
    cases = make_df(spark, rows, build_schema(one=STRING, other=STRING, less=INT))
    rows = rows_of(
        cases.withColumn("allowed", levenshtein("one", "other") - col("less"))
    )
    cases = make_df(
        spark, rows, build_schema(one=STRING, other=STRING, less=INT, allowed=INT)
    )
    within_limit = is_within_edits(col("one"), col("other"), col("allowed"))
    assert_rows_equal(
        cases.select("less", within_limit), [(0, True), (1, False)] * len(variants)
    )


def test_is_within_edits_is_exact_for_edits_around_common_substring(spark):
    rng, rows = random.Random(3), []
    for seed in range(200):
        common_text, sizes = random_text(seed, 50), rng.choice(
            [(20, 0), (0, 20), (20, 1), (9, 9)]
        )
        affixes = [
            [random_text(rng.random(), rng.randint(n // 2, n)) for n in sizes]
            for _ in (0, 1)
        ]
        pair = [
            f"{prefix} {common_text} {suffix}".strip() for prefix, suffix in affixes
        ]
        rows += [(*pair, delta) for delta in (0, 1)]
    cases = make_df(spark, rows, build_schema(one=STRING, other=STRING, less=INT))
    rows = rows_of(
        cases.withColumn("allowed", levenshtein("one", "other") - col("less"))
    )
    cases = make_df(
        spark, rows, build_schema(one=STRING, other=STRING, less=INT, allowed=INT)
    )
    within_limit = is_within_edits(col("one"), col("other"), col("allowed"))
    assert_rows_equal(cases.select("less", within_limit), [(0, True), (1, False)] * 200)


def test_rejects_dissimilar_prefix_or_suffix_without_computing_full_distance(
    spark, monkeypatch
):
    common_text = random_text(0, 100)
    left = random_text(1, 100)
    right = random_text(2, 100)
    rows = [
        (f"{left} {common_text} a", f"{right} {common_text} b"),
        (f"a {common_text} {left}", f"b {common_text} {right}"),
    ]
    cases = make_df(spark, rows, build_schema(one=STRING, other=STRING))
    error_expr = raise_error("the whole distance was computed").cast("boolean")
    monkeypatch.setattr(edit_distance, "_fits_whole", lambda *_: error_expr)
    within_limit = is_within_edits(col("one"), col("other"), lit(280))
    assert_rows_equal(cases.select(within_limit), [(False,)] * 2)


def test_is_within_edits_short_circuits_on_the_less_similar_end(spark, monkeypatch):
    common_text = random_text(0, 100)
    original_levenshtein = levenshtein
    line_parts = [
        (random_text(n, 28), "MARK", common_text, random_text(n + 2, 100))
        for n in (1, 2)
    ]
    rows = [tuple(" ".join(parts[::step]) for parts in line_parts) for step in (1, -1)]
    cases = make_df(spark, rows, build_schema(one=STRING, other=STRING))

    def guarded_levenshtein(left, right):
        error_expr = raise_error("the more alike end was measured")
        return when(left.contains(" MARK "), error_expr).otherwise(
            original_levenshtein(left, right)
        )

    monkeypatch.setattr(F, "levenshtein", guarded_levenshtein)
    within_limit = is_within_edits(col("one"), col("other"), lit(280))
    assert_rows_equal(cases.select(within_limit), [(False,)] * 2)


def test_is_within_edits_is_exact_for_long_lines_with_shuffled_prefix_or_suffix(spark):
    rng = random.Random(4)
    words = rng.choices(random_text(0, 30).split(), k=700)
    variants = [
        [*rng.sample(words[:n], n), *words[n:], "last"] for n in (100, 200, 700)
    ]
    variants += [["first", *words[:-n], *rng.sample(words[-n:], n)] for n in (100, 200)]
    rows = [
        (" ".join(words), " ".join(variant), delta)
        for variant in variants
        for delta in (0, 1)
    ]
    cases = make_df(spark, rows, build_schema(one=STRING, other=STRING, less=INT))
    rows = rows_of(
        cases.withColumn("allowed", levenshtein("one", "other") - col("less"))
    )
    cases = make_df(
        spark, rows, build_schema(one=STRING, other=STRING, less=INT, allowed=INT)
    )
    within_limit = is_within_edits(col("one"), col("other"), col("allowed"))
    assert_rows_equal(
        cases.select("less", within_limit), [(0, True), (1, False)] * len(variants)
    )


@pytest.mark.parametrize("chance_meetings", [64, 0])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, chance_meetings):
    monkeypatch.setattr(line_dedup, "_CHANCE_MEETINGS", chance_meetings)
    rng, lines = random.Random(2), []
    for cluster in range(6):
        lines.append(random_text(cluster, 12))
        for _ in range(14):
            lines.append(
                apply_random_edits(rng.choice(lines[15 * cluster :]), rng.random())
            )
    # The same words in another order have the same fingerprint, but are not similar.
    lines += [" ".join(reversed(line.split())) for line in lines[:20]]
    rng.shuffle(lines)
    docs = make_documents_df(
        spark, {n: "\n".join(lines[5 * n : 5 * n + 5]) for n in range(22)}
    )
    config = LineMatchConfig(blocks=8, differing_blocks=6)

    def is_similar(left, right):
        max_length = max(len(lines[left]), len(lines[right]))
        return 5 * brute_force.edit_distance(lines[left], lines[right]) <= max_length

    components = brute_force.connected_components(range(len(lines)), is_similar)
    removed = collect_by_id(dedup_lines(docs, config), "removed_lines")
    removed_ids = {
        5 * doc_id + index for doc_id, indices in removed.items() for index in indices
    }
    assert removed_ids == {
        line_id for line_id, root in components.items() if line_id != root
    }
    assert 40 < len(removed_ids) < len(lines) - 6


def test_default_config_finds_near_duplicates_down_to_similarity_threshold(spark):
    pairs = [
        ("house", "mouse"),
        ("cart", "chart"),
        ("read more", "réad more"),
        ("cat", "cut"),
    ]
    pairs += [("contact us now", "cantact as now"), ("next pages", "nxt page")]
    for seed in range(120):
        num_words, num_edits = [(5, 1), (12, 2), (27, 1), (27, 3), (27, 6), (50, 11)][
            seed % 6
        ]
        pairs.append(
            (
                random_text(seed, num_words),
                apply_random_edits(
                    random_text(seed, num_words), -seed - 1000, num_edits
                ),
            )
        )
    docs = make_documents_df(
        spark, {n: "\n".join(pair) for n, pair in enumerate(pairs)}
    )
    expected_matches = [
        5 * brute_force.edit_distance(*pair) <= max(map(len, pair)) for pair in pairs
    ]
    assert 80 < sum(expected_matches) < len(pairs)
    assert collect_by_id(dedup_lines(docs), "removed_lines") == {
        n: [1] if is_similar else [] for n, is_similar in enumerate(expected_matches)
    }


def test_distinguishes_long_lines_with_shared_vocabulary_from_near_duplicates(spark):
    words = random_text(0, 30).split()
    original, unrelated = (
        " ".join(random.Random(seed).choices(words, k=60_000)) for seed in (1, 2)
    )
    docs = make_documents_df(
        spark, {1: original, 2: unrelated, 3: apply_random_edits(original, 0, 900)}
    )
    assert collect_by_id(dedup_lines(docs), "removed_lines") == {1: [], 2: [], 3: [0]}


def test_removes_duplicate_of_long_line_with_added_prefix(spark):
    texts = {}
    for prefix_size in (20, 100, 300):
        texts[prefix_size] = random_text(prefix_size, 3000)
        texts[prefix_size + 1] = (
            f"{random_text(prefix_size + 1, prefix_size)} {texts[prefix_size]}"
        )
    removed = collect_by_id(
        dedup_lines(make_documents_df(spark, texts)), "removed_lines"
    )
    assert removed == {20: [], 21: [0], 100: [], 101: [0], 300: [], 301: [0]}


def test_joins_keys_in_multiple_passes_and_prunes_unalignable_pairs(spark, monkeypatch):
    texts, pair_counts, join_counts = {}, [], []
    for n in range(40):
        common_text, suffix, prefix = (
            random_text(3 * n + part, 40) for part in range(3)
        )
        line = f"{common_text} {suffix}"
        texts[n] = (
            f"{line}\n{prefix} {common_text}\n{random_text(-n - 1000, 12)} {line}"
        )
    original_with_contents = linking.with_contents
    original_shared_keys = line_dedup._shared_keys

    def make_counting_spy(counts, func):
        return lambda df, arg: (counts.append(df.count()), func(df, arg))[1]

    monkeypatch.setattr(
        linking, "with_contents", make_counting_spy(pair_counts, original_with_contents)
    )
    monkeypatch.setattr(
        line_dedup, "_shared_keys", make_counting_spy(join_counts, original_shared_keys)
    )
    points_per_task = 1000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(line_dedup, "_POINTS_PER_TASK", points_per_task)
    removed = collect_by_id(
        dedup_lines(make_documents_df(spark, texts)), "removed_lines"
    )
    assert removed == dict.fromkeys(texts, [2])
    assert sum(pair_counts) == len(texts)
    assert max(join_counts) < sum(join_counts) / 4


def test_groups_lines_with_common_substring_without_enumerating_all_pairs(
    spark, monkeypatch
):
    common_text, pair_counts = random_text(0, 24), []
    lines = {n: f"{random_text(n, 8 + n % 5)} {common_text}" for n in range(1, 241)}
    lines |= {n + 240: lines[n].replace(" ", "x ", 1) for n in range(1, 61)}
    docs = make_documents_df(spark, lines)
    pairs = docs.toDF("one", "a").join(
        docs.toDF("other", "b"), col("one") < col("other")
    )
    similar_pairs = pairs.filter(
        "5 * levenshtein(a, b) <= greatest(length(a), length(b))"
    )
    edges = {frozenset(pair) for pair in rows_of(similar_pairs.select("one", "other"))}
    components = brute_force.connected_components(
        list(lines), lambda *pair: frozenset(pair) in edges
    )
    original_with_contents = linking.with_contents

    def with_contents_spy(df, contents):
        pair_counts.append(df.count())
        return original_with_contents(df, contents)

    monkeypatch.setattr(linking, "with_contents", with_contents_spy)
    removed = collect_by_id(dedup_lines(docs), "removed_lines")
    assert removed == {n: [] if root == n else [0] for n, root in components.items()}
    assert 100 < len(set(components.values())) < 220
    assert sum(pair_counts) < 20 * len(lines)


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 30_000)
    rows = [
        (7, "Hello, World!\n\n---\nhello\tworld\r\n---\nown words"),
        *[(8, "HELLO WORLD\nrepeated row")] * 2,
        (None, "hello world"),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{apply_random_edits(long_text, 0, 3)}\nafter the long line"),
    ]
    conflicting_columns = dict.fromkeys(
        ["line", "node", "version", "removed_lines"], lit("own")
    )
    result = dedup_lines(
        make_documents_df(spark, rows).withColumns(conflicting_columns)
    )
    assert_rows_equal(
        result.select("doc_id", "text", "removed_lines", "version"),
        [
            (7, "Hello, World!\n\n---\n---\nown words", [3], "own"),
            *[(8, "repeated row", [0], "own")] * 2,
            *((doc_id, text, [], "own") for doc_id, text in rows[3:7]),
            (4, "after the long line", [0], "own"),
        ],
    )


def test_empty_input_returns_no_rows_and_plans_have_no_python_udfs(spark, monkeypatch):
    docs, plans = make_documents_df(spark, []), []
    original_write = type(docs).write.fget
    write_spy = property(
        lambda df: (plans.append(get_physical_plan(df)), original_write(df))[1]
    )
    monkeypatch.setattr(type(docs), "write", write_spy)
    assert_rows_equal(dedup_lines(docs), [])
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow")
    )


def test_self_join_reuses_shuffle_exchange(spark, monkeypatch):
    docs = make_documents_df(spark, {1: random_text(1)})
    plans = []
    original_write = type(docs).write.fget
    write_spy = property(
        lambda df: (plans.append(get_physical_plan(df)), original_write(df))[1]
    )
    monkeypatch.setattr(type(docs), "write", write_spy)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        dedup_lines(docs)
    join_plans = [plan for plan in plans if "ShuffledHashJoin LeftSemi" in plan]
    assert len(join_plans) == 6 and all("ReusedExchange" in plan for plan in join_plans)
