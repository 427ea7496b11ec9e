"""Test the quality rules against reference counts computed in Python."""

import random

from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    random_text,
    collect_records,
    load_sample_texts,
    table,
)
from tillstream.llm import jobs
from tillstream.llm.__main__ import main
from tillstream.llm.quality import THRESHOLDS, Threshold, apply_quality_rules


def sentence(seed):
    return f"The {random_text(seed, 5)} of {random_text(seed + 0.5, 5)}"


def test_counts_match_reference_on_edge_case_texts(spark):
    rng = random.Random(5)
    fragments = [
        "a",
        "a",
        "b",
        "é😀",
        "#",
        "<>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
        " ",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        "a b " * 100_000,
        random_text(0, 50_000, "ab"),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    conflicting_columns = dict.fromkeys(["words", "n_words", "kept"], lit("own"))
    docs_df = make_documents_df(
        spark, [(None, text) for text in texts * 2]
    ).withColumns(conflicting_columns)
    records = collect_records(apply_quality_rules(docs_df))
    assert len(records) == 2 * len(texts)
    for row in records:
        assert brute_force.text_counts(row["text"]).items() <= row.items()
        assert (row["words"], row["kept"]) == ("own", False)


def test_each_rule_flags_its_violation_and_prose_passes(spark):
    lines = [sentence(n) for n in range(1, 9)]
    text = "\n".join(lines)
    cases = {
        "too_short": lines[0],
        "too_long": " ".join(map(sentence, range(1, 9000))),
        "word_length": text.replace("a", "a" * 40),
        "symbols": text.replace("a", "#"),
        "few_letters": text + "".join(f" {n}" for n in range(30)),
        "shouting": text.upper(),
        "few_stop_words": random_text(0, 80, "xyz"),
        "repeated_phrases": " ".join(lines * 2),
        "repeated_lines": text + "\nend" * 5,
        "bullets": "\n".join(f" • {line}" for line in lines),
        "ellipses": text.replace("\n", "...\n"),
    }
    docs_df = make_documents_df(spark, list(enumerate([*cases.values(), text])))
    failed_rules = collect_by_id(apply_quality_rules(docs_df), "failed_rules")
    assert [failed_rules[n] for n in sorted(failed_rules)] == [
        *([name] for name in cases),
        [],
    ]
    assert set(cases) == {rule.name for rule in THRESHOLDS}


def test_ratio_thresholds_are_inclusive(spark):
    rule = Threshold("symbols", "n_symbols", "n_words", least=0.07, most=0.29)
    docs_df = make_documents_df(
        spark, {n: "# " * n + "a " * (100 - n) for n in (6, 7, 29, 30)} | {0: None}
    )
    passed_by_id = collect_by_id(apply_quality_rules(docs_df, [rule]), "kept")
    assert passed_by_id == {0: True, 6: False, 7: True, 29: True, 30: False}
    assert_rows_equal(apply_quality_rules(docs_df.limit(0), []), [])


def test_plan_has_no_shuffle_explode_or_python_udf(spark, data_dir):
    plan = get_physical_plan(
        apply_quality_rules(jobs.read_table(spark, data_dir, "documents"))
    )
    assert not any(name in plan for name in ("Exchange", "Generate", "Python"))


def test_job_matches_reference_counts_and_labels(spark, data_dir):
    texts = load_sample_texts(data_dir)
    records = collect_records(jobs.quality_verdicts(spark, data_dir))
    for row in records:
        counts = brute_force.text_counts(texts[row["doc_id"]])
        assert counts.items() <= row.items()
        too_repetitive = 2 * counts["n_repeat_words"] > counts["n_words"]
        assert row["base_failed"] == (counts["n_words"] < 50 or too_repetitive)
    labels = {row["doc_id"]: row["quality"] == 1 for row in table(data_dir, "labels")}
    eval_records = [
        row for row in records if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in eval_records
    ) > 0.98 * len(eval_records)


def test_cli_writes_job_output(spark, data_dir, folder):
    main(["quality_verdicts", data_dir, f"{folder}/verdicts"])
    assert_rows_equal(
        spark.read.parquet(f"{folder}/verdicts"), jobs.quality_verdicts(spark, data_dir)
    )
