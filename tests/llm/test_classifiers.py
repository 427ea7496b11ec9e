"""Tests for the language and toxicity classifiers: held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import inline, lit

from tests.build import make_df
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    random_text,
    collect_records,
    table,
)
from tillstream.llm import jobs
from tillstream.llm.language_id import identify_languages, train_language_model
from tillstream.llm.toxicity import score_toxicity, train_toxicity_model
from tillstream.schemas import INT, LONG, STRING, build_schema

LABELLED_SCHEMA = build_schema(lang=STRING, text=STRING)
LABEL_SCHEMA = build_schema(doc_id=LONG, toxic=INT)
ALPHABETS = {"latin": "abcdefg", "other": "defghij", "greek": "αβγδεζ"}


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (lang, random_text(n, 50, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(9)
    ]
    rows += [(None, "abc"), ("latin", None), ("digits", "123")]
    return train_language_model(make_df(spark, rows, LABELLED_SCHEMA))


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in table(data_dir, "documents")}
    predictions = collect_records(jobs.predicted_languages(spark, data_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(labels) and len(is_correct) > len(labels) / 10
    assert np.mean(is_correct) > 0.98


def test_language_id_uses_full_text_and_is_undetermined_without_letters(
    spark, language_model
):
    mostly_greek = (
        f"{random_text(1, 20_000, 'abcdefg')} {random_text(2, 80_000, 'αβγδεζ')}"
    )
    cases = [
        ("ABBA", "latin"),
        ("hij", "other"),
        ("Γ", "greek"),
        (mostly_greek, "greek"),
    ]
    cases += [(text, "und") for text in (None, "", "", "12 ½ … 😀")]
    docs = make_documents_df(spark, [(None, text) for text, _ in cases]).withColumn(
        "score", lit("own")
    )
    result = identify_languages(docs, language_model)
    assert language_model.languages == ("greek", "latin", "other")
    assert_rows_equal(result.select("text", "lang_pred"), cases)
    assert all(
        (0.5 < row["score"] <= 1) != (row["lang_pred"] == "und")
        for row in collect_records(result)
    )


def test_filtering_on_language_score_evaluates_udf_once(spark, language_model):
    result = identify_languages(
        make_documents_df(spark, {1: "abc"}), language_model
    ).filter("score > 0.5")
    assert get_physical_plan(result).count(") ArrowEvalPython") == 1


def test_language_id_handles_ties_empty_input_and_language_limit(spark):
    docs = make_documents_df(spark, {1: "abc"})
    tied_examples = make_df(spark, [("b", "abc"), ("a", "abc")], LABELLED_SCHEMA)
    assert_rows_equal(
        identify_languages(docs, train_language_model(tied_examples)),
        [(1, "abc", "a", 0.5)],
    )
    empty_model = train_language_model(tied_examples.limit(0))
    assert_rows_equal(identify_languages(docs, empty_model), [(1, "abc", "und", 0.0)])
    assert_rows_equal(identify_languages(docs.limit(0), empty_model), [])
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(tied_examples, max_languages=1)


@pytest.fixture(scope="module")
def examples(spark):
    """Build training data where every fourth document has one variant of a synthetic insult."""
    texts = {
        n: ". ".join(
            random_text(f"{n}-{position}", 8)
            + f" snarglew{n % 7}" * (n % 4 == 0 and position == n % 5)
            for position in range(5)
        )
        for n in range(200)
    }
    labels = [(n, int(n % 4 == 0)) for n in texts] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    rows = [*texts.items(), (0, texts[0]), (None, "text"), (999, None)]
    return make_documents_df(spark, rows), make_df(spark, labels, LABEL_SCHEMA)


def test_learns_toxic_sentences_from_document_level_labels(spark, examples):
    clean_text = ". ".join(random_text(n, 8) for n in range(10))
    texts = {
        1: "All is well!\nYou “SNARGLEWORT”, é? Goodbye.",
        2: clean_text,
        3: None,
        4: "",
        5: "...",
    }
    texts[6] = f"{random_text(0, 100_000)}. Last of all, snarglew3"
    docs = make_documents_df(spark, [*texts.items(), (1, texts[1])]).withColumn(
        "score", lit("own")
    )
    result = score_toxicity(docs, train_toxicity_model(*examples))
    scores = collect_by_id(result, "score")
    assert min(scores[1], scores[6]) > 0.9 > 0.1 > scores[2] > 0
    assert scores[3] == scores[4] == scores[5] == 0
    assert_rows_equal(
        result.select("doc_id", inline("offending")).drop("score"),
        [*[(1, 1, "You “SNARGLEWORT”, é?")] * 2, (6, 1, "Last of all, snarglew3")],
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, examples):
    model = train_toxicity_model(*examples, max_examples=150, max_hits=100)
    docs = make_documents_df(spark, {1: "One snar. Two. Three snarg"})
    [row] = collect_records(score_toxicity(docs, model, min_score=0))
    assert [sentence["number"] for sentence in row["offending"]] == [0, 1, 2]
    non_toxic_prob = np.prod([1 - sentence["score"] for sentence in row["offending"]])
    assert row["score"] == pytest.approx(1 - non_toxic_prob)


def test_toxicity_is_near_zero_without_training_labels(spark, examples):
    docs, labels = examples
    model = train_toxicity_model(docs, labels.limit(0))
    assert max(collect_by_id(score_toxicity(docs, model), "score").values()) < 1e-6
    assert_rows_equal(score_toxicity(docs.limit(0), model), [])


def test_toxicity_per_class_recall_on_held_out_documents(spark, data_dir):
    large_data_dir = data_dir.removesuffix("sf0.01") + "sf0.1"
    # Exclude low-quality documents: they inherit the source text's label even if no insult remains.
    labels = {
        row["doc_id"]: row["toxic"]
        for row in table(large_data_dir, "labels")
        if row["quality"]
    }
    held_out_rows = [
        row
        for row in collect_records(jobs.toxicity_scores(spark, large_data_dir))
        if row["held_out"]
    ]
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in held_out_rows
            if labels.get(row["doc_id"]) == label
        ]
        assert np.mean(np.array(predictions) == label) > 0.95
