"""Tests for BPE-dropout: encoding parity with SentencePiece and round-trip decoding."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    random_text,
    collect_records,
    load_sample_texts,
    tokenizer_file,
)
from tillstream.llm import jobs, merge_dropout
from tillstream.llm.merge_dropout import decode_pieces, encode_pieces
from tillstream.llm.piece_vocabulary import PieceVocabulary

MODEL_FILE = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    "the",
    "ing",
    "tion",
    "a",
    " ",
    " ",
    "   ",
    "\n",
    "\t\0",
    "é",
    "梦",
    "🦜",
    "ﬁ",
    "<s>",
    "1",
]


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(tokenizer_file(MODEL_FILE))


@pytest.fixture(scope="module")
def texts(data_dir):
    rng = random.Random(6)
    edge_cases = [
        "",
        " ",
        " " * 300,
        "a" * 5000,
        random_text(0, 9000).replace(" ", ""),
        random_text(1, 40_000),
    ]
    edge_cases += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(200)
    ]
    return dict(
        enumerate([*edge_cases, *list(load_sample_texts(data_dir).values())[:100]])
    )


def test_encoding_without_dropout_matches_sentencepiece(spark, vocabulary, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL_FILE))
    actual = collect_by_id(
        encode_pieces(make_documents_df(spark, texts), vocabulary, dropout=0),
        "piece_ids",
    )
    assert actual == {doc_id: model.encode(text) for doc_id, text in texts.items()}


def test_higher_dropout_yields_more_pieces_and_round_trips(spark, vocabulary, texts):
    rows = [*texts.items(), (None, "▁ no▁id"), (None, "▁ no▁id"), (-1, None)]
    docs = make_documents_df(spark, rows).withColumn("piece_ids", lit("own"))
    piece_counts = []
    for dropout in (0, 0.1, 0.5, 1):
        encoded = encode_pieces(docs, vocabulary, dropout)
        assert_rows_equal(
            encoded.select("doc_id", decode_pieces(col("piece_ids"), vocabulary)), rows
        )
        piece_counts.append(encoded.agg(F.sum(array_size("piece_ids"))).first()[0])
    assert piece_counts == sorted(set(piece_counts))


def test_segmentation_depends_on_seed_and_document_but_not_partitioning(
    spark, vocabulary
):
    docs = make_documents_df(
        spark, dict.fromkeys(range(20), "the international organization " * 20)
    )
    first = collect_by_id(encode_pieces(docs, vocabulary, seed=1), "piece_ids")
    assert first == collect_by_id(
        encode_pieces(docs.repartition(3), vocabulary, seed=1), "piece_ids"
    )
    second = collect_by_id(encode_pieces(docs, vocabulary, seed=2), "piece_ids")
    assert len(set(map(tuple, [*first.values(), *second.values()]))) == 40


def test_single_merge_word_is_split_at_dropout_rate(spark, vocabulary):
    encoded = encode_pieces(
        make_documents_df(spark, {1: " ".join("a" * 20_000)}), vocabulary, dropout=0.3
    )
    assert len(collect_by_id(encoded, "piece_ids")[1]) / 20_000 == pytest.approx(
        1.3, abs=0.01
    )


def test_long_and_short_word_code_paths_produce_same_encoding(
    spark, vocabulary, texts, monkeypatch
):
    docs = make_documents_df(spark, texts)
    expected = collect_by_id(encode_pieces(docs, vocabulary, dropout=0.3), "piece_ids")
    monkeypatch.setattr(merge_dropout, "_PLACE_BITS", 0)
    assert (
        collect_by_id(encode_pieces(docs, vocabulary, dropout=0.3), "piece_ids")
        == expected
    )


def test_handles_invalid_piece_ids_and_empty_input(spark, vocabulary):
    ids = lit([1, None, -5, 10**6, *vocabulary.byte_ids[[0x41, 0xFF]].tolist()])
    assert_rows_equal(spark.range(1).select(decode_pieces(ids, vocabulary)), [("A�",)])
    assert_rows_equal(encode_pieces(make_documents_df(spark, []), vocabulary), [])


def test_job_encodes_each_document_once_and_losslessly(spark, data_dir):
    result = jobs.dropout_encodings(spark, data_dir)
    assert get_physical_plan(result).count("encode(") == 1
    assert [row["lossless"] for row in collect_records(result)] == [True] * len(
        load_sample_texts(data_dir)
    )
