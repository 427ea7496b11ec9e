"""Predefined corpus jobs over a data directory that stores each table as NAME.parquet."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_size,
    arrays_overlap,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillstream.llm import permutation_index
from tillstream.llm.jaccard_join import group_near_duplicates
from tillstream.llm.language_id import identify_languages, train_language_model
from tillstream.llm.line_dedup import dedup_lines
from tillstream.llm.merge_dropout import decode_pieces, encode_pieces
from tillstream.llm.packing import pack_pieces
from tillstream.llm.piece_vocabulary import PieceVocabulary
from tillstream.llm.quality import apply_quality_rules
from tillstream.llm.substring_dedup import dedup_substrings
from tillstream.llm.tokens import tokenize_into_pieces
from tillstream.llm.toxicity import score_toxicity, train_toxicity_model
from tillstream.sources.splits import spread_if_few_splits

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet table. If `spread` is set, repartition as needed to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    return spread_if_few_splits(df, path) if spread else df


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document's text."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents", spread=True))
    return deduped.select(
        "doc_id", "text", size("removed_lines").alias("n_removed_lines")
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by `every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % every == 0)
    return permutation_index.search(
        permutation_index.build_index(vectors), queries, k=5
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication stats and a hash of the remaining bytes for each document.

    Duplicates are 50-byte substrings that also occur in earlier documents.
    """
    deduped = dedup_substrings(read_table(spark, data_dir, "documents"), window=50)
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        (octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 20% `held_out` fold from training."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    held_out = _fold_id(5) == 0
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity 0.8 on 5-word shingles."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main quality metrics and the filter result for each document.

    `base_failed` flags documents that are too short or repetitive.
    """
    base_rules = array(lit("too_short"), lit("repeated_phrases"))
    return apply_quality_rules(
        read_table(spark, data_dir, "documents", spread=True)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and most toxic sentence.

    The labels of a 25% `held_out` fold are excluded from training.
    """
    docs = read_table(spark, data_dir, "documents", spread=True)
    held_out = _fold_id(4) == 2
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    sentence_scores = transform(
        "offending", lambda x: x.dropFields("number", "sentence")
    )
    max_score_pos = array_position(sentence_scores, array_max(sentence_scores))
    return score_toxicity(docs, model, TOXICITY_THRESHOLD).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("offending").alias("n_offending"),
        get("offending", max_score_pos.cast("int") - 1)["sentence"].alias(
            "worst_sentence"
        ),
    )


def dropout_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = 0
) -> DataFrame:
    """Encode each text with 10% BPE-dropout and check that the piece ids round-trip."""
    vocabulary = PieceVocabulary(model_path or _tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents", spread=True)
    ids = col("piece_ids")
    return encode_pieces(docs, vocabulary, dropout=0.1, seed=seed).select(
        "doc_id",
        ids,
        array_size(ids).alias("n_pieces"),
        decode_pieces(ids, vocabulary).eqNullSafe(col("text")).alias("lossless"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents", spread=True))


def build_packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    path = tokenizer_path or _tokenizer_file("word_bpe_49k.json")
    pieces = tokenize_into_pieces(docs, path, SEQUENCE_LENGTH, EOS_TOKEN_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
