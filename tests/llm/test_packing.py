"""Test tokenization against the reference tokenizer, and packing against bounds and best fit."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.build import make_df
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    collect_records,
    load_sample_texts,
    tokenizer_file,
)
from tillstream.llm import jobs, packing, tokens
from tillstream.llm.bin_evolution import Island
from tillstream.llm.packing import GeneticSearchConfig, assemble_sequences, pack_pieces
from tillstream.schemas import LONG, build_schema

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    "It",
    "'s",
    "aß",
    *" .,\n",
    "\v",
    "\xa0",
    "\x1c",
    "é",
    "́",
    "ΑΣ",
    "42",
    "!?",
    "😀",
]


def make_lengths_df(spark, sizes):
    return make_df(spark, [(size,) for size in sizes], build_schema(length=LONG))


def make_triplet_sizes(n_bins):
    """Generate size triplets that exactly fill `n_bins` bins of 1000, a hard case for best fit."""
    rng, sizes = random.Random(7), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        sizes += [first, second, 1000 - first - second]
    return sizes


def expected_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 300)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 40)
    rng = random.Random(8)
    texts = [
        None,
        "",
        " ",
        "a " * 7,
        "a " * 8,
        "x<|endoftext|>y <|ENDOFTEXT|>",
        random_text(0, 20_000),
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(300)
    ]
    rows = [*enumerate(texts), *[(None, "no id")] * 2]
    docs_df = make_documents_df(spark, rows).withColumn("length", lit("own"))
    pieces_df = tokens.tokenize_into_pieces(docs_df, tokenizer_file(name), 8, 1)
    assert_rows_equal(pieces_df, list(expected_pieces(rows, name, 8)))


def test_crossover_yields_valid_packing_with_intact_donor_bin():
    sizes = np.array(make_triplet_sizes(40))
    island = Island(sizes, 1000, np.random.default_rng(0))
    receiver, donor = island.best_fit_decreasing(), np.arange(120) // 3
    assert receiver.max() + 1 == brute_force.best_fit_decreasing_bins(sizes, 1000)
    for _ in range(30):
        receiver = island.crossover(receiver, donor)
        loads = np.bincount(receiver, sizes)
        assert loads.min() > 0 and loads.max() <= 1000
        assert any(len(set(bins)) == 1 for bins in receiver.reshape(-1, 3))


def test_genetic_search_beats_best_fit_and_is_deterministic(spark):
    sizes = make_triplet_sizes(200)
    pieces_df = make_lengths_df(spark, sizes).withColumns(
        dict.fromkeys(["item", "offset"], lit("own"))
    )
    first_df, second_df = (
        pack_pieces(pieces_df, 1000, GeneticSearchConfig(pool_pieces=300))
        for _ in range(2)
    )
    records = collect_records(first_df)
    sequence_lengths = brute_force.sequence_lengths(records)
    assert sorted(row["length"] for row in records if row["item"] == "own") == sorted(
        sizes
    )
    assert max(sequence_lengths) <= 1000
    assert len(sequence_lengths) < 0.95 * brute_force.best_fit_decreasing_bins(
        sizes, 1000
    )
    assert_rows_equal(second_df, first_df)


def test_elite_migrates_to_next_island(spark):
    sizes = make_triplet_sizes(20)
    optimal_bins = [n // 3 for n in range(60)]
    rows = [
        (0, 0, sizes, optimal_bins, True),
        (0, 1, sizes, None, False),
        (0, 2, sizes, None, False),
    ]
    schema = "pool long, island int, sizes array<long>, bins array<long>, elite boolean"
    no_offspring_config = GeneticSearchConfig(children_per_epoch=0)
    result_df = packing._run_epoch(
        spark.createDataFrame(rows, schema), 1, 1000, no_offspring_config, 0
    )
    assert_rows_equal(
        result_df.filter("elite AND n_bins = 20").select("island"), [(0,), (1,)]
    )


def test_packing_handles_empty_input_and_full_pieces_and_rejects_invalid_lengths(spark):
    assert_rows_equal(pack_pieces(make_lengths_df(spark, []), 8), [])
    assert brute_force.sequence_lengths(
        collect_records(pack_pieces(make_lengths_df(spark, [8, 8]), 8))
    ) == [8, 8]
    for invalid_length in (None, 0, 9):
        with pytest.raises(Exception, match="length from 1 to 8"):
            pack_pieces(make_lengths_df(spark, [invalid_length]), 8)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = make_documents_df(spark, {n: random_text(n, n) for n in range(30)})
    packed_df = pack_pieces(
        tokens.tokenize_into_pieces(
            docs_df, tokenizer_file(WORD_TOKENIZER_FILE), 64, 1
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df))
    }
    for piece in collect_records(packed_df):
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert piece["doc_id"] in sequence["doc_ids"]
        assert len(sequence["ids"]) == 4 * sum(sequence["lengths"]) <= 4 * 64


def test_job_packs_sample_documents_near_optimally(spark, data_dir):
    result_df = jobs.packed_documents(spark, data_dir)
    pieces = expected_pieces(
        load_sample_texts(data_dir).items(), WORD_TOKENIZER_FILE, 4096
    )
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert_rows_equal(result_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = brute_force.sequence_lengths(collect_records(result_df))
    assert max(sequence_lengths) <= 4096
    assert len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2
