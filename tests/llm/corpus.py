"""Test corpus helpers. All texts, insults and addresses in these tests are synthetic."""

import os
import random

import pyarrow.parquet as pq

from tests.build import make_df
from tillstream.schemas import LONG, STRING, build_schema

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=STRING)


def random_text(seed, num_words=60, alphabet="abcdefghiklmnoprstuvé"):
    """Generate space-separated random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits=1):
    """Apply `num_edits` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_words = [random_text(rng.random(), 1)]
        words[index : index + 1] = rng.choice(
            [new_words, [], [words[index], *new_words]]
        )
    return " ".join(words)


def make_documents_df(spark, texts):
    """Build a documents DataFrame from (ID, text) pairs or a dict of texts by ID."""
    return make_df(
        spark, texts.items() if isinstance(texts, dict) else texts, DOCUMENT_SCHEMA
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, column):
    return {row["doc_id"]: row[column] for row in collect_records(df)}


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_sample_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
