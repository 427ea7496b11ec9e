"""Test upserts into Parquet tables and an in-process database."""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import isnull

from tests.build import make_df
from tests.compare import assert_rows_equal, rows_of
from tillstream.schemas import LONG, STRING, build_schema
from tillstream.sinks.parquet_table import ParquetTable
from tillstream.sinks.tables import TableSpec

UNVERSIONED_SPEC = TableSpec("plain", build_schema(name=STRING, amount=LONG), ("name",))
VERSIONED_SPEC = replace(
    UNVERSIONED_SPEC, name="versioned", version=build_schema(arrived=LONG)
)


def upsert(spark, table, *rows, **options):
    table.upsert(make_df(spark, rows, table.spec.written), **options)


@pytest.mark.usefixtures("no_slow_readers")
def test_compaction_preserves_upserts_and_deletes(spark, folder):
    table = ParquetTable(spark, folder, UNVERSIONED_SPEC, max_folders=3)
    expected = {}
    for i in range(10):
        name = f"k{i % 4}"
        amount = None if i in (5, 6) else i
        upsert(spark, table, (name, amount), delete_if=isnull("amount"))
        expected[name] = amount
    assert_rows_equal(
        table.read(), [row for row in expected.items() if row[1] is not None]
    )
    assert len(list(Path(table.path).glob("*/_SUCCESS"))) <= 6


def test_snapshot_remains_readable_after_fifty_writes(spark, folder):
    table = ParquetTable(spark, folder, UNVERSIONED_SPEC)
    upsert(spark, table, ("a", -1))
    snapshot_df = table.read()
    for amount in range(50):
        upsert(spark, table, ("a", amount))
    assert_rows_equal(snapshot_df, [("a", -1)])


def test_files_from_previous_run_are_never_deleted(spark, folder):
    upsert(spark, ParquetTable(spark, folder, UNVERSIONED_SPEC), ("a", 1))
    previous_paths = set(Path(folder).rglob("*"))
    table = ParquetTable(spark, folder, UNVERSIONED_SPEC, max_folders=2)
    for amount in range(4):
        upsert(spark, table, ("a", amount))
    assert previous_paths <= set(Path(folder).rglob("*"))


def test_table_is_seeded_only_once(spark, folder):
    for amount in (1, 2):
        table = ParquetTable(spark, folder, UNVERSIONED_SPEC)
        table.seed(make_df(spark, [("a", amount)], UNVERSIONED_SPEC.written))
    assert_rows_equal(table.read(), [("a", 1)])


def test_table_tracks_last_batch_id_and_rejects_earlier_ids(spark, folder):
    table = ParquetTable(spark, folder, UNVERSIONED_SPEC)
    upsert(spark, table, ("a", 1), batch_id=5)
    assert table.ends_with_batch(5)
    assert not table.ends_with_batch(6)
    with pytest.raises(ValueError, match="ahead of the checkpoint"):
        table.ends_with_batch(0)


def test_reopening_table_with_different_schema_raises(spark, folder):
    ParquetTable(spark, folder, UNVERSIONED_SPEC)
    with pytest.raises(ValueError, match="was set up as"):
        ParquetTable(spark, folder, UNVERSIONED_SPEC.with_columns(extra=LONG))
