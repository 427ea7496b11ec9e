"""Test the CLI commands in-process, using the shared test SparkSession."""

import os
import signal

import pyarrow.parquet as pq
import pytest

from tests.build import (
    DAY_2,
    START,
    make_arrow_table,
    time_at,
    make_payload,
    make_purchase,
)
from tests.compare import assert_rows_equal
from tillstream.analytics.consumers import compute_lag
from tillstream.cli import commands, main
from tillstream.cli.parameters import parse_parameters
from tillstream.plans.catalog import JOBS
from tillstream.schemas import TRANSACTION
from tillstream.sinks.parquet_table import ParquetTable
from tillstream.sinks.tables import SALES_PER_DAY, SALES_PER_MONTH
from tillstream.sources.tables import OFFSET_COMMITS, OUTBOX
from tillstream.sources.topic import FolderTopic
from tillstream.streaming.alerts import PRICE_ALERTS
from tillstream.streaming.archive import read_archive
from tillstream.streaming.feed import read_updates
from tillstream.streaming.monitoring import TOPIC_HEALTH
from tillstream.streaming.takeover import OFFSETS_REACHED

CATCH_UP_ARGS = "--until-caught-up --interval 0"


@pytest.fixture
def saved(tmp_path):
    def write_input(rows, schema) -> str:
        pq.write_table(make_arrow_table(rows, schema), tmp_path / "input.parquet")
        return str(tmp_path / "input.parquet")

    return write_input


@pytest.fixture
def restored_signals():
    handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }
    yield
    for signum, handler in handlers.items():
        signal.signal(signum, handler)


def run(command_line: str) -> None:
    main(command_line.split())


def test_publish_stream_and_search(spark, saved, folder, capsys):
    late_evening_fields = {
        "transaction_date": time_at(hours=11),
        "product_price": 2.675,
    }
    outbox_path = saved(
        [
            make_purchase(txn_id, **late_evening_fields)
            for txn_id in ("first", "second")
        ],
        OUTBOX,
    )
    topic_args = f"--topic-folder {folder}/topic"
    run(f"publish {outbox_path} {topic_args} --unsent {folder}/unsent")
    run(f"stream {topic_args} --folder {folder} --time-zone Asia/Tokyo {CATCH_UP_ARGS}")
    assert_rows_equal(
        ParquetTable(spark, folder, SALES_PER_DAY).read(), [(DAY_2, 10.68)]
    )
    run(f"search --folder {folder} --where transaction_id='second' --metric n=count(*)")
    stdout = capsys.readouterr().out
    assert "second" in stdout and "first" not in stdout


@pytest.mark.usefixtures("restored_signals")
def test_stream_resumes_from_commits_records_offsets_and_stops_on_signal(
    spark, inbox, saved, folder, monkeypatch
):
    monkeypatch.setattr(
        commands, "log_report", lambda _: os.kill(os.getpid(), signal.SIGTERM)
    )
    inbox.add(make_payload(), make_payload(total_amount=1))
    commits_path = saved([("sales-loader", "shop", 0, 1, START)], OFFSET_COMMITS)
    path_args = f"--topic-folder {inbox.topic.path} --folder {folder}"
    run(f"stream {path_args} --commits {commits_path} --outputs sales_per_month")
    assert_rows_equal(
        ParquetTable(spark, folder, SALES_PER_MONTH).read(), [(2024, 11, 1.0)]
    )

    inbox.add(make_payload())
    lag_df = compute_lag(
        inbox.topic.read(), ParquetTable(spark, folder, OFFSETS_REACHED).read()
    )
    assert_rows_equal(lag_df, [("sales-loader", 0, 2, 3, 1, time_at(seconds=2))])


def test_backfill_is_idempotent(spark, inbox, saved, folder):
    history_path = saved([make_purchase("t1"), make_purchase("t2")], TRANSACTION)
    inbox.add(make_payload("t2", total_amount=5), make_payload("t2", total_amount=1))
    for _ in range(2):
        run(
            f"backfill {history_path} --topic-folder {inbox.topic.path} --folder {folder}"
        )
        assert_rows_equal(
            ParquetTable(spark, folder, SALES_PER_MONTH).read(), [(2024, 11, 11.0)]
        )


def test_auxiliary_streams_share_an_output_directory(spark, inbox, saved, folder):
    history_path = saved([make_purchase(product_price=1.0)] * 3, TRANSACTION)
    inbox.add(make_payload(), None)
    for command in ("live topic_health", f"prices {history_path}", "feed", "archive"):
        run(
            f"{command} --topic-folder {inbox.topic.path} --folder {folder} {CATCH_UP_ARGS}"
        )
    health_df = ParquetTable(spark, folder, TOPIC_HEALTH).read()
    assert_rows_equal(health_df.select("messages", "quarantined"), [(2, 1)])
    assert_rows_equal(
        ParquetTable(spark, folder, PRICE_ALERTS).read().select("finding"), [("high",)]
    )
    assert read_updates(FolderTopic(spark, f"{folder}/sales_totals")).count() == 3
    assert read_archive(spark, folder).count() == 2


@pytest.mark.parametrize(
    "job", ["quarantine_bad_messages", "merge_messages_into_history"]
)
def test_job_rerun_in_same_directory_is_idempotent(spark, odd_data_dir, folder, job):
    for run_name in ("first", "second"):
        run(
            f"run {job} {odd_data_dir} --output-dir {folder} --save {folder}/{run_name}"
        )
    first_df, second_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("first", "second")
    )
    assert_rows_equal(second_df.drop("action"), first_df.drop("action"))


def test_jobs_command_lists_every_job_with_description(capsys):
    run("jobs")
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == list(JOBS)
    assert all(line.endswith(".") for line in lines[1::2])
    assert "recommend_products(cut_off, count)" in lines


def test_parameter_types_are_inferred_from_defaults():
    def parse_values(job: str, **raw_params: str) -> list:
        return list(parse_parameters(JOBS[job], raw_params).values())

    assert parse_values("recommend_products", cut_off="2024-11-02", count="3") == [
        DAY_2,
        3,
    ]
    assert parse_values("transactions_as_of", moment="2024-11-01T12:00") == [START]
    assert parse_values("transactions_as_of", moment="2024-11-01T13:00+01:00") == [
        START
    ]
    assert parse_values("approx_amount_percentiles", percentiles="10,90") == [(10, 90)]


def test_job_applies_parameter_overrides(spark, odd_data_dir, folder):
    run(f"run search_preview {odd_data_dir} --set size=3 --save {folder}/page")
    assert spark.read.parquet(f"{folder}/page").count() == 3


@pytest.mark.parametrize(
    "line",
    [
        "stream --folder out",
        "stream --folder out --kafka a:1 --topic-folder in",
        "stream --folder out --kafka a:1 --time-zone Mars/Olympus",
        "stream --folder out --kafka a:1 --kafka-option failOnDataLoss",
        "run brand_share in --output-dir out",
        "run brand_share in --set colour=red",
        "run brand_share in --set count=many",
    ],
)
def test_invalid_options_fail_fast(line):
    with pytest.raises(SystemExit):
        run(line)
