"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from tests.build import make_history_df, make_purchase
from tests.compare import get_physical_plan
from tillstream import session
from tillstream.analytics.breakdowns import build_dashboard_cube
from tillstream.plans.catalog import JOBS
from tillstream.session import GROUP_ROWS_SETTING, overridden


def count_operators(plan: str, prefix: str) -> int:
    """Count the operators in a formatted plan whose names start with `prefix`."""
    return len(re.findall(rf"^\(\d+\) {prefix}", plan, re.MULTILINE))


def test_sales_totals_use_one_pruned_scan_and_one_shuffle(spark, data_dir):
    plan = get_physical_plan(JOBS["sales_totals_all_levels"](spark, data_dir))
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 1)
    assert "partial_sum" in plan
    assert (
        "PushedFilters: [IsNotNull(transaction_date), IsNotNull(product_category)]"
        in plan
    )
    assert (
        "struct<product_category:string,total_amount:double,transaction_date:timestamp>"
        in plan
    )


@pytest.mark.parametrize("name", ["offset_gaps", "consumer_lag", "delivery_audit"])
def test_offset_audits_prune_payload_column(spark, data_dir, name):
    assert "msg_value" not in get_physical_plan(JOBS[name](spark, data_dir))


def test_as_of_query_pushes_down_timestamp_filter(spark, data_dir):
    assert "LessThan(msg_time," in get_physical_plan(
        JOBS["transactions_as_of"](spark, data_dir)
    )


def test_search_preview_pushes_down_doc_id_filter(spark, data_dir):
    assert "PushedFilters: [In(doc_id" in get_physical_plan(
        JOBS["search_preview"](spark, data_dir)
    )


def test_cube_does_not_shuffle_customer_ids_per_grouping_set(spark, data_dir):
    plan = get_physical_plan(JOBS["sales_dashboard_cube"](spark, data_dir))
    [shuffle_keys] = re.findall(r"hashpartitioning\(rolled_up.*", plan)
    assert "customer_id" not in shuffle_keys


@pytest.mark.parametrize("rows", [300, 900])
def test_cube_partition_count_scales_with_row_count(spark, monkeypatch, rows):
    monkeypatch.setattr(session, "_TASK_ROWS", 16)
    cube_df = build_dashboard_cube(
        make_history_df(
            spark, [make_purchase(customer_id=f"c{n}") for n in range(rows)]
        )
    )
    assert re.findall(
        r"hashpartitioning\(customer_id#\d+, (\d+)\)", get_physical_plan(cube_df)
    ) == [str(rows)]


def test_infrequent_product_pairs_are_pruned_in_first_of_two_joins(spark, data_dir):
    plan = get_physical_plan(JOBS["products_bought_together"](spark, data_dir))
    first_condition, second_condition = re.findall(
        r"Join condition: .*heavy_days_a.*", plan
    )
    assert "heavy_days_b" in second_condition and "heavy_days_b" not in first_condition
    assert "heavy_days:array<map<int,bigint>>" in plan


def test_changelog_slice_totals_do_not_recompute_earlier_windows(spark, odd_data_dir):
    with overridden(spark, {GROUP_ROWS_SETTING: "14"}):
        plan = get_physical_plan(JOBS["running_total_changelog"](spark, odd_data_dir))
    assert count_operators(plan, "Window") <= 6


def test_decoding_uses_codegen_within_jit_method_size_limit(spark, data_dir, capsys):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        JOBS["decode_transactions"](spark, data_dir).explain("codegen")
    codegen_output = capsys.readouterr().out
    assert "Python" not in codegen_output
    # HotSpot interprets methods over 8000 bytes instead of JIT-compiling them.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000
