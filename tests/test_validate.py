"""Tests for per-target validation rules and the contents of the reject table."""

import pytest

from tests.build import make_messages_df, make_payload
from tests.compare import assert_rows_equal
from tillstream.operators.decode import try_decode
from tillstream.operators.validate import (
    ALL_TARGETS,
    refusal,
    rejects,
    clear_accepted_payloads,
)


def test_each_target_enforces_only_its_own_key_and_length_constraints(spark):
    payloads = [
        make_payload(product_category="😀" * 255),
        make_payload("", product_category=""),
        make_payload(None),
        make_payload(transaction_date=None, product_category=None),
        make_payload(product_category=None),
        make_payload(product_name="x" * 256),
        make_payload(None, product_category=" " * 256),
    ]
    rejected = rejects(try_decode(make_messages_df(spark, payloads)), ALL_TARGETS)
    assert_rows_equal(
        rejected.select("msg_offset", "target", "reason"),
        [
            (2, "transactions", "missing_id"),
            (2, "search_index", "missing_id"),
            (3, "totals", "missing_date"),
            (4, "totals", "missing_category"),
            (5, "transactions", "text_too_long"),
            (6, "transactions", "missing_id"),
            (6, "totals", "text_too_long"),
            (6, "search_index", "missing_id"),
        ],
    )


def test_undecodable_messages_keep_raw_bytes_and_json_null_is_dropped(spark):
    # The bytes are corrupted on purpose.
    payloads = [b"\xff{", None, "null", '{"productPrice": "x"}', make_payload()]
    decoded = clear_accepted_payloads(
        try_decode(make_messages_df(spark, payloads)), ALL_TARGETS
    )
    assert_rows_equal(
        rejects(decoded, ALL_TARGETS).select(
            "target", "reason", "field_name", "msg_value"
        ),
        [
            ("decoder", "malformed", None, b"\xff{"),
            ("decoder", "tombstone", None, None),
            ("decoder", "bad_field", "productPrice", b'{"productPrice": "x"}'),
        ],
    )


def test_unknown_target_raises_value_error(spark):
    with pytest.raises(ValueError, match="Unknown target"):
        refusal("warehouse")
