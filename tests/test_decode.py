"""Test the rules for decoding payloads into transactions. The malformed payloads are synthetic."""

import datetime as dt
import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.build import START, make_messages_df, make_payload, make_purchase
from tests.compare import assert_rows_equal, get_physical_plan, rows_of
from tillstream.functions.json_text import skeleton
from tillstream.operators.decode import (
    decode,
    fail_on_violations,
    strict_violation_reason,
    try_decode,
)
from tillstream.schemas import TRANSACTION, TRANSACTION_COLUMNS


def decode_payloads(spark, payloads, *columns) -> dict:
    """Map each payload to its decoded column value, or to a tuple if several columns are given."""
    rows = sorted(
        rows_of(
            try_decode(make_messages_df(spark, payloads)).select("msg_offset", *columns)
        )
    )
    values = [row[1] if len(columns) == 1 else row[1:] for row in rows]
    return dict(zip(payloads, values, strict=True))


def decode_field_values(spark, field: str, column: str, literals) -> dict:
    """Map each JSON literal for a field to its decoded value, or to the outcome if decoding fails."""
    payloads = [f'{{"{field}": {literal}}}' for literal in literals]
    results = decode_payloads(spark, payloads, "outcome", column).values()
    values = [value if outcome == "decoded" else outcome for outcome, value in results]
    return dict(zip(literals, values, strict=True))


def test_valid_message_decodes_to_transaction_schema(spark):
    result_df = decode(make_messages_df(spark, [make_payload()])).select(
        *TRANSACTION_COLUMNS
    )
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in TRANSACTION
    ]
    assert_rows_equal(result_df, [tuple(make_purchase().values())])


def test_missing_and_null_fields_default_to_zero_if_numeric_else_null(spark):
    all_null_payload = make_payload(**dict.fromkeys(TRANSACTION_COLUMNS))
    result_df = decode(make_messages_df(spark, ["{}", all_null_payload])).select(
        *TRANSACTION_COLUMNS
    )
    assert_rows_equal(
        result_df,
        [(None, None, None, None, 0.0, 0, None, 0.0, None, None, None, None)] * 2,
    )


def test_payload_must_be_a_single_standard_json_object(spark):
    expected = {
        "{}": "decoded",
        ' \r\n\t{"currency" : "}"} \n': "decoded",
        '{"extra": {"totalAmount": "many", "deeper": [{}]}}': "decoded",
        None: "tombstone",
        "null": "dropped",
        " null\n": "dropped",
        **dict.fromkeys(
            ["[]", "[{}]", '"{}"', '"null"', "12", "-1.5e3", "true"], "not_object"
        ),
        **dict.fromkeys(
            ["", " ", "{", '{"currency": "EU', "nul", "null null"], "malformed"
        ),
        **dict.fromkeys(
            ["{}{}", "{} x", "{},{}", "{}]", '{},"end"]', "[1] }"], "malformed"
        ),
        **dict.fromkeys(
            ["{'a': 1}", "{a: 1}", "{1: 2}", '{"a": 1,}', "{} // note"], "malformed"
        ),
        **dict.fromkeys(
            ['{"a": NaN}', '{"a": -Infinity}', '{"a": 01}', '{"a": 1.}'], "malformed"
        ),
        **dict.fromkeys(
            ['{"a": +1}', '{"a": "\t"}', '{"a": "\\x"}', "\ufeff{}"], "malformed"
        ),
        **dict.fromkeys(
            [b'{"a": "\xff"}', b'{"a": "\xed\xa0\x80"}', b"{\0}\0"], "malformed"
        ),
    }
    assert decode_payloads(spark, expected, "outcome") == expected


def test_string_fields_preserve_scalars_verbatim(spark):
    scalar_literals = ["12", "-0", "1.50", "1E+3", "1e999", "9" * 50, "true", "false"]
    expected = {
        **{literal: literal for literal in scalar_literals},
        **{
            json.dumps(text): text
            for text in ["", " a ", "null", "1.50", "[1]", "{}", "a|b", "|"]
        },
        '"caf\\u00e9 \\"\\\\\\n\\ud83d\\ude00"': 'café "\\\n😀',
        json.dumps("x" * 70_000): "x" * 70_000,
        "null": None,
        **dict.fromkeys(["[]", '["a"]', "{}", '{"name": "a"}'], "bad_field"),
    }
    assert decode_field_values(spark, "customerId", "customer_id", expected) == expected


def test_amounts_accept_quoted_or_unquoted_finite_json_numbers(spark):
    invalid_literals = [
        '""',
        '" 1"',
        '"1,5"',
        '"1d"',
        '"+1"',
        '".5"',
        '"0x10"',
        '"NaN"',
        '"Infinity"',
    ]
    expected = {
        "2": 2.0,
        "100.0": 100.0,
        "35.160000000000004": 35.160000000000004,
        "0.00000001": 1e-8,
        "-2.5E-1": -0.25,
        "1" + "0" * 45: 1e45,
        '"2.5"': 2.5,
        '"1e2"': 100.0,
        **dict.fromkeys(
            [*invalid_literals, "1e999", '"1e999"', "true", "[1]", "{}"], "bad_field"
        ),
    }
    assert (
        decode_field_values(spark, "totalAmount", "total_amount", expected) == expected
    )


def test_quantities_truncate_toward_zero_and_must_fit_int32(spark):
    expected = {
        "2.9": 2,
        '"-2.9"': -2,
        "1e3": 1000,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        **dict.fromkeys(["2147483648", "-2147483649", '"two"', "false"], "bad_field"),
    }
    assert (
        decode_field_values(spark, "productQuantity", "product_quantity", expected)
        == expected
    )


def test_dates_accept_iso_strings_or_epoch_milliseconds(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
    one_ms = dt.timedelta(milliseconds=1)
    invalid_timestamps = [
        "2024-11-01",
        "2024-11-01 12:00:00",
        "2024-11-01T12:00",
        "2024-11-01T24:00:00",
        "2023-02-29T12:00:00",
        "2024-11-01T12:00:00.",
        "2024-11-01T12:00:00+01",
        "2024-11-01T12:00:00 UTC",
        "0001-01-01T00:00:00+0100",
        "",
    ]
    expected = {
        '"2024-11-01T12:00:00"': START,
        '"2024-11-01T12:00:00Z"': START,
        '"2024-11-01T17:30:00+05:30"': START,
        '"2024-11-01T04:00:00.001999999999-0800"': START + one_ms,
        '"1969-12-31T23:59:59.9999Z"': epoch - one_ms,
        "-1": epoch - one_ms,
        '"1"': epoch + one_ms,
        "253402300799999": dt.datetime(9999, 12, 31, 23, 59, 59, 999_000, dt.UTC),
        **dict.fromkeys(map(json.dumps, invalid_timestamps), "bad_field"),
        **dict.fromkeys(
            ["253402300800000", "9" * 30, "1000.0", "1e3", "true", "[]"], "bad_field"
        ),
    }
    assert (
        decode_field_values(spark, "transactionDate", "transaction_date", expected)
        == expected
    )


def test_keys_match_exactly_at_top_level_and_last_duplicate_wins(spark):
    expected = {
        '{"currency": "A", "currency": "B"}': ("decoded", "B"),
        '{"currency": {}, "currency": 1.0}': ("decoded", "1.0"),
        '{"currency": "A", "currency": null}': ("decoded", None),
        '{"\\u0063urrency": "A"}': ("decoded", "A"),
        '{"Currency": "A", "extra": {"currency": "B"}}': ("decoded", None),
    }
    assert decode_payloads(spark, expected, "outcome", "currency") == expected


def test_reports_alphabetically_first_invalid_field(spark):
    expected = {
        '{"transactionId": [], "totalAmount": "x"}': "totalAmount",
        '{"productPrice": "x", "productName": {}, "transactionDate": "x"}': "productName",
        "{}": None,
        "[]": None,
        '{"totalAmount": "x"} }': None,
    }
    assert decode_payloads(spark, expected, "field_name") == expected


def test_unselected_fields_are_still_validated(spark):
    result_df = try_decode(
        make_messages_df(spark, [make_payload(), make_payload(product_brand=[])]),
        ["currency"],
    )
    assert "product_brand" not in result_df.columns
    assert_rows_equal(
        result_df.select("outcome", "currency"),
        [("decoded", "EUR"), ("bad_field", "EUR")],
    )


@pytest.fixture(scope="module")
def damaged() -> list[str]:
    """Return fuzzed payloads, each with one or two random character edits."""
    rng = random.Random(1)
    payloads = set()
    while len(payloads) < 3000:
        payload = make_payload(
            product_name='a "b" \\ 1.0 é', customer_id=12.5, extra={"a": [1, "}"]}
        )
        payload = rng.choice([payload, make_payload()])
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload) + 1)
            suffix = payload[position + rng.randint(0, 2) :]
            payload = (
                payload[:position] + rng.choice(['"', "", *"\\{}[],:|-.0e \n"]) + suffix
            )
        payloads.add(payload)
    return sorted(payloads)


def test_skeleton_preserves_keys_types_and_syntax_errors(spark, damaged):
    def infer_field_types(text: str) -> list | None:
        try:
            members = json.loads(text, parse_int=float, object_pairs_hook=tuple)
        except ValueError:
            return None
        return [(name, type(value)) for name, value in members]

    valid_payload = '{"a": "b", "c": -12.5}'
    skeletons = decode_payloads(
        spark, [*damaged, valid_payload], skeleton(col("msg_value"))
    )
    assert skeletons[valid_payload] == '{"a":"", "c":1}'
    for payload, payload_skeleton in skeletons.items():
        assert infer_field_types(payload_skeleton) == infer_field_types(
            payload
        ), payload


def test_decoding_matches_stdlib_json_on_fuzzed_payloads(spark, damaged):
    actual = decode_payloads(spark, damaged, "outcome", "product_name", "customer_id")
    for payload, (outcome, *values) in actual.items():
        try:
            fields = json.loads(payload, parse_int=str, parse_float=str)
        except ValueError:
            assert outcome == "malformed", payload
            continue
        assert outcome in ("decoded", "bad_field"), payload
        if outcome == "decoded":
            assert values == [
                fields.get("productName"),
                fields.get("customerId"),
            ], payload


def test_strict_mode_also_rejects_unknown_fields(spark):
    expected = {
        make_payload(): None,
        "{}": None,
        "null": None,
        None: "tombstone",
        "{": "malformed",
        '{"Currency": null}': "unknown_field",
    }
    assert decode_payloads(spark, expected, strict_violation_reason()) == expected


def test_strict_mode_error_reports_partition_and_offset(spark):
    outcomes_df = fail_on_violations(
        try_decode(make_messages_df(spark, [make_payload(), "null", "{"]))
    )
    with pytest.raises(PySparkException, match="partition 0, offset 2: malformed"):
        outcomes_df.collect()


def test_filters_do_not_reparse_payload(spark, inbox):
    inbox.add(make_payload())
    filtered_df = decode(inbox.topic.read()).filter(
        "total_amount > 1 AND currency = 'EUR'"
    )
    assert (
        get_physical_plan(filtered_df).count("from_json(StructField(transactionId") == 1
    )
