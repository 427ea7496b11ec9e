"""Small synthetic input tables for tests, with many nulls, ties, duplicates and hot keys."""

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.build import START, make_arrow_table, time_at, make_message, make_payload
from tillstream.schemas import MESSAGE, TRANSACTION
from tillstream.sources import tables

MESSAGE_FILES = 3

# Values vary in case, whitespace and Unicode normalization; the last two sort differently in UTF-16.
_CATEGORIES = [
    "café",
    "café",
    "café",
    "cafe\u0301",
    "Café",
    "café ",
    "",
    "a|b",
    "～",
    "😀",
]
_NAMES = [
    "Copper kettle",
    "lantern, LANTERN",
    "oak-easel 2",
    ' "\\\n',
    "...",
    "  ",
    "😀" * 255,
]
# 1582-10-10 does not exist in the hybrid Julian/Gregorian calendar of legacy Java date classes.
_EXTREME_TIMESTAMPS = [
    "0001-01-02T00:00:00",
    "1582-10-10T12:00:00",
    "9999-12-30T23:59:59.999",
]
_MALFORMED_PAYLOADS = [
    None,
    "null",
    "",
    "{",
    "[]",
    "7",
    b"\xff",
    '{"totalAmount": "x"}',
    '{"currency": {}}',
]


def write(output_dir: Path) -> None:
    """Write all tables. The messages are spread over several files, out of arrival order."""
    rng = random.Random(7)
    history = [_random_stored_row(rng, f"t{i}") for i in range(600)]
    messages = _messages(rng)
    days = [time_at(days=day_offset).date() for day_offset in range(-50, 3, 3)]
    stale_totals = [None, 0.0, 12.5, 25.0]
    datasets = {
        "txn_history": (TRANSACTION, history),
        "outbox_records": (tables.OUTBOX, make_outbox_rows()),
        "index_documents": (tables.INDEX_DOCUMENTS, _random_documents(rng, history)),
        "delivery_reports": (tables.DELIVERY_REPORTS, reports()),
        "offset_commits": (tables.OFFSET_COMMITS, _random_commits(rng)),
        "stored_category_totals": (
            tables.CATEGORY_TOTALS,
            [
                (day, category, rng.choice(stale_totals))
                for day in days[1:]
                for category in ("café", "")
            ],
        ),
        "stored_day_totals": (
            tables.DAY_TOTALS,
            [(day, rng.choice(stale_totals)) for day in days],
        ),
        "stored_month_totals": (
            tables.MONTH_TOTALS,
            [(2024, 10, None), (2020, 1, 1.0)],
        ),
    }
    for name, (schema, rows) in datasets.items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    (output_dir / "txn_messages.parquet").mkdir()
    for part in range(MESSAGE_FILES):
        table = make_arrow_table(messages[part::MESSAGE_FILES], MESSAGE)
        pq.write_table(table, output_dir / "txn_messages.parquet" / f"{part}.parquet")


def make_outbox_rows() -> list[dict]:
    """Build pending purchases with duplicates, multiple versions per ID and fractional-cent prices."""
    rng = random.Random(8)
    rows = [
        _random_stored_row(rng, rng.choice([None, *"abcdefghij"])) for _ in range(80)
    ]
    for row, price in zip(
        rows, [0.125, 0.375, 2.675, 1.005, -0.125, 12.3456], strict=False
    ):
        row["product_price"] = price
    rows[0]["product_category"] = "x" * 256
    for row in rows:
        del row["total_amount"]
    return rows + rows[:10]


def reports() -> list[tuple]:
    """Build delivery reports, including duplicates and IDs for which every attempt failed."""
    rng = random.Random(9)
    failures = [
        (
            rng.choice([None, *"abcdefg"]),
            "topic",
            None,
            None,
            error,
            time_at(days=i % 2),
        )
        for i in range(10)
        for error in ("", "timed out", "Timed out")
    ]
    deliveries = [
        (rng.choice([None, "a", "t1"]), "topic", i % 5, 2**33 + i * 3, None, START)
        for i in range(-10, 300)
    ]
    return failures + deliveries + failures[:5] + deliveries[:5]


def _random_purchase(
    rng: random.Random, transaction_id: str | None, day_offset: int
) -> dict:
    price = rng.choice([0.25, 2.5, 2.5, 2.5, 7.5, 50.0, 150.125])
    quantity = rng.choice([1, 1, 2, 3, 0, -1])
    minutes = rng.choice([0, 0, 1, 9, 10, 30, 60, 91, 720])
    row = {
        "product_id": f"p{rng.choice([0, rng.randrange(8), rng.randrange(20)])}",
        "product_name": rng.choice(_NAMES),
        "product_category": rng.choice(_CATEGORIES),
        "product_price": price,
        "product_quantity": quantity,
        "product_brand": rng.choice("ABCDEFGa"),
        "total_amount": price * quantity + rng.choice([0, 0, 0, 0.004, -1]),
        "currency": rng.choice(["EUR", "EUR", "eur"]),
        "customer_id": rng.choice(["trade", "", f"c{rng.randrange(9)}"]),
        "transaction_date": time_at(
            days=day_offset, minutes=minutes, milliseconds=rng.choice([0, 0, -1])
        ),
        "payment_method": rng.choice(["card", "wallet", "Card"]),
    }
    with_nulls = {
        name: None if rng.random() < 0.05 else value for name, value in row.items()
    }
    return {"transaction_id": transaction_id, **with_nulls}


def _random_stored_row(rng: random.Random, transaction_id: str | None) -> dict:
    row = _random_purchase(
        rng, transaction_id, rng.choice([-400, -35, -7 * rng.randint(3, 16)])
    )
    if rng.random() < 0.02:
        column = rng.choice(["product_price", "total_amount"])
        row[column] = rng.choice([math.nan, math.inf, -math.inf])
    if row["transaction_date"] and rng.random() < 0.1:
        row["transaction_date"] += dt.timedelta(microseconds=999)
    return row


def _messages(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(400):
        transaction_id = rng.choice(
            [None, "t1", "t1", *(f"t{rng.randint(560, 680)}",) * 4]
        )
        row = _random_purchase(
            rng, transaction_id, rng.choice([0, 0, 0, 1, 29, -35, -20_000, 400])
        )
        if i % 50 == 49:
            row["transaction_date"] = _EXTREME_TIMESTAMPS[i % len(_EXTREME_TIMESTAMPS)]
        if i % 23 == 0:
            row[rng.choice(["product_category", "product_name"])] = "x" * 256
        if i % 97 == 50:
            row["coupon"] = {"totalAmount": [1]}
        value = (
            _MALFORMED_PAYLOADS[i // 31 % len(_MALFORMED_PAYLOADS)]
            if i % 31 == 30
            else make_payload(**row)
        )
        key = rng.choice([(transaction_id or "").encode()] * 8 + [None, b"\xff"])
        for attempt in range(rng.choice([1, 1, 2])):
            arrival_time = time_at(
                days=rng.choice([0, 0, 1.5, 30]), minutes=rng.choice([0, 1, 60])
            )
            metadata = {
                "msg_partition": rng.choice([0, 0, 0, 1, 3]),
                "msg_time": arrival_time,
            }
            rows.append(
                make_message(2**33 + 2 * i + attempt, value, msg_key=key, **metadata)
            )
    return rows


def _random_documents(rng: random.Random, history: list[dict]) -> list[tuple]:
    documents = [("orphan", make_payload("orphan")), ("t0", "{"), ("", json.dumps({}))]
    for row in history[100:]:
        date = row["transaction_date"]
        indexed_row = row | {
            "transaction_date": date and round(date.timestamp() * 1_000_000) // 1000
        }
        if rng.random() < 0.1:
            indexed_row |= {"currency": "EUR", "total_amount": 100.0}
        documents.append((row["transaction_id"], make_payload(**indexed_row)))
    return documents


def _random_commits(rng: random.Random) -> list[tuple]:
    return [
        (
            group,
            "topic",
            partition,
            2**33 + rng.randint(-50, 500),
            time_at(hours=rng.randrange(2)),
        )
        for group, partitions in {
            "sales-loader": [0, 1, 2],
            "Sales-loader": [3],
        }.items()
        for partition in partitions * 4
    ]
