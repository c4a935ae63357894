"""Landing deliveries the test writes itself: round trips, replays, resumes
and manifests."""

import datetime as dt
import json
import os
import tempfile

import pytest
from lakegate.sources.jsonl import export_jsonl, read_jsonl
from lakegate.specs import ORDERS

CLOCK = dt.datetime(2025, 8, 1, 6, 0, 0)

# Made-up order lines: a repeated line, nulls, odd text and non-ASCII characters.
LINES = {
    "2025-02-03/orders-a.jsonl": [
        {"order_id": 1, "collector_id": 10, "shop_id": 1, "order_ts": "2025-02-03 10:00:00",
         "amount": 12.5, "status": "shipped"},
        {"order_id": 1, "collector_id": 10, "shop_id": 1, "order_ts": "2025-02-03 10:00:00",
         "amount": 12.5, "status": "shipped"},
        {"order_id": 2, "collector_id": None, "shop_id": 2, "order_ts": "", "amount": None,
         "status": " Completed "},
    ],
    "2025-02-04/orders-a.jsonl": [
        {"order_id": None, "collector_id": 11, "shop_id": 3, "order_ts": "N/A", "amount": 650.0,
         "status": "returned éè \"quoted\""},
    ],
}


@pytest.fixture()
def delivery():
    folder = tempfile.mkdtemp(prefix="delivery-")
    for name, rows in LINES.items():
        path = os.path.join(folder, "orders", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            for r in rows:
                fh.write(json.dumps(r, ensure_ascii=False) + "\n")
    return folder


def _raw(df):
    return sorted((tuple(r[c] for c in ORDERS.raw_columns) for r in df.collect()), key=repr)


def _expected():
    return sorted((tuple(r[c] for c in ORDERS.raw_columns) for rows in LINES.values()
                   for r in rows), key=repr)


def test_export_round_trip_with_explicit_nulls(spark, delivery):
    src = read_jsonl(spark, f"{delivery}/orders", ORDERS.raw_schema())
    assert src.count() == 4
    out = os.path.join(tempfile.mkdtemp(), "export")
    export_jsonl(src, out)
    export_jsonl(src, out)
    back = read_jsonl(spark, out, ORDERS.raw_schema())
    assert _raw(back) == _raw(src)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in os.listdir(out) if f.endswith(".json"))
    assert '"collector_id":null' in text and "é" in text


def _deliver(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.writelines(line + "\n" for line in lines)
