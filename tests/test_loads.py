"""Landing a feed whose format changes, and reading it as of any load."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakegate.sources import loads

CLOCK = dt.datetime(2025, 8, 1, 6)


@pytest.fixture
def place():
    return tempfile.mkdtemp(prefix="loads-")


def deliver(place, name, rows):
    os.makedirs(f"{place}/{name}/2025-08-01")
    with open(f"{place}/{name}/2025-08-01/a.jsonl", "w", encoding="utf-8") as f:
        f.writelines((row if isinstance(row, str) else json.dumps(row)) + "\n" for row in rows)
    return f"{place}/{name}"


def land_all(spark, place, deliveries):
    return [loads.land(spark, deliver(place, f"d{k}", rows), f"{place}/table", CLOCK + dt.timedelta(hours=k))
            for k, rows in enumerate(deliveries)]


def in_order(rows):
    return sorted(rows, key=lambda r: repr(sorted(r.items())))


def stored(spark, place, version=None):
    rows = loads.read_loads(spark, f"{place}/table", version).drop("_loaded_at", "_source_file", "load")
    return in_order(r.asDict() for r in rows.collect())


def test_every_delivery_is_kept_or_refused_whole(spark, place):
    got = land_all(spark, place, [
        [],
        [{"id": 1, "amount": 12}, {"id": 2, "amount": None}],
        [{"id": 3, "amount": 12.75}, "", {"id": 4, "amount": 3, "gone": None}],
        [{"id": 5, "amount": 1}, {"id": 6, "amount": "12.50 USD"}],
        [{"id": 7, "amount": 0.5, "channel": "web", "tags": ["a", {"b": 1}], "odd \"na`me": True}],
        [{"id": 8, "Amount": 1}], ["{not json"], ["[1, 2]"], [{"id": 9, "_loaded_at": "x"}],
        [{"id": 2**53 + 1, "amount": 2**53 + 1}],
        [{"id": 2**53 + 1, "channel": 5}],
    ])
    assert [(g.accepted, g.rows, g.problem) for g in got] == [
        (True, 0, None), (True, 2, None), (True, 2, None), (False, 0, "amount"), (True, 1, None), (False, 0, "Amount"),
        (False, 0, "(line)"), (False, 0, "(line)"), (False, 0, "_loaded_at"), (False, 0, "amount"), (True, 1, None)]
    new = {"channel": None, "tags": None, 'odd "na`me': None}
    assert stored(spark, place) == in_order([
        {"id": 1, "amount": 12.0, **new}, {"id": 2, "amount": None, **new}, {"id": 3, "amount": 12.75, **new},
        {"id": 4, "amount": 3.0, **new}, {"id": 2**53 + 1, "amount": None, **new, "channel": "5"},
        {"id": 7, "amount": 0.5, "channel": "web", "tags": '["a",{"b":1}]', 'odd "na`me': True}])
    assert stored(spark, place, 1) == in_order([{"amount": 12, "id": 1}, {"amount": None, "id": 2}])
    stamps = loads.read_loads(spark, f"{place}/table").select("load", "_loaded_at", "_source_file").distinct().collect()
    assert {(r.load, r._loaded_at.hour - 6, r._source_file.split("/")[-3]) for r in stamps} == {
        (1, 1, "d1"), (2, 2, "d2"), (3, 4, "d4"), (4, 10, "d10")}


def test_whole_numbers_that_a_double_would_change_stay(spark, place):
    got = land_all(spark, place, [[{"n": 2**60 + 1}], [{"n": 0.5}], [{"n": 7}]])
    assert [(g.accepted, g.problem) for g in got] == [(True, None), (False, "n"), (True, None)]
    assert stored(spark, place) == [{"n": 2**60 + 1}, {"n": 7}]


def test_a_refused_delivery_leaves_every_file_as_it_was(spark, place):
    def files():
        shown = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{place}/table/rows")
        visible = {r.f for r in loads.read_loads(spark, f"{place}/table").select(F.input_file_name().alias("f")).collect()}
        return visible, {(r.path, r.modificationTime) for r in shown.select("path", "modificationTime").collect()
                         if r.path.replace("file:", "") in {v.replace("file://", "") for v in visible}}
    land_all(spark, place, [[{"n": 1}]])
    before = files()
    assert not loads.land(spark, deliver(place, "bad", [{"n": "x"}]), f"{place}/table", CLOCK).accepted
    assert files() == before and stored(spark, place) == [{"n": 1}]


def test_earlier_versions_read_only_their_partitions(spark, place):
    land_all(spark, place, [[{"n": k}] * (k + 1) for k in range(4)])
    table = f"{place}/table"
    plan = loads.read_loads(spark, table, 2)._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "load" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [loads.rows_at(spark, table, v) for v in (0, 1, 2, 4)] == [0, 1, 3, 10]
    assert loads.version_at(spark, table, CLOCK + dt.timedelta(hours=1, minutes=5)) == 2
    assert loads.version_at(spark, table, CLOCK - dt.timedelta(hours=1)) is None
    for move in os.listdir(table):  # neither needs the rows
        assert move in ("rows", "loads")
    assert loads.read_loads(spark, table, 2).count() == 3
    with pytest.raises(ValueError):
        loads.read_loads(spark, table, 0)
