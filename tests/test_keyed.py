"""Merging into keyed tables, and the revenue mart kept up to date from changes."""

import datetime as dt
import os
import random
import tempfile

import pytest

from lakegate.plans import refresh as r
from lakegate.plans.layers import Marketplace
from lakegate.sources.keyed import KeyedTable
from lakegate.specs import MARKETPLACE


def files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_merge_rewrites_only_the_ranges_it_touches(spark):
    place = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(f"{place}/t", "id bigint, v string", "id", span=10)

    def merge(rows):
        table.stage(spark.createDataFrame(rows, table.schema), f"{place}/aside")
        table.place(spark, f"{place}/aside")

    merge([(k, "old") for k in range(-12, 35)] + [(None, "old")])
    before = files(table.path)
    merge([(12, "new"), (13, None), (40, "new")])
    after = files(table.path)
    assert {f.split("key_range=")[1].split("/")[0] for f in before ^ after} == {"1", "4"}
    merge([(None, "new")])
    assert {f.split("key_range=")[1].split("/")[0] for f in files(table.path) ^ after} == {"__HIVE_DEFAULT_PARTITION__"}
    table.place(spark, f"{place}/aside")  # again, as after a stop
    want = {k: "old" for k in range(-12, 35)} | {12: "new", 13: None, 40: "new", None: "new"}
    assert {x.id: x.v for x in table.read(spark).collect()} == want and table.read(spark).count() == len(want)


def test_a_merge_by_recency_leaves_newer_rows(spark):
    place = tempfile.mkdtemp(prefix="newer-")
    table = KeyedTable(f"{place}/t", "id bigint, v string, load int", "id", span=10)
    for rows in ([(1, "a", 2), (2, "a", 2), (None, "a", 2), (15, "a", 2)],
                 [(1, "b", 1), (2, "b", 3), (None, "b", 3), (3, "b", 1)]):
        table.stage(spark.createDataFrame(rows, table.schema), f"{place}/aside", ["load"])
        table.place(spark, f"{place}/aside")
    want = {(1, "a", 2), (2, "b", 3), (None, "b", 3), (3, "b", 1), (15, "a", 2)}
    got = [tuple(x) for x in table.read(spark).collect()]
    assert set(got) == want and len(got) == len(want)
    assert {x.id for x in table.staged(spark, f"{place}/aside").collect()} == {1, 2, 3, None}  # 15 lies in another range


def landed(spark, loads):
    """Landed orders and payments of some loads; the other feeds are empty."""
    given = {"orders": [], "payments": []}
    for day, (orders, payments) in enumerate(loads):
        stamp = (dt.datetime(2025, 3, 1 + day), f"f{day}")
        given["orders"] += [(*o, *stamp) for o in orders]
        given["payments"] += [(*p, *stamp) for p in payments]
    return Marketplace(spark, None, overrides={
        e.name: spark.createDataFrame(given.get(e.name, []), e.raw_schema().add("_loaded_at", "timestamp").add("_source_file", "string"))
        for e in MARKETPLACE})


def mart(rows):
    return sorted((tuple(x) for x in rows.collect()), key=repr)
