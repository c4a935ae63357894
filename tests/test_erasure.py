"""Erasing collectors.  All handles and addresses are made up for the test."""

import datetime as dt

from lakegate.operators.refine import refine
from lakegate.plans.erasure import erase_collectors
from lakegate.sources.tables import overwrite, read_table, table_path
from lakegate.specs import COLLECTORS

FIRST, LATER = dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1)
ROWS = [(1, "ann", "ann@example.org", "CA", "2024-01-01", FIRST, "f1"),
        (1, "ann", "ann@example.net", "NY", "2024-01-01", LATER, "f2"),
        (2, "bo", None, "CA", "2024-02-01", FIRST, "f1"),
        (2, "bo", None, "CA", "2024-02-01", FIRST, "f1"),
        (None, "nobody", "n@example.org", None, None, FIRST, "f1")]


def _key(row):
    return tuple(map(str, row))


def test_erases_all_versions_from_both_layers(spark, tmp_path):
    warehouse = str(tmp_path)
    landed = spark.createDataFrame(ROWS, COLLECTORS.raw_schema().add("_loaded_at", "timestamp")
                                   .add("_source_file", "string"))
    overwrite(landed, table_path(warehouse, "bronze_collectors"))
    overwrite(refine(landed, COLLECTORS), table_path(warehouse, "silver_collectors"))
    asked = spark.createDataFrame([(1,), (1,), (77,), (None,)], "collector_id bigint")

    want = [(i, None, None, None, None, at, file) if i == 1 else (i, *rest, at, file)
            for i, *rest, at, file in ROWS]
    for _ in range(2):  # a second time changes nothing
        got = erase_collectors(spark, warehouse, asked).collect()
        assert sorted(map(tuple, got), key=_key) == sorted(want, key=_key)
    silver = {r.collector_id: r.handle for r in read_table(spark, warehouse, "silver_collectors").collect()}
    assert silver == {1: None, 2: "bo", None: "nobody"}
    assert not [f for f in tmp_path.rglob("*.parquet") if f.is_file() and b"ann@example" in f.read_bytes()]
