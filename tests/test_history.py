"""Load history, time travel, restore and compaction on a table the test
builds with several loads."""

import datetime as dt
import os
import tempfile

import pytest

from lakegate.sources import history
from lakegate.sources.tables import read_path

LOADS = [dt.datetime(2025, 2, d, 3, 0, 0) for d in (3, 4, 6)]


@pytest.fixture()
def loaded(spark):
    path = os.path.join(tempfile.mkdtemp(), "bronze")
    for i, t in enumerate(LOADS):
        rows = [(i * 10 + k, f"/landing/x/{i}-{k % 2}.jsonl", t) for k in range(i + 2)]
        spark.createDataFrame(rows, "id bigint, _source_file string, _loaded_at timestamp") \
            .write.mode("append").parquet(path)
    return path


def test_versions_and_time_travel(spark, loaded):
    t = read_path(spark, loaded)
    h = [tuple(r) for r in history.load_history(t).orderBy("version").collect()]
    assert h == [(0, LOADS[0], 2, 2), (1, LOADS[1], 3, 2), (2, LOADS[2], 4, 2)]
    assert history.read_as_of(t, 1).count() == 5
    assert history.latest_version_at(t, dt.datetime(2025, 2, 5)) == 1
    with pytest.raises(ValueError):
        history.read_as_of(t, 3)
    cmp = history.version_compare(t, 0, 2).collect()[0]
    assert tuple(cmp) == (0, 2, 2, 9, 7)


def test_restore_and_compact_keep_rows(spark, loaded):
    dest = os.path.join(tempfile.mkdtemp(), "restored")
    restored = history.restore(spark, loaded, 1, dest)
    assert restored.count() == 5
    assert read_path(spark, loaded).count() == 9
    h = [tuple(r) for r in history.load_history(restored).orderBy("version").collect()]
    assert h == [(0, LOADS[0], 2, 2), (1, LOADS[1], 3, 2)]
    with pytest.raises(ValueError):
        history.restore(spark, loaded, 1, loaded)
    before = history.table_detail(spark, loaded).collect()[0]
    compacted = history.compact(spark, loaded, os.path.join(tempfile.mkdtemp(), "c"))
    after = history.table_detail(spark, os.path.join(os.path.dirname(compacted.inputFiles()[0])))
    assert before.rows == 9 and after.collect()[0].num_files < before.num_files
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, read_path(spark, loaded).collect()))


def test_materialize_view_and_table(spark):
    from lakegate.sources.tables import materialize
    df = spark.createDataFrame([(1,), (2,)], "id bigint")
    materialize(df, "ids_view")
    assert spark.sql("SELECT sum(id) FROM ids_view").collect()[0][0] == 3
    stored = materialize(df, "ids_table", "table", tempfile.mkdtemp())
    assert stored.count() == 2 and spark.table("ids_table").count() == 2
    with pytest.raises(ValueError):
        materialize(df, "x", "table")
