"""Comparing two builds of a table, on small rows."""

from lakegate.quality.builds import compare_builds
from lakegate.sources.tables import read_table

ROW = "id bigint, name string, price decimal(10,2)"


def _compare(spark, folder, production, candidate):
    counts = compare_builds([("cards", "id")], {"cards": production}, {"cards": candidate}, str(folder))
    return {r.column_name: (r.only_production, r.only_candidate, r.changed) for r in counts.collect()}


def _builds(spark):
    production = spark.createDataFrame([(1, "a", None), (2, "b", None), (None, None, None), (4, None, None)], ROW)
    candidate = spark.createDataFrame([(1, "A", None), (None, "x", None), (3, "c", None), (4, None, None)], ROW)
    return production, candidate


def test_counts_rows_and_changed_values(spark, tmp_path):
    production, candidate = _builds(spark)
    assert _compare(spark, tmp_path, production, candidate) == {
        "id": (1, 1, 0), "name": (1, 1, 2), "price": (1, 1, 0)}
    written = {(r.production and r.production.name, r.candidate and r.candidate.name)
               for r in read_table(spark, str(tmp_path), "differing_cards").collect()}
    assert written == {("a", "A"), ("b", None), (None, "x"), (None, "c")}


def test_swapped_builds_swap_the_counts(spark, tmp_path):
    production, candidate = _builds(spark)
    extra = candidate.union(spark.createDataFrame([(9, "n", None)], ROW))
    there = _compare(spark, tmp_path / "there", production, extra)
    back = _compare(spark, tmp_path / "back", extra, production)
    assert back == {c: (new, lost, changed) for c, (lost, new, changed) in there.items()}


def test_equal_and_empty_builds_show_only_zeros(spark, tmp_path):
    production, _ = _builds(spark)
    for name, df in (("same", production), ("empty", production.limit(0))):
        assert set(_compare(spark, tmp_path / name, df, df).values()) == {(0, 0, 0)}


def test_a_column_of_one_build_is_null_in_the_other(spark, tmp_path):
    production, _ = _builds(spark)
    assert _compare(spark, tmp_path, production, production.drop("name"))["name"] == (0, 0, 2)
