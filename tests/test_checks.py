"""Check semantics on small hand-built tables: thresholds, null handling,
empty inputs and the reconcile rules."""

from lakegate.quality import checks as c
from lakegate.quality.reconcile import counts_reconcile


def _ids(spark, values, name="id"):
    return spark.createDataFrame([(v,) for v in values], f"{name} bigint")


def test_duplicate_keys_ignore_nulls(spark):
    df = _ids(spark, [1, 1, 2, None, None, 3, 3, 3])
    got = sorted((r.id, r.n_records) for r in c.duplicate_keys(df, "id").collect())
    assert got == [(1, 2), (3, 3)]


def test_key_verdicts(spark):
    df = _ids(spark, [1, 1, None, 2])
    v = {r.check_name: (r.status, r.failures) for r in c.key_verdicts(df, "t", "id").collect()}
    assert v == {"unique": ("fail", 1), "not_null": ("fail", 1)}


def test_relationship_thresholds_are_strict(spark):
    parent = _ids(spark, [1])
    sev = c.Severity(0, 150)
    for n, status in ((0, "pass"), (1, "warn"), (150, "warn"), (151, "fail")):
        child = _ids(spark, [1, None] + [99] * n)
        row = c.relationship_verdict(child, "orders", "id", parent, "id", sev).collect()[0]
        assert (row.failures, row.status) == (n, status)


def test_orphan_rate(spark):
    parent = _ids(spark, [1, 2])
    child = _ids(spark, [1, 2, None, 7, 7, 8] + [1] * 94)   # 3 orphans of 100 rows
    row = c.orphan_rate(child, "id", parent, "id", 1.5).collect()
    assert [(r.orphan_rows, r.total_rows, r.orphan_pct, r.max_orphan_pct) for r in row] == \
        [(3, 100, 3.0, 1.5)]
    assert c.orphan_rate(child, "id", parent, "id", 3.0).count() == 0   # strictly above
    empty = spark.createDataFrame([], "id bigint")
    assert c.orphan_rate(empty, "id", parent, "id", 0.0).count() == 0


def test_orphan_rate_rounds_half_up(spark):
    parent = _ids(spark, [1])
    child = _ids(spark, [2] + [1] * 15)   # 1/16 = 6.25%
    row = c.orphan_rate(child, "id", parent, "id", 1.0).collect()[0]
    assert row.orphan_pct == 6.25
    child3 = _ids(spark, [2] + [1] * 7999)   # 0.0125%
    assert c.orphan_rate(child3, "id", parent, "id", 0.0).collect()[0].orphan_pct == 0.013


def test_row_count_bounds_inclusive(spark):
    df = _ids(spark, list(range(10)))
    assert c.row_count_outside(df, 10, 20).count() == 0
    assert c.row_count_outside(df, 0, 10).count() == 0
    assert [tuple(r) for r in c.row_count_outside(df, 11, 20).collect()] == [(10, 11, 20)]


def test_accepted_values_and_range(spark):
    df = spark.createDataFrame([(1,), (6,), (6,), (0,), (None,), (5,)], "rating int")
    got = sorted(tuple(r) for r in c.values_not_accepted(df, "rating", [1, 2, 3, 4, 5]).collect())
    assert got == [(0, 1), (6, 2)]
    s = spark.createDataFrame([(1.0,), (-0.01,), (None,), (0.0,)], "v double")
    assert [r.v for r in c.outside_range(s, "v", 0).collect()] == [-0.01]


def test_sums_differ(spark):
    a = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    b = spark.createDataFrame([(3.005,)], "y double")
    assert c.sums_differ(a, "x", b, "y").count() == 0
    b2 = spark.createDataFrame([(3.02,)], "y double")
    assert c.sums_differ(a, "x", b2, "y").count() == 1
    none = spark.createDataFrame([(None,)], "y double")
    assert c.sums_differ(a, "x", none, "y").count() == 0


def test_differing_amounts_null_rules(spark):
    pay = spark.createDataFrame([(1, 10, 5.0), (2, 11, None), (3, 12, None), (4, 13, 1.0),
                                 (5, 99, 1.0)], "payment_id bigint, order_id bigint, paid_amount double")
    orders = spark.createDataFrame([(10, 5.0), (11, 2.0), (12, None), (13, 2.0)],
                                   "order_id bigint, amount double")
    got = sorted(r.payment_id for r in c.differing_amounts(pay, orders).collect())
    assert got == [2, 4]


def test_reconcile_rules(spark):
    def t(n):
        return _ids(spark, list(range(n)))
    rows = {r.entity: (r.status, r.failures, r.ratio) for r in counts_reconcile([
        ("empty", t(5), t(0)), ("invented", t(3), t(4)), ("double", t(3), t(2)),
        ("fine", t(14), t(10)), ("exact", t(4), t(4))]).collect()}
    assert rows["empty"] == ("fail", 5, None)
    assert rows["invented"] == ("fail", 1, 0.75)
    assert rows["double"] == ("warn", 1, 1.5)
    assert rows["fine"] == ("pass", 0, 1.4)
    assert rows["exact"] == ("pass", 0, 1.0)


def test_reconcile_reports_an_entity_without_any_rows(spark):
    from lakegate.quality.reconcile import counts_reconcile
    none = spark.range(0)
    row, = counts_reconcile([("orders", none, none)]).collect()
    assert (row.entity, row.status, row.bronze_rows, row.silver_rows) == ("orders", "fail", 0, 0)
