"""Newest row per key against a brute-force scan, on random small tables with
null keys, null values, tied load times and repeated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakegate.operators.dedupe import latest_per_key

T0 = dt.datetime(2025, 2, 3)

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),                     # key
        st.integers(0, 2).map(lambda h: T0 + dt.timedelta(hours=h)),  # load time (ties)
        st.sampled_from(["/a/1.jsonl", "/a/2.jsonl"]),               # source file
        st.one_of(st.none(), st.integers(-2, 2)),                    # value
        st.one_of(st.none(), st.sampled_from(["x", "y", "Y", " y"])),  # text
    ),
    min_size=0, max_size=25)


def brute(rows):
    def rank(r):
        return (r[1], r[2], (r[3] is not None, r[3] or 0), (r[4] is not None, r[4] or ""))
    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return sorted(((r[0], r[3], r[4]) for r in best.values()), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows=rows_strategy)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, t timestamp, f string, v bigint, s string")
    out = latest_per_key(df, "k", ["t", "f"], ["k", "v", "s"])
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == brute(rows)
    again = latest_per_key(df.unionByName(df), "k", ["t", "f"], ["k", "v", "s"])
    assert sorted((tuple(r) for r in again.collect()), key=repr) == got
