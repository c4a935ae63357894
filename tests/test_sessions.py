"""Sessionization on made-up event series, checked against a brute-force
per-user scan, with the edge cases the rules name."""

import datetime as dt
import random

from lakegate.operators import sessions

T0 = dt.datetime(2025, 3, 1, 23, 50, 0)


def brute(rows, gap_s=1800):
    """Expected (gap_minutes, session_id) per transaction id, per-user scan."""
    out = {}
    by_user = {}
    for tid, user, ts in rows:
        if ts is not None:
            by_user.setdefault(user, []).append((ts, tid))
    for user, items in by_user.items():
        items.sort(key=lambda x: (x[0], x[1]))
        prev, session = None, 0
        for ts, tid in items:
            s = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() // 1)
            if prev is None or s - prev > gap_s:
                session += 1
            gap = None if prev is None else (s - prev) / 60
            out[tid] = (gap, session)
            prev = s
    return out


def made_up_rows():
    rows = [
        (1, 7, T0),
        (2, 7, T0 + dt.timedelta(minutes=30)),                     # exactly the gap: same session
        (3, 7, T0 + dt.timedelta(minutes=60, seconds=1)),          # one second more: new session
        (4, 7, T0 + dt.timedelta(minutes=60, seconds=1)),          # equal time: same session
        (5, 7, T0 + dt.timedelta(minutes=90, seconds=1, microseconds=999_999)),  # fraction ignored
        (6, None, T0), (7, None, T0 + dt.timedelta(hours=5)),      # null user is one user
        (8, 9, None),                                              # no time: dropped
        (9, 9, T0 + dt.timedelta(days=2)),
    ]
    rnd = random.Random(7)
    tid = 100
    for user in (11, 12, 13):
        t = T0
        for _ in range(300):
            t += dt.timedelta(seconds=rnd.choice([0, 1, 59, 600, 1799, 1800, 1801, 3600, 86400]))
            rows.append((tid, user, t))
            tid += 1
    return rows


def test_sessionize_and_gaps_match_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "transaction_id bigint, user_id bigint, transacted_at timestamp")
    want = brute(rows)
    for bucket, hot in ((60, None), (3600, None), (86400, None), (3600, 5), (86400, 2)):
        got_s = {r.transaction_id: r.session_id
                 for r in sessions.sessionize(df, bucket_seconds=bucket, hot_rows=hot).collect()}
        got_g = {r.transaction_id: r.gap_minutes
                 for r in sessions.event_gaps(df, bucket_seconds=bucket, hot_rows=hot).collect()}
        assert got_s == {k: v[1] for k, v in want.items()}
        assert got_g == {k: v[0] for k, v in want.items()}


def test_session_summary_counts(spark):
    rows = [(1, 5, T0, 10.0), (2, 5, T0 + dt.timedelta(minutes=10), -4.0),
            (3, 5, T0 + dt.timedelta(hours=2), None)]
    df = spark.createDataFrame(rows, "transaction_id bigint, user_id bigint, "
                                     "transacted_at timestamp, amount double")
    out = {(r.user_id, r.session_id): (r.events, r.session_revenue)
           for r in sessions.user_sessions(df).collect()}
    assert out == {(5, 1): (2, 6.0), (5, 2): (1, None)}
