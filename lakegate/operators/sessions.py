"""Per-user event series: gaps, sessions and session summaries.

A window partitioned by user alone would send every row of a hot user (one
user may hold a large share of all transactions) to a single task and sort it
there.  These operators instead window over (user, time bucket): each bucket
is numbered and scanned independently, and a second, tiny window over the
per-bucket summaries (one row per user and bucket) carries the previous time
and the running session count across bucket edges.  The result is exactly
what a per-user scan would give, while the largest task holds one user-bucket
(an hour by default) instead of one user's whole history.  A user-day denser
than ``hot_rows`` rows gets finer power-of-two buckets, found by a partial
aggregate of rows per (user, day); only those few hot user-days are looked
up, by a broadcast join.

Times are compared in whole seconds (fractions dropped), so a gap of exactly
the limit stays in the session and equal times always share a session.  A
null user is a user of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.sql import compose

DEFAULT_BUCKET_SECONDS = 3600
# A user-day with more rows than this is split into finer, power-of-two
# second buckets so that no window task holds more than about this many rows.
DEFAULT_HOT_ROWS = 1_000_000
DAY = 86400

_PART = ["__uv", "__un", "__b"]
_USER = ["__uv", "__un"]


def _prepare(df: DataFrame, user: str, ts: str, bucket_seconds: int,
             hot_rows: int | None) -> DataFrame:
    d = (df.where(F.col(ts).isNotNull())
         .withColumn("__un", F.col(user).isNull())
         .withColumn("__uv", F.coalesce(F.col(user), F.lit(0).cast("bigint")))
         .withColumn("__s", F.unix_seconds(F.col(ts)))
         .withColumn("__day", F.floor(F.col("__s") / F.lit(DAY)) * F.lit(DAY)))
    width = F.lit(bucket_seconds)
    if hot_rows:
        per_day = (d.groupBy("__uv", "__un", "__day").agg(F.count(F.lit(1)).alias("__n"))
                   .where(F.col("__n") > hot_rows))
        fine = F.pow(F.lit(2), F.floor(F.log2(F.lit(float(DAY * hot_rows)) / F.col("__n"))))
        hot = per_day.select("__uv", "__un", "__day",
                             F.least(F.greatest(fine, F.lit(1.0)), F.lit(float(bucket_seconds)))
                             .cast("bigint").alias("__w"))
        # At most one hot user-day per ``hot_rows`` rows, so always small: a
        # broadcast spares the rows a shuffle, and the shuffle feeding both
        # branches is computed once.
        d = d.join(F.broadcast(hot), ["__uv", "__un", "__day"], "left")
        width = F.coalesce(F.col("__w"), width)
    return d.withColumn("__b", F.col("__day")
                        + F.floor((F.col("__s") - F.col("__day")) / width) * width)


def _scan(df: DataFrame, user: str, ts: str, tiebreak: str, gap_seconds: int,
          bucket_seconds: int, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Rows with ``__prev_s`` (whole seconds of the user's previous row) and
    ``session_id``."""
    d = _prepare(df, user, ts, bucket_seconds, hot_rows)
    w = Window.partitionBy(*_PART).orderBy(F.col(ts), F.col(tiebreak))
    d = d.withColumn("__in_prev", F.lag("__s").over(w))
    d = d.withColumn("__inner_start", (F.col("__in_prev").isNotNull()
                                       & (F.col("__s") - F.col("__in_prev") > gap_seconds)).cast("int"))
    d = d.withColumn("__run_inner", F.sum("__inner_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    stats = d.groupBy(*_PART).agg(F.min("__s").alias("__bmin"), F.max("__s").alias("__bmax"),
                                  F.sum("__inner_start").alias("__inner"))
    wb = Window.partitionBy(*_USER).orderBy("__b")
    stats = (stats.withColumn("__bprev", F.lag("__bmax").over(wb))
             .withColumn("__first_start", (F.col("__bprev").isNull()
                                           | (F.col("__bmin") - F.col("__bprev") > gap_seconds)).cast("int"))
             .withColumn("__offset", F.coalesce(
                 F.sum(F.col("__first_start") + F.col("__inner")).over(
                     wb.rowsBetween(Window.unboundedPreceding, -1)),
                 F.lit(0).cast("bigint")))
             .select(*_PART, "__bprev", "__first_start", "__offset"))

    d = d.join(stats, _PART)
    return (d.withColumn("__prev_s", F.coalesce(F.col("__in_prev"), F.col("__bprev")))
             .withColumn("session_id", (F.col("__offset") + F.col("__first_start")
                                        + F.col("__run_inner")).cast("bigint")))


def event_gaps(df: DataFrame, user: str = "user_id", ts: str = "transacted_at",
               tiebreak: str = "transaction_id",
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Minutes since the same user's previous event, in whole seconds / 60;
    null for each user's first event.  Rows without a time are dropped."""
    d = _scan(df, user, ts, tiebreak, 0, bucket_seconds, hot_rows)
    return d.select(tiebreak, user, ts,
                    ((F.col("__s") - F.col("__prev_s")) / F.lit(60.0)).alias("gap_minutes"))


def sessionize(df: DataFrame, user: str = "user_id", ts: str = "transacted_at",
               tiebreak: str = "transaction_id", gap_minutes: int = 30,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               keep: tuple[str, ...] = (),
               hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Session number per event: 1 for the user's first session, one more for
    every event more than ``gap_minutes`` after the previous distinct time."""
    d = _scan(df, user, ts, tiebreak, gap_minutes * 60, bucket_seconds, hot_rows)
    return d.select(tiebreak, user, ts, "session_id", *keep)


def session_summary(sessions: DataFrame, user: str = "user_id", ts: str = "transacted_at",
                    amount: str = "amount", with_end: bool = False) -> DataFrame:
    """Per (user, session): start time, event count and summed amount."""
    aggs = [F.min(ts).alias("session_start"), F.count(F.lit(1)).alias("events"),
            F.sum(amount).alias("session_revenue")]
    if with_end:
        aggs.append(F.max(ts).alias("session_end"))
    return sessions.groupBy(user, "session_id").agg(*aggs)


def user_sessions(transactions: DataFrame, gap_minutes: int = 30,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  with_end: bool = False) -> DataFrame:
    """Sessionize refined transactions and summarise each session."""
    s = sessionize(transactions, gap_minutes=gap_minutes, bucket_seconds=bucket_seconds,
                   keep=("amount",))
    return session_summary(s, with_end=with_end)


def user_activity(users: DataFrame, sessions: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per known user: sessions, events, spend, first and last seen and
    review score; users with no activity get zero counts and nulls.

    ``sessions`` must carry ``session_end`` (see ``user_sessions(with_end=True)``).
    Sessions are reduced to one row per user before meeting the user table.
    """
    per_user = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("events").alias("events"),
        F.sum("session_revenue").alias("spend"),
        F.min("session_start").alias("first_seen"),
        F.max("session_end").alias("last_seen"))
    u = users.select("user_id")
    out = (u.join(per_user, "user_id", "left")
           .join(scores.select("user_id", "weighted_rating"), "user_id", "left"))
    return out.select(
        "user_id",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        "spend", "first_seen", "last_seen", "weighted_rating")


_SESSIONIZED = """
WITH t AS (
  SELECT transaction_id, user_id, transacted_at, amount,
         epoch(date_trunc('second', transacted_at))::BIGINT AS s
  FROM stg_transactions WHERE transacted_at IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(s) OVER (PARTITION BY user_id ORDER BY transacted_at, transaction_id) IS NULL
                   OR s - lag(s) OVER (PARTITION BY user_id ORDER BY transacted_at, transaction_id) > 1800
                 THEN 1 ELSE 0 END AS new_session
  FROM t)
SELECT transaction_id, user_id, transacted_at, amount,
       sum(new_session) OVER (PARTITION BY user_id ORDER BY transacted_at, transaction_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS session_id
FROM g
"""

# Reference SQL over the refined transactions (see lakegate.sql.compose).
EVENT_GAPS_SQL = """
SELECT transaction_id, user_id, transacted_at,
       (epoch(date_trunc('second', transacted_at))
        - epoch(date_trunc('second', lag(transacted_at) OVER (
              PARTITION BY user_id ORDER BY transacted_at, transaction_id)))) / 60.0
         AS gap_minutes
FROM stg_transactions
WHERE transacted_at IS NOT NULL
"""

SESSIONIZE_EVENTS_SQL = compose(
    "SELECT transaction_id, user_id, transacted_at, session_id FROM sessionized",
    ("sessionized", _SESSIONIZED))

USER_SESSIONS_SQL = compose("""
SELECT user_id, session_id, min(transacted_at) AS session_start, count(*) AS events,
       sum(amount) AS session_revenue
FROM sessionized
GROUP BY user_id, session_id
""", ("sessionized", _SESSIONIZED))

USER_ACTIVITY_BODY_SQL = compose("""
SELECT u.user_id, coalesce(p.sessions, 0)::BIGINT AS sessions, coalesce(p.events, 0)::BIGINT AS events,
       p.spend, p.first_seen, p.last_seen, r.weighted_rating
FROM stg_users u
LEFT JOIN (SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS events,
                  sum(amount) AS spend, min(transacted_at) AS first_seen,
                  max(transacted_at) AS last_seen
           FROM sessionized WHERE user_id IS NOT NULL GROUP BY user_id) p ON u.user_id = p.user_id
LEFT JOIN review_scores r ON u.user_id = r.user_id
""", ("sessionized", _SESSIONIZED))
