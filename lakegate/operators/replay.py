"""Backfilling the incremental rated-revenue mart, as a daily schedule would
have built it.

A daily incremental run stores ``daily_revenue_rated``, and each later run
recomputes only the days at or after the greatest stored day ``M`` (from the
rows visible by then) and upserts them; earlier days keep their stored values
even when late rows arrive for them.  Replaying that schedule literally means
one Spark job per ingestion day (``replay_daily``), which is exact but slow
for long histories.

``backfill_daily`` computes the same final table in one distributed pass:

* per transaction, the version visible at the end of each ingestion day is
  the newest one ingested by then, so each day's newest version is valid
  from its ingestion day until the transaction's next ingestion day;
* the stored maximum after run ``D`` is the running maximum of the revenue
  days of all versions ingested by ``D`` (it never decreases);
* a day ``d`` is last recomputed by run ``D*(d)``, the first run after which
  the stored maximum exceeds ``d`` (or the last run), so each version feeds
  only the runs in its validity window up to ``D*(d)`` - usually one or two;
* review scores are rebuilt only for the (user, run) pairs those rows need,
  from the review versions valid at that run.

The null revenue day takes part like the smallest day: it is recomputed only
while the stored table has no dated row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.operators import marts
from lakegate.operators.dedupe import latest_per_key
from lakegate.operators.joins import broadcast_if_small
from lakegate.functions.parsing import parse_timestamp
from lakegate.specs import REVIEWS, TRANSACTIONS, USERS

NULL_DAY = "0001-01-01"
# Ingestion days are few (one per calendar day of history); the run calendar
# is broadcast only up to this many rows.
MAX_RUN_DAYS = 100_000


def _null_day():
    """Stand-in day for rows without a time: earlier than any real day."""
    return F.lit(NULL_DAY).cast("date")


def ingestion_days(frames: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Distinct calendar days of the ingestion columns of the given tables."""
    out = None
    for df, col in frames:
        d = df.select(F.to_date(col).alias("run_day")).distinct()
        out = d if out is None else out.unionByName(d)
    return out.distinct()


def _day_versions(raw: DataFrame, entity, payload: Sequence[str]) -> DataFrame:
    """Per key and ingestion day, the newest row of that day, with the key's
    next ingestion day (null for the last)."""
    key = entity.key
    staged = raw.withColumn("__iday", F.to_date(entity.load_col))
    winners = latest_per_key(staged, [key, "__iday"], entity.recency,
                             [key, "__iday"] + [c for c in payload if c != key])
    w = Window.partitionBy(F.col(key).isNull(), F.coalesce(F.col(key), F.lit(0))) \
        .orderBy("__iday")
    return winners.withColumn("__next", F.lead("__iday").over(w))


def _last_recompute(paired: DataFrame, runs: DataFrame) -> DataFrame:
    """For every revenue day (null as ``NULL_DAY``), the run ``D*`` after which
    the stored maximum first exceeds it; null when that never happens."""
    per_run = (paired.where(F.col("__day") != _null_day())
               .groupBy(F.col("__iday").alias("run_day")).agg(F.max("__day").alias("__mx")))
    w = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    maxima = (runs.join(per_run, "run_day", "left")
              .select("run_day", F.max("__mx").over(w).alias("__m"))
              .where(F.col("__m").isNotNull())
              .groupBy("__m").agg(F.min("run_day").alias("__first_run")))
    days = paired.select("__day").distinct()
    events = (maxima.select(F.col("__m").alias("__v"), F.lit(0).alias("__t"),
                            F.col("__first_run").alias("__run"))
              .unionByName(days.select(F.col("__day").alias("__v"), F.lit(1).alias("__t"),
                                       F.lit(None).cast("date").alias("__run"))))
    # Maxima equal to a day sort before it, so only strictly greater ones follow.
    after = Window.orderBy("__v", "__t").rowsBetween(1, Window.unboundedFollowing)
    return (events.select("__v", "__t", F.min("__run").over(after).alias("__dstar"))
            .where(F.col("__t") == 1)
            .select(F.col("__v").alias("__day"), "__dstar"))


def backfill_daily(transactions_raw: DataFrame, reviews_raw: DataFrame, users_raw: DataFrame,
                   rates: DataFrame) -> DataFrame:
    """The rated daily revenue table after replaying the incremental run once
    per ingestion day (see the module description)."""
    runs = ingestion_days([(transactions_raw, TRANSACTIONS.load_col),
                           (reviews_raw, REVIEWS.load_col), (users_raw, USERS.load_col)])
    last_run = runs.agg(F.max("run_day").alias("m")).collect()[0].m
    if last_run is None:
        return transactions_raw.sparkSession.createDataFrame(
            [], "revenue_date timestamp, orders bigint, gross_revenue double, "
                "avg_rating_that_day double")
    run_calendar = broadcast_if_small(runs, MAX_RUN_DAYS)

    tv = _day_versions(transactions_raw, TRANSACTIONS, TRANSACTIONS.raw_columns)
    typed = tv.select("transaction_id", "user_id", "currency", "amount", "__iday", "__next",
                      parse_timestamp("transacted_at").alias("transacted_at"))
    rate = broadcast_if_small(rates.select("currency", "rate_to_usd"), marts.RATE_SHEET_MAX_ROWS)
    paired = (typed.join(rate, "currency")
              .withColumn("amount_usd", F.col("amount") * F.col("rate_to_usd"))
              .withColumn("__day", F.coalesce(F.to_date("transacted_at"), _null_day())))
    # Used three times below: cut its lineage once (reliable checkpoint under
    # the session's shared checkpoint folder).
    paired = paired.checkpoint()

    dstar = broadcast_if_small(_last_recompute(paired, runs), MAX_RUN_DAYS)
    end = F.least(F.coalesce(F.date_sub("__next", 1), F.lit(last_run)),
                  F.coalesce(F.col("__dstar"), F.lit(last_run)))
    feeds = (paired.join(dstar, "__day")
             .where(F.col("__iday") <= end)
             .withColumn("run_day", F.explode(F.sequence(F.col("__iday"), end)))
             .join(run_calendar, "run_day", "left_semi"))

    needed = feeds.where(F.col("user_id").isNotNull()).select("user_id", "run_day").distinct()
    rv = _day_versions(reviews_raw, REVIEWS, REVIEWS.raw_columns).select(
        "user_id", "__iday", "__next", "helpful_votes",
        REVIEWS.typed["rating"]("rating").alias("rating"))
    known = (users_raw.where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.min(F.to_date(USERS.load_col)).alias("__known_from")))
    w = F.lit(1) + F.coalesce(F.col("helpful_votes"), F.lit(0))
    scores = (rv.where(F.col("rating").isNotNull()).join(needed, "user_id")
              .where((F.col("__iday") <= F.col("run_day"))
                     & (F.col("__next").isNull() | (F.col("run_day") < F.col("__next"))))
              .join(known, "user_id")
              .where(F.col("__known_from") <= F.col("run_day"))
              .groupBy("user_id", "run_day")
              .agg(F.try_divide(F.sum(w * F.col("rating")), F.sum(w)).cast("double").alias("weighted_rating")))

    money = feeds.groupBy("run_day", "__day").agg(
        F.countDistinct("transaction_id").alias("orders"),
        F.sum("amount_usd").alias("gross_revenue"))
    per_user = (feeds.where(F.col("user_id").isNotNull())
                .groupBy("run_day", "__day", "user_id").agg(F.count(F.lit(1)).alias("__n")))
    rated = (per_user.join(scores, ["user_id", "run_day"])
             .groupBy("run_day", "__day")
             .agg((F.sum(F.col("__n") * F.col("weighted_rating")) / F.sum("__n"))
                  .alias("avg_rating_that_day")))
    fresh = money.join(rated, ["run_day", "__day"], "left")
    final = latest_per_key(fresh, "__day", ["run_day"],
                           ["__day", "orders", "gross_revenue", "avg_rating_that_day"])
    day = F.when(F.col("__day") != _null_day(), F.col("__day").cast("timestamp"))
    return final.select(day.alias("revenue_date"), "orders", "gross_revenue",
                        "avg_rating_that_day")


def replay_daily(build: Callable[[dt.datetime | None, dt.datetime | None], DataFrame],
                 run_ends: Sequence[dt.datetime], store: Callable[[DataFrame], DataFrame],
                 day_col: str = "revenue_date") -> DataFrame:
    """Literal replay: for each run end, recompute from the last stored day
    and upsert, storing every intermediate table.  ``build(until, since)``
    returns per-day rows from rows ingested before ``until`` restricted to
    times at or after ``since``; ``store`` persists a table and returns it."""
    table = None
    for end in run_ends:
        if table is None:
            table = store(build(end, None))
            continue
        m = table.agg(F.max(day_col).alias("m")).collect()[0].m
        if m is None:
            table = store(build(end, None))
            continue
        fresh = build(end, m)
        keys = fresh.select(F.col(day_col).alias("__d")).distinct()
        kept = table.join(keys, table[day_col].eqNullSafe(keys["__d"]), "left_anti")
        table = store(kept.unionByName(fresh.select(*table.columns)))
    return table


