"""Referential-check history without re-running the pipeline once per day.

The orphan count a daily run would have logged on day D depends only on the
rows landed by the end of D: the child's newest row per key as of D and the
parent keys known by D.  Per (child key, load day) the newest row of that day
is valid from that day until the key's next load day; it is an orphan while
its foreign key is non-null and the parent key has not yet arrived.  Each
such interval contributes +1 at its start and -1 at its end, and a running sum
over days (one row per day) gives every day's count in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.operators.dedupe import latest_per_key
from lakegate.specs import Entity


def _running(events: DataFrame, days: DataFrame, name: str) -> DataFrame:
    per_day = days.select("day", F.lit(0).alias("delta")).unionByName(events) \
        .groupBy("day").agg(F.sum("delta").alias("delta"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", F.sum("delta").over(w).cast("bigint").alias(name))


def orphans_by_day(child_bronze: DataFrame, child: Entity, fk: str,
                   parent_bronze: DataFrame, parent: Entity) -> DataFrame:
    """Per load day D of the child: ``orphans`` (child rows as of D whose
    non-null ``fk`` has no parent as of D) and ``total_rows`` (child keys
    loaded by D, the null key counting as one)."""
    load_day = F.to_date(child.load_col)
    days = child_bronze.select(load_day.alias("day")).distinct()
    per_day = latest_per_key(child_bronze.withColumn("__day", load_day),
                             [child.key, "__day"], child.recency, [child.key, "__day", fk])
    w = Window.partitionBy(F.col(child.key).isNull(), F.coalesce(F.col(child.key), F.lit(0)))\
        .orderBy("__day")
    spans = per_day.withColumn("__next", F.lead("__day").over(w)) \
        .withColumn("__first", F.row_number().over(w) == 1)
    arrived = parent_bronze.where(F.col(parent.key).isNotNull()) \
        .groupBy(F.col(parent.key).alias(fk)).agg(F.min(F.to_date(parent.load_col)).alias("__fc"))
    j = spans.join(arrived, fk, "left")
    end = F.least(F.col("__next"), F.col("__fc"))
    orphan = F.col(fk).isNotNull() & (F.col("__fc").isNull() | (F.col("__fc") > F.col("__day")))
    starts = j.where(orphan).select(F.col("__day").alias("day"), F.lit(1).alias("delta"))
    stops = j.where(orphan & end.isNotNull()).select(end.alias("day"), F.lit(-1).alias("delta"))
    orphans = _running(starts.unionByName(stops), days, "orphans")
    firsts = spans.where("__first").select(F.col("__day").alias("day"), F.lit(1).alias("delta"))
    totals = _running(firsts, days, "total_rows")
    return days.join(orphans, "day").join(totals, "day").withColumnRenamed("day", "run_date")
