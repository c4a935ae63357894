"""Spark session defaults and the shared working folder.

All zoneless times in the feeds are treated as UTC wall-clock times, so the
session time zone is pinned to UTC.  Jobs that write intermediate tables put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never under a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "lakegate", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Interpret zoneless timestamps as UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def utc_time(moment: dt.datetime) -> Column:
    """``moment`` as a timestamp literal.  One without a zone is read as UTC,
    whatever the zone of the machine that Spark's driver runs on."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.lit(moment).cast("timestamp")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that stage tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; only when none is configured (as
    in local tests) set ``fallback``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/lakegate/{label}-{uuid.uuid4().hex[:12]}"
