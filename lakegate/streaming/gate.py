"""Quality gate on a stream of arriving transactions.

Every micro-batch is checked before it reaches the refined table:

* row checks set individual rows aside in a quarantine table with the reason
  (missing id, time text that cannot be typed, missing amount, currency
  without a rate);
* a batch check blocks the whole batch (everything goes to quarantine) when
  the share of failing rows exceeds ``max_bad_share``, which catches a broken
  delivery instead of silently thinning it.

Passing rows are appended to the refined staging table.  One report row per
micro-batch is appended as well, so the gate's history is queryable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.functions.parsing import timestamp_text_is_invalid
from lakegate.streaming.core import run_available

REPORT_DDL = ("batch_id bigint, rows bigint, passed bigint, quarantined bigint, "
              "status string")


def row_problem(rates: DataFrame) -> tuple[F.Column, DataFrame]:
    """The first failing row check as text (null when the row passes)."""
    known = rates.select("currency", F.lit(True).alias("__rate_known"))
    reason = (F.when(F.col("transaction_id").isNull(), F.lit("missing transaction_id"))
              .when(F.col("transacted_at").isNull(), F.lit("missing transacted_at"))
              .when(timestamp_text_is_invalid("transacted_at"), F.lit("invalid transacted_at"))
              .when(F.col("amount").isNull(), F.lit("missing amount"))
              .when(F.col("__rate_known").isNull(), F.lit("currency without rate")))
    return reason, known


def gate_stream(stream: DataFrame, rates: DataFrame, accepted_path: str, quarantine_path: str,
                report_path: str, checkpoint: str, max_bad_share: float = 0.05) -> DataFrame:
    """Run the gate until the stream is drained; returns the batch report."""
    reason, known = row_problem(F.broadcast(rates.select("currency").distinct()))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = batch.join(known, "currency", "left").withColumn("problem", reason) \
            .drop("__rate_known").persist()
        stats = checked.agg(F.count(F.lit(1)).alias("n"),
                            F.count_if(F.col("problem").isNotNull()).alias("bad")).collect()[0]
        n, bad = int(stats.n), int(stats.bad)
        blocked = n > 0 and bad / n > max_bad_share
        if blocked:
            quarantined = checked.withColumn(
                "problem", F.coalesce(F.col("problem"), F.lit("batch blocked")))
            passed = checked.limit(0)
        else:
            quarantined = checked.where(F.col("problem").isNotNull())
            passed = checked.where(F.col("problem").isNull())
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        quarantined.select("*", tag).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch={batch_id}")
        passed.drop("problem").select("*", tag).write.mode("overwrite").parquet(
            f"{accepted_path}/batch={batch_id}")
        n_pass = 0 if blocked else n - bad
        report = spark.createDataFrame(
            [(batch_id, n, n_pass, n - n_pass, "blocked" if blocked else
              ("quarantined" if bad else "passed"))], REPORT_DDL)
        report.write.mode("overwrite").parquet(f"{report_path}/batch={batch_id}")
        checked.unpersist()

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply))
    return stream.sparkSession.read.parquet(report_path).select(
        *[c.split()[0] for c in REPORT_DDL.split(", ")])
