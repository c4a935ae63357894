"""Contiguous shards of nearly equal byte size.

The rows are put in order and dealt into blocks.  Each block's total size and
row count are summed first; the running total over the blocks tells every
block where it begins in the whole corpus, so each row's global position needs
a running sum inside its own block only.  Shards are cut at equal steps of that
global byte position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.llm.stored import corpus, stored

SHARDS = 16


def balanced_shards(rows: DataFrame, size: str, order_by: list[str],
                    shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... inside the
    shard) to every row.

    Shards are contiguous in the order of ``order_by`` and differ from the
    mean size by no more than one row.  ``size`` names a column of positive
    whole numbers; a null counts as 0.  Rows that tie, repeated rows and nulls
    in ``order_by`` (they come first) keep one slot each; a key that repeats in
    a large part of the rows is spread over many blocks.  An empty table gives
    an empty result.  All other columns pass through; names that begin with
    ``__`` are taken.
    """
    spark = rows.sparkSession
    order = [*order_by, "__tie"]
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(
        rows.withColumn("__bytes", F.coalesce(F.col(size).cast("long"), F.lit(0)))
        .withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(blocks, *order)
        .withColumn("__block", F.spark_partition_id()), "shard-blocks")

    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("__block").agg(F.sum("__bytes").alias("b"), F.count("*").alias("n"))
    begins = totals.select("__block",  # a row for each block
                           F.coalesce(F.sum("b").over(before), F.lit(0)).alias("__b0"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__n0"),
                           F.sum("b").over(Window.partitionBy()).alias("__all"))
    inside = Window.partitionBy("__block").orderBy(*order)
    upto = F.col("__b0") + F.sum("__bytes").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = (dealt.join(F.broadcast(begins), "__block")
              .withColumn("__row", F.col("__n0") + F.row_number().over(inside) - 1)
              .withColumn("shard", _shard_at(2 * upto - F.col("__bytes"), 2 * F.col("__all"), shards)))
    first = placed.groupBy("shard").agg(F.min("__row").alias("__first"))  # a row for each shard
    return (placed.join(F.broadcast(first), "shard")
            .withColumn("slot", F.col("__row") - F.col("__first"))
            .select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot"))


def _shard_at(middle: Column, total: Column, shards: int) -> Column:
    """The shard that holds a row's middle byte."""
    share = middle.cast("double") / F.greatest(total, F.lit(1))
    return F.least(F.floor(share * shards), F.lit(shards - 1)).cast("int")


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole documents as one folder per shard (``shard=0`` ...)."""
    sized = documents.withColumn("__size", text_bytes(text_col) + 1)
    balanced_shards(sized, "__size", [id_col], shards).drop("__size") \
        .write.partitionBy("shard").parquet(path)


def text_bytes(text_col: str) -> Column:
    """UTF-8 bytes of a text; a null has none."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 contiguous shards of nearly equal bytes:
    size (bytes of text plus 1), checksum of the text, shard and slot."""
    sized = corpus(spark, root).select(
        "doc_id", (text_bytes("text") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return balanced_shards(sized, "size", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
