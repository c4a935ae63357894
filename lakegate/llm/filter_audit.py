"""What each document filter removes, in every order in which filters can run.

A document goes at the first filter of an order that it fails.  So the orders
that remove it at a given step, by a given filter, are those that begin with
some filters it passes followed by that one; in the alphabetical list of all
orders they stand side by side.  Documents are counted by the set of filters
they fail.  Each such count is added where an interval of orders begins and
taken off where it ends; running sums over the orders then give every figure of
every order without applying a single one.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lakegate.llm.stored import corpus, in_small_batches
from lakegate.llm.words import Texts, in_chunks, mix

#: The filters by letter: what a document fails.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than 3 % capital letters",
    "D": "a symbol that markup and code use",
    "E": "the text of a document with a smaller id",
}
CAPITALS = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_by_text(texts: Texts) -> np.ndarray:
    """The filters A to D that each text fails, as bits 0 to 3."""
    words = texts.words()
    n = len(texts)
    with np.errstate(over="ignore"):
        known = np.unique(words.hash ^ mix(words.doc.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    distinct = np.bincount(words.doc[known], minlength=n)
    points = texts.per_doc((texts.data & 0xC0) != 0x80)
    return ((words.count < 200) * 1 + (100 * distinct < 50 * words.count) * 2
            + (100 * texts.per_doc(CAPITALS[texts.data]) > 3 * points) * 4
            + (texts.per_doc(SYMBOLS[texts.data]) > 0) * 8)


@F.arrow_udf(IntegerType())
def failed_filters(text: pa.Array) -> pa.Array:
    found = [failed_by_text(texts) for _, _, texts in in_chunks(text)]
    return pa.array(np.concatenate(found) if found else [], pa.int32())


def count_failures(documents: DataFrame, labels: DataFrame, part_col: str,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents by ``part`` and ``failed``, the filters they fail as bits, with
    those labelled ``quality`` 1 (``good``) and ``toxic`` 1 (``toxic``).

    A null text counts as empty, a null part as an empty string.  Rows without
    an id have no label, and are no copies nor originals of others.  Rows that share an
    id are separate documents with the same labels, and not earlier than one
    another.  If an id is labelled more than once, one such label is enough.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    each = (in_small_batches(documents)
            .select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                    F.unhex(F.md5(text)).alias("content"), failed_filters(text).alias("failed"))
            .groupBy("id", "part", "content", "failed").agg(F.count("*").alias("n")))
    marks = (labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").cast("long").alias("id"))
             .agg(F.coalesce(F.max(F.expr("quality = 1")), F.lit(False)).alias("good"),
                  F.coalesce(F.max(F.expr("toxic = 1")), F.lit(False)).alias("toxic")))
    # A text that very many documents have is narrowed down to a few rows before its holders meet.
    alike = (each.join(marks, "id", "left").fillna(False, ["good", "toxic"])
             .groupBy("content", "part", "failed", "good", "toxic")
             .agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.isnull("id"), F.col("n"))), F.lit(0)).alias("nameless"),
                  F.min(F.when(F.isnotnull("id"), F.struct("id", "n"))).alias("first")))
    least = F.min("first.id").over(Window.partitionBy("content"))
    counted = alike.withColumn("originals", F.col("nameless") + F.when(F.col("first.id") == least, F.col("first.n")).otherwise(0))
    return (counted.select("part", "good", "toxic", F.explode(F.array(
                F.struct(F.col("failed"), F.col("originals").alias("n")),
                F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))).alias("c"))
            .groupBy("part", "c.failed")
            .agg(F.sum("c.n").alias("docs"), F.sum(F.when(F.col("good"), F.col("c.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("c.n")).otherwise(0)).alias("toxic")))


@cache
def removal_intervals(n: int) -> np.ndarray:
    """For ``n`` filters: rows of (failed filters as bits, step, first order,
    end).  Orders are numbered as ``permutations`` lists them; those that begin
    alike are neighbours, so the k-th beginning of s filters covers the orders
    from ``k * (n - s)!`` on."""
    found = []
    for step in range(n):
        width = factorial(n - step - 1)
        for k, (*before, last) in enumerate(permutations(range(n), step + 1)):
            passed = sum(1 << f for f in before)
            found += [(failed, step, k * width, (k + 1) * width)
                      for failed in range(1 << n) if failed >> last & 1 and not failed & passed]
    return np.array(found)


def figures(failed: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """``FIGURES`` by step and order, from the number of documents, good and
    toxic ones (the columns of ``counts``) that fail each set of filters."""
    total = np.zeros((1 << n, 3), np.int64)
    np.add.at(total, failed, counts)
    mask, step, first, end = removal_intervals(n).T
    change = np.zeros((n, factorial(n) + 1, 3), np.int64)
    np.add.at(change, (step, first), total[mask])
    np.subtract.at(change, (step, end), total[mask])
    removed, good, toxic = np.moveaxis(np.cumsum(change, axis=1)[:, :-1], 2, 0)
    used = np.array(list(permutations(range(n)))).T  # the filter of each step and order
    fails = np.array([total[np.arange(1 << n) >> f & 1 == 1, 0].sum() for f in range(n)])
    alone = total[1 << np.arange(n), 0]
    by_filter = np.zeros(n, np.int64)
    np.add.at(by_filter, used, removed)
    return np.stack([total[:, 0].sum() - np.cumsum(removed, axis=0), removed, fails[used] - removed,
                     alone[used], good, toxic, by_filter[used]])


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """For every ``part`` of ``counts`` (``part``, ``failed``, ``docs``,
    ``good``, ``toxic``), every order of the filters and every step: documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (they fail its filter
    but went earlier), ``unique_fails`` (they fail no other filter), removed
    ``good`` and ``toxic`` ones, and ``shapley``, what the filter removes in
    all orders together.  A part has at most one row for each set of filters."""
    orders = ["".join(order) for order in permutations(letters)]

    def audited(part: pa.Table) -> pa.Table:
        by_step = figures(np.asarray(part["failed"]), np.stack([np.asarray(part[c]) for c in ("docs", "good", "toxic")], 1),
                          len(letters))
        rows = len(letters) * len(orders)
        return pa.table({"part": pa.array([part["part"][0].as_py()] * rows, pa.string()),
                         "filter_order": orders * len(letters),
                         "step": pa.array(np.repeat(np.arange(len(letters)) + 1, len(orders)), pa.int32()),
                         **{name: values.reshape(-1) for name, values in zip(FIGURES, by_step)}})

    return counts.groupBy("part").applyInArrow(
        audited, f"part string, filter_order string, step int, {', '.join(f'{name} long' for name in FIGURES)}")


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the five filters over all documents, by language."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return audit_orders(count_failures(corpus(spark, root), labels, "lang"), "".join(FILTERS))
