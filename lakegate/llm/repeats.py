"""Removing passages that an earlier document has already.

Every window of 13 words is known by a 64-bit hash.  A task first settles what
its own documents tell: a window that one of them shares with an earlier one
there is a repeat.  Of each distinct window only the earliest holder goes on to
the bucket of its hash, where the holders of all tasks meet; so a passage that
a third of all documents share arrives once per task, not once per document.
Buckets send back the repeated windows of each document, and the words they
cover are cut out of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.sharding import text_bytes
from lakegate.llm.stored import corpus, in_small_batches
from lakegate.llm.words import in_chunks, mix

WINDOW = 13
#: Windows that a task settles among themselves, and bytes of text per bucket.
SETTLED_AT_ONCE, BUCKET_BYTES = 1_000_000, 6 << 20


def settle(doc: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Among (document, window) pairs: which are a window's earliest holder
    (once each), and which have an earlier one."""
    order = np.lexsort((doc, window))
    new = np.ones(len(order), bool)
    new[1:] = window[order[1:]] != window[order[:-1]]
    least = doc[order[new]][np.cumsum(new) - 1] if len(order) else doc
    return order[new], order[doc[order] > least]


def packed(bucket: int, repeated: bool, doc: np.ndarray, window: np.ndarray) -> pa.RecordBatch:
    """Pairs as one row: each document once, with the number of its windows."""
    order = np.argsort(doc, kind="stable")
    ids, n = np.unique(doc[order], return_counts=True)
    return pa.RecordBatch.from_pydict(
        {"bucket": pa.array([bucket], pa.int32()), "repeated": [repeated], "docs": [ids.tobytes()],
         "counts": [n.astype("<u4").tobytes()], "windows": [window[order].tobytes()]})


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    docs, counts, windows = (b"".join(table.column(c).to_pylist()) for c in ("docs", "counts", "windows"))
    return np.repeat(np.frombuffer(docs, np.int64), np.frombuffer(counts, "<u4")), np.frombuffer(windows, np.uint64)


def repeated_windows(documents: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``doc`` and ``repeat``: the hash of a window of it that an earlier
    document holds too."""
    spark = documents.sparkSession
    total = documents.agg(F.sum(text_bytes(text_col))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, windows, waiting = [], [], 0
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for lo, _, texts in in_chunks(batch.column(1)):
                words = texts.words()
                at, window = words.windows(size)
                docs.append(ids[words.doc[at] + lo])
                windows.append(window)
                waiting += len(at)
                if waiting >= SETTLED_AT_ONCE:
                    yield from sent(np.concatenate(docs), np.concatenate(windows))
                    docs, windows, waiting = [], [], 0
        if waiting:
            yield from sent(np.concatenate(docs), np.concatenate(windows))

    def sent(doc: np.ndarray, window: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, again = settle(doc, window)
        if len(again):
            yield packed(int(window[0] % np.uint64(buckets)), True, doc[again], window[again])
        bucket = ((window[first] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
        first = first[np.argsort(bucket, kind="stable")]
        cut = np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))
        for b in np.flatnonzero(np.diff(cut)).tolist():
            own = first[cut[b]:cut[b + 1]]
            yield packed(b, False, doc[own], window[own])

    def met(table: pa.Table) -> pa.Table:
        doc, window = unpacked(table.filter(pc.invert(table["repeated"])))
        again = settle(doc, window)[1]
        known_doc, known_window = unpacked(table.filter(table["repeated"]))
        return pa.table({"doc": np.concatenate((known_doc, doc[again])),
                         "repeat": np.concatenate((known_window, window[again])).view(np.int64)})

    rows = in_small_batches(documents).where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
    return (rows.mapInArrow(held, "bucket int, repeated boolean, docs binary, counts binary, windows binary")
            .groupBy("bucket").applyInArrow(met, "doc long, repeat long"))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = WINDOW, counts: str = "repeats") -> DataFrame:
    """Cut every word out of the texts that lies in a window of ``size`` words
    which also begins in a document with a smaller id.

    Words are runs between ASCII white space, compared as they are.  All
    windows are judged on the texts given, not on what is left of them.  A word
    goes with the white space behind it; everything else stays as it was.
    Adds a struct ``counts`` of ``n_words`` and ``n_removed``.  Ids are whole
    numbers; rows with the same id do not count as earlier than one another,
    rows with a null id neither lose words nor make others lose any.  Null and
    empty texts stay.  Other columns pass through.
    """
    found = (repeated_windows(documents, id_col, text_col, size)
             .groupBy("doc").agg(F.collect_list("repeat").alias("__repeats"))  # no more than its own windows
             .withColumnRenamed("doc", "__doc"))

    @F.arrow_udf("struct<text:string,n_words:long,n_removed:long>")
    def cut(text: pa.Array, repeats: pa.Array) -> pa.Array:
        out, n_words, n_removed = [], [], []
        for lo, hi, texts in in_chunks(text):
            words = texts.words()
            known = repeats.slice(lo, hi - lo)
            size_of = pc.fill_null(pc.list_value_length(known), 0).to_numpy(zero_copy_only=False)
            n_words.append(words.count)
            if not size_of.any():
                n_removed.append(np.zeros(hi - lo, np.int64))
                out += text.slice(lo, hi - lo).to_pylist()
                continue
            owner = np.repeat(np.arange(hi - lo), size_of)
            at, window = words.windows(size)
            with np.errstate(over="ignore"):
                wanted = known.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ mix(owner.astype(np.uint64))
                gone = words.covered(at[np.isin(window ^ mix(words.doc[at].astype(np.uint64)), wanted)], size)
            n_removed.append(words.per_doc(gone))
            edge = np.zeros(len(texts.data) + 1, np.int32)
            following = np.minimum(np.append(words.start[1:], len(texts.data)), texts.bounds[words.doc + 1])
            np.add.at(edge, words.start[gone], 1)
            np.add.at(edge, following[gone], -1)
            keep = np.cumsum(edge[:-1]) == 0
            for k, old in enumerate(text.slice(lo, hi - lo)):
                a, b = texts.bounds[k], texts.bounds[k + 1]
                out.append(texts.data[a:b][keep[a:b]].tobytes().decode() if n_removed[-1][k] else old.as_py())
        flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (n_words, n_removed)]
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), *map(pa.array, flat)], ["text", "n_words", "n_removed"])

    return (documents.join(found, F.col(id_col) == F.col("__doc"), "left")
            .withColumn("__cut", cut(F.col(text_col), F.col("__repeats")))
            .select(*[F.col("__cut.text").alias(c) if c == text_col else F.col(c) for c in documents.columns if c != counts],
                    F.struct("__cut.n_words", "__cut.n_removed").alias(counts)))


def report_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses, and a digest of the words it keeps."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(corpus(spark, root).select("doc_id", "text")).select(
        "doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(kept, 256).alias("kept_sha256"))
