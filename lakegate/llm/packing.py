"""Packing token sequences of documents into windows of a fixed length.

A document longer than a window fills whole windows first; what remains of it
is one piece shorter than a window.  Only the histogram of the piece lengths
goes to Spark's driver.  There, combinations of up to three lengths that fill
a window are listed, and non-negative least squares finds how often to repeat
each so that together they use up the histogram.  The rounded plan is a small
table of ranks: the k-th piece of a length class goes to a known window.  The
pieces beyond the plan are packed greedily one behind the other and cut at
window ends, so only the last of those windows has room left.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.llm.stored import corpus, in_small_batches, stored

WINDOW = 2048
#: Lengths are planned in classes this wide, so a planned window has room left
#: for fewer than three times as many tokens.
CLASS_WIDTH = 8
END_ID = 1
#: Words whose ids a worker remembers.
KNOWN_WORDS = 300_000
MARKS = string.punctuation.encode()


class Encoder(dict):
    """Token ids of words, as bytes of little-endian unsigned 32-bit numbers.

    For tokenizers that never join characters across white space: every word is
    encoded once and remembered.  If the tokenizer only lower-cases plain ASCII
    words and takes the marks behind them apart, as in ``word,``, both parts are
    looked up by themselves and letters go straight to its model, which takes a
    third of the time.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.plain = all(self.by_model(word) + self.by_tokenizer(marks) == self.by_tokenizer(word + marks)
                         for word in (b"a", b"The", b"words", b"Tokenization", b"zqxjkv", b"USA")
                         for marks in (b"", b",", b".", b"'", b"!?)", b"&&&"))

    def by_model(self, word: bytes) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.lower().decode())]

    def by_tokenizer(self, word: bytes) -> list[int]:
        return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(MARKS)
        if not (self.plain and letters.isalpha()):  # isalpha: ASCII letters only
            ids = np.array(self.by_tokenizer(word), "<u4").tobytes()
        elif letters == word:
            ids = np.array(self.by_model(word), "<u4").tobytes()
        else:
            ids = self[letters] + self[word[len(letters):]]
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a text (null: none)."""
        return b"".join(map(self.__getitem__, (text or b"").split()))


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer, kept from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


@dataclass
class Plan:
    """Where pieces go by their rank in their length class.

    ``slots``: class, first and end rank, first window, pieces of this class in
    a window, and position of the first one.  ``tails``: for each length its
    class, the rank in the class of its first piece, the rank from which pieces
    are packed greedily, and where the first of those begins.
    """
    slots: list[tuple[int, int, int, int, int, int]]
    tails: list[tuple[int, int, int, int, int]]
    planned: int
    greedy_tokens: int


def fill_combinations(total: int) -> np.ndarray:
    """One, two or three classes that add up to ``total`` (0: no class)."""
    return np.array([(a, b, total - a - b) for a in range(total // 3 + 1)
                     for b in range(a, (total - a) // 2 + 1) if a == 0 or b > 0])


def least_squares(combinations: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Repeats of each combination, none negative, whose sum comes closest to
    ``wanted`` pieces per class (Lawson and Hanson's active sets)."""
    x, used = np.zeros(len(combinations)), []
    scale = max(wanted.max(initial=0), 1)
    goal = wanted / scale
    columns = np.zeros((len(wanted), 0))
    for _ in range(4 * len(wanted)):
        rest = goal - columns @ x[used]
        rest[0] = 0
        gain = rest[combinations].sum(axis=1)
        gain[used] = -1
        best = int(gain.argmax())
        if gain[best] < 1e-9:
            break
        used.append(best)
        while used:
            columns = np.zeros((len(wanted), len(used)))
            np.add.at(columns, (combinations[used].T, np.arange(len(used))), 1)
            columns[0] = 0
            now = np.linalg.lstsq(columns, goal, rcond=None)[0]
            if now.min() > 0:
                x[used] = now
                break
            old = x[used]
            down = now <= 0
            step = (old[down] / np.maximum(old[down] - now[down], 1e-300)).min()
            x[used] = np.maximum(old + step * (now - old), 0)
            used = [k for k, gone in zip(used, down & (x[used] <= 1e-12)) if not gone]
            x[np.setdiff1d(np.arange(len(x)), used)] = 0
            columns = columns[:, :0] if not used else columns
    return x * scale


def make_plan(pieces: np.ndarray, window: int = WINDOW, width: int = CLASS_WIDTH) -> Plan:
    """Plan for ``pieces[n]`` pieces of n tokens (0 < n < window)."""
    total = window // width
    lengths = np.arange(window)
    kind = -(-lengths // width)
    wanted = np.bincount(kind, pieces, minlength=total + 1).astype(np.int64)
    wanted[0] = 0
    combinations = fill_combinations(total)
    repeats = least_squares(combinations, wanted)

    free, taken, slots, planned = wanted.copy(), np.zeros(total + 1, np.int64), [], 0
    for k in np.argsort(-repeats, kind="stable"):
        parts, n = np.unique(combinations[k][combinations[k] > 0], return_counts=True)
        times = min(int(np.floor(repeats[k] + 0.5)), int((free[parts] // n).min()))
        if times <= 0:
            continue
        place = 0
        for part, m in zip(parts.tolist(), n.tolist()):
            first = int(taken[part])
            slots.append((part, first, first + m * times, planned, m, place))
            taken[part] += m * times
            free[part] -= m * times
            place += m
        planned += times

    tails, before, begin = [], np.zeros(total + 1, np.int64), 0
    for n in range(1, window):
        k, base = int(kind[n]), int(before[kind[n]])
        greedy = max(int(taken[k]), base)
        tails.append((n, k, base, greedy, begin))
        before[k] += pieces[n]
        begin += n * max(int(before[k]) - greedy, 0)
    return Plan(slots, tails, planned, begin)


def encode_documents(documents: DataFrame, definition: str, id_col: str, text_col: str,
                     end_id: int, window: int) -> DataFrame:
    """Each document's ids, and the rank of its whole windows and of its rest
    among those of the same task."""
    id_type = documents.schema[id_col].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(definition)  # a vocabulary file
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(shared.value).encode, TaskContext.get().partitionId()
        seen, whole = [0] * window, 0
        for batch in batches:
            for lo in range(0, len(batch), 500):
                rows = batch.slice(lo, 500)
                ids, wholes, ranks = [], [], []
                for text in rows.column(1).cast(pa.binary()).to_pylist():
                    ids.append(encode(text) + end)
                    more, rest = divmod(len(ids[-1]) // 4, window)
                    wholes.append(whole)
                    ranks.append(seen[rest])
                    whole += more
                    seen[rest] += 1
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array([part] * len(ids), pa.int32()), pa.array(wholes, pa.int64()), pa.array(ranks, pa.int64())],
                    [id_col, "ids", "tokens", "task", "whole", "rank"])
        pa.default_memory_pool().release_unused()

    return documents.select(id_col, text_col).mapInArrow(
        encoded, f"`{id_col}` {id_type}, ids binary, tokens long, task int, whole long, rank long")


def pack(documents: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
         end_id: int = END_ID, window: int = WINDOW,
         content: Callable[[Column], Column] = lambda ids: ids) -> DataFrame:
    """One row per piece: the document's id, ``start`` and ``length`` in its
    ids, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.

    ``content`` may turn a piece's ids into something smaller, such as a
    checksum, before the pieces of a sequence are brought together.

    ``definition`` is the JSON text of a tokenizer.  A null or empty text has
    the end id alone.  Every row of a repeated document is packed.  An empty
    table gives no pieces.
    """
    spark = documents.sparkSession
    docs = stored(encode_documents(in_small_batches(documents), definition, id_col, text_col, end_id, window), "token-ids")
    rest = F.col("tokens") % window
    counts = docs.groupBy("task", rest.alias("rest")).agg(
        F.count("*").alias("n"), F.sum(F.floor(F.col("tokens") / window)).alias("w"))
    counts = stored(counts, "piece-lengths")

    pieces = np.zeros(window, np.int64)
    for row in counts.groupBy("rest").agg(F.sum("n").alias("n")).collect():  # at most ``window`` rows
        pieces[row.rest] = row.n
    pieces[0] = 0
    plan = make_plan(pieces, window)
    slots = spark.createDataFrame(plan.slots, "kind int, lo long, hi long, first long, m long, place long")
    tails = spark.createDataFrame(plan.tails, "rest long, kind int, base long, greedy long, begin long")

    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    wholes = counts.groupBy("task").agg(F.sum("w").alias("w")).select(  # a row per task
        "task", F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("wholes_before"))
    same = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("task", "rest", F.coalesce(F.sum("n").over(same), F.lit(0)).alias("ranks_before"))

    small = docs.select(id_col, "ids", "tokens", "task", "whole", "rank", rest.alias("rest"))
    placed = (small.join(wholes, "task").join(ranks, ["task", "rest"])
              .join(F.broadcast(tails), "rest", "left")
              .withColumn("at", F.col("base") + F.col("ranks_before") + F.col("rank"))
              .join(F.broadcast(slots.withColumnRenamed("kind", "k")),
                    (F.col("kind") == F.col("k")) & (F.col("at") >= F.col("lo")) & (F.col("at") < F.col("hi")), "left"))

    greedy_windows = -(-plan.greedy_tokens // window)
    piece = "struct<start:long,length:long,sequence_id:long,place:long>"
    cut = F.col("tokens") - F.col("rest")
    whole_pieces = F.when(cut > 0, F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor(cut / window) - 1),
        lambda i: F.struct((i * window).alias("start"), F.lit(window).cast("long").alias("length"),
                           (F.col("whole") + F.col("wholes_before") + i + plan.planned + greedy_windows).alias("sequence_id"),
                           F.lit(0).cast("long").alias("place")))).otherwise(F.array().cast(f"array<{piece}>"))
    in_plan = F.struct(cut, F.col("rest"), F.col("first") + F.floor((F.col("at") - F.col("lo")) / F.col("m")),
                       F.col("place") + (F.col("at") - F.col("lo")) % F.col("m")).cast(piece)
    begin = F.col("begin") + (F.col("at") - F.col("greedy")) * F.col("rest")
    room = window - begin % window
    here = F.floor(begin / window) + plan.planned
    head = F.struct(cut, F.least("rest", room), here, begin % window).cast(piece)
    tail = F.struct(cut + room, F.col("rest") - room, here + 1, F.lit(0).cast("long")).cast(piece)
    rest_pieces = (F.when(F.col("rest") == 0, F.array().cast(f"array<{piece}>"))
                   .when(F.col("first").isNotNull(), F.array(in_plan))
                   .when(F.col("rest") > room, F.array(head, tail)).otherwise(F.array(head)))
    with_ids = F.transform(F.concat(whole_pieces, rest_pieces), lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"), p["sequence_id"].alias("sequence_id"), p["place"].alias("place"),
        content(F.substring("ids", (4 * p["start"] + 1).cast("int"), (4 * p["length"]).cast("int"))).alias("ids")))
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.select(F.col(id_col), F.col("tokens").alias("doc_tokens"), F.explode(with_ids).alias("p"))
            .select(id_col, "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.place")
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .drop("place"))


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's definition; by default the word-based one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens, with a
    checksum in place of their ids."""
    return pack(corpus(spark, root), read_tokenizer(), content=F.crc32).select(
        "doc_id", "start", "length", F.col("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
