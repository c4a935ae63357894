"""Likelihood of whole texts under a hidden Markov language model.

A hidden state emits a word class and the class emits the word.  Frequent words
are classes of their own; the others share a class by their last two bytes and
are told apart by their counts in the corpus.  So the states' tables stay small
while every word of the corpus has its own probability, and one more stands for
all unknown words of a class.

Counts of frequent words are broadcast (their number is fixed); those of all
other words are joined.  States are trained by Baum-Welch: each task adds up
expected counts over its documents, Spark sums them, and a few thousand numbers
make the next model.  The score is the exact forward likelihood.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.stored import corpus, stored

STATES, ROUNDS = 4, 5
#: Words that are classes of their own, classes of the others, and words whose
#: counts every task knows.
FREQUENT, ENDINGS, KNOWN = 4096, 512, 100_000
END = FREQUENT + ENDINGS
CLASSES = END + 1
#: Tokens that a training sequence has at most, and that a task works on at once.
STRETCH, AT_ONCE = 256, 4_000_000
DISTINCT_AT_ONCE = 400_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """Each ``word`` (UTF-8) of the only column and how often it occurs as ``n``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                              ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                if len(seen) > DISTINCT_AT_ONCE:
                    yield rows()
                    seen.clear()
        yield rows()

    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The corpus counts that every task needs.  ``log_count`` is the logarithm
    of a word's count plus 1, ``log_room`` that of a class's counts, words and
    one unknown word (0 for words that are their own class)."""
    number: dict[bytes, int]
    word_class: np.ndarray
    log_count: np.ndarray
    log_room: np.ndarray
    tokens: int
    distinct: int
    documents: int


def read_vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    """Totals over all counted words and the ``KNOWN`` most frequent ones."""
    top = stored(counts.orderBy(F.desc("n"), "word").limit(KNOWN), "frequent-words").orderBy(F.desc("n"), "word").collect()
    words, n = [bytes(r.word) for r in top], np.array([r.n for r in top], np.int64)
    ending = (F.crc32(F.expr("right(hex(word), 4)")) % ENDINGS).cast("int")
    totals = counts.groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    room = np.ones(CLASSES)
    tokens, distinct = sum(r.n for r in totals), sum(r.v for r in totals)
    for r in totals:
        room[FREQUENT + r.e] += r.n + r.v
    own = np.arange(len(words)) < FREQUENT
    word_class = np.array([k if k < FREQUENT else ending_class(w) for k, w in enumerate(words)], np.int64)
    for w, c in zip(words[:FREQUENT], n):
        room[ending_class(w)] -= c + 1
    log_room = np.log10(room)
    log_room[:FREQUENT] = log_room[END] = 0
    return Vocabulary({w: k for k, w in enumerate(words)}, np.append(word_class, 0),
                      np.append(np.log10(n + 1), 0), log_room,
                      tokens + documents, distinct + (documents > 0), documents)


def ending_class(word: bytes) -> int:
    """The shared class of words with the same last two bytes."""
    return FREQUENT + zlib.crc32(word[-2:].hex().upper().encode()) % ENDINGS


def encode(documents: DataFrame, id_col: str, text_col: str, learns: Column, vocabulary: Vocabulary) -> DataFrame:
    """Each document as word classes, with what is known of its likelihood so
    far and the words whose counts are still to be looked up."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)  # at most KNOWN words

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        get, end_log = v.number.get, float(np.log10(v.documents + 1))
        for batch in batches:
            for lo in range(0, len(batch), 500):
                out = {"classes": [], "log_counts": [], "log_inside": [], "n_known": [], "rare": []}
                for text in batch.column(2).slice(lo, 500):
                    words = words_of(text.as_py())
                    number = np.array([get(w, -1) for w in words], np.int64)
                    kind, counted = v.word_class[number], v.log_count[number]
                    at = np.flatnonzero(number < 0)
                    rare = [words[k] for k in at.tolist()]
                    kind[at] = [ending_class(w) for w in rare]
                    out["classes"].append(np.append(kind, END).astype("<u2").tobytes())
                    out["log_counts"].append(float(counted.sum()) + end_log)
                    out["log_inside"].append(float(counted[kind >= FREQUENT].sum() - v.log_room[kind].sum()))
                    out["n_known"].append(len(words) - len(rare) + (v.documents > 0))
                    out["rare"].append(rare)
                kinds = [pa.binary(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, 500), batch.column(1).slice(lo, 500),
                     *(pa.array(x, k) for x, k in zip(out.values(), kinds))], [id_col, "learns", *out])

    id_type = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(id_col, learns.alias("learns"), text_col).mapInArrow(
        encoded, f"`{id_col}` {id_type}, learns boolean, classes binary, log_counts double, log_inside double, "
                 "n_known long, rare array<binary>")
    return rows.withColumn("row", F.monotonically_increasing_id())


@dataclass
class States:
    """Start, transition and emission probabilities of the hidden states."""
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class by state

    def forward(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Log10 likelihood of each sequence of classes (none is empty): the
        states' shares are scaled to 1 after each token."""
        size = np.array([len(s) for s in sequences])
        order = np.argsort(-size, kind="stable")
        flat, begin = np.concatenate(sequences), (np.cumsum(size) - size)[order]
        going = len(size) - np.searchsorted(size[order][::-1], np.arange(size.max()), side="right")
        total = np.zeros(len(size))
        share = np.tile(self.start, (len(size), 1))
        for t, n in enumerate(going.tolist()):
            share = (share[:n] if t == 0 else share[:n] @ self.move) * self.emit[flat[begin[:n] + t]]
            scale = share.sum(axis=1)
            share /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(size))
        out[order] = total
        return out

    def expected(self, rows: np.ndarray) -> np.ndarray:
        """Expected counts (start, moves, emissions, in one array) over
        sequences of equal length, one per row."""
        n, steps = rows.shape
        emit = self.emit[rows.T]
        share, scale = np.empty((steps, n, STATES)), np.empty((steps, n, 1))
        for t in range(steps):
            now = (self.start if t == 0 else share[t - 1] @ self.move) * emit[t]
            scale[t] = now.sum(axis=1, keepdims=True)
            share[t] = now / scale[t]
        later, moves, after = np.ones((n, STATES)), np.zeros((STATES, STATES)), np.empty_like(share)
        for t in range(steps - 1, -1, -1):
            after[t] = share[t] * later
            if t:
                ahead = emit[t] * later / scale[t]
                moves += share[t - 1].T @ ahead
                later = ahead @ self.move.T
        flat = rows.T.ravel()
        emitted = np.column_stack([np.bincount(flat, after[:, :, k].ravel(), CLASSES) for k in range(STATES)])
        return np.concatenate([after[0].sum(axis=0), (moves * self.move).ravel(), emitted.ravel()])

    @staticmethod
    def of_counts(counts: np.ndarray) -> States:
        """The most likely model for expected counts, slightly smoothed."""
        start, move, emit = np.split(counts, [STATES, STATES + STATES ** 2])
        move, emit = move.reshape(STATES, STATES) + 0.1, emit.reshape(CLASSES, STATES) + 0.01
        return States((start + 0.1) / (start + 0.1).sum(), move / move.sum(axis=1, keepdims=True),
                      emit / emit.sum(axis=0))


def train_states(classes: DataFrame, rounds: int = ROUNDS) -> States:
    """Baum-Welch over all sequences of the only column.  They are cut into
    stretches of ``STRETCH`` tokens for training, not for scoring."""
    random = np.random.default_rng(11)
    states = States(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.02 / STATES) + 0.98 * np.eye(STATES),
                    np.ones((CLASSES, STATES)) / CLASSES)
    tilt = np.exp(random.normal(0, 0.5, (CLASSES, STATES)))
    states.emit = tilt / tilt.sum(axis=0)
    for _ in range(rounds):
        shared = classes.sparkSession.sparkContext.broadcast(states)

        def added(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES + STATES ** 2 + CLASSES * STATES)
            for batch in batches:
                ends: dict[int, list[np.ndarray]] = {}
                for value in batch.column(0):
                    row = np.frombuffer(value.as_py(), "<u2")
                    whole = len(row) // STRETCH * STRETCH
                    if whole:
                        ends.setdefault(STRETCH, []).append(row[:whole].reshape(-1, STRETCH))
                    if whole < len(row):
                        ends.setdefault(len(row) - whole, []).append(row[None, whole:])
                for rows in ends.values():
                    together = np.concatenate(rows)
                    for lo in range(0, len(together), 4096):
                        total += shared.value.expected(together[lo:lo + 4096])
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["total"])

        sums = (classes.mapInArrow(added, "total array<double>").select(F.posexplode("total"))
                .groupBy("pos").agg(F.sum("col").alias("x")).collect())  # the size of a model
        counts = np.zeros(STATES + STATES ** 2 + CLASSES * STATES)
        for pos, x in sums:
            counts[pos] = x
        states = States.of_counts(counts)
        shared.unpersist()
    return states


def score_texts(documents: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents where ``learns`` is true and score all.

    Returns per row: the id, ``n_tokens`` (words and one end), ``n_known`` (those
    that training has), ``train_tokens``, ``base_score`` (log10 likelihood under
    add-one word frequencies) and ``score`` (log10 likelihood under the hidden
    Markov model), ``learns``.  Null and empty texts have the end alone.
    Repeated rows are scored each.  With nothing to learn from, all words are
    unknown.
    """
    learning = documents.where(learns)
    counts = stored(count_words(learning.select(text_col)), "word-counts")
    vocabulary = read_vocabulary(counts, learning.count())
    rows = stored(encode(documents, id_col, text_col, learns, vocabulary), "word-classes")
    states = train_states(rows.where("learns").select("classes"))
    shared = rows.sparkSession.sparkContext.broadcast(states)

    @F.arrow_udf("double")
    def likelihood(classes: pa.Array) -> pa.Array:
        sequences = [np.frombuffer(x.as_py(), "<u2") for x in classes]
        return pa.array(shared.value.forward(sequences) if sequences else [], pa.float64())

    looked_up = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
                 .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count("*").alias("rare_known")))
    size = (F.octet_length("classes") / 2).cast("long")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    each = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return (rows.select(id_col, "learns", "row", size.alias("n_tokens"), "n_known", "log_counts", "log_inside",
                        likelihood("classes").alias("states_log"))
            .join(looked_up, "row", "left").select(
                id_col, "learns", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                (F.col("log_counts") + rare_log - F.col("n_tokens") * each).alias("base_score"),
                (F.col("states_log") + F.col("log_inside") + rare_log).alias("score")))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document, learned from six sevenths of them."""
    learns = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 != 2, F.lit(True))
    return score_texts(corpus(spark, root), learns).select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
