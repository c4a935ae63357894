"""Toxicity scores from a factorization machine over hashed terms.

Every term has a weight and a small vector; a document's score adds the
weights of its terms and the products of their vectors, pair by pair.  So two
terms that are harmless alone can count together, which weights alone cannot
express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.stored import corpus
from lakegate.llm.words import LETTERS_AND_DIGITS, Texts, in_chunks

BUCKETS = 1 << 18
#: Besides whole words, their first bytes are terms: endings vary, stems stay.
STEMS = (4, 5, 6)
#: At most this many labelled documents train the model.
LABELLED_ROWS = 20_000
#: Terms with a weight: those whose presence tells most about the label.
#: Below this chi-square value a term may well be there by chance.
TERMS, MIN_DOCUMENTS, MIN_CHI_SQUARE = 4096, 5, 12
FACTORS, STEPS, BATCH, RATE, DECAY = 8, 3000, 256, 0.1, 1e-5


def terms_of(texts: Texts, place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Document and bucket of each different term; only buckets with a
    ``place``, and this instead of the bucket, if given."""
    words = texts.words(LETTERS_AND_DIGITS)
    doc, term = (np.concatenate(x) for x in zip((words.doc, words.hash), *map(words.beginnings, STEMS)))
    bucket = (term % np.uint64(BUCKETS)).astype(np.int64)
    if place is not None:
        bucket = place[bucket]
        doc, bucket = doc[bucket >= 0], bucket[bucket >= 0]
    pair = np.unique(doc * BUCKETS + bucket)
    return pair // BUCKETS, pair % BUCKETS


@dataclass
class FactorizationMachine:
    """``place``: row of each hash bucket in the weights, -1 for none."""
    place: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def margin(self, doc: np.ndarray, term: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each document, and the sum of its terms' vectors."""
        total = np.column_stack([np.bincount(doc, self.factors[term, f], docs) for f in range(FACTORS)])
        own = np.bincount(doc, (self.factors[term] ** 2).sum(axis=1), docs)
        linear = np.bincount(doc, self.weight[term], docs)
        return self.bias + linear + ((total ** 2).sum(axis=1) - own) / 2, total

    def score(self, texts: Texts) -> np.ndarray:
        """Probability of toxicity of each text."""
        return sigmoid(self.margin(*terms_of(texts, self.place), len(texts))[0])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_terms(doc: np.ndarray, term: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Buckets whose presence is most out of proportion in one class."""
    among = np.bincount(term[label[doc] == 1], minlength=BUCKETS)
    total = np.bincount(term, minlength=BUCKETS)
    share = label.mean()
    far = (among - total * share) ** 2 / np.maximum(total * share * (1 - share), 1e-9)
    far[total < MIN_DOCUMENTS] = 0
    best = np.argsort(-far, kind="stable")[:TERMS]
    return best[far[best] >= MIN_CHI_SQUARE]


def fit(doc: np.ndarray, term: np.ndarray, label: np.ndarray) -> FactorizationMachine:
    """Train on the (document, bucket) pairs of labelled documents by AdaGrad."""
    chosen = telling_terms(doc, term, label) if len(label) else np.zeros(0, np.int64)
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    there = place[term] >= 0
    doc, term = doc[there], place[term[there]]
    first = np.searchsorted(doc, np.arange(len(label) + 1))
    random = np.random.default_rng(7)
    share = (label.sum() + 0.5) / (len(label) + 1)
    fm = FactorizationMachine(place, float(np.log(share / (1 - share))), np.zeros(len(chosen)),
                              random.normal(0, 0.01, (len(chosen), FACTORS)))
    seen_w, seen_v, seen_b = np.full(len(chosen), 1e-4), np.full(fm.factors.shape, 1e-4), 1e-4
    for _ in range(STEPS if len(chosen) else 0):
        part = random.integers(0, len(label), BATCH)
        n = first[part + 1] - first[part]
        row = np.repeat(np.arange(len(part)), n)
        t = term[np.repeat(first[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        margin, total = fm.margin(row, t, len(part))
        wrong = (sigmoid(margin) - label[part]) / BATCH
        grad_w = np.bincount(t, wrong[row], len(chosen)) + DECAY * fm.weight
        each = wrong[row, None] * (total[row] - fm.factors[t])
        grad_v = np.column_stack([np.bincount(t, each[:, f], len(chosen)) for f in range(FACTORS)]) + DECAY * fm.factors
        seen_w += grad_w ** 2
        seen_v += grad_v ** 2
        seen_b += wrong.sum() ** 2
        fm.weight -= RATE * grad_w / np.sqrt(seen_w)
        fm.factors -= RATE / 4 * grad_v / np.sqrt(seen_v)
        fm.bias -= RATE * wrong.sum() / np.sqrt(seen_b)
    return fm


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", limit: int = LABELLED_ROWS) -> FactorizationMachine:
    """Fit the model to up to ``limit`` labelled documents (label 0 or 1),
    chosen by a hash of their id.  Null ids and labels are left out; an id with
    several labels has the highest.  Without labels every score is 1/2."""
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(id_col).agg(F.max(label_col).cast("int").alias("__label"))
             .orderBy(F.xxhash64(id_col), id_col).limit(limit))

    def termed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in in_chunks(batch.column(0), lower=True):
                doc, term = terms_of(texts)
                cut = np.searchsorted(doc, np.arange(hi - lo + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(cut, pa.array(term.astype(np.int32))), batch.column(1).slice(lo, hi - lo)],
                    ["terms", "label"])

    rows = (documents.join(F.broadcast(known), id_col).select(text_col, "__label")  # at most ``limit`` rows
            .mapInArrow(termed, "terms array<int>, label int").toArrow().combine_chunks())
    terms = rows["terms"].combine_chunks()
    doc = np.repeat(np.arange(len(rows)), np.asarray(terms.value_lengths())) if len(rows) else np.zeros(0, np.int64)
    return fit(doc, np.asarray(terms.flatten()).astype(np.int64), np.asarray(rows["label"]).astype(np.int64))


def add_toxicity(documents: DataFrame, model: FactorizationMachine, text_col: str = "text",
                 name: str = "score") -> DataFrame:
    """Add the probability that each text is toxic.  Null and empty texts get
    the score of a text without known terms; repeated rows the same score each;
    a column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # TERMS vectors and BUCKETS places

    @F.arrow_udf("double")
    def scored(text: pa.Array) -> pa.Array:
        found = [shared.value.score(texts) for _, _, texts in in_chunks(text, lower=True)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return documents.withColumn(name, scored(F.col(text_col)))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths."""
    documents = corpus(spark, root).select("doc_id", "text")
    model = train(documents, corpus(spark, root, "labels").where(~held_out()))
    return add_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
