"""Rejecting poor documents by a cascade of rules.

Each rule reads a document's measurements and may reject it.  A document is
rejected as soon as one rule does so, so the order decides the cost, not the
result.  A sample tells how long each rule takes and which documents it
rejects; rules then run in the order of rejections per second among the
documents that are still there.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.stored import corpus, in_small_batches
from lakegate.llm.words import BETWEEN_SPACES, LINES, Texts, Words, in_chunks, mix

#: Chunks of documents whose rule times and verdicts set the order.
SAMPLE_CHUNKS = 16
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))


class Measures:
    """Measurements of some documents, each made when first asked for."""

    def __init__(self, texts: Texts):
        self.texts = texts

    @cached_property
    def words(self) -> Words:
        return self.texts.words()

    @property
    def n_words(self) -> np.ndarray:
        return self.words.count

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words."""
        data = self.texts.data
        return self.texts.per_doc(BETWEEN_SPACES[data] & ((data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.texts.per_doc(SYMBOLS[self.texts.data])

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self.texts.per_doc(CAPITALS[self.texts.data])

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word, and those that equal an earlier one, by document."""
        lines = self.texts.words(LINES)
        inked = np.concatenate(([0], np.cumsum(BETWEEN_SPACES[self.texts.data])))
        full = np.flatnonzero(inked[lines.end] > inked[lines.start])
        again = full[repeated(lines.doc[full], lines.hash[full])[0]]
        n = len(self.texts)
        return np.bincount(lines.doc[full], minlength=n), np.bincount(lines.doc[again], minlength=n)

    @property
    def n_lines(self) -> np.ndarray:
        return self._lines[0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        return self._lines[1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in windows of three that the document holds twice or more."""
        at, window = self.words.windows(3)
        twice = repeated(self.words.doc[at], window)[1]
        return self.words.per_doc(self.words.covered(at[twice], 3))


def repeated(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values equal an earlier one of the same document, and which equal
    any other one."""
    with np.errstate(over="ignore"):
        key = value ^ mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    later, any_other = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return later, any_other


@dataclass(frozen=True)
class Rule:
    """A name and a test that flags the documents to reject."""
    name: str
    rejects: Callable[[Measures], np.ndarray]


#: Too short or mostly repeating itself.
BASE_RULES = [
    Rule("few_words", lambda m: m.n_words < 50),
    Rule("repeats_itself", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
]
#: Signs of markup remains, boilerplate and shouting that clean prose does not show.
STYLE_RULES = [
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule("capitals", lambda m: 100 * m.n_capitals > 40 * m.word_chars),
    Rule("word_length", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words)),
]


def cascade(rules: list[Rule], measures: Measures) -> np.ndarray:
    """Position of the rule that rejects each document, -1 if none does.

    Documents that a rule rejected are measured no further: once a quarter of
    them is gone, the rest is set apart and only that is looked at.
    """
    verdict = np.full(len(measures.texts), -1)
    left = np.arange(len(verdict))
    for k, rule in enumerate(rules):
        if not len(left):
            break
        bad = rule.rejects(measures)
        open_ = verdict[left] < 0
        verdict[left[bad & open_]] = k
        open_ &= ~bad
        if 4 * open_.sum() < 3 * len(left):
            left, measures = left[open_], Measures(measures.texts.take(open_))
    return verdict


def order_rules(documents: DataFrame, rules: list[Rule], text_col: str = "text",
                chunks: int = SAMPLE_CHUNKS) -> list[Rule]:
    """``rules`` by falling rejections per second, each judged on the sampled
    documents that the rules before it keep.  Only the order rests on the
    sample: the first documents of the table, up to ``chunks`` times half a
    megabyte, of which Spark reads no more than it takes.  Every rule looks at
    words, so splitting them is charged to none.  Without documents the order
    stays as given."""
    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in in_chunks(batch.column(0)):
                words = texts.words()
                for k, rule in enumerate(rules):
                    measures = Measures(texts)
                    measures.words = words
                    began = time.perf_counter()
                    bad = rule.rejects(measures)
                    took = time.perf_counter() - began
                    yield pa.RecordBatch.from_pydict(
                        {"rule": [k], "seconds": [took], "docs": [hi - lo], "bad": [np.packbits(bad).tobytes()]})

    rows = (in_small_batches(documents).select(text_col)
            .mapInArrow(timed, "rule long, seconds double, docs long, bad binary").take(chunks * len(rules)))
    if not rows:
        return list(rules)
    seconds = [sum(r.seconds for r in rows if r.rule == k) for k in range(len(rules))]
    bad = [np.concatenate([np.unpackbits(np.frombuffer(r.bad, np.uint8), count=r.docs).astype(bool)
                           for r in rows if r.rule == k]) for k in range(len(rules))]
    left, order = np.ones(len(bad[0]), bool), []
    while len(order) < len(rules):
        best = max((k for k in range(len(rules)) if k not in order),
                   key=lambda k: ((bad[k] & left).sum() / max(seconds[k], 1e-9), -seconds[k]))
        order.append(best)
        left &= ~bad[best]
    return [rules[k] for k in order]


def add_rejecting_rule(documents: DataFrame, rules: list[Rule] | None = None,
                       text_col: str = "text", name: str = "rejected_by") -> DataFrame:
    """Add the name of a rule that rejects the document, null if it is kept.

    A null text counts as empty.  Whether a document is kept does not depend
    on the order of the rules; which of several rejecting rules is named does.
    A column of that name is replaced, all others pass through.
    """
    ordered = order_rules(documents, rules or BASE_RULES + STYLE_RULES, text_col)
    names = np.array([r.name for r in ordered] + [None], dtype=object)

    @F.arrow_udf("string")
    def rejecting(text: pa.Array) -> pa.Array:
        found = [names[cascade(ordered, Measures(texts))] for _, _, texts in in_chunks(text)]
        return pa.array(np.concatenate(found) if found else [], pa.string())

    return documents.withColumn(name, rejecting(F.col(text_col)))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their columns."""
    return (add_rejecting_rule(documents, name="__rejected_by")
            .where(F.col("__rejected_by").isNull()).drop("__rejected_by"))


def measure_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of every document."""
    documents = corpus(spark, root).select("doc_id", "text")
    ordered = order_rules(documents, STYLE_RULES)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf(f"struct<{','.join(f'{c}:long' for c in columns)},base_failed:boolean,kept:boolean>")
    def measured(text: pa.Array) -> pa.Array:
        parts = []
        for _, _, texts in in_chunks(text):
            m = Measures(texts)
            failed = BASE_RULES[0].rejects(m) | BASE_RULES[1].rejects(m)
            kept = ~failed
            kept[kept] = cascade(ordered, Measures(texts.take(~failed)) if failed.any() else m) < 0
            parts.append([*(getattr(m, c) for c in columns), failed, kept])
        whole = [np.concatenate(p) for p in zip(*parts)] if parts else [[]] * 7
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        return pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(whole, kinds)],
                                          [*columns, "base_failed", "kept"])

    return documents.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*")
