"""Finding benchmark texts inside a training corpus by winnowing.

Of every six neighbouring five-word sequences the one with the smallest hash
is a text's fingerprint.  Two texts that share ten words in a row share the
fingerprint chosen there, so comparing fingerprints misses nothing.  Each
common fingerprint is then extended to the ten-word windows around it, and
those must be windows of a benchmark item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.stored import corpus, in_small_batches, stored
from lakegate.llm.words import LETTERS_AND_DIGITS, Words, in_chunks

#: Words of a window, of a fingerprint, and fingerprints to choose from.
WINDOW, GRAM = 10, 5
CHOICE = WINDOW - GRAM + 1
#: Benchmark words that are broadcast at once; a larger benchmark takes more passes.
BLOCK_WORDS = 1_000_000

LEAK = "struct<n_words:long,hits:array<int>,items:array<string>>"


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the chosen five-word sequences."""
    at, gram = words.windows(GRAM)
    if len(gram) < CHOICE:
        return at, gram
    least = np.lib.stride_tricks.sliding_window_view(gram, CHOICE).min(axis=1)
    chosen = np.zeros(len(gram), bool)
    for j in range(CHOICE):
        part = gram[j:len(least) + j]
        chosen[j:len(least) + j] |= part == least
    return at[chosen], gram[chosen]


class Benchmark:
    """The windows of some benchmark items, ready for look-up."""

    def __init__(self, ids: list[str], texts: list[str]):
        self.ids = ids
        prints, windows, owners = [], {}, {}
        for lo, _, chunk in in_chunks(pa.array(texts, pa.string()), lower=True):
            words = chunk.words(LETTERS_AND_DIGITS)
            prints.append(fingerprints(words)[1])
            for k in np.unique(np.clip(words.count, 0, WINDOW)).tolist():
                if k:  # an item of fewer words than a window is one window
                    at, window = words.windows(k)
                    own = (words.count[words.doc[at]] == k) if k < WINDOW else np.ones(len(at), bool)
                    windows.setdefault(k, []).append(window[own])
                    owners.setdefault(k, []).append(words.doc[at[own]] + lo)
        self.prints = np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64)
        self.windows = {}
        for k in windows:
            window, owner = np.concatenate(windows[k]), np.concatenate(owners[k])
            order = np.argsort(window, kind="stable")
            self.windows[k] = window[order], owner[order]

    def find(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words lie in a benchmark window, and each document's items."""
        hit, items = np.zeros(len(words), bool), [set() for _ in range(len(words.texts))]
        for k, (known, owner) in self.windows.items():
            if k < WINDOW:
                at, window = words.windows(k)
            else:
                at = self.around(words)
                window = words.window_at(at, k)
            there = is_in(window, known)
            at, window = at[there], window[there]
            hit |= words.covered(at, k)
            first, last = np.searchsorted(known, window), np.searchsorted(known, window, side="right")
            for pair in set(zip(words.doc[at].tolist(), first.tolist(), last.tolist())):
                items[pair[0]].update(self.ids[i] for i in owner[pair[1]:pair[2]])
        return hit, items

    def around(self, words: Words) -> np.ndarray:
        """Begins of the windows around the fingerprints that a benchmark has too."""
        at, gram = fingerprints(words)
        at = at[is_in(gram, self.prints)]
        begins = np.unique(at[:, None] - np.arange(CHOICE))
        begins = begins[(begins >= 0) & (begins + WINDOW <= len(words))]
        return begins[words.doc[begins] == words.doc[begins + WINDOW - 1]]


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values a sorted array has."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(id_col, text_col).toLocalIterator():
        ids.append(str(item))
        texts.append(text or "")
        size += len(texts[-1].split())
        if size >= BLOCK_WORDS:
            yield Benchmark(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Benchmark(ids, texts)


def find_leaks(documents: DataFrame, benchmark: DataFrame, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", name: str = "leak") -> DataFrame:
    """Add a struct of ``n_words``, ``hits`` (positions of the words that lie in
    a benchmark window, as begins and ends of stretches in turn) and ``items``
    (ids, as strings in order).

    Words are runs of ASCII letters, digits and other characters outside
    ASCII, compared with A-Z in lower case.  Null and empty texts have no
    words and no hits; an item without words is never found; items that
    repeat count once.  An empty benchmark finds nothing.
    """
    found = in_small_batches(documents).withColumn(name, F.lit(None).cast(LEAK))
    waiting = False
    for block in benchmark_blocks(benchmark, item_col, item_text_col):
        if waiting:  # a worker holds one block at a time
            found = stored(found, "benchmark-hits")
        found, waiting = _search(found, block, text_col, name), True
    return found if waiting else _search(found, Benchmark([], []), text_col, name)


def _search(documents: DataFrame, block: Benchmark, text_col: str, name: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(block)  # at most BLOCK_WORDS and one item

    @F.arrow_udf(LEAK)
    def searched(text: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for lo, hi, chunk in in_chunks(text, lower=True):
            words = chunk.words(LETTERS_AND_DIGITS)
            hit, items = shared.value.find(words)
            known = before.slice(lo, hi - lo).to_pylist()
            for k, old in enumerate(known):
                own = hit[words.first[k]:words.first[k + 1]]
                if old:
                    for a, b in zip(old["hits"][::2], old["hits"][1::2]):
                        own[a:b] = True
                    items[k].update(old["items"])
                edges = np.flatnonzero(np.diff(np.concatenate(([0], own, [0])))) if own.any() else []
                out.append({"n_words": len(own), "hits": list(edges), "items": sorted(items[k])})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())),
                                        ("items", pa.list_(pa.string()))]))

    return documents.withColumn(name, searched(F.col(text_col), F.col(name)))


def n_hit(leak: str = "leak") -> F.Column:
    """How many words lie in benchmark windows."""
    return F.aggregate(F.transform(f"{leak}.hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                       F.lit(0).cast("long"), lambda a, x: a + x)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark."""
    return (find_leaks(documents, benchmark, name="__leak")
            .where(F.size("__leak.hits") == 0).drop("__leak"))


def report_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words inside benchmark windows, and the items they come from."""
    found = find_leaks(corpus(spark, root).select("doc_id", "text"), corpus(spark, root, "benchmark"))
    return found.select(
        "doc_id", "leak.n_words", n_hit().alias("n_hit"),
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.size("leak.hits") > 0).alias("contaminated"))
