"""Groups of near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has one bit per vote of a document's word shingles.  Two
documents are linked if their fingerprints differ in few bits.  Each distinct
fingerprint is looked at once, however many documents have it.

A single BK-tree over all fingerprints would neither fit a task nor prune
well, so the trees are sharded: fingerprints are cut into five parts, and two
that differ in at most three bits agree in at least two of them.  Every pair of
parts gives a shard key, and a shard's tree holds the fingerprints that agree
there.  Children hang on their parent by their distance from it; a search with
radius r from a node at distance d follows only the edges d - r to d + r.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.components import components
from lakegate.llm.stored import corpus, in_small_batches, stored
from lakegate.llm.words import BETWEEN_SPACES, in_chunks

SHINGLE, MAX_BITS = 3, 3
SEED = 42
#: Node comparisons that a search makes at once.
SEARCH_ROWS = 1 << 20


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The 64-bit SimHash of each text: bit i is set if it is set in over half
    of the hashes of the text's word shingles.  A text of fewer words is one
    shingle; one without words gives 0."""
    out = np.zeros(len(texts), np.uint64)
    for lo, _, chunk in in_chunks(texts, lower=True):
        words = chunk.words()
        if not len(words):
            continue
        data = chunk.data.copy()
        after = words.end[words.end < len(data)]
        after = after[~BETWEEN_SPACES[data[after]]]
        data[after] = 0x20
        keep = BETWEEN_SPACES[data]
        keep[after] = True  # one space after each word
        moved = np.concatenate(([0], np.cumsum(keep)))
        joined = data[keep].tobytes()

        docs = np.flatnonzero(words.count)
        n = np.maximum(words.count[docs] - shingle + 1, 1)
        first = np.repeat(words.first[docs], n) + _ranks(n)
        last = np.minimum(first + shingle, np.repeat(words.first[docs + 1], n)) - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(joined[a:b], SEED) for a, b in zip(moved[words.start[first]].tolist(),
                                                       moved[words.end[last]].tolist())),
            np.uint64, len(first))
        out[docs + lo] = _majority(hashes, n)
    return out


def _ranks(n: np.ndarray) -> np.ndarray:
    """0 .. n[0]-1, 0 .. n[1]-1, ..."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _majority(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Bits set in over half of each run of ``n`` hashes.  Four counters of 16
    bits share a word, so runs are counted in parts of fewer than 65,536."""
    begin = np.cumsum(n) - n
    parts = -(-n // 65_535)
    at = np.repeat(begin, parts) + _ranks(parts) * 65_535
    owner = np.cumsum(parts) - parts
    out = np.zeros(len(n), np.uint64)
    for j in range(16):
        votes = np.add.reduceat((hashes >> np.uint64(j)) & np.uint64(0x0001000100010001), at)
        for lane in range(4):
            count = np.add.reduceat((votes >> np.uint64(16 * lane)) & np.uint64(0xFFFF), owner)
            out |= (2 * count > n.astype(np.uint64)).astype(np.uint64) << np.uint64(16 * lane + j)
    return out


class Trees:
    """A BK-tree for each group of distinct fingerprints, built and searched
    level by level for all groups together."""

    def __init__(self, group: np.ndarray, prints: np.ndarray):
        """``group``: sorted group number of each fingerprint."""
        self.prints = prints
        _, first, self.group = np.unique(group, return_index=True, return_inverse=True)
        self.root = first[self.group]
        self.child = np.full((len(prints), 65), -1, np.int32)
        left = np.setdiff1d(np.arange(len(prints)), first)
        parent = self.root[left]
        while len(left):
            far = np.bitwise_count(prints[left] ^ prints[parent])
            free = self.child[parent, far] < 0
            # the first that comes to a free edge becomes the child there
            self.child[parent[free][::-1], far[free][::-1]] = left[free][::-1]
            parent = self.child[parent, far]
            left, parent = left[parent != left], parent[parent != left]

    def near(self, asked: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asked position and another one within ``radius`` bits."""
        found = []
        node = self.root[asked]
        while len(asked):
            far = np.bitwise_count(self.prints[asked] ^ self.prints[node]).astype(np.int64)
            hit = (far <= radius) & (asked != node)
            found.append((asked[hit], node[hit]))
            edges = far[:, None] + np.arange(-radius, radius + 1)
            below = np.where((edges >= 0) & (edges <= 64), self.child[node[:, None], np.clip(edges, 0, 64)], -1)
            row, _ = np.nonzero(below >= 0)
            asked, node = asked[row], below[below >= 0]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2

    def labels(self, radius: int) -> np.ndarray:
        """The first position of each one's component of near fingerprints."""
        label = np.arange(len(self.prints))
        work = np.cumsum(np.bincount(self.group)[self.group])
        for part in np.split(np.arange(len(label)), np.flatnonzero(np.diff(work // SEARCH_ROWS)) + 1):
            a, b = self.near(part, radius)
            while len(a):
                a, b = label[a], label[b]
                differ = a != b
                a, b = a[differ], b[differ]
                np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
                while (label[label] != label).any():
                    label = label[label]
        return label


def shard_keys(bits: str, max_bits: int) -> F.Column:
    """Keys of which two fingerprints within ``max_bits`` share at least one:
    every choice of two out of ``max_bits`` + 2 parts."""
    edges = [round(k * 64 / (max_bits + 2)) for k in range(max_bits + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [(a | b) - ((a | b) >> 63 << 64) for a, b in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(k).alias("pair"), F.col(bits).bitwiseAND(F.lit(m)).alias("part"))
                     for k, m in enumerate(signed)])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """For distinct fingerprints (``bits``, a long): links ``a``, ``b`` that join
    exactly those groups which pairs within ``max_bits`` bits join.  Within a
    shard each fingerprint is linked to its group's first one, not to all."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.column_stack([np.asarray(batch.column(k)).astype(np.int64) for k in range(3)])
            held.append(rows)
            cut = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            if len(cut):  # all but the last shard are complete
                yield from search(np.concatenate([*held[:-1], rows[:cut[-1] + 1]]))
                held = [rows[cut[-1] + 1:]]
        if held:
            yield from search(np.concatenate(held))

    def search(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1
        group, prints = group[shared], rows[shared, 2]
        if len(prints):
            label = Trees(group, prints.view(np.uint64)).labels(max_bits)
            moved = label != np.arange(len(label))
            yield pa.RecordBatch.from_pydict({"a": prints[moved], "b": prints[label[moved]]})

    keyed = (prints.select("bits", F.explode(shard_keys("bits", max_bits)).alias("k"))
             .select("k.pair", "k.part", "bits"))
    return (keyed.repartition("pair", "part").sortWithinPartitions("pair", "part")
            .mapInArrow(linked, "a long, b long"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``bits`` (the fingerprint as a long) and
    ``component_id``, the smallest id among all documents that links reach.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  Texts without words, null ones included, have fingerprint 0 and are
    linked like any other.  Rows that repeat stay and share a component; a null
    id never names a component unless all its ids are null.
    """
    return in_groups(documents, id_col, text_col, shingle, max_bits).select(id_col, "bits", "component_id")


def in_groups(documents: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int,
              *more: F.Column) -> DataFrame:
    """As :func:`near_duplicates`, with ``root``, which tells groups apart even
    if documents share an id, and ``more`` columns of each document."""
    @F.arrow_udf("long")
    def printed(text: pa.Array) -> pa.Array:
        return pa.array(fingerprints(text, shingle).view(np.int64))

    rows = stored(in_small_batches(documents).select(F.col(id_col), printed(F.col(text_col)).alias("bits"), *more),
                  "fingerprints")
    prints = stored(rows.groupBy("bits").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    groups = components(near_links(prints, max_bits))
    rooted = prints.join(groups, prints.bits == groups.node, "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.join(named, "root").select("bits", "root", "component_id"), "bits")


def keep_one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates: one whose id names the
    group.  Documents of different groups may share an id; rows without an id
    are kept."""
    text = F.xxhash64(text_col).alias("__text")
    groups = in_groups(documents, id_col, text_col, shingle, max_bits, text)
    first = (groups.where(F.col(id_col) == F.col("component_id")).groupBy("root", id_col)
             .agg(F.min("__text").alias("__text")))
    kept = documents.select("*", text).join(first, [id_col, "__text"], "left_semi")
    return (kept.dropDuplicates([id_col, "__text"]).drop("__text")
            .unionByName(documents.where(F.col(id_col).isNull())))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(corpus(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
