"""Finding licence notices in texts, also misspelt ones.

A notice may be found with one edit in ten characters.  If it is cut into one
piece more than it may have edits, at least one piece stands in the text
unharmed.  So exact searches for the pieces give every place where the notice
can be, and only there an approximate regular expression looks for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.stored import corpus, in_small_batches
from lakegate.llm.words import LETTERS_AND_DIGITS, Texts, in_chunks

CHARACTERS_PER_EDIT = 10


@dataclass(frozen=True)
class Notice:
    """A licence's label and words that grant it, in lower case with single
    spaces.  The words of ``keys`` tell the licence from others with nearly the
    same notice, so they must be spelt right."""
    label: str
    text: str
    keys: str

    @property
    def edits(self) -> int:
        return len(self.text) // CHARACTERS_PER_EDIT

    def pieces(self) -> list[tuple[int, bytes]]:
        """Where each piece begins, and the piece."""
        cuts = [len(self.text) * k // (self.edits + 1) for k in range(self.edits + 2)]
        return [(a, self.text[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


#: Phrases whose words must stand as they are.
PHRASES = (
    Notice("mit", "under the mit license", "mit"),
    Notice("apache-2", "apache license version 2", "apache 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
)
#: Short notices of common licences, found with misspellings.
NOTICES = (
    Notice("mit", "under the mit license", "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission copy"),
    Notice("apache-2", "apache license version 2", "apache 2"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", "noncommercial"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", "sharealike"),
    Notice("cc0", "cc0 1 0 universal public domain dedication", "cc0"),
    Notice("gpl-2", "gnu general public license version 2", "gnu 2"),
    Notice("gpl-3", "gnu general public license version 3", "gnu 3"),
    Notice("lgpl", "gnu lesser general public license", "gnu lesser"),
    Notice("agpl", "gnu affero general public license", "gnu affero"),
    Notice("mpl-2", "mozilla public license version 2 0", "mozilla 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution"),
    Notice("bsd", "under the bsd license", "bsd"),
)


@lru_cache(maxsize=None)
def pattern(notice: Notice) -> regex.Pattern:
    return regex.compile(b"(?e)(?:%s){e<=%d}" % (notice.text.encode(), notice.edits))


@lru_cache(maxsize=1 << 14)
def closest(notice: Notice, passage: bytes) -> tuple[int, int, int] | None:
    """Where the notice stands in a short passage, and its edits."""
    found = pattern(notice).search(passage)
    if not found:
        return None
    inner = found.group().strip(b" ")
    start = found.start() + found.group().index(inner)
    return start, start + len(inner), sum(found.fuzzy_counts)


class Line:
    """The words of some documents in lower case, each behind one separator: a
    line break before a document's first word, a space before others."""

    def __init__(self, texts: Texts):
        self.words = texts.words(LETTERS_AND_DIGITS)
        size = self.words.end - self.words.start
        self.end = np.cumsum(size + 1)
        self.begin = self.end - size
        total = int(size.sum())
        line = np.full(total + len(size) + 1, 0x20, np.uint8)
        line[np.arange(total) + np.repeat(np.arange(1, len(size) + 1), size)] = texts.data[LETTERS_AND_DIGITS[texts.data]]
        line[self.begin[self.words.first[:-1][self.words.count > 0]] - 1] = 0x0A
        line[-1] = 0x0A
        self.text = line.tobytes()

    def word(self, at: int) -> int:
        """The word that holds a byte of the line."""
        return int(np.searchsorted(self.begin, at, side="right")) - 1

    def places(self, wanted: bytes) -> Iterator[int]:
        at = self.text.find(wanted)
        while at >= 0:
            yield at
            at = self.text.find(wanted, at + 1)

    def phrase(self, phrase: Notice) -> Iterator[tuple[int, int, float]]:
        """First word, last word and likeness (1) of a phrase, all places."""
        wanted = phrase.text.encode()
        for at in self.places(wanted):
            if self.text[at - 1] in b" \n" and self.text[at + len(wanted)] in b" \n":
                yield self.word(at), self.word(at + len(wanted) - 1), 1.0

    def notice(self, notice: Notice) -> Iterator[tuple[int, int, float]]:
        """The same of a notice with its edits, without places that overlap."""
        reached, size = 0, len(notice.text)
        # Where the notice would begin if nothing were edited, with a place inside its document.
        for begin, inside in sorted({at - offset: at for offset, piece in notice.pieces() for at in self.places(piece)}.items()):
            if begin + notice.edits < reached:
                continue
            lo = max(begin - notice.edits, reached, 0)
            lo = max(lo, self.text.rfind(b"\n", lo, inside + 1) + 1)
            hi = begin + size + notice.edits
            end = self.text.find(b"\n", inside, hi)
            found = closest(notice, self.text[lo:hi if end < 0 else end])
            if found:
                first, last = self.word(lo + found[0]), self.word(lo + found[1] - 1)
                if set(notice.keys.split()) <= set(self.text[self.begin[first]:self.end[last]].decode().split()):
                    reached = lo + found[1]
                    yield first, last, 1 - found[2] / size


def notices_in(texts: Texts) -> tuple[Line, list[tuple[int, int, float, str, bool]]]:
    """All finds in text order: first and last word, likeness, label, and
    whether a phrase of ``PHRASES`` was found."""
    line = Line(texts)
    return line, sorted([(*found, p.label, True) for p in PHRASES for found in line.phrase(p)]
                        + [(*found, n.label, False) for n in NOTICES for found in line.notice(n)])


def add_notices(documents: DataFrame, text_col: str = "text", name: str = "notices") -> DataFrame:
    """Add a struct ``name`` of ``n_words`` and ``found``, the licence notices in
    text order: ``label``, ``phrase`` (words stand exactly as in ``PHRASES``),
    ``likeness`` (1: no edits), ``first_word`` and ``last_word`` counted from 0,
    and the characters from ``start`` to before ``end``.

    Words are runs of ASCII letters, digits and all other characters outside
    ASCII.  A null or empty text has no words.  A column ``name`` is replaced,
    all others pass through.
    """
    fields = "label:string,phrase:boolean,likeness:double,first_word:long,last_word:long,start:long,end:long"

    @F.arrow_udf(f"struct<n_words:long,found:array<struct<{fields}>>>")
    def scanned(text: pa.Array) -> pa.Array:
        n_words, sizes, finds = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], []
        for _, _, texts in in_chunks(text, lower=True):
            line, found = notices_in(texts)
            words = line.words
            n_words.append(words.count)
            sizes.append(np.bincount([words.doc[f[0]] for f in found], minlength=len(texts)).astype(np.int64)
                         if found else np.zeros(len(texts), np.int64))
            if found:
                point = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
                for first, last, likeness, label, phrase in found:
                    zero, base = words.first[words.doc[first]], point[texts.bounds[words.doc[first]]]
                    finds.append((label, phrase, likeness, first - zero, last - zero,
                                  point[words.start[first]] - base, point[words.end[last]] - base))
        columns = list(zip(*finds)) or [[]] * 7
        kinds = [pa.string(), pa.bool_(), pa.float64()] + [pa.int64()] * 4
        found = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                           [f.split(":")[0] for f in fields.split(",")])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_words)),
             pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), found)], ["n_words", "found"])

    return in_small_batches(documents).withColumn(name, scanned(F.col(text_col)))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names, and how closely the best notice
    matches."""
    def joined(found: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.expr(f"{found}.label"))), ",")

    found = (add_notices(corpus(spark, root).select("doc_id", "text"))
             .select("doc_id", "notices.n_words", F.col("notices.found").alias("every"),
                     F.filter("notices.found", lambda f: f.phrase).alias("phrases")))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.first_word").alias("first_word"),
                        F.array_max("phrases.first_word").alias("last_word"),
                        joined("phrases").alias("base_labels"), joined("every").alias("labels"),
                        F.coalesce(F.array_max("every.likeness"), F.lit(0.0)).alias("score"))
