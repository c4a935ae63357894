"""Words of whole texts as NumPy arrays, many documents at a time.

Tasks receive documents as Arrow batches.  The functions here work on the
UTF-8 bytes of such a batch without creating a Python object for each word:
every byte of a character outside ASCII is a word byte, so splitting bytes
gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)

#: Word bytes when words are separated by ASCII white space only.
BETWEEN_SPACES = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Word bytes when words hold ASCII letters and digits and all of non-ASCII.
LETTERS_AND_DIGITS = (((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
                      | ((_BYTES >= ord("A")) & (_BYTES <= ord("Z")))
                      | ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | (_BYTES >= 0x80))
#: Word bytes when each line is one word.
LINES = _BYTES != 0x0A

_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text worked on at once (a longer document is worked on alone).
CHUNK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for texts of the usual length."""
    have = cache.get(base)
    if have is None or len(have) < n:
        with np.errstate(over="ignore"):
            have = np.full(max(n, 1 << 16), base, np.uint64)
            have[0] = 1
            have = np.multiply.accumulate(have)
        if n <= 2 * CHUNK_BYTES:
            cache[base] = have
    return have[:n]


class Texts:
    """Consecutive documents: their bytes and where each begins."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, chosen: np.ndarray) -> Texts:
        """The documents flagged in ``chosen``."""
        size = np.diff(self.bounds)
        return Texts(self.data[np.repeat(chosen, size)],
                     np.concatenate(([0], np.cumsum(size[chosen]))))

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte, for each document."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def words(self, kind: np.ndarray = BETWEEN_SPACES) -> Words:
        return Words(self, kind)


class Words:
    """The words of some documents, in order: ``start`` and ``end`` in the
    bytes, ``doc`` (position of the document) and ``first`` (position of each
    document's first word, with the total at the end)."""

    def __init__(self, texts: Texts, kind: np.ndarray):
        self.texts = texts
        inside = np.zeros(len(texts.data) + 2, bool)
        inside[1:-1] = kind[texts.data]
        cut = np.zeros(len(texts.data) + 1, bool)
        cut[texts.bounds] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.doc = np.searchsorted(texts.bounds, self.start, side="right") - 1
        self.count = np.bincount(self.doc, minlength=len(texts))
        self.first = np.concatenate(([0], np.cumsum(self.count)))

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def _total(self) -> np.ndarray:
        n = len(self.texts.data)
        total = np.zeros(n + 1, np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum((self.texts.data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=total[1:])
        return total

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self._total[end] - self._total[start]) * _powers(_INVERSE, len(self.texts.data))[start])

    @cached_property
    def hash(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return self._hash(self.start, self.end)

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Words of more than ``size`` bytes: their documents, and a hash of
        their first ``size`` bytes."""
        long = self.end - self.start > size
        return self.doc[long], self._hash(self.start[long], self.start[long] + size)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows of ``k`` words inside one document: position of the first
        word, and a hash of the word sequence."""
        n = len(self) - k + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        with np.errstate(over="ignore"):
            for j in range(k):
                total *= np.uint64(_BASE)
                total += self.hash[j:j + n]
        at = np.flatnonzero(self.doc[:n] == self.doc[k - 1:])
        return at, mix(total[at])

    def window_at(self, at: np.ndarray, k: int) -> np.ndarray:
        """Hash of the ``k`` words from each of some positions, as ``windows``
        gives it."""
        total = np.zeros(len(at), np.uint64)
        with np.errstate(over="ignore"):
            for j in range(k):
                total *= np.uint64(_BASE)
                total += self.hash[at + j]
        return mix(total)

    def covered(self, at: np.ndarray, k: int) -> np.ndarray:
        """Which words lie in a window of ``k`` words that begins at one of ``at``."""
        edge = np.zeros(len(self) + 1, np.int32)
        np.add.at(edge, at, 1)
        np.add.at(edge, np.minimum(at + k, len(self)), -1)
        return np.cumsum(edge[:-1]) > 0

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """How many words of each document are flagged."""
        return np.bincount(self.doc[flags], minlength=len(self.texts))


def in_chunks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Texts]]:
    """The texts of an Arrow column (null: empty) in chunks of about
    ``CHUNK_BYTES``: first row, end row, texts.  No text is cut."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + CHUNK_BYTES, side="right")) - 1)
        yield lo, hi, Texts(data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo], lower)
        lo = hi
    pa.default_memory_pool().release_unused()  # workers live on, and keep what earlier batches took
