"""Words of whole Arrow text columns as NumPy arrays of positions and 64-bit hashes.

A column's UTF-8 buffer is scanned without making a Python string per word, in
slices of about ``SLICE_BYTES`` so that memory follows the longest text, not
the batch. Every byte above 0x7F belongs to a word in both word kinds, so
working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: Lower-cases A to Z and leaves every other byte alone.
FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Letters, digits and everything beyond ASCII.
TERMS = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((FOLD >= 97) & (FOLD <= 122))
#: Everything but the six ASCII white-space characters.
TOKENS = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Terms (1) and runs of other visible characters (2); a run ends where the kind changes.
PIECES = np.where(TERMS, 1, np.where(TOKENS, 2, 0)).astype(np.uint8)
#: Whole lines.
LINES = _BYTES != 10

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size == SLICE_BYTES + 1:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    h = h.astype(np.uint64)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """The words of texts ``low`` to ``high`` of a column.

    ``first[i]`` is the index of text i's first word and ``first[-1]`` the
    number of words; ``start`` and ``end`` are byte positions in ``data``,
    ``offsets`` gives each text's bytes there, and ``sums`` are the running sums
    that hashes are taken from.
    """
    low: int
    high: int
    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes; a word up to that length has its own hash."""
        stop = np.minimum(self.start + size, self.end)
        return mix((self.sums[stop] - self.sums[self.start]) * _power_table(_INVERSE, len(self.data))[self.start])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def last(self) -> np.ndarray:
        """For each word, the index just after its text's last word."""
        return np.repeat(self.first[1:], self.counts())

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of k consecutive words from each word on, and whether they stay in one text."""
        n = len(self.hashes)
        h = np.zeros(n, np.uint64)
        for j in range(min(k, n)):
            h[: n - j] = h[: n - j] * np.uint64(_BASE) + self.hashes[j:]
        return mix(h + np.uint64(k)), np.arange(n) + k <= self.last()


def long_grams(words: Words, k: int) -> np.ndarray:
    """Hashes of the k words from each word on, for any k at the same cost; the last k - 1 are of no use."""
    n = len(words.hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * _power_table(_BASE, n), out=sums[1:])
    return mix((sums[np.minimum(np.arange(n) + k, n)] - sums[:n]) * _power_table(_INVERSE, n))


def run_minima(words: Words, hashes: np.ndarray, span: int, run: int) -> np.ndarray:
    """Words whose hash is the smallest of some ``run`` consecutive ones, where those cover ``span`` words of one text.

    Equal stretches of ``span`` words thus have a chosen word at the same place.
    """
    n = len(hashes)
    if n < span:
        return np.zeros(0, np.int64)
    count = n - run + 1
    whole = (np.arange(count) + span) <= words.last()[:count]
    least = hashes[:count].copy()
    for j in range(1, run):
        np.minimum(least, hashes[j:count + j], out=least)
    keep = np.zeros(n, bool)
    for j in range(run):
        keep[j:count + j] |= whole & (hashes[j:count + j] == least)
    return np.flatnonzero(keep)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and 64-bit offsets of a string column; null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold about ``size`` bytes each, or one longer text."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1
        high = min(n, max(high, low + 1))
        yield low, high
        low = high


def words_of(column: pa.Array, kind: np.ndarray = TERMS, fold: bool = True) -> Iterator[Words]:
    """The words of every text, slice by slice and in order."""
    data, all_offsets = text_buffers(column)
    for low, high in slices(all_offsets):
        offsets = all_offsets[low:high + 1] - all_offsets[low]
        part = data[all_offsets[low]:all_offsets[high]]
        n = len(part)
        kinds = kind[part]
        inside = kinds != 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= kinds[1:] != kinds[:-1]
        closes[:-1] &= kinds[:-1] != kinds[1:]
        begins, ends = offsets[:-1][offsets[:-1] < n], offsets[1:][offsets[1:] > 0] - 1
        opens[begins] = inside[begins]
        closes[ends] = inside[ends]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[FOLD[part] if fold else part] * _power_table(_BASE, n), out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * _power_table(_INVERSE, n)[start]) if len(start) else \
            np.zeros(0, np.uint64)
        yield Words(low, high, part, offsets, np.searchsorted(start, offsets), start, end, hashes, sums)


def characters(data: np.ndarray) -> np.ndarray:
    """For each byte position (and the end), how many characters begin before it."""
    out = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out


def repeats(words: Words, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values (one per word) equal another, and which equal an earlier one, of the same text."""
    text = np.repeat(np.arange(len(words.first) - 1, dtype=np.uint64), words.counts())
    keys = values ^ mix(text + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_other, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_other[order[:-1][same]] = True
    earlier[order[1:][same]] = True
    return any_other | earlier, earlier


def per_text(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of values (one per word or byte) over each text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[first])


def lists(first: np.ndarray, values: pa.Array) -> pa.Array:
    """A list column whose row i holds values first[i] to first[i + 1]."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)
