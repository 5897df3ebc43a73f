"""Whole columns of texts as one flat byte array, for vectorised work inside Spark tasks.

Arrow hands a string column to Python as one buffer of UTF-8 bytes plus offsets.
The helpers here work on that buffer directly, so hashing every word or every
position of a batch costs a few numpy passes and no Python loop over words.
Positions are handled in slices of bounded size, which bounds a task's memory
whatever the number of rows in a batch; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Bytes hashed at once; the tables of powers kept between calls are about so long.
BLOCK = 1 << 18
#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets between them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES,
           rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows: at most ``rows``, with at most ``limit`` bytes of text, one row at least."""
    _, ends = flat(batch.column(text))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
        stop = min(stop, start + rows)
        yield batch.slice(start, stop - start)
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """The powers of ``base`` modulo 2**64, n of them at least."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    if len(have) <= 4 * BLOCK:
        _powers[base] = have
    return have[:n]


class RangeHash:
    """64-bit hashes of byte ranges of an array, from running sums over one block of it at a time."""

    def __init__(self, data: np.ndarray):
        self.data = data

    def _sums(self, start: int, end: int) -> np.ndarray:
        sums = np.zeros(end - start + 1, np.uint64)
        np.add(self.data[start:end], np.uint64(1), out=sums[1:], dtype=np.uint64)
        sums[1:] *= _power(_BASE, end - start)
        return np.cumsum(sums, out=sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of every range; ``starts`` ascend."""
        found = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            j = int(np.searchsorted(starts, starts[i] + BLOCK))
            first = int(starts[i])
            a, b = starts[i:j] - first, ends[i:j] - first
            sums = self._sums(first, first + int(b.max()))
            found[i:j] = mix((sums[b] - sums[a]) * _power(_INVERSE, int(a[-1]) + 1)[a])
            i = j
        return found

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of ``width`` bytes, by start."""
        found = np.empty(max(0, len(self.data) + 1 - width), np.uint64)
        for start in range(0, len(found), BLOCK):
            n = min(BLOCK, len(found) - start)
            sums = self._sums(start, start + n - 1 + width)
            found[start : start + n] = mix((sums[width : width + n] - sums[:n]) * _power(_INVERSE, n))
        return found


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII white space), and the n + 1 word offsets of the texts."""
    ink = ~WHITE[data]
    before = np.append(False, ink)
    before[offsets] = False
    after = np.append(ink, False)
    after[offsets] = False
    starts = np.flatnonzero(ink & ~before[:-1])
    ends = np.flatnonzero(ink & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def runs_hash(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` neighbouring words inside one text, and the n + 1 offsets of the texts.

    ``hashes`` are the words' hashes and ``offsets`` their offsets by text.
    """
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mix(total + hashes[k : k + n])
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    found = np.concatenate([[0], np.cumsum(counts)])
    index = np.arange(found[-1]) + np.repeat(offsets[:-1] - found[:-1], counts)
    return total[index], found


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one for each position) between the offsets."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def gram_counts(codes: np.ndarray, offsets: np.ndarray, classes: int, dims: int) -> np.ndarray:
    """How often each hashed trigram of ``codes`` occurs in each text, as one row of ``dims`` counts for each text.

    ``codes`` are below ``classes``; 0 stands before and after every text.  A trigram of zeros counts for nothing.
    """
    n_texts = len(offsets) - 1
    spaced = np.zeros(len(codes) + n_texts + 2, np.uint64)
    spaced[np.arange(len(codes)) + np.repeat(np.arange(1, n_texts + 1), np.diff(offsets))] = codes
    grams = (spaced[:-2] * np.uint64(classes) + spaced[1:-1]) * np.uint64(classes) + spaced[2:]
    places = (mix(grams) % np.uint64(dims)).astype(np.int64)
    places[grams == 0] = dims
    found = np.zeros((n_texts, dims), np.float32)
    for i, row in enumerate(found):
        row[:] = np.bincount(places[offsets[i] + i : offsets[i + 1] + i], minlength=dims + 1)[:dims]
    return found
