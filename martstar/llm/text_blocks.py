"""Vectorised scanning of text columns inside Arrow tasks.

Texts are read as the UTF-8 bytes Arrow already holds; words, word hashes and
word windows of a few megabytes of text at a time come from a handful of numpy
passes, without a Python object per word. Memory is about 60 bytes per byte of
the block, or of a single text where that is longer than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_WINDOW_FACTORS = np.random.default_rng(11).integers(1, 2**63, 16, dtype=np.uint64) * U64(2) + U64(1)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words made of anything but white space.
WORD_BYTES = ~WHITE_SPACE
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALNUM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices of about ``limit`` bytes of text, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_in_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """A long column of texts in slices that fit the scanning of a block."""
    for part in text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        yield part.column("text")


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each starts (one more entry than rows). A null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=1)
def _powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(1 << exponent, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings data[start:end]."""
    up, down = _powers(max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a block of texts: byte spans, hashes, and the range of words of each row."""

    def __init__(self, texts: pa.Array, member: np.ndarray = WORD_BYTES, lower: bool = True):
        self.raw, self.rows_at = column_bytes(texts)
        self.data = LOWER[self.raw] if lower else self.raw
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = member[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[self.rows_at] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
        self.at = np.searchsorted(self.starts, self.rows_at)
        self.counts = np.diff(self.at)
        self.hashes = span_hashes(self.data, self.starts, self.ends)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int, whole_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, row and first word of every run of ``size`` words of a row, in order.

        With ``whole_short`` a row of fewer words gives its whole sequence as one run.
        """
        n = len(self.hashes)
        rows = self.rows
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total[: max(0, n - k)] += self.hashes[k:] * _WINDOW_FACTORS[k]
        whole = np.arange(n) + size <= self.at[1:][rows]
        if whole_short:
            short = np.flatnonzero((self.counts > 0) & (self.counts < size))
            at = self.at[short]
            sums = np.zeros(len(short), np.uint64)
            for k in range(size - 1):
                more = self.counts[short] > k
                sums[more] += self.hashes[at[more] + k] * _WINDOW_FACTORS[k]
            total[at] = sums + self.counts[short].astype(np.uint64)
            whole[at] = True
        at = np.flatnonzero(whole)
        return mixed(total[at]), rows[at], at


def first_of_each(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks one entry of each distinct (row, hash)."""
    keyed = mixed(hashes + rows.astype(np.uint64) * U64(_BASE))
    order = np.argsort(keyed)
    keyed = keyed[order]
    first = np.ones(len(keyed), bool)
    first[1:] = keyed[1:] != keyed[:-1]
    out = np.zeros(len(keyed), bool)
    out[order[first]] = True
    return out


def repeated(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks every entry whose (row, hash) occurs at least twice."""
    keyed = mixed(hashes + rows.astype(np.uint64) * U64(_BASE))
    order = np.argsort(keyed)
    keyed = keyed[order]
    same = np.zeros(len(keyed) + 1, bool)
    same[1:-1] = keyed[1:] == keyed[:-1]
    out = np.zeros(len(keyed), bool)
    out[order] = same[1:] | same[:-1]
    return out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def row_sums(values: np.ndarray, rows_at: np.ndarray) -> np.ndarray:
    """Sums of values[rows_at[i]:rows_at[i + 1]]; 0 for an empty range."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype == bool else values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums[rows_at[1:]] - sums[rows_at[:-1]]
