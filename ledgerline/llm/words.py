"""Word hashing over Arrow text columns.

A word is a run of bytes outside a set of separators.  All words of a block
of texts are hashed at once with NumPy: a prefix sum of per-byte values gives
the hash of any byte range, and a prefix sum of word hashes gives the hash of
any run of words.  Hashes are 64 bits wide and depend on content alone, so
every task and every run computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words per text block: arrays of eight bytes per text byte stay small.
BLOCK_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_NOT_ALNUM = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)])
_BYTES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int, have: dict[int, np.ndarray] = {}) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2**64; kept between calls."""
    if base not in have or len(have[base]) < n:
        out = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        out[0] = 1
        have[base] = np.cumprod(out)
    return have[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


class RunHasher:
    """Hashes of runs ``values[start:end]`` from one prefix sum."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _powers(_INVERSE, len(self._sums))[start])


@dataclass
class Words:
    """The words of a block of texts, in order."""

    data: np.ndarray  # the block's bytes
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    hashes: np.ndarray

    def runs(self, length: int, short_texts: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words and where each text's runs begin.

        With ``short_texts`` a text of fewer (but some) words counts as one run.
        """
        counts = np.diff(self.first)
        runs = np.maximum(counts - length + 1, np.minimum(counts, 1) if short_texts else 0)
        offsets = np.concatenate(([0], np.cumsum(runs)))
        start = np.arange(offsets[-1]) + np.repeat(self.first[:-1] - offsets[:-1], runs)
        end = start + np.repeat(np.minimum(counts, length), runs)
        return RunHasher(self.hashes)(start, end), offsets


def split_words(texts: pa.Array, lower: bool = False, alphanumeric: bool = False) -> Words:
    """Words of a block of texts; null counts as empty.

    Separators are blanks (space, tab to carriage return) or, with
    ``alphanumeric``, every ASCII character but letters and digits.
    ``lower`` hashes A-Z as a-z.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    _, at, chars = texts.buffers()
    at = np.frombuffer(at, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(chars, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = ~(_NOT_ALNUM if alphanumeric else _BLANK)[data]
    edge = np.ones(len(data) + 1, bool)  # does a word that is open end before this byte?
    edge[1:-1] = ~inside[1:]
    edge[at] = True
    end = np.flatnonzero(inside & edge[1:]) + 1
    edge[1:-1] = ~inside[:-1]
    edge[at] = True
    start = np.flatnonzero(inside & edge[:-1])
    values = (_BYTES[_LOWER] if lower else _BYTES)[data]
    hashes = RunHasher(values)(start, end)
    return Words(data, start, end, np.searchsorted(start, at), hashes)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        lengths = np.nan_to_num(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(float))
        block = (np.cumsum(lengths) // size).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
