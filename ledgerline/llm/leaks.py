"""Benchmark passages inside documents, found despite edits.

Every item is compared with all windows of its own length in words.  The
CGK random walk turns a word sequence into a longer one: at each step it
copies the current word and, by a random bit that depends on step and word,
stays or moves on.  Sequences a few edits apart soon walk in step again, so
their walks agree in most places.  Samples of a few places of several walks
then serve as hash keys: a window that shares any key with an item is a
candidate, and its exact edit distance decides.

An edit breaks at most two pairs of neighbouring words, so a window within the
permitted number of edits still holds all other pairs of the item.  Windows
with too few pairs from items of their length are passed over; this loses
nothing.

Inserted and deleted words make a passage longer or shorter than its item, so a
candidate is judged by the closest part of the words in and around its window.
Items of few words are looked up as they are: edited, they could be anything.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import RunHasher, blocks, mix, split_words
from ledgerline.plans.inputs import table

#: Items shorter than this many words have to occur exactly.
MIN_WORDS = 8
#: Larger than usual, since windows are looked up once per block and length.
_BLOCK_BYTES = 3 << 20
#: Windows hashed, and pairs compared, at a time.
_GROUP = 4_000


def edit_distances(a: np.ndarray, b: np.ndarray, parts: bool = False) -> np.ndarray:
    """Levenshtein distances between the rows of two arrays.

    With ``parts``, each row of ``b`` is compared with that part of the row of ``a`` which is closest to it.
    """
    steps = np.arange(b.shape[1] + 1)
    row = np.broadcast_to(steps, (len(b), len(steps))).copy()
    best = row[:, -1].copy()
    for i in range(a.shape[1]):
        change = row[:, :-1] + (a[:, i : i + 1] != b)
        row[:, 0] = 0 if parts else i + 1
        row[:, 1:] = np.minimum(change, row[:, 1:] + 1)
        row = np.minimum.accumulate(row - steps, axis=1) + steps
        best = np.minimum(best, row[:, -1])
    return best if parts else row[:, -1]


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of every two neighbouring words."""
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


class Benchmark:
    """Search tables of a bounded number of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, walks: int = 6, samples: int = 12, places: int = 3):
        self.max_edits, self.walks, self.samples, self.places = max_edits, walks, samples, places
        words = split_words(pa.array([t for _, t in items], pa.string()), lower=True, alphanumeric=True)
        pairs = _pairs(words.hashes)
        by_length = defaultdict(list)
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words and hash
        whole = RunHasher(words.hashes)(words.first[:-1], words.first[1:])
        # By hash slot of a word pair, one bit for each length of the items that hold it (lengths 64 apart share one).
        self.slot_bits = np.uint64(max(10, int(64 * len(words.hashes)).bit_length()))
        self.pairs = np.zeros(1 << int(self.slot_bits), np.uint64)
        for (item_id, _), a, b, run in zip(items, words.first[:-1], words.first[1:], whole.tolist()):
            if 0 < b - a < MIN_WORDS:
                self.short.setdefault(int(b - a), {}).setdefault(run, []).append(item_id)
            elif b - a:
                by_length[int(b - a)].append((item_id, words.hashes[a:b]))
                self.pairs[self._slot(pairs[a : b - 1])] |= np.uint64(1 << int(b - a) % 64)
        self.lengths = {}
        for n, found in by_length.items():
            sequences = np.stack([s for _, s in found])
            keys = self._keys(sequences)
            order = np.argsort(keys, axis=1)
            self.lengths[n] = ([i for i, _ in found], sequences, np.take_along_axis(keys, order, 1), order)

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (np.uint64(64) - self.slot_bits)).astype(np.int64)

    def _keys(self, x: np.ndarray) -> np.ndarray:
        """For every sample, a key of each row of ``x``: walks * samples rows of keys."""
        count, n = x.shape
        padded = np.concatenate([x, np.zeros((count, 1), np.uint64)], axis=1).ravel()
        random = np.random.default_rng(n)
        seeds = random.integers(1, 1 << 63, (2 * n // 64 + 1, self.walks, 1), np.uint64)
        ends = np.arange(count) * (n + 1) + n
        own = np.arange(self.walks)[:, None] * len(padded)
        at = np.tile(ends - n, (self.walks, 1))
        trace = np.empty((2 * n, self.walks, count), np.uint64)
        for step in range(2 * n):
            if step % 64 == 0:
                bits = mix(padded ^ seeds[step // 64]).ravel()
            trace[step] = padded[at]
            at = np.minimum(at + ((bits[own + at] >> np.uint64(step % 64)) & np.uint64(1)).view(np.int64), ends)
        keys = []
        for walk in range(self.walks):
            for _ in range(self.samples):
                key = np.zeros(count, np.uint64)
                for step in random.choice(2 * n, self.places, replace=False):
                    key = mix(key * np.uint64(31) + trace[step, walk])
                keys.append(key)
        return np.stack(keys)

    @staticmethod
    def _windows(first: np.ndarray, start: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Those starts from which ``n`` words of one text follow, and their texts."""
        row = np.searchsorted(first, start, side="right") - 1
        inside = start + n <= first[row + 1]
        return start[inside], row[inside]

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """``(text index, item_id, first word, words, edits)``: the best window for each text and item."""
        words = split_words(texts, lower=True, alphanumeric=True)
        found_in = self.pairs[self._slot(_pairs(words.hashes))]
        some = np.flatnonzero(found_in)
        hasher = RunHasher(words.hashes)
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for n, known in self.short.items():
            start, row = self._windows(words.first, np.arange(len(words.hashes)), n)
            runs = hasher(start, start + n)
            for k in np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64))):
                for item in known[int(runs[k])]:
                    best.setdefault((int(row[k]), item), (0, 0, int(start[k] - words.first[row[k]]), n))
        for n, (ids, sequences, keys, order) in self.lengths.items():
            edits = int(self.max_edits * n)
            known = some[(found_in[some] & np.uint64(1 << n % 64)) != 0]
            # Of all runs of enough known pairs that fit into a window: the windows around them.
            enough = n - 1 - 2 * edits
            low, high = np.maximum(known[enough - 1 :] - n + 2, 0), known[: max(0, len(known) - enough + 1)]
            fits = low <= high
            low, sizes = low[fits], (high - low + 1)[fits]
            start = np.unique(np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()))
            start, row = self._windows(words.first, start, n)
            if not len(start):
                continue
            # Windows with the same words are looked up once.
            _, sample, copy_of = np.unique(hasher(start, start + n), return_index=True, return_inverse=True)
            pairs = set()
            for a in range(0, len(sample), _GROUP):
                windows = words.hashes[start[sample[a : a + _GROUP], None] + np.arange(n)]
                for own, theirs, place in zip(self._keys(windows), keys, order):
                    low, high = np.searchsorted(theirs, own, "left"), np.searchsorted(theirs, own, "right")
                    for w in np.flatnonzero(high > low):
                        pairs.update((a + int(w), int(i)) for i in place[low[w] : high[w]])
            if not pairs:
                continue
            window, item = np.array(sorted(pairs)).T
            text_ends = np.repeat(words.first[1:], np.diff(words.first))
            close = defaultdict(list)
            for a in range(0, len(window), _GROUP):
                w, i = window[a : a + _GROUP], item[a : a + _GROUP]
                first = start[sample[w], None]
                at = first + np.arange(-edits, n + edits)
                inside = (at >= words.first[row[sample[w], None]]) & (at < text_ends[first])
                around = np.where(inside, words.hashes[np.clip(at, 0, len(words.hashes) - 1)], 0)
                distance = edit_distances(around, sequences[i], parts=True)
                near = distance <= edits
                # Of windows around the same passage, the one that holds it best is reported.
                whole = edit_distances(words.hashes[(first + np.arange(n))[near]], sequences[i[near]])
                for found in zip(w[near].tolist(), i[near].tolist(), distance[near].tolist(), whole.tolist()):
                    close[found[0]].append(found[1:])
            for k in np.flatnonzero(np.isin(copy_of, list(close))):
                for i, d, whole in close[int(copy_of[k])]:
                    at = (int(row[k]), ids[i])
                    best[at] = min(best.get(at, (n + 1, 0, 0, 0)), (d, whole, int(start[k] - words.first[row[k]]), n))
        return [(r, item, at, n, d) for (r, item), (d, _, at, n) in best.items()]


def _benchmarks(spark: SparkSession, benchmark: DataFrame, max_edits: float, block_items: int) -> list:
    """The benchmark as broadcast search tables of at most about ``block_items`` items each."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    n = items.count() // block_items + 1
    out = []
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i)
        out.append(spark.sparkContext.broadcast(Benchmark([tuple(r) for r in part.collect()], max_edits)))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, block_items: int = 20_000) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, first_word, n_words, edits``.

    A passage matches when at most ``max_edits`` of the item's words have to be
    inserted, deleted or replaced, and none in items of fewer than eight words;
    words are runs of letters and digits, A-Z as a-z.  One row for each document
    and item: the window that holds the closest passage, the earliest of equals.
    A large benchmark is worked through in blocks.

    Null and empty texts match nothing; items without an id or a word are
    ignored.  Repeated documents give repeated rows.
    """

    def search(shared):
        def run(batches):
            for block in blocks(batches, size=_BLOCK_BYTES):
                rows = shared.value.search(block.column("text"))
                at, *rest = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(at, pa.int64())), *(pa.array(x, pa.int64()) for x in rest)],
                    ["doc_id", "item_id", "first_word", "n_words", "edits"],
                )

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, first_word long, n_words long, edits long")

    first, *more = [search(x) for x in _benchmarks(docs.sparkSession, benchmark, max_edits, block_items)]
    for x in more:
        first = first.unionByName(x)
    return first


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or slightly edited."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def drop_leaking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Corpus stage: documents with a benchmark item in them go; all columns of the others stay as they are."""
    for shared in _benchmarks(spark, table(spark, tables_dir, "benchmark"), 0.2, 20_000):

        def keep(batches, shared=shared):
            for block in blocks(batches, size=_BLOCK_BYTES):
                leaking = np.zeros(block.num_rows, bool)
                leaking[[r for r, *_ in shared.value.search(block.column("text"))]] = True
                yield block.filter(pa.array(~leaking))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
