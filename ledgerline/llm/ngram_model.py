"""Log-probabilities of texts under a model of words and word pairs.

No worker needs the whole model, so nothing about it depends on how large the
corpus is.  The corpus is cut into chunks of tokens.  A chunk sends each of its
distinct words and pairs once, with its count there, to a bucket of the hash
space; the bucket adds the counts up and answers every chunk that asked.  What
is sent grows with the text, frequent words weigh no more than others, and
buckets become more, not larger.

Counts of words are exact.  Those of pairs, which are far more, go into a
log-frequency Bloom filter of a fixed number of bits per entry in each bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packed import batch, bucket_of, from_planes, pack, pack_rising, planes, unpack_rising
from ledgerline.llm.storage import stored
from ledgerline.llm.words import blocks, mix, split_words
from ledgerline.plans.inputs import table

#: Tokens of a chunk, and tokens of the corpus for each bucket at most.
_CHUNK, _BUCKET = 500_000, 2_000_000
#: Weight of a word's own share against its pair's, in occurrences of the word before it.
_TRUST = 4.0
_END = np.uint64(0xA5A5F00DCAFE1234)


@dataclass
class Chunk:
    """Tokens of some texts: the words of each text, then one end token."""

    words: np.ndarray  # distinct hashes, rising
    at: np.ndarray  # place of each token in ``words``
    lengths: np.ndarray  # tokens of each text

    @classmethod
    def of(cls, words: bytes, at: bytes, lengths: bytes) -> Chunk:
        return cls(np.frombuffer(words, np.uint64), from_planes(at, np.int32), np.frombuffer(lengths, np.int64))

    @property
    def row(self) -> np.ndarray:
        """The text of each token."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of neighbouring tokens of one text, rising; the place of each pair there, and its second token."""
        row, hashes = self.row, self.words[self.at]
        second = np.flatnonzero(row[1:] == row[:-1]) + 1
        return *np.unique(mix(hashes[second - 1] * np.uint64(5) + hashes[second]), return_inverse=True), second


def _chunks(docs: DataFrame, in_training: Callable[[int], bool]) -> DataFrame:
    def cut(batches):
        part, number = TaskContext.get().partitionId() << 32, 0

        def send():
            words, at = np.unique(np.concatenate(hashes), return_inverse=True)
            training = np.array([i is None or in_training(i) for i in ids], bool)
            values = [part + number, len(at), ids, words.tobytes(), planes(at, np.int32), np.concatenate(lengths).tobytes(), training.tobytes()]
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["chunk", "n_tokens", "ids", "words", "at", "lengths", "training"])

        hashes, lengths, ids, size = [], [], [], 0
        for block in blocks(batches):
            words = split_words(block.column("text"), lower=True)
            hashes.append(np.insert(words.hashes, words.first[1:], _END))
            lengths.append(np.diff(words.first).astype(np.int64) + 1)
            ids += block.column("doc_id").to_pylist()
            size += len(hashes[-1])
            if size >= _CHUNK:
                yield send()
                hashes, lengths, ids, size, number = [], [], [], 0, number + 1
        if size:
            yield send()

    columns = "chunk long, n_tokens long, ids array<long>, words binary, at binary, lengths binary, training binary"
    return stored(docs.select("doc_id", "text").mapInArrow(cut, columns), "chunks")


class CountFilter:
    """Counts of hashes, rounded down to a level, in a log-frequency Bloom filter.

    A hash is entered once for each level up to that of its count.  Asking for
    it goes up the levels until one is missing, so a count is never read as
    less than its level, and seldom as more.
    """

    #: Every count up to 8, then steps of a quarter.
    LEVELS = np.unique(np.concatenate((np.arange(1, 9), 8 * 1.25 ** np.arange(150))).astype(np.int64))
    BITS, PROBES = 20, 8  # for each entry
    SLICE = 1 << 16  # hashes at a time, so that nothing but the filter itself is large

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        levels = np.searchsorted(self.LEVELS, counts, "right")
        self.size = np.uint64(max(64, levels.sum() * self.BITS))
        self.bits = np.zeros(int(self.size) // 8 + 1, np.uint8)
        for first in range(0, len(hashes), self.SLICE):
            some, top = hashes[first : first + self.SLICE], levels[first : first + self.SLICE]
            for level in range(top.max()):
                place, step = self._start(some[top > level], level)
                for _ in range(self.PROBES):
                    np.bitwise_or.at(self.bits, *self._bit(place))
                    place += step

    def _start(self, hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the probes for a level begin, and how far apart they are."""
        place = mix(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        return place, mix(place) | np.uint64(1)

    def _bit(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = place % self.size
        return (at >> np.uint64(3)).view(np.int64), np.left_shift(1, (at & np.uint64(7)).view(np.int64)).astype(np.uint8)

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """The level of each hash's count, 0 where it has none."""
        slices = [self._counts(hashes[first : first + self.SLICE]) for first in range(0, len(hashes), self.SLICE)]
        return np.concatenate([np.zeros(0, np.int64), *slices])

    def _counts(self, hashes: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        for level, count in enumerate(self.LEVELS):
            place, step = self._start(hashes[left], level)
            for _ in range(self.PROBES):
                at, bit = self._bit(place)
                hit = (self.bits[at] & bit) > 0
                left, step, place = left[hit], step[hit], (place + step)[hit]
            if not len(left):
                break
            found[left] = count
        return found


def _add_up(hashes: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All distinct hashes and their counts."""
    distinct = np.concatenate(hashes)
    distinct.sort()  # in place
    distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])] if len(distinct) else distinct
    counts = np.zeros(len(distinct), np.int64)
    for h, n in zip(hashes, times):
        counts[np.searchsorted(distinct, h)] += n  # a chunk names each hash once
    return distinct, counts


def _counted(chunks: DataFrame, buckets: int) -> DataFrame:
    """For each chunk and bucket, the training counts of the chunk's words and of its pairs; ``total`` and ``distinct`` add up to those of the words."""

    def ask(batches):
        for b in batches:
            for i in range(b.num_rows):  # one chunk at a time: their arrays are large
                value = lambda name: b.column(name)[i].as_buffer()
                chunk = Chunk.of(value("words"), value("at"), value("lengths"))
                trained = np.repeat(np.frombuffer(value("training"), bool), chunk.lengths)
                yield sent(b.column("chunk")[i], False, chunk.words, np.bincount(chunk.at, trained, len(chunk.words)))
                pairs, at, second = chunk.pairs()
                yield sent(b.column("chunk")[i], True, pairs, np.bincount(at, trained[second], len(pairs)))
                del chunk, trained, pairs, at, second
                pa.default_memory_pool().release_unused()  # workers stay on with what they have

    def sent(chunk, pairs, hashes, times):
        bucket = bucket_of(hashes, buckets)
        rows = batch(buckets, {"hashes": pack_rising(bucket, buckets, hashes)} | pack(bucket, buckets, {"times": times.astype(np.uint32)}))
        return rows.append_column("chunk", pa.array([chunk.as_py()] * rows.num_rows, pa.int64())).append_column("pairs", pa.array([pairs] * rows.num_rows, pa.bool_()))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        out = group[["chunk", "bucket", "pairs"]].assign(total=0, distinct=0)
        hashes = lambda: (unpack_rising(x).view(np.uint64) for x in group["hashes"])
        distinct, counts = _add_up(list(hashes()), [np.frombuffer(x, np.uint32) for x in group["times"]])
        if group["pairs"].iloc[0]:
            known = CountFilter(distinct[counts > 0], counts[counts > 0])
            del distinct, counts
            return out.assign(counts=[planes(known.counts(h)) for h in hashes()])
        out.iloc[0, 3:] = counts.sum(), (counts > 0).sum()
        return out.assign(counts=[planes(counts[np.searchsorted(distinct, h)]) for h in hashes()])

    asked = chunks.select("chunk", "words", "at", "lengths", "training").mapInArrow(ask, "bucket int, hashes binary, times binary, chunk long, pairs boolean")
    return stored(asked.groupBy("bucket", "pairs").applyInPandas(count, "chunk long, bucket int, pairs boolean, total long, distinct long, counts binary"), "counted")


def score_texts(docs: DataFrame, in_training: Callable[[int], bool]) -> DataFrame:
    """Scores of every row under a model of those rows whose ``doc_id`` is ``in_training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``;
    scores are log10 probabilities, ``base_score`` that of single words with
    half a count added to each known word and to the unknown one.  For
    ``score``, the probability of a word after another mixes their pair's
    share with the word's own; the pair weighs more the better its first word
    is known.  Counts of pairs are exact up to 8 and rounded down by less than a
    fifth beyond; about one in 5,000 reads a level too high, or as seen when it is not.  Tokens are runs without blanks, A-Z as a-z, and one end of
    text, so null and empty texts have one token.  Rows with a null id are
    used for training.  Repeated rows count as often as they occur and score
    alike.
    """
    chunks = _chunks(docs, in_training)
    tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    counted = _counted(chunks, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-tokens // _BUCKET)))
    total, distinct = (n or 0 for n in counted.agg(F.sum("total"), F.sum("distinct")).first())

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        (r,), counts = texts.to_pylist(), counts.sort_by("bucket")
        chunk = Chunk.of(r["words"], r["at"], r["lengths"])
        row, (_, pair_at, second) = chunk.row, chunk.pairs()
        # Buckets are ranges of hashes, so their answers in order are in the order of the hashes.
        answers = [counts.filter(pc.equal(counts["pairs"], pairs))["counts"].to_pylist() for pairs in (False, True)]
        seen, together = (np.concatenate([np.zeros(0, np.int64), *map(from_planes, x)])[at] for x, at in zip(answers, (chunk.at, pair_at)))
        alone = (seen + 0.5) / (total + 0.5 * (distinct + 1))
        p, before = alone.copy(), seen[second - 1]
        p[second] = (together + _TRUST * alone[second]) / (before + _TRUST)
        add = lambda x: pa.array(np.bincount(row, x, len(chunk.lengths)))
        return pa.table(
            {
                "doc_id": pa.array(r["ids"], pa.int64()),
                "n_tokens": pa.array(chunk.lengths),
                "n_known": add(seen > 0).cast(pa.int64()),
                "train_tokens": pa.array(np.full(len(chunk.lengths), total, np.int64)),
                "base_score": add(np.log10(alone)),
                "score": add(np.log10(p)),
            }
        )

    texts = chunks.select("chunk", "ids", "words", "at", "lengths").groupBy("chunk")
    answers = counted.select("chunk", "bucket", "pairs", "counts").groupBy("chunk")
    return texts.cogroup(answers).applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _in_four_fifths(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 != 1


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them; the others are held out."""
    scores = score_texts(table(spark, tables_dir, "documents"), _in_four_fifths)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
