"""Drawing documents that resemble a target corpus, by importance resampling.

Texts are bags of hashed word n-grams.  The logarithm of how much more often
the target has a bucket than the corpus is the bucket's gain; a document weighs
the sum of the gains of its n-grams.  Random noise of Gumbel form is added and
the documents of highest score are drawn, which samples them without
replacement in proportion to their weights.

Corpora repeat lines more than whole texts, so texts are cut into lines.  The
n-grams of each distinct line are found once and count as often as the line
occurs; n-grams that go on into another line are added separately.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import blocks
from ledgerline.plans.inputs import table

# In UTF-8, every byte of a character beyond ASCII is 0x80 or more.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(line: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return _WORD.findall(line.lower())


def features_within(words: list[bytes], max_n: int) -> Iterator[bytes]:
    """All runs of 1 to ``max_n`` words of one line, joined by a blank."""
    yield from words
    for n in range(2, max_n + 1):
        for i in range(len(words) - n + 1):
            yield b" ".join(words[i : i + n])


def features_across(lines: list[list[bytes]], max_n: int) -> Iterator[bytes]:
    """All runs of up to ``max_n`` words that begin in one line and end in a later one."""
    words = [w for line in lines for w in line] if max_n > 1 else []
    for n in range(2, max_n + 1):
        end = 0
        for line in lines:
            start, end = end, end + len(line)
            for i in range(max(start, end - n + 1), min(end, len(words) - n + 1)):
                yield b" ".join(words[i : i + n])


def count_features(texts: DataFrame, buckets: int, max_n: int = 1) -> np.ndarray:
    """How many n-grams of all texts fall into each hash bucket; null texts have none.

    Only the counts, one for each bucket, reach the driver.
    """

    def add_up(batches, features):
        counts = np.zeros(buckets, np.int64)
        for block in blocks(batches):
            for row in zip(*(c.to_pylist() for c in block.columns)):
                hashes = np.fromiter((crc32(f) % buckets for f in features(row[0])), np.int64)
                np.add.at(counts, hashes, row[1])
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    def within(batches):
        return add_up(batches, lambda line: features_within(words_of(line), max_n))

    def across(batches):
        return add_up(batches, lambda text: features_across([words_of(x) for x in text.split(b"\n")], max_n))

    texts = texts.select("text").where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text != ''")
    lines = lines.groupBy("text").agg(F.count("*").alias("times"))
    counted = lines.select(F.col("text").cast("binary").alias("text"), "times").mapInArrow(within, "bucket long, n long")
    if max_n > 1:
        whole = texts.select(F.col("text").cast("binary").alias("text"), F.lit(1).alias("times"))
        counted = counted.unionByName(whole.mapInArrow(across, "bucket long, n long"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's shares, with one n-gram added to every bucket."""
    s, t, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return [math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())]


def weigh(docs: DataFrame, gains: list[int], max_n: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row; null and empty texts weigh 0."""
    shared, buckets = docs.sparkSession.sparkContext.broadcast(gains), len(gains)

    def convert(batches):
        gain = shared.value

        def sum_up(features):
            found = [gain[crc32(f) % buckets] for f in features]
            return np.array([len(found), sum(found)])

        for block in blocks(batches):
            known: dict[bytes, tuple] = {}  # each distinct line of the block, once
            rows = []
            for text in block.column("text").to_pylist():
                lines = (text or b"").split(b"\n")
                for line in lines:
                    if line not in known:
                        words = words_of(line)
                        known[line] = words, sum_up(features_within(words, max_n))
                found = [known[line] for line in lines]
                n, weight = sum(x for _, x in found) + sum_up(features_across([w for w, _ in found], max_n))
                rows.append((sum(len(w) for w, _ in found), n, weight))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *(pa.array(x, pa.int64()) for x in zip(*rows))], ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(convert, "doc_id long, n_words long, n_features long, weight long")


def with_rank(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their ``rank`` from 1 on in the given order, sorted by all tasks together.

    Each task sorts a range of the order; only the number of rows of each range reaches the driver.
    """
    place = F.monotonically_increasing_id()  # part number and place in it
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("rank", place), "ranked")
    part = F.shiftright("rank", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = zip([p for p, _ in sizes], accumulate([n for _, n in sizes], initial=0))
    starts = rows.sparkSession.createDataFrame(list(starts), "part long, start long")
    within = F.col("rank").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn("rank", F.col("start") + within + 1).select(*placed.columns)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, max_n: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, likelier the more they resemble ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` of every row; ``rank``
    is null where the document is not drawn.  Equal scores go by ``doc_id``.
    Null texts have no words; a null id draws its noise like an empty one and
    comes first among equals; repeated rows are drawn separately.
    """
    gains = bucket_gains(count_features(docs, buckets, max_n), count_features(target, buckets, max_n))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weigh(docs, gains, max_n).withColumn("score", F.col("weight") + noise), "weighed")
    long_enough = F.col("n_words") >= min_words
    ranked = with_rank(scored.where(long_enough), F.desc("score"), F.asc("doc_id"))
    drawn = percent * scored.where(long_enough).count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
