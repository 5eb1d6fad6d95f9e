"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is a logistic regression over words, pairs of neighbouring words and
pairs with one word between them, all hashed into a fixed number of
coordinates.  It is trained with FTRL-Proximal: every coordinate has its own
learning rate, and L1 regularisation keeps most weights at exactly zero, so
the model sent to the workers is small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import blocks, mix, split_words
from ledgerline.plans.inputs import table

#: Coordinates of the model: 2**FEATURE_BITS.
FEATURE_BITS = 20


@dataclass(frozen=True)
class Model:
    """Weights by coordinate; ``bias`` is the log-odds of a text without any known feature."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        row, feature = _features(texts)
        known = self.weights[feature] != 0
        pairs = np.unique(row[known] << FEATURE_BITS | feature[known])
        found = self.weights[pairs & ((1 << FEATURE_BITS) - 1)]
        total = self.bias + np.bincount(pairs >> FEATURE_BITS, found, len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and coordinate of every word, neighbouring pair and pair around one word."""
    words = split_words(texts, lower=True, alphanumeric=True)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    h = words.hashes
    parts = [(row, h)]
    for gap in (1, 2):
        same = row[:-gap] == row[gap:]
        parts.append((row[:-gap][same], mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same]))
    return np.concatenate([r for r, _ in parts]), (np.concatenate([x for _, x in parts]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _train(rows: list[tuple[np.ndarray, int]], alpha: float, beta: float, l1: float, l2: float, passes: int) -> Model:
    """FTRL-Proximal over (distinct coordinates, label) rows, one row at a time."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    share = np.clip(np.mean([y for _, y in rows]) if rows else 0.5, 0.001, 0.999)
    bias = float(np.log(share / (1 - share)))

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(passes):
        for i, label in rows:
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha * w
            n[i] += gradient**2
            bias -= 0.002 * gradient
    return Model(weights(slice(None)), bias)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 10.0,
    l2: float = 0.0,
    passes: int = 8,
) -> Model:
    """Train on documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most about ``sample_rows`` labelled rows are used, chosen by a hash of
    their id; one executor task learns from them in turn.  Null labels, ids
    and texts are left out.  Without usable rows every text scores 0.5.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample has a fixed bound, so it may go to every worker.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")

    def extract(batches):
        for block in blocks(batches):
            row, feature = _features(block.column("text"))
            pairs = np.unique(row << FEATURE_BITS | feature)
            cuts = np.searchsorted(pairs >> FEATURE_BITS, np.arange(1, block.num_rows))
            each = np.split((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), cuts)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("label"), pa.array([x.tobytes() for x in each], pa.binary())], ["doc_id", "label", "features"]
            )

    def train(batches):
        each = [x for b in batches for x in zip(b.column("doc_id").to_pylist(), b.column("features").to_pylist(), b.column("label").to_pylist())]
        each.sort(key=lambda x: (hash(x[0] * 0x9E3779B97F4A7C15 % (1 << 61)), x[1]))
        model = _train([(np.frombuffer(x, np.int32), y) for _, x, y in each], alpha, beta, l1, l2, passes)
        kept = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(kept, -1)), pa.array(np.append(model.weights[kept], model.bias if each else 0.0))], ["at", "weight"])

    features = rows.mapInArrow(extract, "doc_id long, label int, features binary")
    found = features.repartition(1).mapInArrow(train, "at long, weight double").collect()
    weights = np.zeros(1 << FEATURE_BITS)
    bias = 0.0
    for at, weight in found:
        if at < 0:
            bias = weight
        else:
            weights[at] = weight
    return Model(weights, bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every row.

    Null and empty texts have no features and get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for block in blocks(batches):
            s = shared.value.scores(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(s), pa.array((s >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double, predicted int")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the held-out fifth of the labels."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, table(spark, tables_dir, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Corpus stage: documents that the model calls toxic go; all columns of the others stay as they are."""
    shared = spark.sparkContext.broadcast(fit(docs, table(spark, tables_dir, "labels")))

    def keep(batches):
        for block in blocks(batches):
            yield block.filter(pa.array(shared.value.scores(block.column("text")) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
