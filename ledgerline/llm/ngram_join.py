"""Similarity join of documents by the Jaccard similarity of their word n-grams.

All n-grams stand in one global order, rare ones first, and that order is cut
into vertical fragments.  The first fragment of a document (its prefix) is the
smallest that any document similar enough must share an n-gram with, so it
yields the candidate pairs.  The rest is cut by hash: partial overlaps are
counted fragment by fragment and summed for each pair, which gives the exact
similarity without holding two whole documents side by side.  Before that, one
byte for each of many small fragments is compared: every fragment that differs
holds at least one n-gram that only one of the two documents has, so too many
of them rule a pair out.

Frequencies for the order come from a table of fixed size that counts n-grams
by hash over all documents.  Two n-grams may share a counter; that changes
which one comes first, never the result.

Documents with equal n-gram sets are one class and are compared once.  Within
a group of classes that share a rare n-gram, all are first compared with one
of them.  Only classes that are still unconnected after that, and that their
sizes, positions, parities and distances to that one do not rule out, are
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.storage import stored
from ledgerline.llm.words import blocks, mix, split_words
from ledgerline.plans.inputs import table

#: Counters of the frequency table: 2**SLOT_BITS of eight bytes.
SLOT_BITS = 20
#: Fragments in which overlaps are counted.
FRAGMENTS = 4
#: 64-bit words of a set's parities.
PARITY_WORDS = 16


def _shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    hashes, at = split_words(texts, lower=True).runs(words, short_texts=True)
    for a, b in zip(at[:-1], at[1:]):
        yield np.unique(hashes[a:b])


def _set_id(shingles: np.ndarray) -> int:
    """A hash of a whole n-gram set."""
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def _signature(shingles: np.ndarray, percent: int) -> bytes:
    """A byte for each small fragment of a set; their number, a power of two, follows the set's size."""
    bits = max(4, (len(shingles) * (100 - percent) // 40).bit_length())
    slot = (shingles >> np.uint64(64 - bits)).astype(np.int64)
    return np.bincount(slot, mix(shingles) & np.uint64(255), 1 << bits).astype(np.int64).astype(np.uint8).tobytes()


def _parities(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of a fixed number of slots: is the number of n-grams in it odd?

    Every n-gram that only one of two sets has flips one bit, so the sets
    differ in at least as many n-grams as their parities do in bits.
    """
    slots = 64 * PARITY_WORDS
    odd = np.bincount((mix(shingles) % np.uint64(slots)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often n-grams of each hash slot occur in all documents."""
    parts, size = 16, (1 << SLOT_BITS) // 16

    def count(batches):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for block in blocks(batches):
            hashes, _ = split_words(block.column("text"), lower=True).runs(words, short_texts=True)
            np.add.at(total, (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(range(parts), pa.int32()), "counts": [total[i * size : (i + 1) * size].tobytes() for i in range(parts)]}
        )

    def add(group):
        total = sum(np.frombuffer(x, np.int64) for x in group["counts"])
        return group.head(1).assign(counts=[total.tobytes()])

    counts = docs.select("text").mapInArrow(count, "part int, counts binary")
    # Two steps of addition: no task reads the counts of every other task.
    some = counts.withColumn("salt", F.spark_partition_id() % 512).groupBy("part", "salt").applyInPandas(
        add, "part int, counts binary, salt int"
    )
    sums = some.drop("salt").groupBy("part").applyInPandas(add, "part int, counts binary").collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(sums)] or [np.zeros(1 << SLOT_BITS, np.int64)])


def _document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, identity, signature and parities of every document's n-gram set; an empty one has a null identity."""

    def sets(batches):
        for block in blocks(batches):
            each = list(_shingles(block.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(s) for s in each], pa.int64()), pa.array([_set_id(s) if len(s) else None for s in each], pa.int64()), pa.array([_signature(s, percent) for s in each], pa.binary()), pa.array([_parities(s) for s in each], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "signature", "parities"],
            )

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, n_shingles long, set_id long, signature binary, parities array<long>")


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The prefix of every set: its rarest n-grams, one of which any similar set has in its own prefix."""
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, words))

    def prefixes(batches):
        seen = set()  # copies met by one task are sent on once
        for block in blocks(batches):
            out = []
            for s in _shingles(block.column("text"), words):
                if (n := len(s)) and (set_id := _set_id(s)) not in seen:
                    seen.add(set_id)
                    rarest = np.argsort(frequencies.value[(s >> np.uint64(64 - SLOT_BITS)).astype(np.int64)], kind="stable")
                    rarest = rarest[: n - (percent * n + 99) // 100 + 1]
                    out.append((s[rarest].view(np.int64), np.full(len(rarest), set_id), np.full(len(rarest), n), np.arange(len(rarest))))
            if out:
                token, set_id, n, at = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(set_id), pa.array(n, pa.int32()), pa.array(at, pa.int32())], ["token", "set_id", "n", "at"])

    return docs.select("text").mapInArrow(prefixes, "token long, set_id long, n int, at int")


def _fragments(docs: DataFrame, words: int) -> DataFrame:
    """Every set's n-grams, cut into fragments by hash."""

    def cut(batches):
        for block in blocks(batches):
            for set_id, s in zip(block.column("set_id").to_pylist(), _shingles(block.column("text"), words)):
                cuts = np.searchsorted(s, np.array([(i << 64) // FRAGMENTS for i in range(1, FRAGMENTS)], np.uint64))
                parts = [(i, x.view(np.int64)) for i, x in enumerate(np.split(s, cuts)) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_id] * len(parts), pa.int64()), pa.array([i for i, _ in parts], pa.int32()), pa.array([x for _, x in parts], pa.list_(pa.int64()))],
                    ["set_id", "fragment", "shingles"],
                )

    return docs.select("set_id", "text").mapInArrow(cut, "set_id long, fragment int, shingles array<long>")


def _overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """``pairs`` (a, na, b, nb) with ``overlap``: shared n-grams, counted by fragment and summed."""
    left = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("shingles").alias("x"))
    right = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("shingles").alias("y"))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .groupBy("a", "b", "na", "nb")
        .agg(F.sum(F.size(F.array_intersect("x", "y"))).alias("overlap"))
    )


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, na, b, nb) that their signatures do not rule out."""

    def compare(batches):
        for batch in batches:
            keep = []
            for na, nb, *both in zip(*(batch.column(c).to_pylist() for c in ("na", "nb", "x", "y"))):
                x, y = sorted((np.frombuffer(v, np.uint8) for v in both), key=len)
                while len(y) > len(x):
                    y = y[::2] + y[1::2]
                keep.append((100 + percent) * int((x != y).sum()) <= (100 - percent) * (na + nb))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "na", "b", "nb"])

    x, y = (classes.select(F.col("set_id").alias(k), F.col("signature").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").select("a", "na", "b", "nb", "x", "y").mapInArrow(compare, "a long, na int, b long, nb int")


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """``pairs`` with their exact overlaps; only the texts of these pairs are cut into fragments."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    copies = classes.select("set_id", "least").join(wanted, "set_id")
    texts = docs.select("doc_id", "text").join(copies.withColumnRenamed("least", "doc_id"), "doc_id")
    return stored(_overlaps(pairs, stored(_fragments(texts, words), "fragments")), "overlaps")


def similar_sets(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between n-gram sets that connect all similar ones, directly or through others.

    ``classes`` has a row for each set: ``set_id``, ``least`` (the smallest id
    of its documents), ``signature`` and ``parities``.
    """
    linked = f"100 * overlap >= {percent} * (na + nb - overlap)"
    same = Window.partitionBy("token")
    shared = _prefixes(docs, words, percent).select(
        "*",
        F.min(F.struct("at", "set_id", "n")).over(same).alias("first"),
        F.min("set_id").over(same).alias("lo"),
        F.max("set_id").over(same).alias("hi"),
    ).where("lo <> hi")
    shared = stored(
        shared.select("token", "set_id", "n", "at", F.col("first.set_id").alias("lead"), F.col("first.n").alias("lead_n"), F.col("first.at").alias("lead_at")).distinct(),
        "shared",
    )

    # An n-gram at places i and j of two ordered sets leaves at most this many in common.
    close = (
        f"100 * least({{n}}, {{m}}) >= {percent} * greatest({{n}}, {{m}}) and (100 + {percent}) * "
        f"(least({{i}}, {{j}}) + least({{n}} - {{i}}, {{m}} - {{j}})) >= {percent} * ({{n}} + {{m}})"
    )
    star = shared.where("set_id <> lead").where(close.format(n="n", m="lead_n", i="at", j="lead_at"))
    star = star.select(F.col("lead").alias("a"), F.col("lead_n").alias("na"), F.col("set_id").alias("b"), F.col("n").alias("nb")).distinct()
    star = _verified(stored(_possible(star, classes, percent), "possible"), docs, classes, words)
    links = star.where(linked).select("a", "b")

    # What is left: sets of one group that are not connected yet.
    joined = components(links)
    far = star.select(F.col("a").alias("lead"), F.col("b").alias("set_id"), F.expr("na + nb - 2 * overlap").alias("apart"))
    rest = (
        shared.join(far, ["lead", "set_id"], "left")
        .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("token", "set_id", "n", "at", "lead", "apart", F.coalesce("component", "set_id").alias("component"))
        .where("set_id <> lead")
        .join(classes.select("set_id", "parities"), "set_id")
    )
    apart = " + ".join(f"bit_count(x.parities[{i}] ^ y.parities[{i}])" for i in range(PARITY_WORDS))
    x, y = rest.alias("x"), rest.alias("y")
    pairs = x.join(
        y,
        F.expr(
            "x.token = y.token and x.set_id < y.set_id and x.component <> y.component and "
            + close.format(n="x.n", m="y.n", i="x.at", j="y.at")
            + f" and (100 + {percent}) * abs(coalesce(x.apart - y.apart, 0)) <= (100 - {percent}) * (x.n + y.n)"
            + f" and (100 + {percent}) * ({apart}) <= (100 - {percent}) * (x.n + y.n)"
        ),
    ).selectExpr("x.set_id as a", "x.n as na", "y.set_id as b", "y.n as nb").distinct()
    pairs = stored(_possible(pairs, classes, percent), "possible")
    if not pairs.isEmpty():
        links = links.unionByName(_verified(pairs, docs, classes, words).where(linked).select("a", "b"))
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``words``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100; shorter texts count as
    one shingle, A-Z as a-z.  ``component_id`` is the smallest ``doc_id`` in
    reach of any number of links.

    Null and blank texts have no shingles and no links.  ``doc_id`` must tell
    rows apart: number rows first where it can be null or repeated, as
    ``keep_one_of_each`` does.  Other columns are ignored.
    """
    sets = stored(_document_sets(docs, words, percent), "sets")
    classes = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"), F.any_value("signature").alias("signature"), F.any_value("parities").alias("parities"))
    classes = stored(classes, "classes")
    least = classes.select("set_id", "least")
    similar = similar_sets(docs, classes, words, percent)
    a, b = least.toDF("a", "least_a"), least.toDF("b", "least_b")
    links = similar.join(a, "a").join(b, "b").select(F.col("least_a").alias("a"), F.col("least_b").alias("b"))
    joined = components(links).withColumnRenamed("node", "least")
    classes = least.join(joined, "least", "left").select("set_id", F.coalesce("component", "least").alias("component"))
    return sets.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=3, percent=90)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Corpus stage: of every group of near duplicates only the row with the smallest id stays; null ids come last."""
    # Ids can be null or repeated, so rows get numbers of their own, written down before they are used.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("at"), F.struct("*").alias("row")), "rows")
    groups = near_duplicates(rows.select(F.col("at").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("at"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "at"))["at"]
    kept = rows.select("at", "row.doc_id").join(groups, "at").groupBy("component_id").agg(first.alias("at"))
    return rows.join(kept, "at", "left_semi").select("row.*")
