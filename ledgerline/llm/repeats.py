"""Removing passages that an earlier document, or an earlier place, already has.

A passage of ``WINDOW`` words always holds a whole block of half its length
that begins at a multiple of that length, wherever the passage begins.  So an
index of the non-overlapping blocks of all texts is probed with every rolling
run of a block's length.  Hits are extended on both sides to the windows around
them, and of equal windows the earliest stays: what the others cover, the
maximal exact repeats, is removed.

Texts are dealt into cells of about equal size.  A cell sends each run of words
once, however often it has it, and gets a bit back.  All three passes over the
texts read the same shuffle.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packed import bucket_of, pack, pack_rising, runs, unpack_rising
from ledgerline.llm.words import RunHasher, blocks, split_words
from ledgerline.plans.inputs import table

#: Words in a repeated passage, at least, and in a block of the index.
WINDOW, BLOCK = 20, 10
#: Bytes of text in a cell.
CELL_BYTES = 16 << 20
_LAST = np.iinfo(np.int64).max


class Cell:
    """The words of a cell's texts, by ``doc_id`` and then text; places count words through the cell."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        words = [split_words(b.column("text")) for b in blocks(self.rows.to_batches())]
        self.hasher = RunHasher(np.concatenate([w.hashes for w in words] or [np.zeros(0, np.uint64)]))
        self.first = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(w.first) for w in words] or [np.zeros(0, np.int64)]))))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, place within its text and hash of every run of ``length`` words."""
        counts = np.maximum(np.diff(self.first) - length + 1, 0)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        place = within + np.repeat(self.first[:-1], counts)
        return place, within, self.hasher(place, place + length)


class Probes:
    """The different block-sized runs of a cell, by hash."""

    def __init__(self, cell: Cell, buckets: int):
        place, within, hashes = cell.runs(BLOCK)
        order = np.argsort(hashes)
        self.place, hashes = place[order], hashes[order]
        start, self.times = runs(hashes)
        self.in_index = np.logical_or.reduceat(within[order] % BLOCK == 0, start) if len(start) else np.zeros(0, bool)
        self.hashes = hashes[start]
        self.cuts = np.searchsorted(bucket_of(self.hashes, buckets), np.arange(buckets + 1))

    def found(self, answers: pa.Table) -> np.ndarray:
        """Places of the runs that meet a block of the index elsewhere, in this cell or another."""
        hit = (self.times > 1) & self.in_index
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["hits"].to_pylist()):
            a, b = self.cuts[bucket : bucket + 2]
            hit[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        return self.place[np.repeat(hit, self.times)]


def _probe(cells: DataFrame, buckets: int) -> DataFrame:
    """``cell, bucket, hits``: a bit for each of the cell's probes in that bucket."""

    def send(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        probes = Probes(Cell(rows), buckets)
        values = (probes.hashes << np.uint64(1)).astype(np.uint32) | probes.in_index
        parts = [(i, values[a:b].tobytes()) for i, (a, b) in enumerate(zip(probes.cuts, probes.cuts[1:])) if b > a]
        bucket, packed = zip(*parts) if parts else ((), ())
        return pa.table({"cell": pa.array([key[0].as_py()] * len(parts), pa.int32()), "bucket": pa.array(bucket, pa.int32()), "probes": pa.array(packed, pa.binary())})

    def answer(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        packed = rows["probes"].to_pylist()
        values = np.frombuffer(b"".join(packed), np.uint32)
        order = np.argsort(values >> np.uint32(1))
        start, times = runs((values >> np.uint32(1))[order])
        hit = np.empty(len(values), bool)
        hit[order] = np.repeat((times > 1) & (np.logical_or.reduceat((values & 1)[order], start) > 0), times)
        each = np.split(hit, np.cumsum([len(p) // 4 for p in packed])[:-1])
        some = pa.array([x.any() for x in each])
        bits = pa.array([np.packbits(x).tobytes() for x in each], pa.binary())
        return pa.table({"cell": rows["cell"], "bucket": rows["bucket"], "hits": bits}).filter(some)

    probes = cells.groupBy("cell").applyInArrow(send, "cell int, bucket int, probes binary")
    return probes.groupBy("bucket").applyInArrow(answer, "cell int, bucket int, hits binary")


def _later(cells: DataFrame, hits: DataFrame, buckets: int) -> DataFrame:
    """``cell, places``: where windows begin that also begin earlier elsewhere; one place for each different window."""

    def extend(key: tuple[pa.Scalar, ...], rows: pa.Table, answers: pa.Table) -> pa.Table:
        cell = Cell(rows)
        near = np.zeros(cell.first[-1] + 1, np.int64)
        near[Probes(cell, buckets).found(answers) + 1] = 1
        near = np.cumsum(near)
        place, _, hashes = cell.runs(WINDOW)
        around = near[place + WINDOW - BLOCK] > near[place]
        hashes, first = np.unique(hashes[around], return_index=True)
        order = np.argsort(first)
        hashes, place = hashes[order], place[around][first[order]]
        ids = cell.rows["doc_id"].fill_null(_LAST).to_numpy()[np.searchsorted(cell.first, place, "right") - 1]
        bucket = bucket_of(hashes, buckets)
        packed = pack(bucket, buckets, {"windows": hashes}) | {k: pack_rising(bucket, buckets, v) for k, v in (("places", place), ("ids", ids))}
        some = [i for i in range(buckets) if packed["windows"][i]]
        return pa.table(
            {"cell": pa.array([key[0].as_py()] * len(some), pa.int32()), "bucket": pa.array(some, pa.int32())}
            | {k: pa.array([v[i] for i in some], pa.binary()) for k, v in packed.items()}
        )

    def judge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(rows["windows"].to_pylist()), np.uint64)
        places, ids = (np.concatenate([unpack_rising(x) for x in rows[k].to_pylist()]) for k in ("places", "ids"))
        sizes = [len(x) // 8 for x in rows["windows"].to_pylist()]
        cell = np.repeat(rows["cell"].to_numpy(), sizes)
        order = np.lexsort((places, cell, ids, hashes))
        later = np.ones(len(hashes), bool)
        later[order[runs(hashes[order])[0]]] = False
        each = [p[x].astype(np.uint32).tobytes() for p, x in zip(np.split(places, np.cumsum(sizes)[:-1]), np.split(later, np.cumsum(sizes)[:-1]))]
        return pa.table({"cell": rows["cell"], "places": pa.array(each, pa.binary())}).filter(pa.array([len(x) > 0 for x in each]))

    windows = cells.groupBy("cell").cogroup(hits.groupBy("cell")).applyInArrow(extend, "cell int, bucket int, windows binary, places binary, ids binary")
    return windows.groupBy("bucket").applyInArrow(judge, "cell int, places binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row.

    ``kept`` has the words that no repeated window covers, joined by single
    blanks.  A window is ``WINDOW`` neighbouring words of one text; it is
    repeated if the same words also begin at a smaller ``doc_id`` or earlier in
    the text.  Words are separated by blanks and compared as they are.

    Null and empty texts have no words.  Rows without ``doc_id`` come after all
    others, and rows that share one are ordered by text; so of repeated rows
    the first keeps its words.  Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // CELL_BYTES + 1)
    owner = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    cells = docs.select(F.pmod(owner, F.lit(buckets)).cast("int").alias("cell"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def cut(rows: pa.Table, later: pa.Table) -> pa.Table:
        cell = Cell(rows)
        place, _, hashes = cell.runs(WINDOW)
        again = np.ones(len(place), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        starts = np.concatenate([place[again], *(np.frombuffer(x, np.uint32) for x in later["places"].to_pylist())]).astype(np.int64)
        n = cell.first[-1]
        covered = np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(starts + WINDOW, minlength=n + 1)[: n + 1])[:n] > 0
        removed = np.diff(np.concatenate(([0], np.cumsum(covered)))[cell.first])
        kept = []
        for text, a, b, gone in zip(cell.rows["text"], cell.first, cell.first[1:], removed):
            # Without an argument, bytes are split at just those blanks that separate words.
            words = text.as_py().encode().split() if b > a and gone < b - a else []
            kept.append(b" ".join(compress(words, ~covered[a:b]) if gone else words).decode())
        return pa.table({"doc_id": cell.rows["doc_id"], "n_words": np.diff(cell.first), "n_removed": removed, "kept": pa.array(kept, pa.string())})

    later = _later(cells, _probe(cells, buckets), buckets)
    return cells.groupBy("cell").cogroup(later.groupBy("cell")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 20 words or more, and a digest of the rest."""
    kept = remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
