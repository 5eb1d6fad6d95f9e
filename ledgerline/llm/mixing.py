"""Interleaving sources so that every prefix of the corpus keeps their target weights.

The text of each source is cut into blocks of equal size.  As in Pfair
scheduling, block ``j`` of a source with weight ``w`` is released at slot
``j / w`` and due by slot ``(j + 1) / w``; the released block with the earliest
deadline takes the next slot.  At every slot each source is then less than one
block away from its weight.

While all sources last, weights are rounded to whole slots of a period, so one
period of the schedule is worked out and repeated.  When a source has no blocks
left, the others go on with their weights scaled up.  No row is dropped or
repeated.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.inputs import table

PHASES = "source string, first_block long, blocks long, base long, period long, offsets array<int>"
#: Slots of a schedule that are sent to every task; a longer one is joined by source.
BROADCAST_SLOTS = 4_000_000


def shares(weights: dict[str, float], slots: int) -> dict[str, int]:
    """How many of ``slots`` slots each source gets: its weight, rounded, but at least one."""
    total = sum(weights.values())
    units = {s: max(1, int(w / total * slots)) for s, w in weights.items()}
    left = slots - sum(units.values())
    step = 1 if left > 0 else -1
    gap = lambda s: step * (units[s] - weights[s] / total * slots)
    furthest = [(gap(s), s) for s in units if units[s] + step > 0]
    heapq.heapify(furthest)
    for _ in range(abs(left)):
        s = furthest[0][1]
        units[s] += step
        if units[s] + step > 0:
            heapq.heapreplace(furthest, (gap(s), s))
        else:
            heapq.heappop(furthest)
    return units


def period(weights: dict[str, float], slots: int) -> dict[str, list[int]]:
    """The slots that each source takes in one period of ``slots`` slots (at least one each)."""
    units = shares(weights, slots)
    taken = {s: [] for s in units}
    waiting = [(0, s) for s in units]
    released: list[tuple[int, str]] = []
    heapq.heapify(waiting)
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, s = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(len(taken[s]) + 1) * slots // units[s]), s))
        _, s = heapq.heappop(released)
        taken[s].append(slot)
        if len(taken[s]) < units[s]:
            heapq.heappush(waiting, (len(taken[s]) * slots // units[s], s))
    return taken


def stretch(left: dict[str, int], weights: dict[str, float], slots: int) -> dict[str, list[int]]:
    """The slots that each source takes in the next ``slots`` slots, while sources run out of their ``left`` blocks.

    Release times and deadlines are kept on a clock that passes ``1 / w`` for a
    source's every block, and per slot the inverse of the weights still there.
    So they hold on when a source runs out: only the clock goes faster.
    """
    taken, clock, total = {s: [] for s in left}, 0.0, sum(weights[s] for s in left)
    waiting = [(0.0, s) for s in left]
    released: list[tuple[float, str]] = []
    heapq.heapify(waiting)
    for slot in range(min(slots, sum(left.values()))):
        if not released:  # rounding must not leave a slot empty
            clock = max(clock, waiting[0][0])
        while waiting and waiting[0][0] <= clock:
            _, s = heapq.heappop(waiting)
            heapq.heappush(released, ((len(taken[s]) + 1) / weights[s], s))
        _, s = heapq.heappop(released)
        taken[s].append(slot)
        clock += 1 / total
        if len(taken[s]) < left[s]:
            heapq.heappush(waiting, (len(taken[s]) / weights[s], s))
        else:
            total = max(total - weights[s], min(weights.values()))
    return taken


def schedule(blocks: dict[str, int], weights: dict[str, float], slots: int = 1000) -> list[tuple]:
    """Rows of ``PHASES``: where each source's blocks go, until all are placed.

    Sources without a positive weight come after all others, in equal parts.
    """
    left, done, base, rows = {s: n for s, n in blocks.items() if n > 0}, dict.fromkeys(blocks, 0), 0, []
    while left:
        active = {s: weights[s] for s in left if weights.get(s, 0) > 0} or dict.fromkeys(left, 1.0)
        size = max(slots, 2 * len(active))
        units = shares(active, size)
        if periods := min(left[s] // units[s] for s in active):
            taken = period(active, size)
            use, length = {s: periods * len(taken[s]) for s in active}, periods * size
        else:  # some sources run out within this period
            taken = stretch({s: left[s] for s in active}, active, size)
            use = {s: len(x) for s, x in taken.items()}
            length = sum(use.values())
        for s, n in use.items():
            if n:
                rows.append((s, done[s], n, base, size, taken[s]))
            done[s] += n
            left[s] -= n
        left = {s: n for s, n in left.items() if n}
        base += length
    return rows


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    block_chars: int = 1_000_000,
    power: float = 0.5,
    keep: tuple[str, ...] = ("*",),
) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``mix_slot`` and ``mix_place``; ordered by both, the sources are interleaved.

    ``weights`` gives each source's share of the text; without it, shares are
    proportional to the amount of text to the power ``power``, which favours
    small sources.  A block is about ``block_chars`` characters of one source
    in a random but repeatable order; a longer text takes the slots of all the
    blocks that it fills.

    Null counts as the source ``''``; null texts have no length.  Repeated rows
    each keep their place.  Columns of ``docs`` that are named like the two new
    ones are replaced.  The number of sources must fit into the driver's memory;
    rows of any one source are spread over many tasks.
    """
    spark, docs = docs.sparkSession, docs.drop("mix_slot", "mix_place")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    named = docs.select(
        F.struct(*keep).alias("row"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(buckets)).alias("bucket"),
        F.xxhash64("doc_id").alias("order"),
        "doc_id",
        length.alias("length"),
    )
    sizes = named.groupBy("source", "bucket").agg(F.sum("length").alias("chars"))
    # One row for each source and bucket, whatever the number of documents.
    starts = sizes.withColumn(
        "start", F.sum("chars").over(Window.partitionBy("source").orderBy("bucket")) - F.col("chars")
    ).select("source", "bucket", "start")
    volumes = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("chars")).collect()}
    blocks = {s: n // block_chars + 1 for s, n in volumes.items()}
    planned = schedule(blocks, weights or {s: max(n, 1) ** power for s, n in volumes.items()})
    phases = spark.createDataFrame(planned, PHASES).withColumnRenamed("source", "of")
    if sum(len(row[-1]) for row in planned) <= BROADCAST_SLOTS:
        phases = F.broadcast(phases)

    before = F.sum("length").over(Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "length").rowsBetween(Window.unboundedPreceding, 0))
    placed = named.withColumn("before", before - F.col("length")).join(starts, ["source", "bucket"])
    placed = placed.withColumn("at", F.col("start") + F.col("before")).withColumn("block", F.expr(f"at div {block_chars}"))
    slots = placed.join(phases, F.expr("source = of and block >= first_block and block < first_block + blocks"))
    slots = slots.withColumn("k", F.expr("block - first_block"))
    return slots.select(
        "row.*",
        F.expr("base + k div size(offsets) * period + offsets[int(k % size(offsets))]").alias("mix_slot"),
        F.expr(f"at - block * {block_chars}").alias("mix_place"),
    )


def mixed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that draws on small sources more than their size suggests."""
    return mix_sources(table(spark, tables_dir, "documents"), keep=("doc_id", "source"))


def mix_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Corpus stage: all documents with their place in the mix."""
    return mix_sources(docs)
