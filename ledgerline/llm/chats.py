"""Chat logs as training texts, without snapshots of the same conversation.

Chat applications often log a conversation again after every turn.  Each log
is then a prefix of the next one.  A rolling hash over the turns identifies
every prefix of every conversation, so a conversation whose whole hash is a
proper prefix of another one is a snapshot and goes; of equal conversations
the one with the smallest id stays.  The rest is rendered turn by turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.plans.inputs import table

#: Turns that one task hashes and renders together; parts of longer conversations are put together afterwards.
PART_TURNS = 1000


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its place in the conversation and the hash of all turns up to it.

    Every turn's hash covers its place, so their exclusive or depends on the
    order; parts are hashed in parallel and joined by the hashes of whole parts.
    """
    part = Window.partitionBy("conv_id", "part")
    ordered = part.orderBy("turn", "role", "text")
    placed = turns.withColumn("part", F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS)).withColumn("k", F.row_number().over(ordered))
    sizes = placed.groupBy("conv_id", "part").agg(F.count("*").alias("size"))
    so_far = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("conv_id", "part", F.coalesce(F.sum("size").over(so_far), F.lit(0)).alias("start"))
    placed = placed.join(starts, ["conv_id", "part"]).withColumn("place", F.col("start") + F.col("k"))
    one = lambda seed: F.xxhash64(F.lit(seed), "place", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    placed = placed.withColumn("a", one(1)).withColumn("b", one(2))
    wholes = placed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = wholes.select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(c).over(so_far), F.lit(0)).alias(f"{c}_before") for c in "ab"]
    )
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    rolled = placed.select("*", F.bit_xor("a").over(upto).alias("a_here"), F.bit_xor("b").over(upto).alias("b_here")).join(earlier, ["conv_id", "part"])
    return rolled.select(
        "conv_id", "part", "place", "role", "text", F.struct(*[F.col(f"{c}_here").bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "ab"]).alias("prefix")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns of the conversations that are no prefix and no later copy of another one."""
    rolled = stored(_prefixes(turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")), "turns")
    ends = rolled.groupBy("conv_id").agg(F.max_by("prefix", "place").alias("prefix"), F.max("place").alias("turns"))
    # Copies are merged before the join, and so are common prefixes: each hash is there once.
    distinct = ends.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    inner = rolled.join(ends.select("conv_id", "turns"), "conv_id").where("place < turns").select("prefix").distinct()
    return rolled.join(distinct.join(inner, "prefix", "left_anti").select("conv_id"), "conv_id", "left_semi")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text``: turns between role marks, as chat models are trained on.

    Each conversation is one row, however long.  Null and repeated turns keep
    their place by turn, role and text; null roles and texts are rendered as
    empty.  Rows without ``conv_id`` go; other columns are ignored.
    """
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    in_order = lambda rows, text: F.array_join(F.transform(F.sort_array(F.collect_list(rows)), lambda x: x[text]), "")
    parts = maximal_conversations(turns).groupBy("conv_id", "part").agg(
        F.count("*").alias("size"), in_order(F.struct("place", line.alias("line")), "line").alias("lines")
    )
    return parts.groupBy("conv_id").agg(F.sum("size").alias("n_turns"), in_order(F.struct("part", "lines"), "lines").alias("text"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All complete conversations as training texts."""
    return render(table(spark, tables_dir, "conversations"))
