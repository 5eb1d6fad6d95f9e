"""Synthetic change batches: new transactions, amendments of stored ones, seeded samples.

All draws hash a seed with a row key (see ``ledgerline.functions.draws``), so
results do not depend on partitioning and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import draws
from ledgerline.functions.convert import utc_instant
from ledgerline.schema import AMOUNT_TYPE, TXN_COLUMNS


def sample_n(df: DataFrame, n: int, seed: int, key: str = "transaction_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, the same for a seed at any partitioning.

    Rows are ranked by a seeded hash of the key (ties broken by the key) and the
    first ``n`` kept: a top-k, planned as ``TakeOrderedAndProject`` so each task
    keeps only ``n`` candidates.  Every row has the same chance.
    """
    rank = draws.hash_bits(seed, "sample", F.col(key))
    return df.orderBy(rank, F.col(key)).limit(n)


def amend(sampled: DataFrame, seed: int, as_of) -> DataFrame:
    """Add one shared draw (1 to 50) to every amount, set one shared status, new version.

    The shared draws are keyed on the seed alone, so they are the same for
    every row and every rerun.
    """
    one = F.lit("batch")
    delta = draws.uniform_int(seed, "amend_amount", one, 1, 50)
    status = draws.choice(seed, "amend_status", one, ["completed", "refunded"])
    return sampled.select(
        "transaction_id",
        "customer_id",
        "product_id",
        (F.col("amount") + delta).cast(AMOUNT_TYPE).alias("amount"),
        "transaction_date",
        status.alias("status"),
        utc_instant(as_of).alias("updated_at"),
    )


def amend_transactions(staging: DataFrame, n: int, seed: int, as_of) -> DataFrame:
    """Amend a seeded sample of ``n`` stored transactions as a change batch."""
    return amend(sample_n(staging.select(*TXN_COLUMNS), n, seed), seed, as_of)


def generate_transactions(spark: SparkSession, n: int, seed: int, as_of) -> DataFrame:
    """``n`` new transactions dated the day of ``as_of``.

    Customers ``CUST_1`` to ``CUST_50``, products ``P001`` to ``P010``,
    amounts uniform in 10 to 500 rounded to cents, status completed or pending.
    """
    key = F.col("id")
    at = utc_instant(as_of)
    return spark.range(n).select(
        draws.uuid_text(seed, key).alias("transaction_id"),
        F.concat(F.lit("CUST_"), draws.uniform_int(seed, "customer", key, 1, 50).cast("string")).alias(
            "customer_id"
        ),
        F.format_string("P%03d", draws.uniform_int(seed, "product", key, 1, 10)).alias("product_id"),
        F.round(draws.uniform_real(seed, "amount", key, 10.0, 500.0), 2).cast(AMOUNT_TYPE).alias("amount"),
        F.to_date(at).alias("transaction_date"),
        draws.choice(seed, "status", key, ["completed", "pending"]).alias("status"),
        at.alias("updated_at"),
    )


def union_batches(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append ``second`` to ``first`` by column name, keeping every row.

    A column missing on one side is NULL there; a side with no columns adds nothing.
    """
    if not second.columns:
        return first
    if not first.columns:
        return second
    return first.unionByName(second, allowMissingColumns=True)
