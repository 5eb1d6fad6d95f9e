"""Keyed merges: newest version wins, or first error wins.

These are pure DataFrame transforms; ``ledgerline.sources.tables`` decides which
partitions to rewrite with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.convert import utc_instant
from ledgerline.functions.keys import null_safe_anti
from ledgerline.schema import TXN_COLUMNS

_STORED = "__stored_row"


def newest_per_key(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Union of stored and incoming rows, one per key: the greatest ``updated_at``.

    A tie keeps the stored row, so an incoming row replaces a stored one only
    when its version is strictly newer.  Among incoming rows alone the newest
    wins; a tie between them goes to the greatest payload, so the pick is
    deterministic.  Columns are taken from ``stored``.

    A partially aggregated ``max`` over a struct ordered by version, then
    origin, then payload: each task sends at most one row per key to the
    shuffle, so a key holding many rows never lands whole in one task.
    """
    cols = stored.columns
    payload = [c for c in cols if c not in keys and c != "updated_at"]
    both = stored.withColumn(_STORED, F.lit(1)).unionByName(incoming.select(*cols).withColumn(_STORED, F.lit(0)))
    picked = both.groupBy(*keys).agg(F.max(F.struct("updated_at", _STORED, *payload)).alias("__p"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"__p.{c}").alias(c) for c in cols])


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the greatest ``updated_at``, then the greatest payload."""
    cols = rows.columns
    payload = [c for c in cols if c not in keys and c != "updated_at"]
    picked = rows.groupBy(*keys).agg(F.max(F.struct("updated_at", *payload)).alias("__p"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"__p.{c}").alias(c) for c in cols])


def newer_than_stored(incoming: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose key is absent from ``stored`` or whose version is strictly newer."""
    versions = stored.select(*keys, F.col("updated_at").alias("__stored"))
    return (
        incoming.join(versions, keys, "left")
        .where(F.col("__stored").isNull() | (F.col("updated_at") > F.col("__stored")))
        .drop("__stored")
    )


def _earliest_payload(order: tuple[str, ...] = ()) -> Column:
    """Order for picking one error row per pair: ``order``, earliest version, then the payload, NULLs first."""
    return F.struct(*order, "updated_at", "customer_id", "product_id", "amount", "transaction_date", "status")


def first_error_per_pair(errors: DataFrame, order: tuple[str, ...] = ()) -> DataFrame:
    """One row per (transaction_id, error_message), NULL ids equal.

    Keeps the earliest ``updated_at``, then the smallest customer, product,
    amount, date and status, NULLs first.  A partially aggregated ``min`` over
    a struct keeps large groups (such as NULL ids) from landing whole in one task.
    The columns ``order``, if any, are compared before all others and kept.
    """
    picked = errors.groupBy("transaction_id", "error_message").agg(F.min(_earliest_payload(order)).alias("__p"))
    return picked.select(
        "transaction_id",
        *[F.col(f"__p.{c}").alias(c) for c in (*order, *TXN_COLUMNS) if c != "transaction_id"],
        "error_message",
    ).select(*order, *TXN_COLUMNS, "error_message")


def quarantine_additions(errors: DataFrame, stored: DataFrame, as_of, order: tuple[str, ...] = ()) -> DataFrame:
    """Error rows to append: pairs not yet stored, one payload each.

    A pair already in quarantine is ignored even when its payload differs.
    Each new row gets ``error_id``, a 64-bit hash of the pair (stable on
    replay), and ``error_timestamp`` = ``as_of``.  For ``order``, see
    ``first_error_per_pair``.
    """
    fresh = null_safe_anti(
        first_error_per_pair(errors, order), stored, ["transaction_id", "error_message"], "transaction_id"
    )
    return fresh.select(
        *order,
        F.xxhash64(F.coalesce("transaction_id", F.lit("\u0000null")), "error_message").alias("error_id"),
        *TXN_COLUMNS,
        "error_message",
        utc_instant(as_of).alias("error_timestamp"),
    )
