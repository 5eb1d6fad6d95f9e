"""Views over the fact table: the current row of each transaction and the rows it hides.

Fact keeps one row per (transaction_id, transaction_date), so a transaction
whose date changed has a row under each date.  The current view keeps the
newest version; on a tie the later date wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import TXN_COLUMNS


ORDERING = ("updated_at", "transaction_date")


def current_rows(fact: DataFrame, columns=TXN_COLUMNS) -> DataFrame:
    """One fact row per transaction_id: latest ``updated_at``, then latest date.

    A partially aggregated ``max`` over a struct ordered by version then date;
    fact rows are unique per (id, date), so the struct order decides fully.
    ``columns`` names the columns the caller needs (transaction_id always
    comes first); only they and the ordering pair are shuffled, since the
    optimizer cannot prune fields out of an aggregated struct.
    """
    wanted = [c for c in TXN_COLUMNS if c in columns and c != "transaction_id"]
    carried = list(ORDERING) + [c for c in wanted if c not in ORDERING]
    kept = fact.groupBy("transaction_id").agg(F.max(F.struct(*carried)).alias("__p"))
    return kept.select("transaction_id", *[F.col(f"__p.{c}").alias(c) for c in wanted])


def superseded_rows(fact: DataFrame) -> DataFrame:
    """Fact rows that the current view hides: older rows of a transaction whose date changed."""
    keep = current_rows(fact, ("transaction_date",)).select("transaction_id", F.col("transaction_date").alias("__kept"))
    return (
        fact.select(*TXN_COLUMNS)
        .join(keep, "transaction_id")
        .where(F.col("transaction_date") != F.col("__kept"))
        .drop("__kept")
    )
