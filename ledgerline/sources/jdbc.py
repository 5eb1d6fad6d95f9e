"""Moving warehouse tables to and from a relational database over JDBC.

Writes are bulk inserts in batches from every task in parallel.  Reads are
split into ranges of a text key: the boundaries are evenly spaced values of a
bounded random sample of the key taken by Spark from the rows that were
written (only the sample reaches the driver), and the ranges
(plus one for NULL keys) cover every row exactly once whatever the key
distribution.  The database's driver jar must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_boundaries(df: DataFrame, key: str, ranges: int, per_range: int = 200, seed: int = 17) -> list[str]:
    """Up to ``ranges - 1`` distinct split points of ``key`` from a sample of about
    ``per_range`` keys per range.  Any boundaries give a complete, exact read;
    good ones only balance the tasks."""
    if ranges <= 1:
        return []
    keys = df.select(key).where(F.col(key).isNotNull())
    total = keys.count()
    if total == 0:
        return []
    fraction = min(1.0, per_range * ranges / total)
    sample = sorted(r[0] for r in keys.sample(fraction=fraction, seed=seed).collect())
    if not sample:
        return []
    picks = {sample[min(len(sample) - 1, (i * len(sample)) // ranges)] for i in range(1, ranges)}
    return sorted(picks)


def range_predicates(key: str, boundaries: list[str]) -> list[str]:
    """WHERE clauses that split a table on ``key``: each row matches exactly one."""
    quoted = ["'" + b.replace("'", "''") + "'" for b in boundaries]
    if not quoted:
        return [f"{key} IS NOT NULL", f"{key} IS NULL"]
    preds = [f"{key} < {quoted[0]}"]
    preds += [f"{key} >= {lo} AND {key} < {hi}" for lo, hi in zip(quoted, quoted[1:])]
    preds += [f"{key} >= {quoted[-1]}", f"{key} IS NULL"]
    return preds


def write_table(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000) -> None:
    """Bulk-insert ``df`` into ``table`` (appended; created when absent)."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def read_table(
    spark: SparkSession, url: str, table: str, properties: dict, key: str, boundaries: list[str]
) -> DataFrame:
    """Read ``table`` back in parallel, one task per key range."""
    return spark.read.jdbc(url, table, predicates=range_predicates(key, boundaries), properties=properties)
