"""Key helpers that keep NULL-key groups out of a single task.

SQL-style NULL keys never match, but several rules treat NULL ids as equal.
Putting every NULL id into one window or join partition would send them all
to one task; these helpers count and match NULL keys with an aggregate instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import written

_ONE = "__one"


def with_key_count(df: DataFrame, groups: list[str], key: str, out: str) -> DataFrame:
    """Add ``out``: the number of rows sharing ``groups`` and ``key``, NULL keys equal.

    Counts are partially aggregated per task before the shuffle, then joined
    back null-safely.  A key holding a large share of the rows (NULL ids
    included) is then a skewed join partition, which adaptive execution splits
    across tasks, instead of one window partition in one task.
    """
    cols = [*groups, key]
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
    counts = counts.select(*[F.col(c).alias(f"__k_{c}") for c in cols], out)
    cond = [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in cols]
    return df.join(counts, cond, "inner").drop(*[f"__k_{c}" for c in cols])


def mark_repeated(df: DataFrame, groups: list[str], key: str, out: str) -> DataFrame:
    """Add ``out``: true where other rows share ``groups`` and ``key``, NULL keys equal.

    The repeated keys are written first.  They are few in sound data, and Spark
    then knows their size: it sends a small table to every task, so that the
    rows stay where they are, and joins a large one by a shuffle as usual.
    """
    cols = [*groups, key]
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    repeated = counts.select(*[F.col(c).alias(f"__k_{c}") for c in cols], F.lit(True).alias(out))
    cond = [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in cols]
    return df.join(written(repeated, "repeated-keys"), cond, "left").drop(*[f"__k_{c}" for c in cols]).withColumn(out, F.col(out).isNotNull())


def null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str], nullable: str) -> DataFrame:
    """Rows of ``left`` whose ``keys`` match no row of ``right``; NULLs in ``nullable`` equal.

    The non-NULL part is an ordinary hash-partitioned anti join.  The NULL part
    joins only on the other keys, against the distinct NULL-key rows of ``right``.
    """
    others = [k for k in keys if k != nullable]
    present = left.where(F.col(nullable).isNotNull()).join(
        right.where(F.col(nullable).isNotNull()).select(*keys), keys, "left_anti"
    )
    right_nulls = right.where(F.col(nullable).isNull()).select(*others).distinct()
    left_nulls = left.where(F.col(nullable).isNull())
    if others:
        missing = left_nulls.join(right_nulls, others, "left_anti")
    else:
        missing = left_nulls.withColumn(_ONE, F.lit(1)).join(
            right_nulls.agg(F.count(F.lit(1)).alias("__n")).where("__n > 0").withColumn(_ONE, F.lit(1)),
            _ONE,
            "left_anti",
        ).drop(_ONE)
    return present.unionByName(missing)
