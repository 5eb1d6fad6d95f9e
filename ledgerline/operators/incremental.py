"""Change detection: compare incoming rows with the stored version of their key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, IGNORE = "insert", "update", "ignore"


def stored_versions(staging: DataFrame) -> DataFrame:
    """The key and version of each stored row (column pruning reaches the scan)."""
    return staging.select("transaction_id", F.col("updated_at").alias("stored_updated_at"))


def classify_changes(conformed: DataFrame, staging: DataFrame) -> DataFrame:
    """Label each non-malformed conformed row as insert, update or ignore.

    A row is an insert when its id is NULL or unknown to staging, an update
    when its version is strictly later than the stored one, and ignored
    otherwise (ties and a NULL incoming version included).  Payloads are never
    compared.  Adds ``stored_updated_at`` and ``change``.
    """
    rows = conformed.where(~F.col("malformed"))
    return label_changes(rows.join(stored_versions(staging), "transaction_id", "left"))


def label_changes(joined: DataFrame) -> DataFrame:
    """Add ``change`` to rows that already have the ``stored_updated_at`` of their id."""
    change = (
        F.when(F.col("transaction_id").isNull() | F.col("stored_updated_at").isNull(), F.lit(INSERT))
        .when(F.col("updated_at") > F.col("stored_updated_at"), F.lit(UPDATE))
        .otherwise(F.lit(IGNORE))
    )
    return joined.withColumn("change", change)


def incremental_filter(conformed: DataFrame, staging: DataFrame) -> DataFrame:
    """Rows that are new or strictly newer than staging; no helper columns."""
    return (
        classify_changes(conformed, staging)
        .where(F.col("change") != IGNORE)
        .drop("stored_updated_at", "change")
    )


def run_counts(classified: DataFrame) -> DataFrame:
    """Per batch file: compared rows and how many are inserts, updates and ignores."""
    return classified.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("compared_rows"),
        F.count_if(F.col("change") == INSERT).alias("inserts"),
        F.count_if(F.col("change") == UPDATE).alias("updates"),
        F.count_if(F.col("change") == IGNORE).alias("ignores"),
    )
