"""Synthetic change batches drawn from staging, and landing-style CSV export.

Used to load-test the merges at any size and to produce batches that
ingestion can pick up.  Draws are seeded hashes, independent of partitioning.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.convert import conform_types
from ledgerline.operators import sampling
from ledgerline.plans.inputs import table
from ledgerline.schema import TXN_COLUMNS
from ledgerline.session import use_utc, work_folder
from ledgerline.sources.landing import read_landing_folder, write_batch

DEFAULT_AS_OF = "2026-07-01 00:00:00"
log = logging.getLogger(__name__)


def sample_n(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` staged rows, the same for a seed at any partitioning."""
    return sampling.sample_n(table(spark, tables_dir, "staged_txns").select(*TXN_COLUMNS), n, seed)


def amend_transactions(
    spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """A seeded sample of staged rows, amended by one shared amount and status."""
    return sampling.amend_transactions(table(spark, tables_dir, "staged_txns"), n, seed, as_of)


def change_batch(
    spark: SparkSession,
    tables_dir: str,
    n_new: int = 100,
    n_amend: int = 10,
    seed: int = 42,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """New plus amended transactions written as one time-named CSV batch, read back as text."""
    use_utc(spark)
    staged = table(spark, tables_dir, "staged_txns")
    new = sampling.generate_transactions(spark, n_new, seed, as_of)
    amended = sampling.amend_transactions(staged, n_amend, seed, as_of)
    batch = sampling.union_batches(new, amended)
    folder = work_folder(spark, "change-batch")
    name = write_batch(batch, folder, as_of)
    log.info("change batch %s: %d new and %d amended transactions", name, n_new, amended.count())
    return read_landing_folder(spark, folder).rows.select(*TXN_COLUMNS)


def csv_batch_export(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All of staging written as one landing batch, read back and converted."""
    use_utc(spark)
    folder = work_folder(spark, "export")
    write_batch(table(spark, tables_dir, "staged_txns"), folder, as_of)
    rows = read_landing_folder(spark, folder, multiline=True).rows
    return conform_types(rows).select("batch_file", *TXN_COLUMNS)
