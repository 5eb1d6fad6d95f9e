"""The schedule over several days: one landing folder and one warehouse that every day continues.

A day writes a batch of new and amended transactions into the landing folder,
ingests the newest batch there and loads the warehouse.  Nothing is copied
between days, and reports read the same warehouse afterwards.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.convert import conform_types
from ledgerline.operators import sampling
from ledgerline.plans import runs
from ledgerline.plans.inputs import lasting_warehouse
from ledgerline.session import work_folder
from ledgerline.sources.landing import latest_file, newest_landing, write_batch
from ledgerline.sources.tables import Warehouse

DAYS_SCHEMA = (
    "run_day int, batch_file string, new_rows bigint, amended_rows bigint, "
    "inserts bigint, updates bigint, ignores bigint, staging_rows bigint, fact_rows bigint"
)


def land_changes(spark: SparkSession, folder: str, as_of, seed: int, n_new: int = 100, n_amend: int = 10) -> tuple[str, int]:
    """Write a batch of ``n_new`` new transactions and up to ``n_amend`` amended ones of the newest batch.

    Returns the batch's name and its number of amended transactions; into an
    empty folder go new transactions only.
    """
    previous = conform_types(newest_landing(spark, folder).rows).where(~F.col("malformed"))
    amended = sampling.amend_transactions(previous, n_amend, seed, as_of)
    new = sampling.generate_transactions(spark, n_new, seed, as_of)
    return write_batch(sampling.union_batches(new, amended), folder, as_of), amended.count()


def ingest_newest(wh: Warehouse, folder: str, as_of, multiline: bool = False) -> dict:
    """Bring the newest batch of the landing folder into staging; no other batch is read.

    An empty folder, like a newest file without a single byte or one that was
    withdrawn, changes nothing.
    ``multiline`` is for batches whose quoted fields hold line breaks.
    """
    landing = newest_landing(wh.spark, folder, multiline)
    name = latest_file(landing.files)
    return {} if name is None or name in wh.withdrawn_files() else runs.ingest_file(wh, landing, name, as_of)


def run_day(wh: Warehouse, folder: str, as_of, multiline: bool = False) -> dict:
    """Ingest the newest batch of the landing folder, then load; a rerun changes nothing."""
    counts = ingest_newest(wh, folder, as_of, multiline)
    return counts | runs.load_warehouse(wh, wh.products(), as_of)


def run_days(wh: Warehouse, folder: str, days: int, as_of, seed: int) -> DataFrame:
    """Run the schedule on ``days`` days in a row; one row per day tells what it did."""
    start, rows = datetime.fromisoformat(str(as_of)), []
    for day in range(days):
        at = start + timedelta(days=day)
        # Each day has a seed of its own, or its new transactions would repeat the ids of the first.
        name, amended = land_changes(wh.spark, folder, at, seed + day, n_new=100)
        done = run_day(wh, folder, at)
        changes = [done.get(c, 0) for c in ("insert", "update", "ignore")]
        rows.append((day + 1, name, 100, amended, *changes, wh.staging().count(), wh.fact().count()))
    return wh.spark.createDataFrame(rows, DAYS_SCHEMA)


def scheduled_days(
    spark: SparkSession, tables_dir: str, days: int = 3, as_of="2026-07-01 02:00:00", seed: int = 42
) -> DataFrame:
    """What each of several days in a row brings into a warehouse that starts from the given tables."""
    wh = lasting_warehouse(spark, tables_dir, work_folder(spark, "lasting"))
    return run_days(wh, work_folder(spark, "landing"), days, as_of, seed)
