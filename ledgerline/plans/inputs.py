"""Reading tables from a folder of Parquet tables, or from a lasting warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import use_utc, work_folder
from ledgerline.sources.landing import Landing
from ledgerline.sources.tables import Warehouse


def table(spark: SparkSession, tables_dir: str | Warehouse, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; sessions are set to UTC first.

    A ``Warehouse`` in place of the folder gives its tables as they are now, so
    every report over staging, fact, quarantine and products also runs on one.
    """
    use_utc(spark)
    if isinstance(tables_dir, Warehouse):
        return tables_dir.table(name)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing(spark: SparkSession, tables_dir: str) -> Landing:
    """The landing file index and the landed text rows."""
    return Landing(table(spark, tables_dir, "landing_files"), table(spark, tables_dir, "txn_feed"))


def warehouse(spark: SparkSession, tables_dir: str, name: str, with_fact: bool = True) -> Warehouse:
    """A new warehouse in the shared work folder holding the given staging, fact and quarantine."""
    wh = Warehouse(spark, work_folder(spark, name))
    fact = table(spark, tables_dir, "fact_txns") if with_fact else None
    return wh.adopt(table(spark, tables_dir, "staged_txns"), fact, table(spark, tables_dir, "error_store"))


def lasting_warehouse(spark: SparkSession, tables_dir: str, root: str) -> Warehouse:
    """A warehouse under ``root`` that takes over the given tables, products included, once."""
    given = (table(spark, tables_dir, t) for t in ("staged_txns", "fact_txns", "error_store", "product_catalog"))
    return Warehouse(spark, root).adopt(*given)


def empty_warehouse(spark: SparkSession, name: str) -> Warehouse:
    use_utc(spark)
    return Warehouse(spark, work_folder(spark, name))
