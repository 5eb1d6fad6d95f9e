"""Archiving finished transactions, so that daily loads no longer validate them.

A transaction is finished when all its rows, in staging and in fact, are dated
before a given month.  It leaves both tables at once: a row left in only one of
them would be loaded again, or would never be updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import runs
from ledgerline.plans.inputs import table, warehouse
from ledgerline.plans.loading import DEFAULT_AS_OF, LOAD_WAREHOUSE_SQL
from ledgerline.schema import TXN_COLUMNS
from ledgerline.sources.tables import Warehouse

OLD = "__old"


def finished_transactions(wh: Warehouse, before) -> DataFrame:
    """Ids of the transactions whose every row is dated before ``before``; a row without a date is not."""
    early = F.coalesce(F.col("transaction_date") < F.lit(str(before)).cast("date"), F.lit(False)).alias("early")
    rows = wh.staging().select("transaction_id", early).unionByName(wh.fact().select("transaction_id", early))
    return rows.where("transaction_id is not null").groupBy("transaction_id").agg(F.bool_and("early").alias("early")).where("early").select("transaction_id")


def archive_before(wh: Warehouse, before) -> dict:
    """Move the rows of finished transactions into the archives; returns how many rows left each table.

    Both archives are written before any row is removed.  A move that was
    stopped can be repeated: rows that are archived already are not added
    again.  A change that lands later for an archived transaction comes in as a
    new one, so ``before`` should lie further back than the latest change.
    """
    old = finished_transactions(wh, before).checkpoint(eager=True)
    if old.isEmpty():
        return {"staging": 0, "fact": 0}
    for name, rows in (("staging", wh.staging()), ("fact", wh.fact())):
        moved, there = (df.join(old, "transaction_id", "left_semi").select(*TXN_COLUMNS) for df in (rows, wh.archive(name)))
        wh.append_archive(name, moved.exceptAll(there))
    flagged = old.withColumn(OLD, F.lit(True))
    mark = lambda rows: rows.join(flagged, "transaction_id", "left").withColumn(OLD, F.col(OLD).isNotNull())
    return {name: wh.remove_rows(name, mark, OLD) for name in ("staging", "fact")}


def with_archives(wh: Warehouse) -> DataFrame:
    """The rows of staging, fact and their archives, tagged by ``table_name``."""
    tables = {"fact": wh.fact(), "staging_archive": wh.archive("staging"), "fact_archive": wh.archive("fact")}
    tagged = lambda name, rows: rows.select(F.lit(name).alias("table_name"), *TXN_COLUMNS)
    out = tagged("staging", wh.staging())
    for name, rows in tables.items():
        out = out.unionByName(tagged(name, rows))
    return out


def archive_old_months(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, before="2024-10-01") -> DataFrame:
    """Load the warehouse, then archive the transactions that ended before a month; returns all four tables."""
    wh = warehouse(spark, tables_dir, "archive")
    runs.load_warehouse(wh, table(spark, tables_dir, "product_catalog"), as_of)
    archive_before(wh, before)
    return with_archives(wh)


_COLUMNS = ", ".join(TXN_COLUMNS)
# Every row of staging and of fact after a load, tagged by whether its transaction ended before the month.
ARCHIVE_OLD_MONTHS_SQL = f"""
WITH loaded AS ({LOAD_WAREHOUSE_SQL}),
r AS (
  SELECT 'staging' AS t, {_COLUMNS} FROM staged_txns
  UNION ALL SELECT 'fact', {_COLUMNS} FROM loaded),
o AS (
  SELECT transaction_id, bool_and(coalesce(transaction_date < DATE '2024-10-01', false)) AS old
  FROM r GROUP BY transaction_id)
SELECT CASE WHEN o.old THEN t || '_archive' ELSE t END AS table_name, {", ".join("r." + c for c in TXN_COLUMNS)}
FROM r LEFT JOIN o USING (transaction_id)
"""
