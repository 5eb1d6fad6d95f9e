"""Erasing one customer everywhere, so that no later rebuild brings them back.

A customer's rows lie in four stores: landed rows, staging, fact and
quarantine, and in the archives of staging and fact where there are any.  Ids are typed in many ways, so they are compared without white
space, case and the script of their digits.  A row that lost its customer id
still belongs to the customer when it shares a transaction id with a row that
has it, in whichever store.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.inputs import table, warehouse
from ledgerline.schema import LANDED_SCHEMA
from ledgerline.session import work_folder
from ledgerline.sources.tables import Warehouse

GONE = "__gone"
_DIGITS = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
#: Every decimal digit beyond ASCII and every letter A-Z, and what they are read as.
WRITTEN = "".join(_DIGITS) + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
READ_AS = "".join(str(unicodedata.digit(c)) for c in _DIGITS) + "abcdefghijklmnopqrstuvwxyz"


def plain_id(text: Column) -> Column:
    """An id without white space, in lower case and with ASCII digits."""
    return F.translate(F.regexp_replace(text, r"(?U)\s", ""), WRITTEN, READ_AS)


def names_customer(text: Column, customer_id: str) -> Column:
    """True where ``text`` is the customer's id, however it is written; never NULL."""
    return F.coalesce(plain_id(text) == plain_id(F.lit(customer_id)), F.lit(False))


class CustomerRows:
    """Marks the rows of one customer in any of the stores, given all of them."""

    def __init__(self, stores: list[DataFrame], customer_id: str):
        self.customer_id = customer_id
        union = lambda parts: reduce(DataFrame.unionByName, parts).distinct()
        named = union([s.where(names_customer(F.col("customer_id"), customer_id)).select("transaction_id") for s in stores])
        loose = union([s.where(self._is_loose()).select("transaction_id") for s in stores])
        # Rows without a customer are few, and so are the ids kept here.  They are
        # found before any store is rewritten, since that takes the names away.
        self.linked = loose.join(named, "transaction_id", "left_semi").checkpoint(eager=True)

    @staticmethod
    def _is_loose() -> Column:
        return F.col("customer_id").isNull() & F.col("transaction_id").isNotNull()

    def mark(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a flag for those to erase; only rows without a customer are joined."""
        direct = names_customer(F.col("customer_id"), self.customer_id)
        if "malformed_line" in rows.columns:
            parts = F.split("malformed_line", ",")
            direct |= F.coalesce(F.exists(parts, lambda part: names_customer(part, self.customer_id)), F.lit(False))
        linked = self.linked.withColumn(GONE, F.lit(True))
        loose = rows.where(self._is_loose()).join(linked, "transaction_id", "left").withColumn(GONE, F.col(GONE).isNotNull())
        return rows.where(~self._is_loose()).withColumn(GONE, direct).unionByName(loose)


def erase_rows(wh: Warehouse, landed: DataFrame, customer_id: str, cleaned: str) -> DataFrame:
    """Erase a customer from the warehouse and from landed rows; returns a receipt.

    Landed rows are written anew to ``cleaned``, a folder for each landing
    file, and ``landed`` itself is not touched: once the receipt is there, its
    owner deletes it and rebuilds from ``cleaned``.  In the warehouse only those
    partitions are rewritten that hold rows of the customer.  A run that was
    stopped can be repeated, because ``landed`` still names the customer.

    The receipt has one row per landing file and per table: ``store``,
    ``rows_before``, ``rows_erased`` and ``rows_left``.
    """
    tables = {"staging": wh.staging(), "fact": wh.fact(), "quarantine": wh.quarantine()}
    archives = {f"{name}_archive": wh.archive(name) for name in ("staging", "fact")}
    tables |= {name: rows for name, rows in archives.items() if rows.inputFiles()}
    rows = CustomerRows([landed, *tables.values()], customer_id)
    marked = rows.mark(landed)
    stores = [marked.select(F.col("batch_file").alias("store"), GONE)]
    stores += [rows.mark(t).select(F.lit(name).alias("store"), GONE) for name, t in tables.items()]
    receipt = reduce(DataFrame.unionByName, stores).groupBy("store").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(GONE).alias("rows_erased")
    )
    receipt = receipt.withColumn("rows_left", F.col("rows_before") - F.col("rows_erased")).checkpoint(eager=True)
    kept = marked.where(~F.col(GONE)).select(*LANDED_SCHEMA.fieldNames())
    kept.hint("rebalance", "batch_file").write.partitionBy("batch_file").parquet(cleaned)
    for name in tables:
        wh.remove_rows(name, rows.mark, GONE)
    # An empty table has no row to count, but belongs on the receipt.
    names = wh.spark.createDataFrame([(name,) for name in tables], "store string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_erased", "rows_left")]
    return receipt.join(names, "store", "full").select("store", *counts)


def cleaned_rows(spark: SparkSession, cleaned: str) -> DataFrame:
    """The landed rows that ``erase_rows`` wrote."""
    return spark.read.schema(LANDED_SCHEMA).parquet(cleaned).select(*LANDED_SCHEMA.fieldNames())


def erase_customer(spark: SparkSession, tables_dir: str, customer_id: str = "CUST_7") -> DataFrame:
    """Erase one customer from landed rows, staging, fact and quarantine; returns the receipt."""
    wh = warehouse(spark, tables_dir, "erase")
    return erase_rows(wh, table(spark, tables_dir, "txn_feed"), customer_id, work_folder(spark, "cleaned"))


_NAMES = f"translate(regexp_replace(%s, '\\s', '', 'g'), '{WRITTEN}', '{READ_AS}') = 'cust_7'"
_STORES = """
  SELECT batch_file AS store, customer_id, transaction_id, malformed_line FROM txn_feed
  UNION ALL SELECT 'staging', customer_id, transaction_id, NULL FROM staged_txns
  UNION ALL SELECT 'fact', customer_id, transaction_id, NULL FROM fact_txns
  UNION ALL SELECT 'quarantine', customer_id, transaction_id, NULL FROM error_store
"""
# The receipt for CUST_7: every row is judged on its own, ids by a subquery.
ERASE_CUSTOMER_SQL = f"""
WITH s AS ({_STORES}),
e AS (
  SELECT store, coalesce({_NAMES % 'customer_id'}, false)
      OR coalesce(len(list_filter(string_split(malformed_line, ','), lambda part: {_NAMES % 'part'})) > 0, false)
      OR (customer_id IS NULL AND transaction_id IS NOT NULL
          AND transaction_id IN (SELECT transaction_id FROM s WHERE {_NAMES % 'customer_id'} AND transaction_id IS NOT NULL)) AS gone
  FROM s)
SELECT store, count(*) AS rows_before, count(*) FILTER (gone) AS rows_erased, count(*) FILTER (NOT gone) AS rows_left
FROM e GROUP BY store
"""
