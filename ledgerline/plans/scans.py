"""Scans and sinks: staging and catalog reads, the month-partitioned fact store,
change extraction, and landing-file checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.plans.inputs import table
from ledgerline.schema import FACT_PARTITION, SUM_TYPE, TXN_COLUMNS, TXN_SCHEMA
from ledgerline.functions.convert import utc_instant
from ledgerline.session import use_utc, work_folder
from ledgerline.sources.landing import header_ok, latest_file
from ledgerline.sources.tables import FACT_STORED, Warehouse, read_or_empty


def staging_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row with the typed schema; an absent table reads as empty."""
    use_utc(spark)
    return read_or_empty(spark, f"{tables_dir.rstrip('/')}/staged_txns.parquet", TXN_SCHEMA).select(*TXN_COLUMNS)


def key_version_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and stored version of each staged row; only two columns reach the scan."""
    return staging_scan(spark, tables_dir).select("transaction_id", "updated_at")


def product_key_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct product ids that referential validation accepts, as stored."""
    return quality.known_products(table(spark, tables_dir, "product_catalog"))


def staging_changes_since(spark: SparkSession, tables_dir: str, since="2024-07-01 00:00:00") -> DataFrame:
    """Staged rows whose version is strictly later than ``since`` (pushed to the scan)."""
    return table(spark, tables_dir, "staged_txns").where(F.col("updated_at") > utc_instant(since)).select(*TXN_COLUMNS)


def _month_store(spark, tables_dir, name, start_date=None, end_date=None) -> Warehouse:
    """The fact table stored by calendar month in a new folder of the shared work area.

    With dates, only the months from the first to the last are read and stored.
    """
    use_utc(spark)
    fact = table(spark, tables_dir, "fact_txns")
    if start_date is not None:
        day = lambda value: F.lit(date.fromisoformat(str(value)))
        fact = fact.where(F.col("transaction_date").between(F.trunc(day(start_date), "month"), F.last_day(day(end_date))))
    return Warehouse(spark, work_folder(spark, name)).adopt(spark.createDataFrame([], TXN_SCHEMA), fact)


def month_partitioned_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store fact by month of transaction date, then report each stored month from disk."""
    wh = _month_store(spark, tables_dir, "fact-by-month")
    stored = read_or_empty(spark, wh.fact_path, FACT_STORED)
    return stored.groupBy(F.col(FACT_PARTITION).alias("transaction_month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast(SUM_TYPE).alias("amount_total")
    )


def fact_date_range(
    spark: SparkSession, tables_dir: str, start_date="2024-03-01", end_date="2024-05-31"
) -> DataFrame:
    """Fact rows dated within [start_date, end_date]; only those months are read."""
    return _month_store(spark, tables_dir, "fact-range", start_date, end_date).fact_range(start_date, end_date)


def fact_changes_since(
    spark: SparkSession, tables_dir: str, since="2024-07-01 00:00:00", from_date=None, to_date=None
) -> DataFrame:
    """Fact rows with a version strictly later than ``since``, optionally within a date range.

    With a range, the read goes through the month-partitioned store so only
    months that can hold the rows are touched.
    """
    if from_date is None and to_date is None:
        rows = table(spark, tables_dir, "fact_txns").select(*TXN_COLUMNS)
    else:
        dates = from_date or "0001-01-01", to_date or "9999-12-31"
        rows = _month_store(spark, tables_dir, "fact-changes", *dates).fact_range(*dates)
    return rows.where(F.col("updated_at") > utc_instant(since))


def fact_by_customer(spark: SparkSession, tables_dir: str, customer_id: str = "CUST_7") -> DataFrame:
    """Every fact row of one customer, compared exactly; the filter reaches the scan."""
    return table(spark, tables_dir, "fact_txns").where(F.col("customer_id") == F.lit(customer_id)).select(*TXN_COLUMNS)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows appended to staged rows by column name, keeping repeats."""
    from ledgerline.operators.sampling import union_batches as _union

    return _union(table(spark, tables_dir, "staged_txns"), table(spark, tables_dir, "fact_txns")).select(*TXN_COLUMNS)


def latest_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing file whose name sorts last and its number of landed rows."""
    files = table(spark, tables_dir, "landing_files")
    name = latest_file(files)
    schema = "file_name string, data_rows bigint"
    if name is None:
        return spark.createDataFrame([], schema)
    rows = table(spark, tables_dir, "txn_feed").where(F.col("batch_file") == F.lit(name))
    return rows.agg(F.count(F.lit(1)).alias("data_rows")).select(F.lit(name).alias("file_name"), "data_rows")


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: data rows, malformed rows, header check, and late arrival.

    A file arrived late when some file with a greater name has an earlier
    modification time.  Names start with their date, so the suffix minimum
    is taken in two levels: within a month of names (a window per month) and
    over later months (a window over one row per month, bounded by the calendar).
    """
    files = table(spark, tables_dir, "landing_files").withColumn("_month", F.substring("file_name", 1, 26))
    counts = table(spark, tables_dir, "txn_feed").groupBy(F.col("batch_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if(F.col("malformed_line").isNotNull()).alias("malformed_rows")
    )
    later_in_month = Window.partitionBy("_month").orderBy(F.col("file_name").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_months = Window.orderBy(F.col("_month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    months = (
        files.groupBy("_month")
        .agg(F.min("modified_at").alias("_month_min"))
        .select("_month", F.min("_month_min").over(later_months).alias("_after_month"))
    )
    flagged = files.withColumn("_in_month", F.min("modified_at").over(later_in_month)).join(
        F.broadcast(months), "_month"
    )
    later_min = F.least("_in_month", "_after_month")
    return flagged.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("malformed_rows", F.lit(0)).cast("bigint").alias("malformed_rows"),
        header_ok(F.col("header")).alias("header_ok"),
        F.coalesce(later_min < F.col("modified_at"), F.lit(False)).alias("arrived_late"),
    )


_STAGED = "transaction_id, customer_id, product_id, amount, transaction_date, status, updated_at"

STAGING_SCAN_SQL = f"SELECT {_STAGED} FROM staged_txns"
KEY_VERSION_SCAN_SQL = "SELECT transaction_id, updated_at FROM staged_txns"
PRODUCT_KEY_SCAN_SQL = "SELECT DISTINCT product_id FROM product_catalog"
STAGING_CHANGES_SINCE_SQL = f"SELECT {_STAGED} FROM staged_txns WHERE updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'"
FACT_CHANGES_SINCE_SQL = f"SELECT {_STAGED} FROM fact_txns WHERE updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'"
FACT_DATE_RANGE_SQL = f"SELECT {_STAGED} FROM fact_txns WHERE transaction_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'"
FACT_BY_CUSTOMER_SQL = f"SELECT {_STAGED} FROM fact_txns WHERE customer_id = 'CUST_7'"
UNION_BATCHES_SQL = f"SELECT {_STAGED} FROM staged_txns UNION ALL SELECT {_STAGED} FROM fact_txns"
MONTH_PARTITIONED_SINK_SQL = """
SELECT date_trunc('month', transaction_date)::DATE AS transaction_month, count(*)::BIGINT AS row_count,
       sum(amount)::DECIMAL(20,2) AS amount_total
FROM fact_txns GROUP BY 1
"""
LATEST_FILE_SCAN_SQL = """
SELECT l.file_name, (SELECT count(*) FROM txn_feed f WHERE f.batch_file = l.file_name)::BIGINT AS data_rows
FROM landing_files l WHERE l.file_name = (SELECT max(file_name) FROM landing_files)
"""
LANDING_FILE_INVENTORY_SQL = """
SELECT l.file_name,
       (SELECT count(*) FROM txn_feed f WHERE f.batch_file = l.file_name)::BIGINT AS data_rows,
       (SELECT count(*) FROM txn_feed f WHERE f.batch_file = l.file_name AND f.malformed_line IS NOT NULL)::BIGINT
         AS malformed_rows,
       l.header = 'transaction_id,customer_id,product_id,amount,transaction_date,status,updated_at' AS header_ok,
       EXISTS (SELECT 1 FROM landing_files m WHERE m.file_name > l.file_name AND m.modified_at < l.modified_at)
         AS arrived_late
FROM landing_files l
"""
