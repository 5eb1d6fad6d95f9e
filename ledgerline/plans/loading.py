"""Jobs that write warehouse tables: the three merges and the scheduled runs.

Each job copies the given staging, fact and quarantine tables into a new
warehouse folder under the shared checkpoint folder, runs the step there on
disk, and returns the tables as read back afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.convert import conform_types
from ledgerline.operators import gate, quality
from ledgerline.operators.merge import newer_than_stored, quarantine_additions
from ledgerline.operators.views import current_rows
from ledgerline.plans import runs
from ledgerline.plans.checks import DQ_ERROR_ROWS_SQL, DQ_VALID_ROWS_SQL
from ledgerline.plans.inputs import empty_warehouse, landing, table, warehouse
from ledgerline.plans.reports import monthly_totals
from ledgerline.schema import QUARANTINE_SCHEMA, SUM_TYPE, TXN_COLUMNS
from ledgerline.sources.landing import Landing
from ledgerline.sources.tables import Warehouse

# Instant used as the run time when a caller gives none: after the last landing day.
DEFAULT_AS_OF = "2026-07-01 00:00:00"


def staging_upsert(spark: SparkSession, tables_dir: str, batch_file: str | None = None) -> DataFrame:
    """Merge the accepted rows of one landed file (default: the greatest name) into staging."""
    feed = table(spark, tables_dir, "txn_feed")
    if batch_file is None:
        batch_file = feed.agg(F.max("batch_file")).first()[0]
    wh = warehouse(spark, tables_dir, "staging-upsert", with_fact=False)
    conformed = conform_types(feed.where(F.col("batch_file") == F.lit(batch_file)))
    gated = gate.gate_rows(conformed, wh.staging()).checkpoint(eager=True)
    wh.merge_staging(gated.where(F.col("error_message").isNull()).select(*TXN_COLUMNS))
    return wh.staging()


def fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the valid staged rows into fact on (transaction_id, transaction_date)."""
    wh = warehouse(spark, tables_dir, "fact-upsert")
    annotated = quality.annotate(wh.staging(), table(spark, tables_dir, "product_catalog"))
    wh.merge_fact(quality.valid_rows(annotated))
    return wh.fact()


def quarantine_insert_ignore(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add staging's error rows to quarantine; a stored pair keeps its first payload."""
    wh = warehouse(spark, tables_dir, "quarantine-insert", with_fact=False)
    annotated = quality.annotate(wh.staging(), table(spark, tables_dir, "product_catalog"))
    wh.append_quarantine(quarantine_additions(quality.error_rows(annotated), wh.quarantine(), as_of))
    return wh.quarantine().select(*[c for c in QUARANTINE_SCHEMA.fieldNames() if c != "error_id"])


def ingest_latest_file(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bring the newest landing file into staging; returns staging afterwards."""
    wh = warehouse(spark, tables_dir, "ingest", with_fact=False)
    lnd = landing(spark, tables_dir)
    name = runs.latest_file(lnd.files)
    if name is not None:
        runs.ingest_file(wh, lnd, name, as_of)
    return wh.staging()


def load_warehouse(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Validate staging, add errors to quarantine, upsert fact; returns fact afterwards."""
    wh = warehouse(spark, tables_dir, "load")
    runs.load_warehouse(wh, table(spark, tables_dir, "product_catalog"), as_of)
    return wh.fact()


def run_daily(spark: SparkSession, tables_dir: str, lnd: Landing, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A daily run over the given landed batches; returns the three tables, tagged."""
    wh = warehouse(spark, tables_dir, "daily")
    runs.daily_run(wh, lnd, table(spark, tables_dir, "product_catalog"), as_of)
    return wh.tables()


def daily_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ingest the newest landing file, then load; returns staging, fact and quarantine."""
    return run_daily(spark, tables_dir, landing(spark, tables_dir), as_of)


def backfill_landing_files(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply every landing file in name order, each as ingest then load."""
    wh = warehouse(spark, tables_dir, "backfill")
    runs.backfill(wh, landing(spark, tables_dir), table(spark, tables_dir, "product_catalog"), as_of)
    return wh.tables()


def rebuild_staging_from_landing(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replay every landing file into an empty staging table; returns staging."""
    wh = empty_warehouse(spark, "rebuild")
    runs.rebuild_staging(wh, landing(spark, tables_dir), as_of)
    return wh.staging()


def recover_interrupted_load(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A load stopped after its quarantine write, then rerun in full; returns fact and quarantine."""
    wh = warehouse(spark, tables_dir, "recover")
    catalog = table(spark, tables_dir, "product_catalog")
    runs.load_quarantine(wh, runs.validate(wh, catalog), as_of)
    runs.load_warehouse(wh, catalog, as_of)
    return wh.tables().where(F.col("table_name") != "staging")


def impact_of_run(wh: Warehouse, lnd: Landing, catalog: DataFrame, as_of) -> DataFrame:
    """Run a day on ``wh``; monthly transactions and amounts per status before and after it."""

    def totals(when: str) -> DataFrame:
        found = monthly_totals(current_rows(wh.fact(), ("transaction_date", "status", "amount")))
        both = [
            (F.col(c) if when == w else F.lit(0)).alias(f"{name}_{w}")
            for w in ("before", "after")
            for c, name in (("transactions", "transactions"), ("total_amount", "amount"))
        ]
        return found.select("txn_month", "status", *both)

    before = totals("before").checkpoint(eager=True)  # the run replaces the files it was read from
    runs.daily_run(wh, lnd, catalog, as_of)
    sums = [
        F.sum(f"{name}_{w}").cast(kind).alias(f"{name}_{w}")
        for w in ("before", "after")
        for name, kind in (("transactions", "bigint"), ("amount", SUM_TYPE))
    ]
    return before.unionByName(totals("after")).groupBy("txn_month", "status").agg(*sums)


def run_impact_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What a daily run changed in the monthly totals of fact."""
    wh = warehouse(spark, tables_dir, "impact")
    return impact_of_run(wh, landing(spark, tables_dir), table(spark, tables_dir, "product_catalog"), as_of)


def release_held(wh: Warehouse, catalog: DataFrame, as_of) -> DataFrame:
    """Load, add the well-formed products that staging uses and ``catalog`` lacks, and load again.

    Returns the fact rows that the second load inserted or replaced.  The
    larger catalog is written to ``products`` under the warehouse folder.
    """
    runs.load_warehouse(wh, catalog, as_of)
    catalog = catalog.select("product_id", "product_name")
    used = wh.staging().where(F.col("product_id").rlike("\\AP[0-9]{3,}\\z")).select("product_id").distinct()
    added = used.join(catalog, "product_id", "left_anti").withColumn("product_name", F.col("product_id"))
    path = f"{wh.root}/products"
    catalog.unionByName(added).write.parquet(path)
    larger = wh.spark.read.parquet(path)
    keys = ["transaction_id", "transaction_date"]
    valid = quality.valid_rows(runs.validate(wh, larger))
    released = newer_than_stored(valid, wh.fact(), keys).select(*keys).checkpoint(eager=True)
    runs.load_warehouse(wh, larger, as_of)
    return wh.fact().join(released, keys, "left_semi").select(*TXN_COLUMNS)


def release_held_products(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transactions that reach fact once their missing products are in the catalog."""
    return release_held(warehouse(spark, tables_dir, "release"), table(spark, tables_dir, "product_catalog"), as_of)


class TableRewritten(RuntimeError):
    """Raised when a step that had nothing to do rewrote a table's files."""


def _snapshot(wh) -> dict[str, tuple[int, frozenset]]:
    """Row count and data files of each table (file names only reach the driver)."""
    out = {}
    for name, df in (("staging", wh.staging()), ("fact", wh.fact()), ("quarantine", wh.quarantine())):
        out[name] = (df.count(), frozenset(df.inputFiles()))
    return out


def empty_input_noop(spark: SparkSession, tables_dir: str, lnd: Landing, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A daily run whose newest file has no rows, then one more load, over a loaded warehouse.

    The warehouse first receives one load, as the previous run would have
    left it.  Then the empty file gives an empty delta (no staging write), and
    both loads find every error pair stored and no newer valid row (no
    quarantine or fact write).  Returns rows before and after per table and
    raises ``TableRewritten`` if any table's files changed.
    """
    wh = warehouse(spark, tables_dir, "noop")
    catalog = table(spark, tables_dir, "product_catalog")
    runs.load_warehouse(wh, catalog, as_of)
    before = _snapshot(wh)
    runs.daily_run(wh, lnd, catalog, as_of)
    runs.load_warehouse(wh, catalog, as_of)
    after = _snapshot(wh)
    changed = [t for t in before if before[t][1] != after[t][1]]
    if changed:
        raise TableRewritten(f"tables rewritten by a run with nothing to do: {changed}")
    rows = [(t, before[t][0], after[t][0]) for t in before]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def create_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Register a warehouse in the catalog, run one load through it, and count by SQL.

    The tables get their own namespace prefix so that repeated runs in one
    session never point an existing name at another folder.  Returns per
    registered table: its name and row count, read by SQL after the load.
    """
    from ledgerline.sources.catalog import refresh_tables, register_tables

    wh = warehouse(spark, tables_dir, "catalog")
    prefix = "w" + wh.root.rsplit("-", 1)[-1] + "_"
    names = register_tables(spark, wh, f"{tables_dir.rstrip('/')}/product_catalog.parquet", prefix)
    runs.load_warehouse(wh, spark.table(names["products"]), as_of)
    refresh_tables(spark, names)
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in names.values()
    )
    return spark.sql(counts)


# --- the merges as plain SQL over the input tables ---------------------------

_COLS = "transaction_id, customer_id, product_id, amount, transaction_date, status, updated_at"

# Stored rows that no valid row replaces, plus valid rows that are new or strictly newer.
FACT_UPSERT_SQL = f"""
WITH v AS ({DQ_VALID_ROWS_SQL})
SELECT {_COLS} FROM fact_txns f
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.transaction_id = f.transaction_id
                    AND v.transaction_date = f.transaction_date AND v.updated_at > f.updated_at)
UNION ALL
SELECT {_COLS} FROM v
WHERE NOT EXISTS (SELECT 1 FROM fact_txns f WHERE f.transaction_id = v.transaction_id
                    AND f.transaction_date = v.transaction_date AND f.updated_at >= v.updated_at)
"""

LOAD_WAREHOUSE_SQL = FACT_UPSERT_SQL

# Stored entries unchanged, plus one entry per unseen pair: the earliest payload.
QUARANTINE_INSERT_IGNORE_SQL = f"""
WITH e AS ({DQ_ERROR_ROWS_SQL}),
fresh AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (
             PARTITION BY transaction_id, error_message
             ORDER BY updated_at NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
                      amount NULLS FIRST, transaction_date NULLS FIRST, status NULLS FIRST) AS rn
    FROM e
    WHERE NOT EXISTS (SELECT 1 FROM error_store s
                      WHERE s.transaction_id IS NOT DISTINCT FROM e.transaction_id
                        AND s.error_message = e.error_message))
  WHERE rn = 1)
SELECT {_COLS}, error_message, error_timestamp FROM error_store
UNION ALL
SELECT {_COLS}, error_message, TIMESTAMPTZ '{DEFAULT_AS_OF}+00' AS error_timestamp FROM fresh
"""
