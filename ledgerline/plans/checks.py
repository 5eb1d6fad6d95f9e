"""Jobs over landed rows and staging: conversion, change labels, the gate and quality rules.

Each job takes a session and the folder holding the input tables, and returns
a DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
the input tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.convert import conform_types as _conform
from ledgerline.functions.keys import with_key_count
from ledgerline.operators import gate, incremental, quality
from ledgerline.plans.inputs import table
from ledgerline.schema import MSG_AMOUNT, MSG_DUPLICATE, MSG_NULL, MSG_PRODUCT, TXN_COLUMNS


def _conformed_feed(spark, tables_dir) -> DataFrame:
    return _conform(table(spark, tables_dir, "txn_feed"))


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed text rows converted to table types, with the fields that failed."""
    return _conformed_feed(spark, tables_dir)


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row labelled insert, update or ignore against staging."""
    classified = incremental.classify_changes(
        _conformed_feed(spark, tables_dir), table(spark, tables_dir, "staged_txns")
    )
    return classified.select("batch_file", "transaction_id", "updated_at", "stored_updated_at", "change")


def incremental_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that are new or strictly newer than staging."""
    kept = incremental.incremental_filter(_conformed_feed(spark, tables_dir), table(spark, tables_dir, "staged_txns"))
    return kept.select("batch_file", *TXN_COLUMNS)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows that would insert, update or be ignored."""
    classified = incremental.classify_changes(
        _conformed_feed(spark, tables_dir), table(spark, tables_dir, "staged_txns")
    )
    return incremental.run_counts(classified)


def constraint_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file gated alone against the starting staging: accepted rows and failures."""
    return gate.gate_rows(_conformed_feed(spark, tables_dir), table(spark, tables_dir, "staged_txns"))


def file_rejection_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and outcome of the gate: row counts."""
    return gate.file_outcomes(_conformed_feed(spark, tables_dir), table(spark, tables_dir, "staged_txns"))


def _annotated(spark, tables_dir) -> DataFrame:
    return quality.annotate(table(spark, tables_dir, "staged_txns"), table(spark, tables_dir, "product_catalog"))


def dq_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or extra staging columns; no rows means the schema passes."""
    return quality.schema_report(spark, table(spark, tables_dir, "staged_txns"))


def dq_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row (well-formed, as text) whose transaction_id occurs more than once."""
    rows = table(spark, tables_dir, "txn_feed").where(F.col("malformed_line").isNull()).select(*TXN_COLUMNS)
    counted = with_key_count(rows, [], "transaction_id", "_copies")
    return counted.where("_copies > 1").select(*TXN_COLUMNS, F.lit(MSG_DUPLICATE).alias("error_message"))


def dq_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows missing any of id, customer, product, amount or date."""
    rows = quality.require_schema(table(spark, tables_dir, "staged_txns"))
    return rows.where(quality.incomplete(rows)).withColumn("error_message", F.lit(MSG_NULL))


def dq_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose amount is zero or negative."""
    rows = quality.require_schema(table(spark, tables_dir, "staged_txns"))
    return rows.where(F.col("amount") <= 0).withColumn("error_message", F.lit(MSG_AMOUNT))


def dq_referential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose product_id matches no catalog product exactly."""
    rows = quality.require_schema(table(spark, tables_dir, "staged_txns"))
    known = quality.known_products(table(spark, tables_dir, "product_catalog"))
    return rows.join(known, "product_id", "left_anti").select(*TXN_COLUMNS, F.lit(MSG_PRODUCT).alias("error_message"))


def dq_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rule failures of staging, one row per staged row and failed rule."""
    return quality.error_rows(_annotated(spark, tables_dir))


def dq_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose id appears in no error row."""
    return quality.valid_rows(_annotated(spark, tables_dir))


def dq_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and error rows of staging in one frame, tagged by ``outcome``."""
    return quality.split(_annotated(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows passing every rule, and the number of rule failures; writes nothing."""
    return quality.report(_annotated(spark, tables_dir))


# Conversion of landed text, as plain SQL.
CONFORMED_FEED_SQL = r"""
SELECT batch_file,
       CASE WHEN length(transaction_id) <= 50 THEN transaction_id END AS transaction_id,
       CASE WHEN length(customer_id) <= 50 THEN customer_id END AS customer_id,
       CASE WHEN length(product_id) <= 50 THEN product_id END AS product_id,
       CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(amount) AS DECIMAL(10,2)) END AS amount,
       CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date,
       CASE WHEN length(status) <= 20 THEN status END AS status,
       CASE WHEN regexp_full_match(updated_at,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(updated_at, '[+-][0-9]{2}:[0-9]{2}$')
                               THEN replace(updated_at, 'T', ' ')
                               ELSE replace(updated_at, 'T', ' ') || '+00:00' END AS TIMESTAMPTZ)
            END AS updated_at,
       transaction_id AS raw_transaction_id, customer_id AS raw_customer_id,
       product_id AS raw_product_id, amount AS raw_amount, transaction_date AS raw_transaction_date,
       status AS raw_status, updated_at AS raw_updated_at,
       malformed_line IS NOT NULL AS malformed
FROM txn_feed
"""

CONFORM_TYPES_SQL = f"""
WITH c AS ({CONFORMED_FEED_SQL})
SELECT batch_file, transaction_id, customer_id, product_id, amount, transaction_date, status, updated_at,
       list_filter([
         CASE WHEN raw_transaction_id IS NOT NULL AND transaction_id IS NULL THEN 'transaction_id' END,
         CASE WHEN raw_customer_id IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END,
         CASE WHEN raw_product_id IS NOT NULL AND product_id IS NULL THEN 'product_id' END,
         CASE WHEN raw_amount IS NOT NULL AND amount IS NULL THEN 'amount' END,
         CASE WHEN raw_transaction_date IS NOT NULL AND transaction_date IS NULL THEN 'transaction_date' END,
         CASE WHEN raw_status IS NOT NULL AND status IS NULL THEN 'status' END,
         CASE WHEN raw_updated_at IS NOT NULL AND updated_at IS NULL THEN 'updated_at' END
       ], lambda x: x IS NOT NULL) AS bad_fields,
       malformed
FROM c
"""

CLASSIFY_CHANGES_SQL = f"""
WITH c AS ({CONFORMED_FEED_SQL})
SELECT c.batch_file, c.transaction_id, c.updated_at, s.updated_at AS stored_updated_at,
       CASE WHEN s.transaction_id IS NULL THEN 'insert'
            WHEN c.updated_at > s.updated_at THEN 'update'
            ELSE 'ignore' END AS change
FROM c LEFT JOIN staged_txns s ON s.transaction_id = c.transaction_id
WHERE NOT c.malformed
"""

INCREMENTAL_FILTER_SQL = f"""
WITH c AS ({CONFORMED_FEED_SQL})
SELECT batch_file, transaction_id, customer_id, product_id, amount, transaction_date, status, updated_at
FROM c
WHERE NOT malformed
  AND (transaction_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM staged_txns s WHERE s.transaction_id = c.transaction_id)
       OR EXISTS (SELECT 1 FROM staged_txns s
                  WHERE s.transaction_id = c.transaction_id AND c.updated_at > s.updated_at))
"""

RUN_COUNTS_SQL = f"""
WITH l AS ({CLASSIFY_CHANGES_SQL})
SELECT batch_file, count(*)::BIGINT AS compared_rows,
       count(*) FILTER (WHERE change = 'insert')::BIGINT AS inserts,
       count(*) FILTER (WHERE change = 'update')::BIGINT AS updates,
       count(*) FILTER (WHERE change = 'ignore')::BIGINT AS ignores
FROM l GROUP BY batch_file
"""

# The gate, stated with scalar subqueries instead of windows.
GATED_SQL = f"""
WITH c AS ({CONFORMED_FEED_SQL}),
e AS (
  SELECT c.* FROM c
  WHERE NOT malformed AND (
        transaction_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM staged_txns s WHERE s.transaction_id = c.transaction_id)
     OR EXISTS (SELECT 1 FROM staged_txns s WHERE s.transaction_id = c.transaction_id
                AND c.updated_at > s.updated_at)
     OR (raw_updated_at IS NOT NULL AND updated_at IS NULL))
),
k AS (
  SELECT batch_file, transaction_id, count(*) AS copies FROM e GROUP BY ALL
),
f AS (
  SELECT e.*,
         (SELECT k.copies FROM k WHERE k.batch_file = e.batch_file
            AND k.transaction_id IS NOT DISTINCT FROM e.transaction_id) > 1 AS dup,
         (raw_transaction_id IS NULL OR raw_customer_id IS NULL OR raw_product_id IS NULL
          OR raw_amount IS NULL OR raw_transaction_date IS NULL) AS empty_required,
         ((raw_transaction_id IS NOT NULL AND transaction_id IS NULL)
          OR (raw_customer_id IS NOT NULL AND customer_id IS NULL)
          OR (raw_product_id IS NOT NULL AND product_id IS NULL)
          OR (raw_amount IS NOT NULL AND amount IS NULL)
          OR (raw_transaction_date IS NOT NULL AND transaction_date IS NULL)
          OR (raw_status IS NOT NULL AND status IS NULL)
          OR (raw_updated_at IS NOT NULL AND updated_at IS NULL)
          OR status IS NULL OR updated_at IS NULL) AS bad
  FROM e
)
SELECT batch_file, transaction_id, customer_id, product_id, amount, transaction_date, status, updated_at,
       NULL::VARCHAR AS error_message FROM f WHERE NOT dup AND NOT empty_required AND NOT bad
UNION ALL
SELECT batch_file, transaction_id, customer_id, product_id, amount, transaction_date, status, updated_at,
       'Duplicate transaction_id' FROM f WHERE dup
UNION ALL
SELECT batch_file, transaction_id, customer_id, product_id, amount, transaction_date, status, updated_at,
       'Null value in required fields' FROM f WHERE empty_required
UNION ALL
SELECT batch_file, transaction_id, customer_id, product_id, amount, transaction_date, status, updated_at,
       'Staging constraint violation' FROM f WHERE NOT dup AND NOT empty_required AND bad
UNION ALL
SELECT batch_file, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'Staging constraint violation'
FROM c WHERE malformed
"""

CONSTRAINT_GATE_SQL = GATED_SQL

FILE_REJECTION_RATES_SQL = f"""
WITH g AS ({GATED_SQL}),
o AS (
  SELECT batch_file, coalesce(error_message, 'accepted') AS outcome FROM g
  UNION ALL
  SELECT c.batch_file, 'ignored' FROM ({CONFORMED_FEED_SQL}) c
  JOIN staged_txns s ON s.transaction_id = c.transaction_id
  WHERE NOT c.malformed AND NOT (c.updated_at IS NOT NULL AND c.updated_at > s.updated_at)
    AND NOT (c.raw_updated_at IS NOT NULL AND c.updated_at IS NULL)
)
SELECT batch_file, outcome, count(*)::BIGINT AS rows FROM o GROUP BY ALL
"""

DQ_UNIQUENESS_SQL = """
SELECT f.transaction_id, f.customer_id, f.product_id, f.amount, f.transaction_date, f.status, f.updated_at,
       'Duplicate transaction_id' AS error_message
FROM txn_feed f
WHERE f.malformed_line IS NULL
  AND (SELECT count(*) FROM txn_feed g
       WHERE g.malformed_line IS NULL AND g.transaction_id IS NOT DISTINCT FROM f.transaction_id) > 1
"""

_STAGED = "transaction_id, customer_id, product_id, amount, transaction_date, status, updated_at"

DQ_COMPLETENESS_SQL = f"""
SELECT {_STAGED}, 'Null value in required fields' AS error_message FROM staged_txns
WHERE transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR amount IS NULL
   OR transaction_date IS NULL
"""

DQ_AMOUNT_SQL = f"""
SELECT {_STAGED}, 'Amount must be greater than 0' AS error_message FROM staged_txns WHERE amount <= 0
"""

DQ_REFERENTIAL_SQL = f"""
SELECT {_STAGED}, 'Invalid product_id' AS error_message FROM staged_txns s
WHERE s.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = s.product_id)
"""

DQ_ERROR_ROWS_SQL = f"""
SELECT {_STAGED}, 'Duplicate transaction_id' AS error_message FROM staged_txns s
WHERE (SELECT count(*) FROM staged_txns t WHERE t.transaction_id IS NOT DISTINCT FROM s.transaction_id) > 1
UNION ALL {DQ_COMPLETENESS_SQL}
UNION ALL {DQ_AMOUNT_SQL}
UNION ALL {DQ_REFERENTIAL_SQL}
"""

DQ_VALID_ROWS_SQL = f"""
SELECT {_STAGED} FROM staged_txns s
WHERE NOT EXISTS (SELECT 1 FROM ({DQ_ERROR_ROWS_SQL}) e
                  WHERE e.transaction_id IS NOT DISTINCT FROM s.transaction_id)
"""

DQ_SPLIT_SQL = f"""
SELECT {_STAGED}, NULL::VARCHAR AS error_message, 'valid' AS outcome FROM ({DQ_VALID_ROWS_SQL})
UNION ALL
SELECT {_STAGED}, error_message, 'invalid' AS outcome FROM ({DQ_ERROR_ROWS_SQL})
"""

QUALITY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM ({DQ_VALID_ROWS_SQL}))::BIGINT AS valid_rows,
       (SELECT count(*) FROM ({DQ_ERROR_ROWS_SQL}))::BIGINT AS error_count
"""
