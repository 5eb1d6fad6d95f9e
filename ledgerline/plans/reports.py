"""Reports over the warehouse tables and the landed rows.

Fact reports work on the current view (one row per transaction: the newest
version).  Each ``*_SQL`` constant states a report in plain SQL over the input
tables, for comparison in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.convert import conform_types
from ledgerline.operators import quality
from ledgerline.operators.views import current_rows, superseded_rows
from ledgerline.plans.checks import CONFORMED_FEED_SQL, DQ_VALID_ROWS_SQL
from ledgerline.plans.inputs import table
from ledgerline.schema import SUM_TYPE, TXN_COLUMNS

#: Landed rows that a task follows through their versions, about.
HISTORY_ROWS = 250_000


def _sum_where(cond) -> F.Column:
    """Exact sum of amount where ``cond`` holds; 0.00 over no rows."""
    return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast(SUM_TYPE)


def _current(spark, tables_dir, columns=TXN_COLUMNS) -> DataFrame:
    """The current fact view, carrying only ``columns`` through its shuffle."""
    return current_rows(table(spark, tables_dir, "fact_txns"), columns)


# --- transforms ---------------------------------------------------------------


def monthly_totals(current: DataFrame) -> DataFrame:
    return current.groupBy(F.trunc("transaction_date", "month").alias("txn_month"), "status").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(SUM_TYPE).alias("total_amount")
    )


# Columns of the current view that per-customer totals read.
CUSTOMER_TOTAL_INPUTS = ("customer_id", "status", "amount")


def customer_totals_of(current: DataFrame) -> DataFrame:
    return current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum_where(F.col("status") == "completed").alias("completed_amount"),
        _sum_where(F.col("status") == "refunded").alias("refunded_amount"),
    )


def top_k(totals: DataFrame, k: int) -> DataFrame:
    """The k greatest completed amounts, ties by customer id; a top-k, not a global sort."""
    best = totals.orderBy(F.col("completed_amount").desc(), F.col("customer_id").asc()).limit(k)
    order = Window.orderBy(F.col("completed_amount").desc(), F.col("customer_id").asc())
    return best.select(F.row_number().over(order).alias("rank"), "customer_id", "completed_amount")


# --- jobs -----------------------------------------------------------------------


def fact_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per transaction: the newest version, later date on a tie."""
    return _current(spark, tables_dir)


def superseded_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows hidden by the current view."""
    return superseded_rows(table(spark, tables_dir, "fact_txns"))


def monthly_fact_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of transaction date and status: current transactions and their amount."""
    return monthly_totals(_current(spark, tables_dir, ("transaction_date", "status", "amount")))


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: current transactions, completed and refunded amounts."""
    return customer_totals_of(_current(spark, tables_dir, CUSTOMER_TOTAL_INPUTS))


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the largest completed amount."""
    return top_k(customer_totals_of(_current(spark, tables_dir, CUSTOMER_TOTAL_INPUTS)), k)


def product_sales_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: current transactions, completed amount and the catalog name if known."""
    sales = _current(spark, tables_dir, ("product_id", "status", "amount")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum_where(F.col("status") == "completed").alias("completed_amount"),
    )
    names = table(spark, tables_dir, "product_catalog").select("product_id", "product_name")
    return sales.join(names, "product_id", "left").select(
        "product_id", "product_name", "transactions", "completed_amount"
    )


def refund_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: the share of current transactions that are refunded."""
    per = _current(spark, tables_dir, ("product_id", "status")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("status") == "refunded").alias("refunded"),
    )
    return per.withColumn("refund_rate", F.col("refunded") / F.col("transactions"))


def customer_latest_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: latest date and version of their current transactions, and how many."""
    current = _current(spark, tables_dir, ("customer_id", "transaction_date", "updated_at"))
    return current.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_date"),
        F.max("updated_at").alias("last_version"),
        F.count(F.lit(1)).alias("transactions"),
    )


def approx_distinct_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per month: estimated distinct customers (HyperLogLog++, relative sd ``rsd``), exact count.

    At ``rsd`` 0.01 a 5% error is five standard deviations away.
    """
    current = _current(spark, tables_dir, ("transaction_date", "customer_id"))
    return current.groupBy(F.trunc("transaction_date", "month").alias("txn_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.count(F.lit(1)).alias("transactions"),
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per stored status: amount quantiles at 0.5, 0.9, 0.99 (rank error 1/accuracy) and the row count.

    Greenwald-Khanna summaries merge partially per task, so a status holding
    most rows never funnels whole through one task.
    """
    staged = table(spark, tables_dir, "staged_txns")
    per = staged.groupBy("status").agg(
        F.percentile_approx("amount", QUANTILES, accuracy).alias("_q"), F.count(F.lit(1)).alias("rows")
    )
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return per.select(
        "status", F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("amount"))).alias("_z"), "rows"
    ).select("status", F.col("_z.p").alias("p"), F.col("_z.amount").alias("amount"), "rows")


def heavy_hitter_customers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Customers owning at least ``share`` of all landed rows with a customer id.

    Counts are exact: a partially aggregated count per customer is as cheap as
    a sketch here, since each task sends one row per customer it saw.
    """
    rows = table(spark, tables_dir, "txn_feed").where(F.col("customer_id").isNotNull())
    per = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = per.agg(F.sum("est_rows").alias("_total")).withColumn("_k", F.lit(1))
    return (
        per.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("est_rows") >= F.lit(share) * F.col("_total"))
        .select("customer_id", "est_rows")
    )


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged product ids unknown to the catalog, their row counts, and whether
    trimming white space and upper-casing would make them known."""
    staged = table(spark, tables_dir, "staged_txns")
    known = quality.known_products(table(spark, tables_dir, "product_catalog"))
    per = staged.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    unknown = per.join(known, "product_id", "left_anti")
    normal = F.upper(F.regexp_replace("product_id", r"^\s+|\s+$", ""))
    fixes = known.select(F.col("product_id").alias("_fixed"), F.lit(True).alias("_ok"))
    return (
        unknown.withColumn("_fixed", normal)
        .join(fixes, "_fixed", "left")
        .select("product_id", "rows", F.coalesce("_ok", F.lit(False)).alias("fixable"))
    )


def repeated_quarantine_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(transaction_id, error_message) pairs stored more than once (NULL ids equal)."""
    return (
        table(spark, tables_dir, "error_store")
        .groupBy("transaction_id", "error_message")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("error_timestamp").alias("first_entry"),
            F.max("error_timestamp").alias("last_entry"),
        )
        .where("entries >= 2")
    )


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message and UTC month of entry: entries and distinct transactions."""
    return (
        table(spark, tables_dir, "error_store")
        .groupBy("error_message", F.trunc(F.to_date("error_timestamp"), "month").alias("error_month"))
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("transaction_id").alias("transactions"))
    )


def _valid_staged(spark, tables_dir) -> DataFrame:
    annotated = quality.annotate(table(spark, tables_dir, "staged_txns"), table(spark, tables_dir, "product_catalog"))
    return quality.valid_rows(annotated)


def stale_quarantine_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine entries whose transaction now sits in staging as a fully valid row."""
    valid = _valid_staged(spark, tables_dir).select("transaction_id", F.col("updated_at").alias("valid_version"))
    entries = table(spark, tables_dir, "error_store").where(F.col("transaction_id").isNotNull())
    return entries.join(valid, "transaction_id").select("error_id", "transaction_id", "error_message", "valid_version")


def staging_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged id: fact rows, whether fact is current / behind / missing, and validity."""
    staged = table(spark, tables_dir, "staged_txns")
    fact = table(spark, tables_dir, "fact_txns")
    annotated = quality.annotate(staged, table(spark, tables_dir, "product_catalog"))
    counts = fact.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n"))
    exact = fact.select("transaction_id", "transaction_date", "updated_at").distinct().withColumn("_same", F.lit(True))
    joined = annotated.join(counts, "transaction_id", "left").join(
        exact, ["transaction_id", "transaction_date", "updated_at"], "left"
    )
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    state = F.when(F.col("_same"), "current").when(n > 0, "behind").otherwise("missing")
    return joined.select(
        "transaction_id", n.alias("fact_rows"), state.alias("state"), (F.size("errors") == 0).alias("staged_valid")
    )


def _conform_keep(raw: DataFrame) -> DataFrame:
    """Conformed rows that keep the landed status and id text alongside."""
    from ledgerline.functions.convert import converters

    conv = converters()
    return raw.select(
        "batch_file",
        *[conv[c](F.col(c)).alias(c) for c in TXN_COLUMNS],
        "raw_status",
        "raw_id",
        F.col("malformed_line").isNotNull().alias("malformed"),
    )


def landing_vs_staging_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose newest landed version is later than staging's (or absent there)."""
    feed = conform_types(table(spark, tables_dir, "txn_feed")).where(
        F.col("transaction_id").isNotNull() & F.col("updated_at").isNotNull()
    )
    landed = feed.groupBy("transaction_id").agg(F.max("updated_at").alias("landed_version"))
    staged = table(spark, tables_dir, "staged_txns").select(
        "transaction_id", F.col("updated_at").alias("staged_version")
    )
    return landed.join(staged, "transaction_id", "left").where(
        F.col("staged_version").isNull() | (F.col("landed_version") > F.col("staged_version"))
    )


def amendment_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction with two or more landed versions: first and last amount and status.

    The first and last rows are picked by partially aggregated ``max`` over
    structs (earliest / latest version first; ties to the greater file name,
    then a NULL amount or status, then the greater value), so a transaction
    with very many rows never lands whole in one task.
    """
    raw = table(spark, tables_dir, "txn_feed").withColumns(
        {"raw_status": F.col("status"), "raw_id": F.col("transaction_id")}
    )
    rows = _conform_keep(raw).where(F.col("transaction_id").isNotNull() & F.col("updated_at").isNotNull())
    micros = F.unix_micros("updated_at")
    ties = [
        F.col("batch_file"),
        F.col("amount").isNull(),
        F.col("amount"),
        F.col("raw_status").isNull(),
        F.col("raw_status"),
    ]
    picked = rows.groupBy("transaction_id").agg(
        F.max(F.struct((-micros).alias("v"), *ties)).alias("_first"),
        F.max(F.struct(micros.alias("v"), *ties)).alias("_last"),
    ).where("_first.v + _last.v > 0")
    return picked.select(
        "transaction_id",
        F.col("_first.amount").alias("first_amount"),
        F.col("_last.amount").alias("last_amount"),
        (F.col("_last.amount") - F.col("_first.amount")).cast("decimal(11,2)").alias("amount_delta"),
        F.col("_first.raw_status").alias("first_status"),
        F.col("_last.raw_status").alias("last_status"),
    )


def _distinct(column: str) -> F.Column:
    """Number of different values, NULLs left out, where a group's few rows are already in one task."""
    return F.size(F.collect_set(column)).cast("bigint")


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: landed rows, distinct versions, files, first/last version, statuses.

    The number of tasks grows with the feed, so that none has more to keep in
    memory when there are more rows.
    """
    feed = table(spark, tables_dir, "txn_feed")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), feed.count() // HISTORY_ROWS + 1)
    raw = feed.withColumns({"raw_status": F.col("status"), "raw_id": F.col("transaction_id")})
    rows = _conform_keep(raw).where(F.col("transaction_id").isNotNull())
    return rows.repartition(tasks, "transaction_id").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _distinct("updated_at").alias("versions"),
        _distinct("batch_file").alias("files"),
        F.min("updated_at").alias("first_version"),
        F.max("updated_at").alias("last_version"),
        _distinct("raw_status").alias("statuses"),
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the status of each transaction moved from one landed version to the next.

    The file whose name sorts first speaks for a version, and in it the least
    status.  Repeats of a version are merged before versions are put in order.
    """
    rows = conform_types(table(spark, tables_dir, "txn_feed")).where("transaction_id is not null and updated_at is not null")
    versions = rows.groupBy("transaction_id", F.col("updated_at").alias("to_version")).agg(
        F.min(F.struct("batch_file", F.col("status").isNull().alias("missing"), "status")).alias("_first")
    )
    earlier = Window.partitionBy("transaction_id").orderBy("to_version")
    return versions.select(
        "transaction_id",
        F.lag("to_version").over(earlier).alias("from_version"),
        "to_version",
        F.lag("_first.status").over(earlier).alias("from_status"),
        F.col("_first.status").alias("to_status"),
    ).where("from_version is not null")


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of a customer's first transaction: how many of them buy again, month by month."""
    current = _current(spark, tables_dir, ("customer_id", "transaction_date"))
    months = current.select("customer_id", F.trunc("transaction_date", "month").alias("month")).distinct()
    active = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    groups = active.groupBy("cohort_month", since).agg(F.count("*").alias("customers"))
    whole = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return groups.withColumn("cohort_customers", whole)


def file_date(batch_file) -> F.Column:
    """The date in a landing file name; NULL when there is none."""
    return F.try_to_date(F.regexp_extract(batch_file, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def monthly_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each month's transactions at the end of every landing month.

    A transaction counts with the newest version landed so far.  Only changes
    of that version are carried on: the new row adds to its month and the old
    one is taken off, so no transaction is repeated for every later month.
    """
    rows = conform_types(table(spark, tables_dir, "txn_feed")).dropna(subset=list(TXN_COLUMNS))
    rows = rows.withColumn("landed", F.trunc(file_date(F.col("batch_file")), "month")).where("landed is not null")
    newest_first = F.struct((-F.unix_micros("updated_at")).alias("v"), "batch_file", "amount", "transaction_date", "status")
    so_far = Window.partitionBy("transaction_id").orderBy("landed")
    known = rows.groupBy("transaction_id", "landed").agg(F.min(newest_first).alias("row"))
    known = known.withColumn("now", F.min("row").over(so_far)).withColumn("was", F.lag("now").over(so_far))
    moves = known.select("landed", F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("was").alias("row")))).alias("m"))
    changes = moves.where("m.row is not null").groupBy("landed", F.trunc("m.row.transaction_date", "month").alias("txn_month")).agg(
        F.sum("m.sign").alias("n"),
        F.sum(F.when(F.col("m.row.status") == "completed", F.col("m.row.amount") * F.col("m.sign")).otherwise(0)).alias("amount"),
    )
    # One row for each calendar month, so this side is small at any size of the feed.
    months = F.broadcast(changes.select(F.col("landed").alias("known_month")).distinct())
    totals = changes.join(months, F.col("landed") <= F.col("known_month")).groupBy("known_month", "txn_month")
    return totals.agg(F.sum("n").alias("transactions"), F.sum("amount").cast(SUM_TYPE).alias("completed_amount")).where("transactions > 0")


def late_transaction_rows(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Landed rows dated more than ``days`` before the day of their file."""
    raw = table(spark, tables_dir, "txn_feed").withColumns(
        {"raw_status": F.col("status"), "raw_id": F.col("transaction_id")}
    )
    rows = _conform_keep(raw).where(F.col("transaction_date").isNotNull())
    dated = rows.select(
        "batch_file",
        F.col("raw_id").alias("transaction_id"),
        "transaction_date",
        file_date(F.col("batch_file")).alias("file_date"),
    ).withColumn("days_late", F.datediff("file_date", "transaction_date"))
    return dated.where(F.col("days_late") > days)


def exact_repeat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines occurring more than once in the same landing file, byte for byte."""
    cols = ["batch_file", *TXN_COLUMNS, "malformed_line"]
    return (
        table(spark, tables_dir, "txn_feed")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where("copies >= 2")
    )


# --- the same reports as plain SQL over the input tables ----------------------


_COLS = "transaction_id, customer_id, product_id, amount, transaction_date, status, updated_at"

_CURRENT = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY updated_at DESC, transaction_date DESC) AS rn
  FROM fact_txns) WHERE rn = 1
"""

FACT_CURRENT_VIEW_SQL = _CURRENT

SUPERSEDED_FACT_ROWS_SQL = f"""
SELECT {_COLS} FROM fact_txns f
WHERE NOT EXISTS (SELECT 1 FROM ({_CURRENT}) c
                  WHERE c.transaction_id = f.transaction_id AND c.transaction_date = f.transaction_date)
"""

MONTHLY_FACT_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month, status,
       count(*)::BIGINT AS transactions, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM ({_CURRENT}) GROUP BY ALL
"""

CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(20,2)) AS completed_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'refunded'), 0) AS DECIMAL(20,2)) AS refunded_amount
FROM ({_CURRENT}) GROUP BY customer_id
"""

TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY completed_amount DESC, customer_id)::INTEGER AS rank,
       customer_id, completed_amount
FROM ({CUSTOMER_TOTALS_SQL}) ORDER BY completed_amount DESC, customer_id LIMIT 10
"""

PRODUCT_SALES_NAMED_SQL = f"""
SELECT s.product_id, p.product_name, count(*)::BIGINT AS transactions,
       CAST(coalesce(sum(s.amount) FILTER (WHERE s.status = 'completed'), 0) AS DECIMAL(20,2)) AS completed_amount
FROM ({_CURRENT}) s LEFT JOIN product_catalog p ON p.product_id = s.product_id
GROUP BY s.product_id, p.product_name
"""

REFUND_RATE_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*)::BIGINT AS transactions,
       count(*) FILTER (WHERE status = 'refunded')::BIGINT AS refunded,
       (count(*) FILTER (WHERE status = 'refunded'))::DOUBLE / count(*) AS refund_rate
FROM ({_CURRENT}) GROUP BY product_id
"""

CUSTOMER_LATEST_ACTIVITY_SQL = f"""
SELECT customer_id, max(transaction_date) AS last_date, max(updated_at) AS last_version,
       count(*)::BIGINT AS transactions
FROM ({_CURRENT}) GROUP BY customer_id
"""

UNKNOWN_PRODUCTS_SQL = """
SELECT s.product_id, count(*)::BIGINT AS rows,
       coalesce(bool_or(EXISTS (SELECT 1 FROM product_catalog p
                                WHERE p.product_id = upper(trim(s.product_id, ' ' || chr(9) || chr(10) || chr(13))))),
                false) AS fixable
FROM staged_txns s
WHERE s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY s.product_id
"""

REPEATED_QUARANTINE_PAIRS_SQL = """
SELECT transaction_id, error_message, count(*)::BIGINT AS entries,
       min(error_timestamp) AS first_entry, max(error_timestamp) AS last_entry
FROM error_store GROUP BY transaction_id, error_message HAVING count(*) >= 2
"""

QUARANTINE_SUMMARY_SQL = """
SELECT error_message, CAST(date_trunc('month', CAST(error_timestamp AS DATE)) AS DATE) AS error_month,
       count(*)::BIGINT AS entries, count(DISTINCT transaction_id)::BIGINT AS transactions
FROM error_store GROUP BY ALL
"""

STALE_QUARANTINE_ENTRIES_SQL = f"""
SELECT e.error_id, e.transaction_id, e.error_message, v.updated_at AS valid_version
FROM error_store e JOIN ({DQ_VALID_ROWS_SQL}) v ON v.transaction_id = e.transaction_id
"""

STAGING_FACT_RECONCILIATION_SQL = f"""
SELECT s.transaction_id,
       (SELECT count(*) FROM fact_txns f WHERE f.transaction_id = s.transaction_id)::BIGINT AS fact_rows,
       CASE WHEN EXISTS (SELECT 1 FROM fact_txns f WHERE f.transaction_id = s.transaction_id
                           AND f.transaction_date = s.transaction_date AND f.updated_at = s.updated_at)
              THEN 'current'
            WHEN EXISTS (SELECT 1 FROM fact_txns f WHERE f.transaction_id = s.transaction_id) THEN 'behind'
            ELSE 'missing' END AS state,
       EXISTS (SELECT 1 FROM ({DQ_VALID_ROWS_SQL}) v WHERE v.transaction_id = s.transaction_id) AS staged_valid
FROM staged_txns s
"""

LANDING_VS_STAGING_GAP_SQL = f"""
SELECT l.transaction_id, l.landed_version, s.updated_at AS staged_version
FROM (SELECT transaction_id, max(updated_at) AS landed_version FROM ({CONFORMED_FEED_SQL})
      WHERE transaction_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY transaction_id) l
LEFT JOIN staged_txns s ON s.transaction_id = l.transaction_id
WHERE s.transaction_id IS NULL OR l.landed_version > s.updated_at
"""

AMENDMENT_DELTAS_SQL = f"""
WITH r AS (
  SELECT transaction_id, amount, raw_status,
         count(DISTINCT updated_at) OVER (PARTITION BY transaction_id) AS versions,
         row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at ASC, batch_file DESC,
                            amount DESC NULLS FIRST, raw_status DESC NULLS FIRST) AS first_rank,
         row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, batch_file DESC,
                            amount DESC NULLS FIRST, raw_status DESC NULLS FIRST) AS last_rank
  FROM ({CONFORMED_FEED_SQL}) WHERE transaction_id IS NOT NULL AND updated_at IS NOT NULL)
SELECT f.transaction_id, f.amount AS first_amount, l.amount AS last_amount,
       CAST(l.amount - f.amount AS DECIMAL(11,2)) AS amount_delta,
       f.raw_status AS first_status, l.raw_status AS last_status
FROM r f JOIN r l ON l.transaction_id = f.transaction_id AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.versions >= 2
"""

VERSION_HISTORY_SQL = f"""
SELECT transaction_id, count(*)::BIGINT AS rows, count(DISTINCT updated_at)::BIGINT AS versions,
       count(DISTINCT batch_file)::BIGINT AS files, min(updated_at) AS first_version,
       max(updated_at) AS last_version, count(DISTINCT raw_status)::BIGINT AS statuses
FROM ({CONFORMED_FEED_SQL}) WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""

LATE_TRANSACTION_ROWS_SQL = f"""
SELECT batch_file, raw_transaction_id AS transaction_id, transaction_date,
       CAST(regexp_extract(batch_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS file_date,
       CAST(CAST(regexp_extract(batch_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)
            - transaction_date AS INTEGER) AS days_late
FROM ({CONFORMED_FEED_SQL})
WHERE transaction_date IS NOT NULL
  AND CAST(regexp_extract(batch_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) - transaction_date > 30
"""

EXACT_REPEAT_LINES_SQL = f"""
SELECT batch_file, {_COLS}, malformed_line, count(*)::BIGINT AS copies
FROM txn_feed GROUP BY ALL HAVING count(*) >= 2
"""

STATUS_TRANSITIONS_SQL = f"""
WITH v AS (
  SELECT transaction_id, updated_at, status,
         row_number() OVER (PARTITION BY transaction_id, updated_at ORDER BY batch_file, status NULLS LAST) AS place
  FROM ({CONFORMED_FEED_SQL}) WHERE transaction_id IS NOT NULL AND updated_at IS NOT NULL),
p AS (
  SELECT transaction_id, lag(updated_at) OVER w AS from_version, updated_at AS to_version,
         lag(status) OVER w AS from_status, status AS to_status
  FROM v WHERE place = 1 WINDOW w AS (PARTITION BY transaction_id ORDER BY updated_at))
SELECT * FROM p WHERE from_version IS NOT NULL
"""

CUSTOMER_RETENTION_SQL = f"""
WITH c AS (SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month FROM ({_CURRENT})),
f AS (SELECT customer_id, min(month) AS cohort_month FROM c GROUP BY customer_id)
SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT customer_id)::BIGINT AS customers,
       (SELECT count(*) FROM f g WHERE g.cohort_month = f.cohort_month)::BIGINT AS cohort_customers
FROM c JOIN f USING (customer_id) GROUP BY cohort_month, months_since
"""

MONTHLY_RESTATEMENTS_SQL = f"""
WITH r AS (
  SELECT *, date_trunc('month', TRY_CAST(regexp_extract(batch_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE))::DATE AS landed
  FROM ({CONFORMED_FEED_SQL})
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
    AND transaction_date IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL),
k AS (SELECT DISTINCT landed AS known_month FROM r WHERE landed IS NOT NULL),
p AS (
  SELECT known_month, transaction_date, status, amount,
         row_number() OVER (PARTITION BY known_month, transaction_id
                            ORDER BY updated_at DESC, batch_file, amount, transaction_date, status) AS place
  FROM k JOIN r ON landed <= known_month)
SELECT known_month, date_trunc('month', transaction_date)::DATE AS txn_month, count(*)::BIGINT AS transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(20,2)) AS completed_amount
FROM p WHERE place = 1 GROUP BY ALL
"""
