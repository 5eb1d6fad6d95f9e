"""Warehouse tables on plain Parquet.

Layout under one root folder:

- ``staging/``: newest accepted version per ``transaction_id``, partitioned by
  ``key_bucket = pmod(xxhash64(transaction_id), buckets)``.  Partitioning by a
  function of the merge key means a rewrite touches only the buckets its keys
  fall in, and a changed date can never strand an old version.
- ``staging_changes/``: rows that newer landing files brought, not yet merged
  into ``staging/``.  A file only appends here; readers take the newest version,
  and once there are many files they are merged into their buckets together.
- ``fact/``: newest valid version per (transaction_id, transaction_date),
  partitioned by ``transaction_month`` (first day of the month).  A merge
  rewrites only the months holding changed rows; other months keep their files.
- ``fact_changes/``: rows that the files of a backlog brought, until the end of
  the backlog merges them into their months together.
- ``quarantine/``: rejected rows, append only.
- ``archive/staging/``, ``archive/fact/``: finished transactions that daily loads
  no longer look at, by calendar month.
- ``sales/``: a summary of fact per day and product, by calendar month.
- ``products/``: the product catalog, in a warehouse that keeps its own.
- ``runs/``: one row per applied or skipped landing file, so that a backlog or
  a stream can resume without applying a file twice.

Merges use dynamic partition overwrite, which replaces exactly the partitions
present in the written frame, so the frame carries every surviving row of
each partition it touches.  Every action that needs the old files finishes
before a partition is replaced, and tables are read afresh afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.merge import latest_per_key, newest_per_key, newer_than_stored
from ledgerline.session import at_once, checkpoint_root, work_folder, written
from ledgerline.schema import (
    FACT_PARTITION,
    PRODUCT_SCHEMA,
    QUARANTINE_SCHEMA,
    STAGING_PARTITION,
    TXN_COLUMNS,
    TXN_SCHEMA,
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("inserts", T.LongType()),
        T.StructField("updates", T.LongType()),
        T.StructField("ignores", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("completed_amount", T.DecimalType(20, 2)),
        T.StructField("refunded_amount", T.DecimalType(20, 2)),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("change", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

LAYOUT_SCHEMA = T.StructType([T.StructField("staging_buckets", T.IntegerType())])


def _with(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype)])


#: Outcome in the run log of a landing file whose effects were undone.
WITHDRAWN = "withdrawn"

#: Place of a landing file in the order in which files are applied.
POSITION = "file_position"

#: Files of staged changes that readers put up with before they are merged.
MAX_CHANGE_FILES = 32

#: What identifies a row of fact.
FACT_KEYS = ["transaction_id", "transaction_date"]

STAGING_STORED = _with(TXN_SCHEMA, STAGING_PARTITION, T.IntegerType())
FACT_STORED = _with(TXN_SCHEMA, FACT_PARTITION, T.DateType())


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with a fixed schema; an absent path is an empty table.

    Only a missing path counts as empty; any other failure propagates.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or ""):
            return spark.createDataFrame([], schema)
        raise


def month_of(date_col) -> F.Column:
    return F.trunc(date_col, "month")


class Warehouse:
    """Staging, fact, quarantine and run-log tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        """Open (or start) the warehouse under ``root``.

        The staging bucket count is part of the stored layout: a warehouse that
        already has one keeps it, whatever ``buckets`` says, because rows of one
        id must always land in the same bucket.  A new warehouse records
        ``buckets`` (raise it with the expected staging size).
        """
        self.spark = spark
        self.root = root.rstrip("/")
        checkpoint_root(spark)
        stored = read_or_empty(spark, self.layout_path, LAYOUT_SCHEMA, "json").first()
        if stored is None:
            spark.createDataFrame([(buckets,)], LAYOUT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
                self.layout_path
            )
            self.buckets = buckets
        else:
            self.buckets = stored["staging_buckets"]

    # paths -----------------------------------------------------------------
    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/staging_changes"

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact"

    @property
    def fact_changes_path(self) -> str:
        return f"{self.root}/fact_changes"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def products_path(self) -> str:
        return f"{self.root}/products"

    @property
    def sales_path(self) -> str:
        return f"{self.root}/sales"

    def archive_path(self, name: str) -> str:
        return f"{self.root}/archive/{name}"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    @property
    def layout_path(self) -> str:
        return f"{self.root}/_layout"

    def bucket_of(self, key_col) -> F.Column:
        return F.pmod(F.xxhash64(key_col), F.lit(self.buckets)).cast("int")

    # reads -----------------------------------------------------------------
    def staging(self) -> DataFrame:
        """The newest accepted version of every transaction.

        Changes are few against the merged rows, and every one is newer than
        the row it replaces, so merged rows are only checked against the ids of
        the changes, not sorted or shuffled with them.
        """
        merged = read_or_empty(self.spark, self.staging_path, STAGING_STORED).select(*TXN_COLUMNS)
        return self._with_changes(merged, self.changes_path, ["transaction_id"])

    def _with_changes(self, merged: DataFrame, path: str, keys: list[str]) -> DataFrame:
        """Merged rows, or the newest change of their key where there is one."""
        changes = read_or_empty(self.spark, path, TXN_SCHEMA)
        if not changes.inputFiles():
            return merged
        kept = merged.join(changes.select(*keys), keys, "left_anti").select(*TXN_COLUMNS)
        return kept.unionByName(latest_per_key(changes, keys))

    def staging_buckets(self, buckets: list[int]) -> DataFrame:
        """Merged staging rows of some buckets only; the bucket filter prunes partitions."""
        stored = read_or_empty(self.spark, self.staging_path, STAGING_STORED)
        return stored.where(F.col(STAGING_PARTITION).isin(buckets)).select(*TXN_COLUMNS)

    def fact(self) -> DataFrame:
        merged = read_or_empty(self.spark, self.fact_path, FACT_STORED).select(*TXN_COLUMNS)
        return self._with_changes(merged, self.fact_changes_path, FACT_KEYS)

    def fact_months(self, months: list) -> DataFrame:
        """Merged fact rows of some months only; the month filter prunes partitions."""
        stored = read_or_empty(self.spark, self.fact_path, FACT_STORED)
        return stored.where(F.col(FACT_PARTITION).isin(months)).select(*TXN_COLUMNS)

    def quarantine(self) -> DataFrame:
        return read_or_empty(self.spark, self.quarantine_path, QUARANTINE_SCHEMA)

    def archive(self, name: str) -> DataFrame:
        """The archived rows of ``staging`` or ``fact``."""
        return read_or_empty(self.spark, self.archive_path(name), FACT_STORED).select(*TXN_COLUMNS)

    def sales(self) -> DataFrame:
        """The sales summary as last refreshed."""
        stored = read_or_empty(self.spark, self.sales_path, _with(SALES_SCHEMA, FACT_PARTITION, T.DateType()))
        return stored.select(*SALES_SCHEMA.fieldNames())

    def products(self) -> DataFrame:
        return read_or_empty(self.spark, self.products_path, PRODUCT_SCHEMA)

    def table(self, name: str) -> DataFrame:
        """A table by the name it has among the input tables, so that reports can read the warehouse."""
        tables = {
            "staged_txns": self.staging,
            "fact_txns": self.fact,
            "error_store": self.quarantine,
            "product_catalog": self.products,
        }
        if name not in tables:
            raise KeyError(f"a warehouse has no table {name}, only {', '.join(tables)}")
        return tables[name]()

    def runs(self) -> DataFrame:
        return read_or_empty(self.spark, self.runs_path, RUNS_SCHEMA)

    def counts(self) -> DataFrame:
        """Change counts of landing files, stored before staging takes their rows."""
        return read_or_empty(self.spark, self.counts_path, COUNTS_SCHEMA)

    # writes ----------------------------------------------------------------
    def _overwrite_partitions(self, df: DataFrame, column: str, path: str, order: str) -> None:
        """Replace the partitions present in ``df``; others keep their files.

        Rows are rebalanced by partition value: adaptive execution gives a
        large partition (a busy month) several writers and packs small ones
        together, so no partition funnels through a single task.  Files are
        sorted so Parquet statistics can skip row groups on ``order``; a Bloom
        filter on it skips those that only span a value and do not hold it.
        """
        (
            df.hint("rebalance", column)
            .sortWithinPartitions(column, order)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option(f"parquet.bloom.filter.enabled#{order}", "true")
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .partitionBy(column)
            .parquet(path)
        )

    def adopt(
        self,
        staging: DataFrame,
        fact: DataFrame | None = None,
        quarantine: DataFrame | None = None,
        products: DataFrame | None = None,
    ) -> "Warehouse":
        """Store existing staging, fact, quarantine and product tables in this layout."""
        keyed = staging.select(*TXN_COLUMNS).withColumn(STAGING_PARTITION, self.bucket_of("transaction_id"))
        writes = [lambda: self._overwrite_partitions(keyed, STAGING_PARTITION, self.staging_path, "transaction_id")]
        if fact is not None:
            dated = fact.select(*TXN_COLUMNS).withColumn(FACT_PARTITION, month_of("transaction_date"))
            writes.append(lambda: self._overwrite_partitions(dated, FACT_PARTITION, self.fact_path, "customer_id"))
        if quarantine is not None:
            errors = quarantine.select(*QUARANTINE_SCHEMA.fieldNames())
            writes.append(lambda: errors.write.mode("append").parquet(self.quarantine_path))
        if products is not None:
            catalog = products.select(*PRODUCT_SCHEMA.fieldNames())
            writes.append(lambda: catalog.write.parquet(self.products_path))
        at_once(self.spark, *writes)
        return self

    def fact_range(self, start, end) -> DataFrame:
        """Fact rows dated from ``start`` to ``end`` (both included).

        The date predicate alone does not prune the derived month partitions,
        so the matching month predicate is added for the scan.
        """
        stored = read_or_empty(self.spark, self.fact_path, FACT_STORED)
        lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
        dated = (F.col("transaction_date") >= lo) & (F.col("transaction_date") <= hi)
        months = (F.col(FACT_PARTITION) >= F.trunc(lo, "month")) & (F.col(FACT_PARTITION) <= F.trunc(hi, "month"))
        merged = stored.where(months & dated).select(*TXN_COLUMNS)
        return self._with_changes(merged, self.fact_changes_path, FACT_KEYS).where(dated)

    def merge_staging(self, accepted: DataFrame, newer: bool = False) -> bool:
        """Upsert accepted rows by transaction_id; strictly newer versions win.

        The rows are appended as changes, so no stored file is rewritten until
        there are ``MAX_CHANGE_FILES`` of them.  ``newer`` says that every row is
        known to be new or newer than the stored one; otherwise staging is asked.
        Returns whether anything was written.
        """
        rows = accepted.select(*TXN_COLUMNS)
        if not newer:
            rows = newer_than_stored(rows, self.staging(), ["transaction_id"]).select(*TXN_COLUMNS)
        rows = rows.persist()
        try:
            if rows.isEmpty():
                return False
            rows.hint("rebalance").write.mode("append").parquet(self.changes_path)
        finally:
            rows.unpersist()
        self.compact_many_changes()
        return True

    def compact_many_changes(self) -> None:
        """Merge the staged changes once there are many files of them, or nothing else."""
        files = len(read_or_empty(self.spark, self.changes_path, TXN_SCHEMA).inputFiles())
        if files > MAX_CHANGE_FILES or not read_or_empty(self.spark, self.staging_path, STAGING_STORED).inputFiles():
            self.compact_staging()

    def compact_staging(self) -> int:
        """Merge the changes into the buckets their ids fall in; returns the number of buckets rewritten.

        A stop between the merge and the end of the changes does no harm: until
        they are merged again, readers find the same rows in both places.
        """
        changes = read_or_empty(self.spark, self.changes_path, TXN_SCHEMA)
        keyed = changes.withColumn(STAGING_PARTITION, self.bucket_of("transaction_id"))
        touched = [r[0] for r in keyed.select(STAGING_PARTITION).distinct().collect()]
        if not touched:
            return 0
        stored = self.staging_buckets(touched).withColumn(STAGING_PARTITION, self.bucket_of("transaction_id"))
        merged = newest_per_key(stored, keyed, ["transaction_id"])
        self._overwrite_partitions(merged, STAGING_PARTITION, self.staging_path, "transaction_id")
        self._empty_folder(self.changes_path)
        return len(touched)

    def _empty_folder(self, path: str, schema: T.StructType = TXN_SCHEMA) -> None:
        """Put an empty file in the place of a table's, or a partition's, files."""
        nothing = self.spark.createDataFrame([], schema).coalesce(1)
        nothing.write.mode("overwrite").parquet(path)

    def merge_fact(self, valid: DataFrame) -> int:
        """Upsert valid rows on (transaction_id, transaction_date); strictly newer wins.

        Fact is read only in the months the valid rows fall in (partition
        pruning).  Only rows that insert a pair or carry a newer version form
        the delta; the delta is checkpointed, and only the months it touches
        are rewritten.  Returns the number of months rewritten.
        """
        self.compact_fact()
        valid = valid.select(*TXN_COLUMNS).withColumn(FACT_PARTITION, month_of("transaction_date"))
        months_in = [r[0] for r in valid.select(FACT_PARTITION).distinct().collect()]
        if not months_in:
            return 0
        stored = self.fact_months(months_in)
        return self._rewrite_months(newer_than_stored(valid, stored, FACT_KEYS).checkpoint(eager=True))

    def _rewrite_months(self, delta: DataFrame) -> int:
        """Merge rows into the months they fall in; returns the number of months."""
        months = [r[0] for r in delta.select(FACT_PARTITION).distinct().collect()]
        if not months:
            return 0
        touched = self.fact_months(months).withColumn(FACT_PARTITION, month_of("transaction_date"))
        merged = newest_per_key(touched, delta, FACT_KEYS)
        self._overwrite_partitions(merged, FACT_PARTITION, self.fact_path, "customer_id")
        return len(months)

    def compact_fact(self) -> int:
        """Merge the changes into the months they fall in; returns the number of months rewritten.

        As in ``compact_staging``, a stop before the end of the changes does no harm.
        """
        changes = read_or_empty(self.spark, self.fact_changes_path, TXN_SCHEMA)
        if not changes.inputFiles():
            return 0
        months = self._rewrite_months(changes.withColumn(FACT_PARTITION, month_of("transaction_date")))
        if months:
            self._empty_folder(self.fact_changes_path)
        return months

    def remove_rows(self, name: str, mark: Callable[[DataFrame], DataFrame], flag: str) -> int:
        """Remove the rows of staging, fact, their archives or quarantine in which ``mark`` sets the column ``flag``.

        Only partitions that lose rows are rewritten (quarantine has none and is
        rewritten whole).  ``mark`` may not read the table itself, whose files
        go.  Returns the number of rows removed (0 means no write).
        """
        if name == "quarantine":
            marked = mark(self.quarantine()).checkpoint(eager=True)
            removed = marked.where(flag).count()
            if removed:
                kept = marked.where(~F.col(flag)).select(*QUARANTINE_SCHEMA.fieldNames())
                kept.write.mode("overwrite").parquet(self.quarantine_path)
            return removed
        if name == "staging":
            self.compact_staging()
        if name == "fact":
            self.compact_fact()
        path, schema, column, order = {
            "staging": (self.staging_path, STAGING_STORED, STAGING_PARTITION, "transaction_id"),
            "fact": (self.fact_path, FACT_STORED, FACT_PARTITION, "customer_id"),
            "staging_archive": (self.archive_path("staging"), FACT_STORED, FACT_PARTITION, "customer_id"),
            "fact_archive": (self.archive_path("fact"), FACT_STORED, FACT_PARTITION, "customer_id"),
        }[name]
        stored = read_or_empty(self.spark, path, schema)
        sizes = mark(stored).groupBy(column).agg(F.count_if(flag).alias("gone"), F.count(F.lit(1)).alias("n"))
        touched = sizes.where("gone > 0").collect()
        if rest := [r[column] for r in touched if r["gone"] < r["n"]]:
            kept = mark(stored.where(F.col(column).isin(rest))).where(~F.col(flag)).select(*schema.fieldNames())
            self._overwrite_partitions(kept, column, path, order)
        # An overwrite leaves a partition alone that gets no rows, so an emptied one gets an empty file.
        for r in touched:
            if r["gone"] == r["n"]:
                self._empty_folder(f"{path}/{column}={r[column]}")
        return sum(r["gone"] for r in touched)

    def append_archive(self, name: str, rows: DataFrame) -> None:
        """Add rows of ``staging`` or ``fact`` to its archive; archived files are never rewritten."""
        dated = rows.select(*TXN_COLUMNS).withColumn(FACT_PARTITION, month_of("transaction_date"))
        dated.hint("rebalance", FACT_PARTITION).write.mode("append").partitionBy(FACT_PARTITION).parquet(self.archive_path(name))

    def replace_sales(self, sales: DataFrame, months: list) -> None:
        """Replace the summary of some months by their rows in ``sales``; other months keep their files."""
        rows = sales.withColumn(FACT_PARTITION, month_of("transaction_date")).where(F.col(FACT_PARTITION).isin(months))
        self._overwrite_partitions(rows, FACT_PARTITION, self.sales_path, "product_id")
        left = {r[0] for r in rows.select(FACT_PARTITION).distinct().collect()}
        for month in set(months) - left:
            self._empty_folder(f"{self.sales_path}/{FACT_PARTITION}={month}", SALES_SCHEMA)

    def append_quarantine(self, additions: DataFrame) -> int:
        """Append new quarantine rows; returns how many (0 means no write).

        ``additions`` are first written apart, so that the rows counted are the
        rows stored, and few rows make few files, which every later look at
        quarantine opens.
        """
        fresh = written(additions.select(*QUARANTINE_SCHEMA.fieldNames()).hint("rebalance"), "additions")
        n = fresh.count()
        if n:
            fresh.write.mode("append").parquet(self.quarantine_path)
        return n

    def record_run(self, file_name: str, outcome: str, counts: dict | None = None, at=None) -> None:
        counts = counts or {}
        row = (
            file_name,
            outcome,
            counts.get("insert", 0),
            counts.get("update", 0),
            counts.get("ignore", 0),
            at,
        )
        self.spark.createDataFrame([row], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(self.runs_path)

    def write_by_file(self, frames: dict[str, DataFrame]) -> str:
        """Write what landing files bring to the tables, apart by file, and return the folder.

        Frames go by table folder (``staging_changes``, ``fact_changes``,
        ``quarantine``, ``counts``, ``runs``) and have the column ``POSITION``,
        the place of their file in the order in which files are applied.
        Nothing is in the tables until ``add_file`` puts it there.
        """
        root = work_folder(self.spark, "by-file")

        def write(name: str, rows: DataFrame) -> None:
            if name in ("counts", "runs"):
                # A few rows for each file: the work is in the number of files, not in their size.
                spread = rows.repartition(self.spark.sparkContext.defaultParallelism, POSITION)
            else:
                spread = rows.hint("rebalance", POSITION)
            spread.sortWithinPartitions(POSITION).write.partitionBy(POSITION).parquet(f"{root}/{name}")

        at_once(self.spark, *(partial(write, name, rows) for name, rows in frames.items()))
        return root

    def add_together(self, frames: dict[str, DataFrame]) -> None:
        """Add what several landing files bring to the tables in one write for each table.

        For frames as in ``write_by_file``.  A stop may leave some tables
        without their rows, so this is for a warehouse that is then given up.
        """
        at_once(
            self.spark,
            *(
                partial(rows.drop(POSITION).write.mode("append").parquet, f"{self.root}/{name}")
                for name, rows in frames.items()
            ),
        )

    def add_file(self, written: str, position: int) -> None:
        """Add to the tables what one landing file brings, from a folder of ``write_by_file``.

        The data files are moved as they are, in an order that allows a stop at
        any point: counts first, the entry in the run log last.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(written).getFileSystem(self.spark._jsc.hadoopConfiguration())
        for name in ("counts", "quarantine", "staging_changes", "fact_changes", "runs"):
            source, target = path(f"{written}/{name}/{POSITION}={position}"), f"{self.root}/{name}"
            if not files.exists(source):
                continue
            files.mkdirs(path(target))
            for found in files.listStatus(source):
                # Files of different positions may have equal names.
                to = path(f"{target}/file-{position}-{found.getPath().getName()}")
                if not files.rename(found.getPath(), to):
                    raise OSError(f"{found.getPath()} cannot be moved to {to}")

    def first_counts(self, file_name: str, counts: dict) -> dict:
        """The change counts stored for a file, or ``counts``, which are then stored."""
        stored = self.counts().where(F.col("file_name") == file_name).collect()
        if stored:
            return {r["change"]: r["n"] for r in stored if r["change"]}
        rows = [(file_name, change, n) for change, n in counts.items()] or [(file_name, None, 0)]
        self.spark.createDataFrame(rows, COUNTS_SCHEMA).coalesce(1).write.mode("append").parquet(self.counts_path)
        return counts

    def applied_files(self) -> set[str]:
        """Names of landing files already applied or skipped (file names only)."""
        return {r[0] for r in self.runs().select("file_name").distinct().collect()}

    def withdrawn_files(self) -> set[str]:
        """Names of landing files whose effects were undone; no run applies them again."""
        return {r[0] for r in self.runs().where(F.col("outcome") == WITHDRAWN).select("file_name").distinct().collect()}

    def tables(self) -> DataFrame:
        """Staging, fact and quarantine rows tagged by ``table_name``.

        Quarantine rows keep their payload and message; ids and times are left out.
        """
        blank = F.lit(None).cast("string").alias("error_message")
        return (
            self.staging()
            .select(F.lit("staging").alias("table_name"), *TXN_COLUMNS, blank)
            .unionByName(self.fact().select(F.lit("fact").alias("table_name"), *TXN_COLUMNS, blank))
            .unionByName(
                self.quarantine().select(F.lit("quarantine").alias("table_name"), *TXN_COLUMNS, "error_message")
            )
        )
