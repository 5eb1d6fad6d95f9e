"""Landing files: daily CSV batches of transaction rows.

A landing batch is a headed, comma-separated file named
``daily_transactions_YYYY-MM-DD_HH-MM-SS.csv``; names sort by time.  A batch
written by Spark is a directory of that name holding part files, and counts
as one unit.

Landed data is kept in two frames:

- files: ``file_name``, ``modified_at``, ``header`` (one row per batch);
- rows: ``batch_file``, the seven fields as text and ``malformed_line``,
  one row per data line.  A line with too few or too many fields keeps its
  raw text in ``malformed_line`` and NULL in the seven fields.

Every field stays text: ids such as ``007`` or ``NA`` are kept and only an
empty field is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.convert import utc_instant
from ledgerline.session import written
from ledgerline.schema import (
    BATCH_PREFIX,
    BATCH_SUFFIX,
    BATCH_TIME_FORMAT,
    CANONICAL_HEADER,
    LANDED_SCHEMA,
    LANDING_FILES_SCHEMA,
    TXN_COLUMNS,
)

_CORRUPT = "_corrupt_record"
RAW_LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TXN_COLUMNS] + [T.StructField(_CORRUPT, T.StringType())]
)


class HeaderMismatch(ValueError):
    """Raised when a landing file's header is not the canonical seven columns in order."""


@dataclass
class Landing:
    """Landed batches: one frame of files and one of rows."""

    files: DataFrame
    rows: DataFrame

    def of_file(self, name: str) -> DataFrame:
        """Rows of one batch; the equality filter reaches a Parquet scan."""
        return self.rows.where(F.col("batch_file") == name)


def header_ok(header: F.Column) -> F.Column:
    return header == F.lit(CANONICAL_HEADER)


def batch_of_path(path: F.Column) -> F.Column:
    """The batch a physical file belongs to: its own name, or its directory's when
    the directory is itself named like a batch (a batch written as part files)."""
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    own = F.substring_index(path, "/", -1)
    return F.when(parent.startswith(BATCH_PREFIX) & parent.endswith(BATCH_SUFFIX), parent).otherwise(own)


def parse_landing_lines(lines: DataFrame) -> Landing:
    """Split CSV lines read without header handling into files and rows.

    ``lines`` carries the seven text fields, ``_corrupt_record``, ``_path``,
    ``_block_start``, ``_modified`` and ``_line`` (increasing in read order
    within a task).  The header of a physical file is its first line: the
    smallest ``_line`` among rows read from the split starting at offset 0.
    That is a small per-file aggregate, sent to the lines, which need no shuffle.
    """
    heads = (
        lines.where(F.col("_block_start") == 0)
        .groupBy("_path")
        .agg(F.min("_line").alias("_head_line"))
    )
    marked = lines.join(F.broadcast(heads), "_path", "left").withColumn(
        "_is_head", F.col("_line") == F.col("_head_line")
    )
    header_text = F.coalesce(F.col(_CORRUPT), F.concat_ws(",", *[F.col(c) for c in TXN_COLUMNS]))
    batch = batch_of_path(F.col("_path"))
    files = (
        marked.where("_is_head")
        .select(batch.alias("file_name"), F.col("_modified"), header_text.alias("header"), "_path")
        .groupBy("file_name")
        .agg(
            F.max("_modified").alias("modified_at"),
            # A batch of several part files is only as good as its worst header.
            F.min_by("header", header_ok(F.col("header"))).alias("header"),
        )
    )
    malformed = F.col(_CORRUPT).isNotNull()
    rows = marked.where(~F.col("_is_head")).select(
        batch.alias("batch_file"),
        *[F.when(~malformed, F.col(c)).alias(c) for c in TXN_COLUMNS],
        F.col(_CORRUPT).alias("malformed_line"),
    )
    return Landing(files, rows)


def read_landing_folder(spark: SparkSession, folder: str | list[str], multiline: bool = False) -> Landing:
    """Read every landing batch under ``folder`` (or several paths) as text, keeping bad lines visible.

    Quoted commas and doubled quotes are decoded.  Header handling is done per
    file by ``parse_landing_lines`` so that each file's header can be checked.

    With ``multiline``, quoted fields may hold line breaks, which are kept as
    they are.  A file is then read by one task, and a quote that is never
    closed takes the rest of its file into one malformed line.
    """
    return parse_landing_lines(with_line_metadata(_csv_lines(spark, folder, multiline)))


def _csv_lines(spark: SparkSession, folder: str | list[str], multiline: bool = False) -> DataFrame:
    return (
        spark.read.schema(RAW_LINE_SCHEMA)
        .option("header", False)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("recursiveFileLookup", True)
        .csv(folder)
    )


def list_batches(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of every batch under ``folder``, from the file listing alone.

    Nothing is read, so a file without a single byte is listed too.  A folder
    that does not exist yet has no batches.
    """
    try:
        paths = [unquote(p) for p in _csv_lines(spark, folder).inputFiles()]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or ""):
            return {}
        raise
    found = {}
    for path in paths:
        parent, _, own = path.rpartition("/")
        batch = parent.rpartition("/")[2]
        if batch.startswith(BATCH_PREFIX) and batch.endswith(BATCH_SUFFIX):
            found[batch] = parent
        else:
            found[own] = path
    return found


def newest_landing(spark: SparkSession, folder: str, multiline: bool = False) -> Landing:
    """The batch under ``folder`` whose name sorts last, whole; no other batch is read.

    A batch without a single byte, like a folder without batches, has neither
    a header nor rows, so there is nothing to ingest.
    """
    found = list_batches(spark, folder)
    if not found:
        return Landing(spark.createDataFrame([], LANDING_FILES_SCHEMA), spark.createDataFrame([], LANDED_SCHEMA))
    return read_landing_folder(spark, found[max(found)], multiline)


def with_line_metadata(lines: DataFrame) -> DataFrame:
    return lines.select(
        *TXN_COLUMNS,
        _CORRUPT,
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block_start"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.monotonically_increasing_id().alias("_line"),
    )


def scan_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every landing file under ``folder``: (rows of accepted files, rejected files).

    Rows keep every field as text, with ``batch_file`` and ``malformed_line``;
    a file whose header is not the canonical seven columns in order is not
    read and appears in the second frame with the header found.
    """
    landing = read_landing_folder(spark, folder)
    landing = Landing(written(landing.files, "files"), landing.rows)
    return accepted_rows(landing), rejected_files(landing)


def accepted_rows(landing: Landing) -> DataFrame:
    """Rows of batches whose header is canonical (CSV binds fields by position)."""
    good = landing.files.where(header_ok(F.col("header"))).select(F.col("file_name").alias("batch_file"))
    return landing.rows.join(good, "batch_file", "left_semi")


def rejected_files(landing: Landing) -> DataFrame:
    """Batches whose header is not canonical, with the header found."""
    return landing.files.where(~header_ok(F.col("header"))).select("file_name", "header")


def latest_file(files: DataFrame) -> str | None:
    """The batch whose name sorts last (by code point), or None when there is none.

    Modification time plays no part, and a newest batch without rows is still
    the answer.  Only one name reaches the driver.
    """
    row = files.agg(F.max("file_name")).first()
    return row[0] if row else None


def batch_name(as_of) -> F.Column:
    """``daily_transactions_`` + as_of as YYYY-MM-DD_HH-MM-SS + ``.csv``."""
    return F.concat(
        F.lit(BATCH_PREFIX), F.date_format(utc_instant(as_of), BATCH_TIME_FORMAT), F.lit(BATCH_SUFFIX)
    )


def write_batch(df: DataFrame, folder: str, as_of) -> str:
    """Write transaction rows as one landing batch under ``folder``; returns its name.

    The batch is a directory of headed part files.  It is written under a name
    that readers skip and then moved into place whole.  Amounts keep two decimals,
    versions keep microseconds (UTC), and text is written exactly: no trimming,
    quotes doubled.
    """
    spark = df.sparkSession
    name = spark.range(1).select(batch_name(as_of)).first()[0]
    text = df.select(
        "transaction_id",
        "customer_id",
        "product_id",
        F.col("amount").cast("decimal(10,2)").cast("string").alias("amount"),
        F.date_format("transaction_date", "yyyy-MM-dd").alias("transaction_date"),
        "status",
        F.date_format("updated_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("updated_at"),
    )
    (
        text.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder.rstrip('/')}/_{name}")
    )
    path = spark._jvm.org.apache.hadoop.fs.Path
    written, target = path(f"{folder.rstrip('/')}/_{name}"), path(f"{folder.rstrip('/')}/{name}")
    files = written.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target) or not files.rename(written, target):
        raise FileExistsError(f"landing batch {name} cannot be put in place; its rows are in _{name}")
    return name
