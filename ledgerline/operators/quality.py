"""The five quality rules applied to staging before the warehouse load.

Rules: schema (the seven columns, no more, no fewer), uniqueness of
``transaction_id`` (every copy is flagged), completeness of the required
fields, a positive amount, and a product id known to the catalog.  One staged
row can fail up to four row rules.  The rules annotate rows with an array of
messages in one pass; error rows and valid rows are two projections of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import mark_repeated
from ledgerline.schema import (
    MSG_AMOUNT,
    MSG_DUPLICATE,
    MSG_NULL,
    MSG_PRODUCT,
    REQUIRED_COLUMNS,
    STORAGE_COLUMNS,
    TXN_COLUMNS,
)

SCHEMA_MISMATCH = "Schema mismatch in staging table"


class SchemaMismatch(ValueError):
    """Raised when staging lacks an expected column or has an extra one."""


def schema_problems(columns: list[str]) -> list[tuple[str, str]]:
    """(column, 'missing' | 'extra') pairs; storage-only columns are not counted."""
    present = [c for c in columns if c not in STORAGE_COLUMNS]
    missing = [(c, "missing") for c in TXN_COLUMNS if c not in present]
    extra = [(c, "extra") for c in present if c not in TXN_COLUMNS]
    return missing + extra


def schema_report(spark, df: DataFrame) -> DataFrame:
    """One row per missing or extra column name; no rows means the schema passes."""
    return spark.createDataFrame(schema_problems(df.columns), "column_name string, problem string")


def require_schema(df: DataFrame) -> DataFrame:
    """``df`` with its seven columns in canonical order, or SchemaMismatch."""
    if schema_problems(df.columns):
        raise SchemaMismatch(SCHEMA_MISMATCH)
    return df.select(*TXN_COLUMNS)


def known_products(catalog: DataFrame) -> DataFrame:
    """The distinct product ids that referential validation accepts, as stored."""
    return catalog.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def incomplete(rows: DataFrame):
    """True where any required field is NULL (status and version are not required).

    A floating-point amount may also be NaN, which counts as missing.
    """
    out = F.isnan("amount") if dict(rows.dtypes)["amount"] in ("float", "double") else F.lit(False)
    for c in REQUIRED_COLUMNS:
        out = out | F.col(c).isNull()
    return out


def product_marks(catalog: DataFrame) -> DataFrame:
    """Distinct catalog ids marked ``_known``; Spark chooses the join by their size in bytes."""
    return known_products(catalog).withColumn("_known", F.lit(True))


def catalog_fingerprint(catalog: DataFrame) -> tuple:
    """Row count and an order-free hash sum of the known ids: equal when the catalog is unchanged."""
    row = known_products(catalog).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("product_id").cast("decimal(38,0)")), F.lit(0))
    ).first()
    return (row[0], str(row[1]))


def annotate(
    staging: DataFrame,
    catalog: DataFrame,
    marks: DataFrame | None = None,
    unique: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Staged rows with ``errors``: the messages of every rule they fail, in rule order.

    Uniqueness joins the rows with the repeated ids alone (NULL ids equal), or
    is taken for granted with ``unique``; the product check is a left join to the
    distinct catalog ids (``marks``, from ``product_marks``, when the caller has them).
    The columns ``keep`` are no part of the schema and stay with their rows.
    """
    require_schema(staging.drop(*keep))
    rows = staging.select(*keep, *TXN_COLUMNS)
    if unique:
        counted = rows.withColumn("_repeated", F.lit(False))
    else:
        counted = mark_repeated(rows, [], "transaction_id", "_repeated")
    products = marks if marks is not None else product_marks(catalog)
    marked = counted.join(products, "product_id", "left")
    errors = F.array_compact(
        F.array(
            F.when(F.col("_repeated"), F.lit(MSG_DUPLICATE)),
            F.when(incomplete(rows), F.lit(MSG_NULL)),
            F.when(F.col("amount") <= 0, F.lit(MSG_AMOUNT)),
            F.when(F.col("_known").isNull(), F.lit(MSG_PRODUCT)),
        )
    )
    return marked.select(*keep, *TXN_COLUMNS, errors.alias("errors"))


def error_rows(annotated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per staged row and failed rule: seven columns and ``error_message``."""
    return annotated.select(*keep, *TXN_COLUMNS, F.explode("errors").alias("error_message"))


def valid_rows(annotated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows whose id appears in no error row.

    Any row sharing an id with a failing row is itself a duplicate, and a NULL
    id always fails completeness, so this is exactly the rows with no errors.
    """
    return annotated.where(F.size("errors") == 0).select(*keep, *TXN_COLUMNS)


def rule_rows(annotated: DataFrame, message: str) -> DataFrame:
    """The error rows of a single rule."""
    return error_rows(annotated).where(F.col("error_message") == message)


def split(annotated: DataFrame) -> DataFrame:
    """Valid rows (outcome 'valid') and error rows (outcome 'invalid') in one frame.

    One pass over the annotated rows: a row without errors yields itself once
    with a NULL message.
    """
    exploded = annotated.select(*TXN_COLUMNS, F.explode_outer("errors").alias("error_message"))
    outcome = F.when(F.col("error_message").isNull(), F.lit("valid")).otherwise(F.lit("invalid"))
    return exploded.withColumn("outcome", outcome)


def report(annotated: DataFrame) -> DataFrame:
    """One row: staged rows that pass every rule, and the number of rule failures."""
    return annotated.agg(
        F.count_if(F.size("errors") == 0).alias("valid_rows"),
        F.coalesce(F.sum(F.size("errors")), F.lit(0)).cast("bigint").alias("error_count"),
    )
