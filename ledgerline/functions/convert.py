"""Typed conversion of landed text fields.

Every landed field is text.  Conversion keeps ids, customer, product and status
as text (checking only their length), parses amounts, dates and versions with
strict shape checks, and records which non-empty fields failed.  A failed field
becomes NULL; an empty field is NULL but is not a failure.

All checks are built-in column expressions, so conversion runs inside
whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import AMOUNT_TYPE, TEXT_LIMITS, TXN_COLUMNS

# Optional minus, digits, optional point followed by digits.
AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"
# Exactly YYYY-MM-DD.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# YYYY-MM-DD, space or T, HH:MM:SS, 1 to 6 fraction digits, optional +HH:MM or -HH:MM.
VERSION_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2})?\z"
OFFSET_SUFFIX = r"[+-][0-9]{2}:[0-9]{2}\z"


def amount_from_text(text: Column) -> Column:
    """Money in cents from text; surrounding spaces ignored, halves rounded away from zero.

    A cast from text to DECIMAL(10,2) rounds half up and yields NULL past the
    column's range, which is exactly the limit of the stored type.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(AMOUNT_SHAPE), trimmed.try_cast(AMOUNT_TYPE))


def date_from_text(text: Column) -> Column:
    """A calendar date written exactly as YYYY-MM-DD."""
    return F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))


def version_from_text(text: Column) -> Column:
    """A row version: an instant; zoneless text means UTC.

    An explicit offset is appended to zoneless text so the result does not
    depend on the session time zone.
    """
    spaced = F.regexp_replace(text, "T", " ")
    zoned = F.when(text.rlike(OFFSET_SUFFIX), spaced).otherwise(F.concat(spaced, F.lit("+00:00")))
    return F.when(text.rlike(VERSION_SHAPE), zoned.try_cast("timestamp"))


def text_within(text: Column, limit: int) -> Column:
    return F.when(F.length(text) <= limit, text)


def converters() -> dict[str, callable]:
    out = {c: (lambda col, n=n: text_within(col, n)) for c, n in TEXT_LIMITS.items()}
    out["amount"] = amount_from_text
    out["transaction_date"] = date_from_text
    out["updated_at"] = version_from_text
    return out


def conform_types(landed: DataFrame) -> DataFrame:
    """Landed text rows to table types, with the failed fields of each row.

    Input: ``batch_file``, the seven transaction fields as text and
    ``malformed_line``.  Output: ``batch_file``, the seven typed columns,
    ``bad_fields`` (failed column names, canonical order) and ``malformed``.
    """
    conv = converters()
    # Failures are read off the converted columns, so that no field is converted twice.
    typed = landed.select(
        "batch_file",
        *[conv[c](F.col(c)).alias(c) for c in TXN_COLUMNS],
        *[F.col(c).isNotNull().alias(f"__has_{c}") for c in TXN_COLUMNS],
        F.col("malformed_line").isNotNull().alias("malformed"),
    )
    failed = [F.when(F.col(f"__has_{c}") & F.col(c).isNull(), F.lit(c)) for c in TXN_COLUMNS]
    return typed.select("batch_file", *TXN_COLUMNS, F.array_compact(F.array(*failed)).alias("bad_fields"), "malformed")


def was_empty(column: str) -> Column:
    """True where a conformed field is NULL because the landed field was empty."""
    return F.col(column).isNull() & ~F.array_contains(F.col("bad_fields"), column)


def failed(column: str) -> Column:
    """True where a conformed field is NULL because its text did not convert."""
    return F.array_contains(F.col("bad_fields"), column)


def utc_instant(value) -> Column:
    """A timestamp literal from a datetime, a date or ISO text; without a zone they mean UTC.

    Text in any other form raises ValueError.
    """
    if not isinstance(value, datetime):
        value = datetime.fromisoformat(str(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return version_from_text(F.lit(value.isoformat(sep=" ")))
