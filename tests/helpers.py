"""Small helpers for building typed rows in tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.schema import TXN_SCHEMA

D = Decimal


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def txn(tid, cust="C1", prod="P001", amount="5.00", date="2026-03-01", status="completed", version="2026-03-01 08:00"):
    """One transaction row in table types; pass None for a missing field."""
    return (
        tid,
        cust,
        prod,
        None if amount is None else D(amount),
        None if date is None else day(date),
        status,
        None if version is None else ts(version),
    )


def txns(spark, rows):
    return spark.createDataFrame(rows, TXN_SCHEMA)


def products(spark, ids=("P001",)):
    return spark.createDataFrame([(p, f"name {p}") for p in ids], "product_id string, product_name string")


def rows_of(df, *cols):
    """Sorted tuples of the given columns (None sorts first)."""
    key = lambda r: tuple((v is not None, v) for v in r)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=key)
