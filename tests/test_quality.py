"""The five quality rules and the valid / error split."""

from __future__ import annotations

import pytest

from helpers import products, rows_of, txn, txns
from ledgerline.operators import quality
from ledgerline.operators.merge import first_error_per_pair, quarantine_additions
from ledgerline.schema import MSG_AMOUNT, MSG_DUPLICATE, MSG_NULL, MSG_PRODUCT, QUARANTINE_SCHEMA


def _split(spark, rows, known=("P001",)):
    annotated = quality.annotate(txns(spark, rows), products(spark, known))
    return quality.valid_rows(annotated), quality.error_rows(annotated)


def test_clean_row_passes(spark):
    valid, errors = _split(spark, [txn("T1", amount="100.00", date="2026-02-16", version="2026-02-16 10:00")])
    assert valid.count() == 1 and errors.count() == 0


def test_negative_amount_fails(spark):
    valid, errors = _split(spark, [txn("T1", amount="-10.00")])
    assert valid.count() == 0
    assert rows_of(errors, "transaction_id", "error_message") == [("T1", MSG_AMOUNT)]


def test_unknown_product_fails(spark):
    valid, errors = _split(spark, [txn("T1", prod="P999", amount="50.00")])
    assert valid.count() == 0
    assert rows_of(errors, "transaction_id", "error_message") == [("T1", MSG_PRODUCT)]


# Rows meant to break each rule alone and together; an empty field is None.
EDGE_ROWS = [
    txn("A", amount="0.01"),
    txn("B", status=None, version=None),
    txn("C", status="pending"),
    txn("C", amount="6.00", version="2026-03-01 09:00"),
    txn("D", amount="0.00"),
    txn("E", amount=None),
    txn("F", prod=None),
    txn("G", cust=None, date=None),
    txn("H", prod="p001"),
    txn("I", cust=None, prod="P404", amount="-1.00"),
    txn("I", version="2026-03-01 09:00"),
    txn("J", amount="-5.00", status="refunded"),
    txn(None),
    txn(None, cust="C2", prod="P404", amount="7.00", version="2026-03-01 09:00"),
]


def test_edge_rows_split(spark):
    valid, errors = _split(spark, EDGE_ROWS)
    assert sorted(r[0] for r in valid.select("transaction_id").collect()) == ["A", "B"]
    assert errors.count() == 19
    by_id = {}
    for tid, msg in rows_of(errors, "transaction_id", "error_message"):
        by_id.setdefault(tid, []).append(msg)
    assert sorted(by_id["I"]) == sorted([MSG_DUPLICATE] * 2 + [MSG_NULL, MSG_AMOUNT, MSG_PRODUCT])
    assert sorted(by_id["F"]) == sorted([MSG_NULL, MSG_PRODUCT])
    assert sorted(by_id[None]) == sorted([MSG_DUPLICATE, MSG_DUPLICATE, MSG_NULL, MSG_NULL, MSG_PRODUCT])
    assert by_id["H"] == [MSG_PRODUCT]
    assert by_id["D"] == [MSG_AMOUNT]


def test_quarantine_stores_one_row_per_pair(spark):
    _, errors = _split(spark, EDGE_ROWS)
    empty = spark.createDataFrame([], QUARANTINE_SCHEMA)
    added = quarantine_additions(errors, empty, "2026-03-02 00:00:00")
    assert added.count() == 15
    # The earliest version of a pair is kept; NULL ids collapse per message.
    picked = {(r[0], r[1]): r[2] for r in first_error_per_pair(errors).select(
        "transaction_id", "error_message", "amount").collect()}
    assert str(picked[("I", MSG_DUPLICATE)]) == "-1.00"
    assert str(picked[(None, MSG_DUPLICATE)]) == "5.00"


def test_stored_pair_keeps_first_payload(spark):
    _, errors = _split(spark, [txn("K", amount="-2.00", version="2026-03-01 13:00")])
    stored = spark.createDataFrame(
        [(1, *txn("K", amount="-1.00", version="2026-03-01 12:00"), MSG_AMOUNT, None)], QUARANTINE_SCHEMA
    )
    assert quarantine_additions(errors, stored, "2026-03-02 00:00:00").count() == 0


def test_empty_catalog_fails_every_row(spark):
    valid, errors = _split(spark, [txn("A"), txn("B")], known=())
    assert valid.count() == 0
    assert rows_of(errors, "error_message") == [(MSG_PRODUCT,), (MSG_PRODUCT,)]


def test_report_counts_errors_not_rows(spark):
    annotated = quality.annotate(txns(spark, EDGE_ROWS), products(spark))
    assert quality.report(annotated).first().asDict() == {"valid_rows": 2, "error_count": 19}


def test_schema_mismatch_raises(spark):
    df = txns(spark, [txn("A")])
    with pytest.raises(quality.SchemaMismatch):
        quality.annotate(df.drop("status"), products(spark))
    with pytest.raises(quality.SchemaMismatch):
        quality.annotate(df.withColumn("extra", df.amount), products(spark))
    reordered = df.select(*reversed(df.columns))
    assert quality.valid_rows(quality.annotate(reordered, products(spark))).count() == 1
    assert quality.schema_problems(df.drop("status").columns) == [("status", "missing")]
