"""Text conversion, change labels and the staging gate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from helpers import rows_of, ts, txn, txns
from ledgerline.functions.convert import conform_types
from ledgerline.operators import gate, incremental
from ledgerline.schema import LANDED_SCHEMA, MSG_CONSTRAINT, MSG_DUPLICATE, MSG_NULL


def landed(spark, rows):
    """Landed text rows: (batch_file, 7 text fields, malformed_line)."""
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def line(tid, amount="5.00", date="2026-03-01", version="2026-03-01 08:00:00", status="completed",
         cust="C1", prod="P001", batch="b1", malformed=None):
    if malformed is not None:
        return (batch, None, None, None, None, None, None, None, malformed)
    return (batch, tid, cust, prod, amount, date, status, version, None)


def test_amount_conversion(spark):
    texts = ["12.345", "1.005", "0.005", "0.004", " 12.50 ", "99999999.995", "abc", "NaN", "1e3", "12,50", "-3"]
    df = conform_types(landed(spark, [line(str(i), amount=a) for i, a in enumerate(texts)]))
    got = {r[0]: r[1] for r in df.select("transaction_id", "amount").collect()}
    expect = ["12.35", "1.01", "0.01", "0.00", "12.50", None, None, None, None, None, "-3.00"]
    assert [None if got[str(i)] is None else str(got[str(i)]) for i in range(len(texts))] == expect
    bad = {r[0]: r[1] for r in df.select("transaction_id", "bad_fields").collect()}
    assert bad["5"] == ["amount"] and bad["0"] == []


def test_dates_and_versions(spark):
    cases = [
        ("a", "2026-02-16", "2026-02-16 10:00:00"),
        ("b", "2026", "2026-02-16T12:00:00+02:00"),
        ("c", "2026-02-30", "10:00:00"),
        ("d", "04/03/2025", "1700000000"),
        ("e", "2025-3-4", "2026-02-16 10:00:00.123456"),
        ("f", "2026-02-16 junk", "2026-13-40 10:00:00"),
    ]
    df = conform_types(landed(spark, [line(t, date=d, version=v) for t, d, v in cases]))
    got = {r[0]: (r[1], r[2]) for r in df.select("transaction_id", "transaction_date", "updated_at").collect()}
    assert str(got["a"][0]) == "2026-02-16" and got["a"][1] == ts("2026-02-16 10:00:00")
    assert got["b"] == (None, ts("2026-02-16 10:00:00"))  # an offset is honoured: the same instant as 'a'
    assert got["c"] == (None, None) and got["d"] == (None, None) and got["f"] == (None, None)
    assert got["e"][0] is None and got["e"][1].microsecond == 123456


def test_text_ids_stay_text(spark):
    df = conform_types(landed(spark, [line("007"), line("NA"), line("x" * 51), line("s", status="s" * 21)]))
    got = {r[0]: r[1] for r in df.select("transaction_id", "bad_fields").collect() if r[0]}
    assert got["007"] == [] and got["NA"] == []
    # A too-long id becomes NULL and is marked as failed, not as empty.
    too_long = df.where(F.array_contains("bad_fields", "transaction_id")).select("transaction_id").collect()
    assert [r[0] for r in too_long] == [None]
    long_status = df.where(F.array_contains("bad_fields", "status")).select("transaction_id").collect()
    assert [r[0] for r in long_status] == ["s"]


def test_classify_changes(spark):
    stored = txns(spark, [txn("T1", version="2026-02-16 09:00"), txn("T3", version="2026-02-16 10:00"),
                          txn("T4", version="2026-02-16 10:00"), txn("T5", version="2026-02-16 10:00")])
    incoming = conform_types(landed(spark, [
        line("T1", version="2026-02-16 10:00:00"),
        line("T2", version="2026-02-16 11:00:00"),
        line("T3", version="2026-02-16 10:00:00"),
        line("T4", version="2026-02-16 09:00:00"),
        line("T5", version=None),
        line(None),
    ]))
    got = rows_of(incremental.classify_changes(incoming, stored), "transaction_id", "change")
    assert got == [(None, "insert"), ("T1", "update"), ("T2", "insert"), ("T3", "ignore"),
                   ("T4", "ignore"), ("T5", "ignore")]
    kept = incremental.incremental_filter(incoming, stored)
    assert rows_of(kept, "transaction_id") == [(None,), ("T1",), ("T2",)]


def test_gate_labels_rows(spark):
    stored = txns(spark, [txn("K", version="2026-03-01 08:00")])
    incoming = conform_types(landed(spark, [
        line("A"),
        line("D", version="2026-03-01 08:00:00"),
        line("D", version="2026-03-01 09:00:00"),
        line("E", amount=None),
        line("X", amount="abc"),
        line("Y", status=None),
        line("Z", version="junk"),
        line("K", version="2026-03-01 07:00:00"),
        line(None, malformed="a,b,c"),
        line("A", batch="b2"),
    ]))
    gated = gate.gate_rows(incoming, stored)
    got = rows_of(gated, "batch_file", "transaction_id", "error_message")
    assert got == [
        ("b1", None, MSG_CONSTRAINT),
        ("b1", "A", None),
        ("b1", "D", MSG_DUPLICATE),
        ("b1", "D", MSG_DUPLICATE),
        ("b1", "E", MSG_NULL),
        ("b1", "X", MSG_CONSTRAINT),
        ("b1", "Y", MSG_CONSTRAINT),
        ("b1", "Z", MSG_CONSTRAINT),
        ("b2", "A", None),
    ]
    accepted = gated.where(F.col("error_message").isNull())
    assert accepted.where(F.col("amount") != Decimal("5.00")).count() == 0
