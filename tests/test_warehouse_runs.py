"""Warehouse runs on disk: the life of one transaction, replays, headers and recovery."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import products, rows_of
from ledgerline.plans import runs
from ledgerline.schema import CANONICAL_HEADER, LANDED_SCHEMA, LANDING_FILES_SCHEMA, MSG_AMOUNT, MSG_PRODUCT
from ledgerline.session import work_folder
from ledgerline.sources.landing import HeaderMismatch, Landing
from ledgerline.sources.tables import Warehouse

AS_OF = "2026-03-01 00:00:00"


def one_file(spark, name, lines, header=CANONICAL_HEADER):
    files = spark.createDataFrame([(name, dt.datetime(2026, 2, 1), header)], LANDING_FILES_SCHEMA)
    rows = spark.createDataFrame([(name, *ln, None) for ln in lines], LANDED_SCHEMA)
    return Landing(files, rows)


def step_line(version, date, amount, prod="P001"):
    return ("T", "C1", prod, amount, date, "completed", f"2026-02-16 {version}:00")


def tables(wh):
    staging = rows_of(wh.staging(), "amount")
    fact = rows_of(wh.fact(), "transaction_date", "amount")
    quarantine = rows_of(wh.quarantine(), "error_message", "amount")
    return staging, [(str(d), str(a)) for d, a in fact], [(m, str(a)) for m, a in quarantine]


def test_life_of_one_transaction(spark):
    wh = Warehouse(spark, work_folder(spark, "life"))
    known = products(spark, ["P001"])
    steps = [
        step_line("10:00", "2026-01-31", "10"),
        step_line("10:00", "2026-01-31", "99"),
        step_line("09:00", "2026-01-31", "99"),
        step_line("11:00", "2026-01-31", "20"),
        step_line("12:00", "2026-01-31", "-1"),
        step_line("13:00", "2026-01-31", "-2"),
        step_line("14:00", "2026-02-01", "30"),
        step_line("14:00", "2026-02-01", "30"),
        step_line("15:00", "2026-02-01", "40", prod="P002"),
    ]
    seen = []
    for i, ln in enumerate(steps):
        runs.daily_run(wh, one_file(spark, f"daily_transactions_2026-02-{i + 10:02d}_02-00-00.csv", [ln]), known, AS_OF)
        seen.append(tables(wh))
    amount = lambda i: [str(a[0]) for a in seen[i][0]]
    assert amount(0) == ["10.00"] and amount(1) == ["10.00"] and amount(2) == ["10.00"]
    assert seen[3][1] == [("2026-01-31", "20.00")]
    assert seen[4][1] == [("2026-01-31", "20.00")] and seen[4][2] == [(MSG_AMOUNT, "-1.00")]
    assert seen[5][2] == [(MSG_AMOUNT, "-1.00")]
    assert seen[6][1] == [("2026-01-31", "20.00"), ("2026-02-01", "30.00")]
    assert seen[7] == seen[6]
    assert seen[8][1] == seen[6][1] and seen[8][2] == [(MSG_AMOUNT, "-1.00"), (MSG_PRODUCT, "40.00")]
    # The product is added: the next load releases the row (staging is revalidated in full).
    runs.load_warehouse(wh, products(spark, ["P001", "P002"]), AS_OF)
    assert tables(wh)[1] == [("2026-01-31", "20.00"), ("2026-02-01", "40.00")]


def test_untouched_months_keep_their_files(spark):
    wh = Warehouse(spark, work_folder(spark, "months"))
    known = products(spark, ["P001"])
    first = [("A", "C1", "P001", "5", "2026-01-10", "completed", "2026-02-16 10:00:00"),
             ("B", "C1", "P001", "6", "2026-02-10", "completed", "2026-02-16 10:00:00")]
    runs.daily_run(wh, one_file(spark, "daily_transactions_2026-02-16_02-00-00.csv", first), known, AS_OF)
    jan = lambda: sorted(f for f in wh.fact().inputFiles() if "transaction_month=2026-01-01" in f)
    before = jan()
    second = [("B", "C1", "P001", "7", "2026-02-10", "completed", "2026-02-17 10:00:00")]
    runs.daily_run(wh, one_file(spark, "daily_transactions_2026-02-17_02-00-00.csv", second), known, AS_OF)
    assert jan() == before
    assert rows_of(wh.fact(), "transaction_id", "amount")[1][1].to_eng_string() == "7.00"


def test_bad_header_stops_before_any_write(spark):
    wh = Warehouse(spark, work_folder(spark, "header"))
    lines = [("A", "C1", "P001", "5", "2026-01-10", "completed", "2026-02-16 10:00:00")]
    swapped = "customer_id,transaction_id,product_id,amount,transaction_date,status,updated_at"
    lnd = one_file(spark, "daily_transactions_2026-02-16_02-00-00.csv", lines, header=swapped)
    with pytest.raises(HeaderMismatch):
        runs.daily_run(wh, lnd, products(spark), AS_OF)
    assert wh.staging().count() == 0 and wh.quarantine().count() == 0


def test_backfill_is_idempotent_and_skips_bad_headers(spark):
    wh = Warehouse(spark, work_folder(spark, "backfill"))
    good = [("A", "C1", "P001", "5", "2026-01-10", "completed", "2026-02-16 10:00:00"),
            ("B", "C1", "P001", "-1", "2026-01-10", "completed", "2026-02-16 10:00:00")]
    files = spark.createDataFrame(
        [("daily_transactions_2026-02-16_02-00-00.csv", dt.datetime(2026, 2, 16), CANONICAL_HEADER),
         ("daily_transactions_2026-02-17_02-00-00.csv", dt.datetime(2026, 2, 17), "a,b,c")],
        LANDING_FILES_SCHEMA,
    )
    rows = spark.createDataFrame(
        [("daily_transactions_2026-02-16_02-00-00.csv", *ln, None) for ln in good]
        + [("daily_transactions_2026-02-17_02-00-00.csv", "C", "C1", "P001", "5", "2026-01-10", "completed",
            "2026-02-16 10:00:00", None)],
        LANDED_SCHEMA,
    )
    lnd = Landing(files, rows)
    applied = runs.backfill(wh, lnd, products(spark), AS_OF)
    assert applied == ["daily_transactions_2026-02-16_02-00-00.csv"]
    snapshot = tables(wh)
    assert runs.backfill(wh, lnd, products(spark), AS_OF) == []
    assert tables(wh) == snapshot
    outcomes = rows_of(wh.runs(), "file_name", "outcome")
    assert [o for _, o in outcomes] == [runs.APPLIED, runs.SKIPPED_HEADER]
    assert "C" not in [r[0] for r in wh.staging().select("transaction_id").collect()]


def test_load_interrupted_after_quarantine_is_repaired(spark):
    wh = Warehouse(spark, work_folder(spark, "recover"))
    lines = [("A", "C1", "P001", "5", "2026-01-10", "completed", "2026-02-16 10:00:00"),
             ("B", "C1", "P404", "6", "2026-01-10", "completed", "2026-02-16 10:00:00")]
    lnd = one_file(spark, "daily_transactions_2026-02-16_02-00-00.csv", lines)
    known = products(spark)
    runs.ingest_file(wh, lnd, "daily_transactions_2026-02-16_02-00-00.csv", AS_OF)
    runs.load_quarantine(wh, runs.validate(wh, known), AS_OF)  # the fact write never happened
    assert wh.fact().count() == 0
    runs.load_warehouse(wh, known, AS_OF)
    assert rows_of(wh.fact(), "transaction_id") == [("A",)]
    assert rows_of(wh.quarantine(), "transaction_id", "error_message") == [("B", MSG_PRODUCT)]
    assert wh.quarantine().where(F.col("error_id").isNull()).count() == 0


def test_bucket_count_is_kept_with_the_tables(spark):
    root = work_folder(spark, "layout")
    assert Warehouse(spark, root, buckets=8).buckets == 8
    assert Warehouse(spark, root, buckets=64).buckets == 8
