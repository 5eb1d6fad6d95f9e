"""Erasing a customer: every way to write the id, rows that lost it, and a clean rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import txn, txns
from ledgerline.plans import erasure, runs
from ledgerline.plans.inputs import empty_warehouse, landing, table, warehouse
from ledgerline.schema import LANDED_SCHEMA, QUARANTINE_SCHEMA
from ledgerline.session import work_folder
from ledgerline.sources.landing import Landing
from ledgerline.sources.tables import Warehouse

AS_OF = "2026-07-01 00:00:00"


def test_ids_are_read_however_they_are_written(spark):
    same = ["CUST_7", "cust_7", " Cu st_7\t", "CUST_７", "CUST_٧", "cust_\U0001d7d5", " CUST_7 "]
    other = ["CUST_77", "CUST7", "CÜST_7", "", None, "CUST_8"]
    rows = spark.createDataFrame([(x,) for x in same + other], "c string")
    got = rows.select(erasure.names_customer(F.col("c"), "cust_٧ ").alias("n")).collect()
    assert [r["n"] for r in got] == [True] * len(same) + [False] * len(other)


def test_rows_that_lost_their_customer(spark):
    # Made-up rows: T1 names the customer in quarantine only, and shares its id with rows without one.
    wh = Warehouse(spark, work_folder(spark, "erase"), buckets=4)
    error = (1, *txn("T1", cust="cust_7"), "x", dt.datetime(2026, 1, 1))
    stored = [txn("T1", cust=None), txn("T2", cust="C2"), txn("T3", cust=None), txn("T4", cust="CUST_7", date="2026-05-01")]
    wh.adopt(txns(spark, stored), txns(spark, stored), spark.createDataFrame([error], QUARANTINE_SCHEMA))
    blank = (None,) * 7
    lines = [
        ("a.csv", "T1", None, "P1", "1", "x", "y", "z", None),
        ("a.csv", "T2", "C2", "P1", "1", "x", "y", "z", None),
        ("a.csv", "T2", "C2", "P1", "1", "x", "y", "z", None),
        ("a.csv", *blank, "T9, CUST_7 ,too,few"),
        ("a.csv", *blank, "T9,CUST_77"),
        ("b.csv", "T4", "CUST_7", "P1", "1", "x", "y", "z", None),
        ("b.csv", None, None, "P1", "1", "x", "y", "z", None),
        ("c.csv", "T5", "CUST_7", "P1", "1", "x", "y", "z", None),
    ]
    landed, cleaned = spark.createDataFrame(lines, LANDED_SCHEMA), work_folder(spark, "cleaned")
    receipt = {r[0]: tuple(r)[1:] for r in erasure.erase_rows(wh, landed, "CUST_7", cleaned).collect()}
    assert receipt == {
        "a.csv": (5, 2, 3), "b.csv": (2, 1, 1), "c.csv": (1, 1, 0), "staging": (4, 2, 2), "fact": (4, 2, 2), "quarantine": (1, 1, 0),
    }
    left = {"T2", "T3"}
    assert {r[0] for r in wh.staging().collect()} == {r[0] for r in wh.fact().collect()} == left
    assert wh.quarantine().count() == 0
    kept = erasure.cleaned_rows(spark, cleaned)
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in landed.collect() if tuple(r) in [lines[i] for i in (1, 2, 4, 6)])


def test_second_run_erases_nothing_and_a_rebuild_stays_clean(spark, sf001):
    wh, given = warehouse(spark, sf001, "erase-test"), landing(spark, sf001)
    others = sorted(f for f in wh.fact().inputFiles())
    cleaned = work_folder(spark, "cleaned")
    first = erasure.erase_rows(wh, given.rows, "CUST_7", cleaned).collect()
    assert all(r["rows_erased"] + r["rows_left"] == r["rows_before"] for r in first)
    assert sum(r["rows_erased"] for r in first) > 0 and sorted(wh.fact().inputFiles()) != others
    files = sorted(wh.staging().inputFiles() + wh.fact().inputFiles() + wh.quarantine().inputFiles())
    again = erasure.erase_rows(wh, erasure.cleaned_rows(spark, cleaned), "CUST_7", work_folder(spark, "cleaned")).collect()
    assert sum(r["rows_erased"] for r in again) == 0
    assert sorted(wh.staging().inputFiles() + wh.fact().inputFiles() + wh.quarantine().inputFiles()) == files
    counts = {r["store"]: r["rows_left"] for r in first}
    assert (counts["staging"], counts["fact"], counts["quarantine"]) == (wh.staging().count(), wh.fact().count(), wh.quarantine().count())
    rebuilt = empty_warehouse(spark, "rebuild-test")
    newest = table(spark, sf001, "landing_files").orderBy(F.desc("file_name")).limit(8)
    runs.rebuild_staging(rebuilt, Landing(newest, erasure.cleaned_rows(spark, cleaned)), AS_OF)
    named = erasure.names_customer(F.col("customer_id"), "CUST_7")
    assert rebuilt.staging().count() > 0
    assert rebuilt.staging().where(named).count() == rebuilt.quarantine().where(named).count() == 0
