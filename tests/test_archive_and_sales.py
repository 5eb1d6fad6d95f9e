"""Archived transactions leave staging and fact together; the sales summary follows fact."""

from __future__ import annotations

from helpers import day, products, rows_of, txn, txns
from ledgerline.plans import archive, erasure, runs, sales
from ledgerline.plans.inputs import landing, table, warehouse
from ledgerline.schema import LANDED_SCHEMA, TXN_COLUMNS
from ledgerline.session import work_folder
from ledgerline.sources.tables import Warehouse

AS_OF = "2026-07-01 00:00:00"


def files(wh):
    return sorted(wh.staging().inputFiles() + wh.fact().inputFiles())


def small_warehouse(spark):
    old, moved, new = txn("T1", date="2024-03-01"), txn("T2", date="2024-04-01"), txn("T3", date="2024-11-01")
    later = txn("T2", date="2024-12-01", version="2026-04-01 08:00")
    undated = txn("T4", date=None)
    wh = Warehouse(spark, work_folder(spark, "small"), buckets=4)
    return wh.adopt(txns(spark, [old, later, new, undated]), txns(spark, [old, moved, later, new]))


def test_only_transactions_that_ended_are_archived(spark):
    wh = small_warehouse(spark)
    before = {name: rows_of(rows, *TXN_COLUMNS) for name, rows in (("staging", wh.staging()), ("fact", wh.fact()))}
    april = [f for f in wh.fact().inputFiles() if "2024-04-01" in f]
    assert archive.archive_before(wh, "2024-10-01") == {"staging": 1, "fact": 1}
    assert {r[0] for r in wh.archive("staging").collect()} == {r[0] for r in wh.archive("fact").collect()} == {"T1"}
    for name, rows in (("staging", wh.staging()), ("fact", wh.fact())):
        assert rows_of(rows.unionByName(wh.archive(name)), *TXN_COLUMNS) == before[name]
    assert set(april) <= set(wh.fact().inputFiles())
    left = files(wh)
    assert archive.archive_before(wh, "2024-10-01") == {"staging": 0, "fact": 0}
    assert files(wh) == left


def test_a_stopped_move_can_be_repeated(spark):
    wh = small_warehouse(spark)
    wh.append_archive("staging", wh.staging().where("transaction_id = 'T1'"))
    archive.archive_before(wh, "2024-10-01")
    assert wh.archive("staging").count() == wh.archive("fact").count() == 1


def test_archived_rows_of_a_customer_are_erased(spark):
    wh = small_warehouse(spark)
    archive.archive_before(wh, "2024-10-01")
    receipt = erasure.erase_rows(wh, spark.createDataFrame([], LANDED_SCHEMA), "C1", work_folder(spark, "cleaned"))
    assert {r["store"]: r["rows_erased"] for r in receipt.collect()} == {
        "staging": 3, "fact": 3, "quarantine": 0, "staging_archive": 1, "fact_archive": 1,
    }
    assert archive.with_archives(wh).count() == 0


def test_a_load_after_the_move_changes_nothing(spark):
    wh = small_warehouse(spark)
    runs.load_warehouse(wh, products(spark), AS_OF)
    archive.archive_before(wh, "2024-10-01")
    left = files(wh) + wh.quarantine().inputFiles()
    runs.load_warehouse(wh, products(spark), AS_OF)
    assert files(wh) + wh.quarantine().inputFiles() == left


def test_summary_follows_changed_dates(spark):
    wh = Warehouse(spark, work_folder(spark, "small"), buckets=4)
    first = [txn("T1", date="2026-01-05"), txn("T2", date="2026-02-05", status="refunded"), txn("T3", date="2026-03-05")]
    wh.adopt(txns(spark, []), txns(spark, first))
    assert sales.refresh_sales(wh) == [day("2026-01-01"), day("2026-02-01"), day("2026-03-01")]
    kept = [f for f in wh.sales().inputFiles() if "2026-03-01" in f]
    wh.merge_fact(txns(spark, [txn("T1", date="2026-02-05", amount="7.00", version="2026-04-01 08:00")]))
    assert sales.refresh_sales(wh) == [day("2026-01-01"), day("2026-02-01")]
    got = [(r[0].isoformat(), *map(str, r[1:])) for r in sorted(wh.sales().collect())]
    assert got == [("2026-02-05", "P001", "2", "7.00", "5.00"), ("2026-03-05", "P001", "1", "5.00", "0.00")]
    assert set(kept) <= set(wh.sales().inputFiles())
    now = sorted(wh.sales().inputFiles())
    assert sales.refresh_sales(wh) == [] and sorted(wh.sales().inputFiles()) == now


def test_refreshed_summary_equals_a_fresh_one(spark, sf001):
    wh = warehouse(spark, sf001, "sales-test")
    sales.refresh_sales(wh)
    runs.daily_run(wh, landing(spark, sf001), table(spark, sf001, "product_catalog"), AS_OF)
    assert sales.refresh_sales(wh)
    columns = wh.sales().columns
    assert rows_of(wh.sales(), *columns) == rows_of(sales.daily_sales(wh.fact()), *columns)
