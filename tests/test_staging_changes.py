"""Staging as merged rows plus appended changes: what is written, read and skipped."""

from __future__ import annotations

import pytest

from helpers import products, txn, txns
from ledgerline.functions.keys import mark_repeated
from ledgerline.plans import days, runs, scans
from ledgerline.session import work_folder
from ledgerline.sources import tables
from ledgerline.sources.landing import newest_landing, write_batch
from test_hot_keys import HOT, _skewed_ids, plan_of

AS_OF = "2026-07-01 00:00:00"


def merged_files(wh) -> set:
    return set(tables.read_or_empty(wh.spark, wh.staging_path, tables.STAGING_STORED).inputFiles())


def state(wh) -> dict:
    return {r["transaction_id"]: str(r["amount"]) for r in wh.staging().collect()}


@pytest.fixture
def wh(spark):
    stored = [txn(f"T{i}", amount="1.00") for i in range(40)]
    return tables.Warehouse(spark, work_folder(spark, "changes")).adopt(txns(spark, stored), products=products(spark))


def test_changes_are_appended_and_merged_together(spark, wh, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_FILES", 3)
    want, files = state(wh), merged_files(wh)
    for i in range(3):
        rows = [txn("T1", amount=f"{i + 2}", version=f"2026-03-02 0{i}:00"), txn(f"N{i}", amount="5")]
        old = [txn("T2", amount="9", version="2026-03-01 08:00"), txn("T3", amount="9", version="2026-02-01 08:00")]
        assert wh.merge_staging(txns(spark, rows + old))
        assert not wh.merge_staging(txns(spark, rows + old))  # nothing is newer now
        want |= {"T1": f"{i + 2}.00", f"N{i}": "5.00"}
        assert state(wh) == want and merged_files(wh) == files
    assert wh.merge_staging(txns(spark, [txn("N9", amount="5")]))
    assert state(wh) == want | {"N9": "5.00"} and merged_files(wh) != files
    assert wh.compact_staging() == 0


def test_a_stop_after_the_merge_is_harmless(spark, wh, monkeypatch):
    wh.merge_staging(txns(spark, [txn("T1", amount="7", version="2026-03-02 00:00")]))
    want = state(wh)
    with monkeypatch.context() as patch:
        patch.setattr(wh, "_empty_folder", lambda path: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            wh.compact_staging()
    assert state(wh) == want
    wh.compact_staging()
    assert state(wh) == want and len(want) == wh.staging().count() == 40


def test_an_ingest_narrows_staging_before_any_shuffle(spark, wh, monkeypatch):
    folder, seen = work_folder(spark, "landing"), []
    write_batch(txns(spark, [txn("T1", version="2026-03-02 00:00"), txn("N1")]), folder, AS_OF)
    classify = runs.classify_changes
    monkeypatch.setattr(runs, "classify_changes", lambda rows, stored: seen.append(stored) or classify(rows, stored))
    counts = days.ingest_newest(wh, folder, AS_OF)
    assert counts == {"insert": 1, "update": 1}
    assert [r["transaction_id"] for r in seen[0].collect()] == ["T1"]
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert newest_landing(spark, folder).rows.count() == 2


def test_repeated_keys_equal_brute_force(spark):
    ids = _skewed_ids(600)
    marked = mark_repeated(txns(spark, [txn(t) for t in ids]), [], "transaction_id", "again")
    assert sorted((str(r[0]), r[1]) for r in marked.select("transaction_id", "again").collect()) == sorted((str(t), ids.count(t) > 1) for t in ids)
    assert ids.count(HOT) == 200
    plan = plan_of(marked)  # the rows are not shuffled to meet their own keys
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_files_without_a_customer_are_skipped(spark):
    # Long ids, so that no dictionary of them is kept: it would rule out values too.
    name = lambda i: f"CUSTOMER_{i:036d}"
    rows = [txn(f"T{i}", cust=name(2 * i)) for i in range(40_000)]
    wh = tables.Warehouse(spark, work_folder(spark, "bloom")).adopt(txns(spark, []), txns(spark, rows))
    plain = work_folder(spark, "plain")
    wh.fact().coalesce(1).sortWithinPartitions("customer_id").write.parquet(plain)

    def rows_read(found, expected: int) -> int:
        assert len(found.collect()) == expected
        plan = found._jdf.queryExecution().executedPlan()
        while plan.children().size():
            plan = plan.children().head()
        return plan.metrics().apply("numOutputRows").value()

    assert rows_read(scans.fact_by_customer(spark, wh, name(100)), 1) > 0
    # An id between others, which no row has: only the Bloom filter tells.
    assert rows_read(scans.fact_by_customer(spark, wh, name(101)), 0) == 0
    assert rows_read(spark.read.parquet(plain).where(f"customer_id = '{name(101)}'"), 0) > 0
