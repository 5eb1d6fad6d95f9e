"""Reports that change a warehouse and tell what changed."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import loading, runs
from ledgerline.plans.inputs import landing, table, warehouse

AS_OF = "2026-07-01 00:00:00"


def test_second_run_has_no_impact(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = warehouse(spark, folder, "impact-test")
    args = (wh, landing(spark, folder), table(spark, folder, "product_catalog"), AS_OF)
    first = loading.impact_of_run(*args).collect()
    assert sum(r["transactions_after"] for r in first) == wh.fact().select("transaction_id").distinct().count()
    assert any(r["transactions_before"] != r["transactions_after"] for r in first)
    second = loading.impact_of_run(*args).collect()
    # What the first run emptied is listed there with zeros and is gone in the second report.
    left = {(r[0], r[1], r[4], r[5]) for r in first if r["transactions_after"]}
    assert left == {(r[0], r[1], r[4], r[5]) for r in second}
    assert all((r[2], r[3]) == (r[4], r[5]) for r in second)


def test_released_rows_are_those_of_added_products(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    wh = warehouse(spark, folder, "release-test")
    catalog = table(spark, folder, "product_catalog")
    known = {r[0] for r in catalog.select("product_id").collect()}
    runs.load_warehouse(wh, catalog, AS_OF)
    stored = {(r["transaction_id"], r["transaction_date"]): r["updated_at"] for r in wh.fact().collect()}
    entries = wh.quarantine().count()
    want = {
        tuple(r)
        for r in wh.staging().collect()
        if r["product_id"] not in known
        and r["product_id"][:1] == "P"
        and len(r["product_id"]) >= 4
        and all(c in "0123456789" for c in r["product_id"][1:])
        and r["amount"] > 0
        and ((key := (r["transaction_id"], r["transaction_date"])) not in stored or r["updated_at"] > stored[key])
    }
    got = [tuple(r) for r in loading.release_held(wh, catalog, AS_OF).collect()]
    assert want and len(got) == len(want) and set(got) == want
    assert wh.quarantine().count() == entries
    before = wh.fact().agg(F.count("*"), F.sum(F.xxhash64("*") % 1000003)).first()
    runs.load_warehouse(wh, spark.read.parquet(f"{wh.root}/products"), AS_OF)
    assert wh.fact().agg(F.count("*"), F.sum(F.xxhash64("*") % 1000003)).first() == before
