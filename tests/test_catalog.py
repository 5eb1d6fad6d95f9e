"""Warehouse folders registered as catalog tables."""

from __future__ import annotations

from ledgerline.plans import inputs, runs
from ledgerline.sources.catalog import refresh_tables, register_tables


def test_tables_read_by_name_follow_the_folders(spark, sf001):
    wh = inputs.warehouse(spark, sf001, "catalog-test")
    names = register_tables(spark, wh, f"{sf001}/product_catalog.parquet", prefix="t_catalog_")
    assert spark.table(names["staging"]).count() == wh.staging().count()
    before = spark.table(names["fact"]).count()
    runs.load_warehouse(wh, spark.table(names["products"]), "2026-07-01 00:00:00")
    refresh_tables(spark, names)
    assert spark.table(names["fact"]).count() == wh.fact().count() >= before
    assert spark.table(names["quarantine"]).count() == wh.quarantine().count()
    # Registering again keeps the tables as they are.
    assert register_tables(spark, wh, prefix="t_catalog_") == names
    months = spark.sql(f"SHOW PARTITIONS {names['fact']}").count()
    assert months == wh.fact().select("transaction_date").selectExpr("trunc(transaction_date, 'month')").distinct().count()
