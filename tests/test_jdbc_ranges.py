"""The key ranges used to read a database table back in parallel."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans.inputs import table
from ledgerline.sources.jdbc import key_boundaries, range_predicates


def test_ranges_cover_every_row_once(spark, sf001):
    staged = table(spark, sf001, "staged_txns").select("transaction_id").union(
        spark.createDataFrame([(None,), ("it's",)], "transaction_id string")
    )
    staged.createOrReplaceTempView("staged_ids")
    bounds = key_boundaries(staged, "transaction_id", 8)
    assert 1 <= len(bounds) <= 7
    total = 0
    for pred in range_predicates("transaction_id", bounds):
        total += spark.sql(f"SELECT count(*) FROM staged_ids WHERE {pred}").first()[0]
    assert total == staged.count()
    assert range_predicates("k", []) == ["k IS NOT NULL", "k IS NULL"]
    assert staged.where(F.col("transaction_id").isNull()).count() == 1
