"""Seeded samples, amendments and change batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import sampling
from ledgerline.plans import synthetic
from ledgerline.plans.inputs import table
from ledgerline.schema import TXN_COLUMNS


def test_sample_is_exact_and_independent_of_partitioning(spark, sf001):
    staged = table(spark, sf001, "staged_txns").select(*TXN_COLUMNS)
    one = {r[0] for r in sampling.sample_n(staged.repartition(1), 10, 7).select("transaction_id").collect()}
    many = {r[0] for r in sampling.sample_n(staged.repartition(13), 10, 7).select("transaction_id").collect()}
    assert len(one) == 10 and one == many
    other = {r[0] for r in sampling.sample_n(staged, 10, 8).select("transaction_id").collect()}
    assert other != one
    assert sampling.sample_n(staged.limit(3), 10, 7).count() == 3


def test_amendment_laws(spark, sf001):
    staged = table(spark, sf001, "staged_txns")
    amended = synthetic.amend_transactions(spark, sf001, n=10, seed=3)
    joined = amended.alias("a").join(staged.alias("s"), "transaction_id")
    deltas = {r[0] for r in joined.select(F.col("a.amount") - F.col("s.amount")).collect()}
    assert joined.count() == 10 and len(deltas) == 1 and 1 <= next(iter(deltas)) <= 50
    assert amended.select("status").distinct().count() == 1
    same = joined.where(
        (F.col("a.customer_id") == F.col("s.customer_id"))
        & (F.col("a.product_id") == F.col("s.product_id"))
        & (F.col("a.transaction_date") == F.col("s.transaction_date"))
    )
    assert same.count() == 10
    empty = sampling.amend_transactions(staged.limit(0), 10, 3, "2026-07-01 00:00:00")
    assert empty.count() == 0


def test_change_batch_round_trip(spark, sf001):
    batch = synthetic.change_batch(spark, sf001, n_new=20, n_amend=5, seed=1, as_of="2026-07-01 10:11:12.123456")
    rows = batch.collect()
    assert len(rows) == 25
    assert all(r["updated_at"].endswith(".123456") for r in rows)
    assert all(len(r["amount"].split(".")[1]) == 2 for r in rows)
    assert len({r["transaction_id"] for r in rows}) == 25
