"""Approximate reports against exact computations over the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators.views import current_rows
from ledgerline.plans import reports
from ledgerline.plans.inputs import table


def test_distinct_customers_within_five_percent(spark, sf01):
    got = {r["txn_month"]: r["customers"] for r in reports.approx_distinct_customers(spark, sf01).collect()}
    exact = (
        current_rows(table(spark, sf01, "fact_txns"))
        .groupBy(F.trunc("transaction_date", "month").alias("m"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r["m"]] - r["n"]) <= 0.05 * r["n"]


def test_amount_quantiles_within_one_percent_of_rank(spark, sf01):
    got = reports.approx_amount_quantiles(spark, sf01).collect()
    staged = table(spark, sf01, "staged_txns")
    by_status = {}
    for r in staged.select("status", "amount").collect():
        by_status.setdefault(r[0], []).append(r[1])
    assert {r["status"] for r in got} == set(by_status)
    for r in got:
        values = sorted(by_status[r["status"]])
        n = len(values)
        assert r["rows"] == n and r["amount"] in values
        target = max(1, int(r["p"] * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == r["amount"]]
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_match_exact_counts(spark, sf01):
    got = {r[0]: r[1] for r in reports.heavy_hitter_customers(spark, sf01, share=0.01).collect()}
    rows = table(spark, sf01, "txn_feed").where(F.col("customer_id").isNotNull())
    total = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("customer_id").count().collect()}
    assert set(got) == {c for c, n in exact.items() if n >= 0.01 * total}
    assert all(abs(got[c] - exact[c]) <= 0.001 * total for c in got)
