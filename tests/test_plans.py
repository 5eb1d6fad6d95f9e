"""Physical plans: pruning and pushdown reach the scans, and no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.convert import conform_types
from ledgerline.plans import checks, reports, scans
from ledgerline.plans.inputs import table
from ledgerline.sources.landing import batch_of_path


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_range_reads_only_its_months(spark, sf001):
    plan = plan_of(scans.fact_date_range(spark, sf001, "2024-03-01", "2024-05-31"))
    partition_filters = [ln for ln in plan.splitlines() if ln.startswith("PartitionFilters")]
    assert partition_filters and "transaction_month" in partition_filters[0]
    assert "2024-03-01" in partition_filters[0] and "2024-05-01" in partition_filters[0]


def test_key_version_scan_reads_two_columns(spark, sf001):
    plan = plan_of(scans.key_version_scan(spark, sf001))
    assert "ReadSchema: struct<transaction_id:string,updated_at:timestamp>" in plan


def test_customer_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(scans.fact_by_customer(spark, sf001, "CUST_7"))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,CUST_7)]" in plan


@pytest.mark.parametrize(
    "job",
    [
        checks.conform_types,
        checks.constraint_gate,
        checks.file_rejection_rates,
        checks.dq_split,
        checks.quality_report,
        reports.monthly_fact_totals,
        reports.customer_totals,
        reports.top_customers,
        reports.amendment_deltas,
        reports.version_history,
        reports.landing_vs_staging_gap,
        reports.staging_fact_reconciliation,
        reports.heavy_hitter_customers,
        reports.approx_amount_quantiles,
        scans.landing_file_inventory,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_the_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_batches_are_named_without_searching_their_paths(spark):
    folder = "file:/a/daily_transactions_x"
    paths = [f"{folder}/daily_transactions_1.csv/part-0.csv", f"{folder}/daily_transactions_2.csv", f"{folder}/other.csv"]
    named = spark.createDataFrame([(p,) for p in paths], "path string").select(batch_of_path(F.col("path")))
    assert [r[0] for r in named.collect()] == ["daily_transactions_1.csv", "daily_transactions_2.csv", "other.csv"]
    assert "regexp" not in plan_of(named)


def test_fields_are_converted_once(spark, sf001):
    plan = conform_types(table(spark, sf001, "txn_feed"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as decimal(10,2)") == plan.count("as timestamp)") == 1


def test_tasks_of_the_version_history_grow_with_the_feed(spark, sf001, monkeypatch):
    rows = table(spark, sf001, "txn_feed").count()
    monkeypatch.setattr(reports, "HISTORY_ROWS", rows // 20)
    history = reports.version_history(spark, sf001)
    assert "REPARTITION_BY_NUM" in plan_of(history)
    assert f", {rows // (rows // 20) + 1})" in plan_of(history)
