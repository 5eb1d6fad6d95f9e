"""Landing batches in a real folder: directories of part files, stops in the middle, odd parameters.

All transactions are made up for the test.
"""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.convert import utc_instant
from ledgerline.operators import quality
from ledgerline.operators.merge import quarantine_additions
from ledgerline.plans import runs, scans
from ledgerline.plans.inputs import table
from ledgerline.plans.reports import file_date
from ledgerline.schema import CANONICAL_HEADER, TXN_COLUMNS
from ledgerline.sources.landing import read_landing_folder, scan_csv

AS_OF = datetime(2026, 1, 5, 2)


def transactions(spark, n, version="2026-01-04 10:00:00"):
    return spark.range(n).select(
        F.concat(F.lit("t"), "id").alias("transaction_id"), F.lit("CUST_1").alias("customer_id"), F.lit("P001").alias("product_id"),
        F.lit("9.50").cast("decimal(10,2)").alias("amount"), F.lit("2026-01-04").cast("date").alias("transaction_date"),
        F.lit("completed").alias("status"), F.lit(version).cast("timestamp").alias("updated_at"),
    )


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([("P001", "Pen")], "product_id string, product_name string")


def test_instants_may_be_dates_or_have_a_zone(spark):
    forms = ["2024-07-01", "2024-07-01T00:00:00Z", "2024-07-01 02:00:00+02:00", datetime(2024, 7, 1)]
    row = spark.range(1).select(*[F.unix_seconds(utc_instant(f)).alias(f"c{i}") for i, f in enumerate(forms)]).first()
    assert set(row) == {1719792000}
    with pytest.raises(ValueError):
        utc_instant("July 2024")


def test_error_time_does_not_depend_on_the_zone_of_the_client(spark):
    zone = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        errors = transactions(spark, 1).withColumn("error_message", F.lit("x"))
        added = quarantine_additions(errors, errors.limit(0), datetime(2026, 1, 5))
        assert added.select(F.unix_seconds("error_timestamp")).first()[0] == 1767571200
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_nan_amounts_are_missing_and_names_may_lack_a_date(spark, catalog):
    rows = transactions(spark, 1).withColumn("amount", F.lit(float("nan"))).select(*TXN_COLUMNS)
    assert quality.annotate(rows, catalog).first()["errors"] == ["Null value in required fields"]
    assert spark.range(1).select(file_date(F.lit("daily_transactions_x.csv"))).first()[0] is None


def test_fact_changes_within_dates(spark, sf001):
    got = scans.fact_changes_since(spark, sf001, "2024-05-01", "2024-04-10", "2024-05-20")
    want = table(spark, sf001, "fact_txns").where(
        "updated_at > timestamp'2024-05-01 00:00:00' and transaction_date between date'2024-04-10' and date'2024-05-20'"
    )
    assert got.count() == want.count() > 0 and got.exceptAll(want.select(*got.columns)).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(transaction_date" in plan.split("PushedFilters")[1]


def test_scanned_lines_are_not_shuffled(spark, tmp_path):
    for i in (1, 2):
        (tmp_path / f"daily_transactions_2026-03-0{i}_02-00-00.csv").write_text(f"{CANONICAL_HEADER}\nA{i},C1,P1,5,2026-03-01,completed,\n")
    rows, rejected = scan_csv(spark, str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # no table counts as small by itself
    try:
        plan = read_landing_folder(spark, str(tmp_path)).rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r["transaction_id"] for r in rows.collect()) == ["A1", "A2"] and rejected.isEmpty()
