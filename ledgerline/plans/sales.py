"""A lasting summary of sales per day and product, kept in step with fact.

A new version of a transaction can change its date, product or status, and so
take it out of one row of the summary and into another, in months whose fact
rows did not change.  A refresh therefore sums up the current view again, and
compares the result with what is stored to rewrite only months that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.views import current_rows
from ledgerline.plans import runs
from ledgerline.plans.inputs import landing, table, warehouse
from ledgerline.plans.loading import DEFAULT_AS_OF
from ledgerline.sources.tables import SALES_SCHEMA, Warehouse, month_of


def daily_sales(fact: DataFrame) -> DataFrame:
    """Current transactions per day and product, with their completed and refunded amounts."""
    paid = lambda status: F.sum(F.when(F.col("status") == status, F.col("amount")).otherwise(0)).cast("decimal(20,2)")
    return (
        current_rows(fact, ("transaction_date", "product_id", "amount", "status"))
        .groupBy("transaction_date", "product_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            paid("completed").alias("completed_amount"),
            paid("refunded").alias("refunded_amount"),
        )
    )


def refresh_sales(wh: Warehouse) -> list:
    """Bring the stored summary in step with fact; returns the months rewritten (none: nothing was written)."""
    fresh = daily_sales(wh.fact()).checkpoint(eager=True)
    both = fresh.withColumn("side", F.lit(1)).unionByName(wh.sales().withColumn("side", F.lit(-1)))
    unlike = both.groupBy(*SALES_SCHEMA.fieldNames()).agg(F.sum("side").alias("side")).where("side <> 0")
    months = sorted(r[0] for r in unlike.select(month_of("transaction_date")).distinct().collect())
    if months:
        wh.replace_sales(fresh, months)
    return months


def sales_mart_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the summary, run a day, refresh the summary; returns it as stored afterwards."""
    wh = warehouse(spark, tables_dir, "sales")
    refresh_sales(wh)
    runs.daily_run(wh, landing(spark, tables_dir), table(spark, tables_dir, "product_catalog"), as_of)
    refresh_sales(wh)
    return wh.sales()
