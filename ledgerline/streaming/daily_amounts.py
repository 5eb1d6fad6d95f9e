"""Streaming per-date totals of landed rows, accepting late rows of any age.

A stateful streaming aggregation keyed by business date, without a
watermark: a date seen again later simply updates its row, so no row is ever
dropped for being late.  The state holds one row per date (bounded by the
calendar), and is kept in the stream checkpoint, so a restart keeps totals.
Each trigger writes the complete, small result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.convert import conform_types
from ledgerline.schema import LANDED_SCHEMA, SUM_TYPE


def daily_amounts(conformed: DataFrame) -> DataFrame:
    """Per non-NULL business date: rows (repeats included) and the exact sum of amounts."""
    return (
        conformed.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("amount_sum"),
        )
    )


def daily_amounts_stream(
    spark: SparkSession, folder: str, result_path: str, checkpoint: str, files_per_trigger: int = 1000
):
    """Stream landed-row files (Parquet, ``batch_file`` plus text fields) into per-date totals.

    Returns the StreamingQuery; it processes what is present and stops.
    """
    rows = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(result_path)

    return (
        daily_amounts(conform_types(rows))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
