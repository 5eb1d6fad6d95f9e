"""Register the warehouse folders as catalog tables, so they can be queried by name in SQL.

Three namespaces and four tables, created only when absent:

- ``staging.transactions`` (partitioned by ``key_bucket``)
- ``public.fact_transactions`` (partitioned by ``transaction_month``)
- ``quarantine.transactions_errors``
- ``public.products`` (when a product table path is given)

The tables are external: they point at the warehouse's Parquet folders, and
dropping one leaves its files.  Jobs write the folders directly, so partitions
are recovered and cached file listings refreshed after each registration.
Changes to staging are merged first, since the table holds merged rows only;
after later ingests, call ``Warehouse.compact_staging`` before refreshing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ledgerline.schema import FACT_PARTITION, QUARANTINE_SCHEMA, STAGING_PARTITION
from ledgerline.sources.tables import FACT_STORED, STAGING_STORED, Warehouse


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_names(prefix: str = "") -> dict[str, str]:
    return {
        "staging": f"{prefix}staging.transactions",
        "fact": f"{prefix}public.fact_transactions",
        "quarantine": f"{prefix}quarantine.transactions_errors",
        "products": f"{prefix}public.products",
    }


def register_tables(spark: SparkSession, wh: Warehouse, products_path: str | None = None, prefix: str = "") -> dict:
    """Create the namespaces and tables over ``wh`` if absent; returns the table names."""
    names = table_names(prefix)
    wh.compact_staging()
    wh.compact_fact()
    for space in ("staging", "public", "quarantine"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{space} LOCATION '{wh.root}/_catalog/{prefix}{space}'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {names['staging']} ({_ddl(STAGING_STORED)}) USING parquet "
        f"PARTITIONED BY ({STAGING_PARTITION}) LOCATION '{wh.staging_path}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {names['fact']} ({_ddl(FACT_STORED)}) USING parquet "
        f"PARTITIONED BY ({FACT_PARTITION}) LOCATION '{wh.fact_path}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {names['quarantine']} ({_ddl(QUARANTINE_SCHEMA)}) USING parquet "
        f"LOCATION '{wh.quarantine_path}'"
    )
    if products_path is not None:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {names['products']} (product_id string, product_name string) "
            f"USING parquet LOCATION '{products_path}'"
        )
    refresh_tables(spark, names)
    return names


def refresh_tables(spark: SparkSession, names: dict) -> None:
    """Pick up partitions and files that jobs wrote straight to the folders."""
    for key in ("staging", "fact"):
        spark.sql(f"ALTER TABLE {names[key]} RECOVER PARTITIONS")
    for name in names.values():
        if spark.catalog.tableExists(name):
            spark.sql(f"REFRESH TABLE {name}")
