"""ledgerline: an incremental transaction warehouse on Spark.

Daily landing files of shop transactions are converted to table types, gated,
merged into a staging table (newest version per transaction wins), validated
against five quality rules, and loaded into a month-partitioned fact table,
with rejected rows kept in an append-only quarantine.  Every step is a
DataFrame transform; the few writes go through ``ledgerline.sources.tables``.
"""

__all__ = ["schema"]
