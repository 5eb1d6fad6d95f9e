"""Column names, table schemas and fixed messages of the transaction warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The transaction record, in canonical order.
TXN_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "amount",
    "transaction_date",
    "status",
    "updated_at",
]

# The header line a landing file must carry, exactly.
CANONICAL_HEADER = ",".join(TXN_COLUMNS)

# Fields that must be present for a row to be complete.
REQUIRED_COLUMNS = ["transaction_id", "customer_id", "product_id", "amount", "transaction_date"]

# Length limits of the text columns (characters).
TEXT_LIMITS = {"transaction_id": 50, "customer_id": 50, "product_id": 50, "status": 20}

AMOUNT_TYPE = T.DecimalType(10, 2)
SUM_TYPE = T.DecimalType(20, 2)

TXN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# A landed row: every field is text, as read from the file.
LANDED_SCHEMA = T.StructType(
    [T.StructField("batch_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TXN_COLUMNS]
    + [T.StructField("malformed_line", T.StringType())]
)

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("error_id", T.LongType())]
    + list(TXN_SCHEMA.fields)
    + [
        T.StructField("error_message", T.StringType()),
        T.StructField("error_timestamp", T.TimestampType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [T.StructField("product_id", T.StringType()), T.StructField("product_name", T.StringType())]
)

# Error messages; they are part of the quarantine key and must not change.
MSG_DUPLICATE = "Duplicate transaction_id"
MSG_NULL = "Null value in required fields"
MSG_AMOUNT = "Amount must be greater than 0"
MSG_PRODUCT = "Invalid product_id"
MSG_CONSTRAINT = "Staging constraint violation"

# Landing file names: prefix, timestamp pattern, suffix.
BATCH_PREFIX = "daily_transactions_"
BATCH_SUFFIX = ".csv"
BATCH_TIME_FORMAT = "yyyy-MM-dd_HH-mm-ss"

# Columns the warehouse layout adds for storage only.
FACT_PARTITION = "transaction_month"
STAGING_PARTITION = "key_bucket"
STORAGE_COLUMNS = [FACT_PARTITION, STAGING_PARTITION]
