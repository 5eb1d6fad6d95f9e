"""The staging gate: stop rows that staging's keys and constraints would refuse.

Staging keeps one row per ``transaction_id`` with every column filled, ids at
most 50 characters and status at most 20.  Rather than let a bad row abort a
whole file, the gate labels it with the rule it breaks so it can be
quarantined; accepted rows carry a NULL ``error_message``.

Each ``batch_file`` is a separate batch: duplicates are judged among the rows
of one file that enter the gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.convert import failed, was_empty
from ledgerline.functions.keys import mark_repeated
from ledgerline.operators.incremental import IGNORE, classify_changes
from ledgerline.session import written
from ledgerline.schema import (
    MSG_CONSTRAINT,
    MSG_DUPLICATE,
    MSG_NULL,
    REQUIRED_COLUMNS,
    TXN_COLUMNS,
)


class GateRejected(ValueError):
    """Raised in strict mode when any row of a batch fails the gate."""


def gate_rows(conformed: DataFrame, staging: DataFrame) -> DataFrame:
    """Accepted rows (``error_message`` NULL) and one row per failure.

    Output: ``batch_file``, the seven typed columns and ``error_message``.
    Rows are converted and labelled once, before their ids are counted.
    """
    classified = written(classify_changes(conformed, staging), "labelled")
    return gate_classified(classified, conformed.where(F.col("malformed")))


def gate_classified(classified: DataFrame, malformed_rows: DataFrame) -> DataFrame:
    """The gate over rows already labelled by ``classify_changes``, plus malformed lines."""
    entering = classified.where((F.col("change") != IGNORE) | failed("updated_at"))
    counted = mark_repeated(entering, ["batch_file"], "transaction_id", "_repeated")
    any_empty = F.lit(False)
    for c in REQUIRED_COLUMNS:
        any_empty = any_empty | was_empty(c)
    duplicate = F.col("_repeated")
    constraint = (F.size("bad_fields") > 0) | F.col("status").isNull() | F.col("updated_at").isNull()
    errors = F.array_compact(
        F.array(
            F.when(duplicate, F.lit(MSG_DUPLICATE)),
            F.when(any_empty, F.lit(MSG_NULL)),
            F.when(~duplicate & ~any_empty & constraint, F.lit(MSG_CONSTRAINT)),
        )
    )
    # One pass: a row without errors yields itself once with a NULL message.
    judged = counted.select("batch_file", *TXN_COLUMNS, F.explode_outer(errors).alias("error_message"))
    malformed = malformed_rows.select(
        "batch_file", *TXN_COLUMNS, F.lit(MSG_CONSTRAINT).alias("error_message")
    )
    return judged.unionByName(malformed)


def file_outcomes(conformed: DataFrame, staging: DataFrame) -> DataFrame:
    """Per file and outcome ('accepted', 'ignored' or an error message): row counts."""
    classified = written(classify_changes(conformed, staging), "labelled")
    gated = gate_classified(classified, conformed.where(F.col("malformed"))).select(
        "batch_file", F.coalesce("error_message", F.lit("accepted")).alias("outcome")
    )
    ignored = (
        classified.where((F.col("change") == IGNORE) & ~failed("updated_at"))
        .select("batch_file", F.lit("ignored").alias("outcome"))
    )
    return (
        gated.unionByName(ignored)
        .groupBy("batch_file", "outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
