"""A load stopped between its quarantine and fact writes, then rerun, ends where one
uninterrupted load ends: the same fact and quarantine rows, none of them twice."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import runs
from ledgerline.plans.inputs import table, warehouse
from ledgerline.plans.loading import DEFAULT_AS_OF, recover_interrupted_load


def _multiset(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovered_load_equals_one_uninterrupted_load(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    recovered = _multiset(recover_interrupted_load(spark, tables_dir))
    wh = warehouse(spark, tables_dir, "one-load")
    runs.load_warehouse(wh, table(spark, tables_dir, "product_catalog"), DEFAULT_AS_OF)
    once = _multiset(wh.tables().where(F.col("table_name") != "staging"))
    assert recovered == once
    assert {key[0] for key in once} == {"fact", "quarantine"}
