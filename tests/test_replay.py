"""Staging after a rebuild, an ingest or one upsert, and staging and fact after a
backfill, equal a plain replay, file by file; an exported CSV batch reads back as
the rows it was written from.

The replay below folds the converted rows of each file, in name order, into a
dictionary keyed by transaction_id, following the gate's rules: a row enters
when its id is new or NULL, its version is strictly newer than the stored one,
or its version text does not convert; every copy of an id repeated among the
entering rows of one file is refused, as is a row with an empty required
field or a field that fails conversion or its constraints.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.convert import conform_types
from ledgerline.plans.inputs import table
from ledgerline.plans.loading import (
    backfill_landing_files,
    ingest_latest_file,
    rebuild_staging_from_landing,
    staging_upsert,
)
from ledgerline.plans.synthetic import csv_batch_export
from ledgerline.schema import CANONICAL_HEADER, REQUIRED_COLUMNS, TXN_COLUMNS


def _replay(rows, files, staged=None, after_file=None) -> dict:
    by_file = defaultdict(list)
    for r in rows:
        if not r["malformed"]:
            by_file[r["batch_file"]].append(r)
    staged = dict(staged or {})
    for name, header in sorted(files):
        if header != CANONICAL_HEADER:
            continue
        entering = []
        for r in by_file[name]:
            tid, version = r["transaction_id"], r["updated_at"]
            stored = staged.get(tid) if tid is not None else None
            new_or_newer = stored is None or (version is not None and version > stored["updated_at"])
            if new_or_newer or "updated_at" in r["bad_fields"]:
                entering.append(r)
        copies = Counter(r["transaction_id"] for r in entering)
        for r in entering:
            empty = any(r[c] is None and c not in r["bad_fields"] for c in REQUIRED_COLUMNS)
            constraint = bool(r["bad_fields"]) or r["status"] is None or r["updated_at"] is None
            if copies[r["transaction_id"]] == 1 and not empty and not constraint:
                staged[r["transaction_id"]] = r
        if after_file is not None:
            after_file(staged)
    return {tid: tuple(r[c] for c in TXN_COLUMNS) for tid, r in staged.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuild_equals_a_plain_replay(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    rows = conform_types(table(spark, tables_dir, "txn_feed")).collect()
    files = [tuple(r) for r in table(spark, tables_dir, "landing_files").select("file_name", "header").collect()]
    want = _replay(rows, files)
    rebuilt = rebuild_staging_from_landing(spark, tables_dir).select(*TXN_COLUMNS).collect()
    got = {r["transaction_id"]: tuple(r) for r in rebuilt}
    assert len(rebuilt) == len(got)
    assert got == want
    assert want


def _staged(spark, tables_dir) -> dict:
    return {r["transaction_id"]: r for r in table(spark, tables_dir, "staged_txns").select(*TXN_COLUMNS).collect()}


def _by_id(df) -> dict:
    rows = df.select(*TXN_COLUMNS).collect()
    out = {r["transaction_id"]: tuple(r) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_of_the_newest_file_equals_one_replayed_file(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    files = table(spark, tables_dir, "landing_files").select("file_name", "header").collect()
    newest = max(tuple(r) for r in files)
    rows = conform_types(table(spark, tables_dir, "txn_feed").where(f"batch_file = '{newest[0]}'")).collect()
    if newest[1] != CANONICAL_HEADER:
        with pytest.raises(ValueError):
            ingest_latest_file(spark, tables_dir).collect()
        return
    want = _replay(rows, [newest], _staged(spark, tables_dir))
    assert _by_id(ingest_latest_file(spark, tables_dir)) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staging_upsert_equals_one_replayed_batch(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    feed = table(spark, tables_dir, "txn_feed")
    name = max(r[0] for r in feed.select("batch_file").distinct().collect())
    rows = conform_types(feed.where(f"batch_file = '{name}'")).collect()
    want = _replay(rows, [(name, CANONICAL_HEADER)], _staged(spark, tables_dir))
    assert _by_id(staging_upsert(spark, tables_dir)) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_export_reads_back_without_loss(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    exported = csv_batch_export(spark, tables_dir)
    assert exported.select("batch_file").distinct().count() == 1
    staged = table(spark, tables_dir, "staged_txns").select(*TXN_COLUMNS)
    assert sorted(map(tuple, exported.select(*TXN_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, staged.collect()), key=repr
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_equals_a_replay_with_a_load_after_each_file(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    known = {r[0] for r in table(spark, tables_dir, "product_catalog").select("product_id").collect()}
    fact = {
        (r["transaction_id"], r["transaction_date"]): tuple(r)
        for r in table(spark, tables_dir, "fact_txns").select(*TXN_COLUMNS).collect()
    }
    version = TXN_COLUMNS.index("updated_at")

    def load(staged):
        # A staged row is valid when complete, priced above zero and of a known product;
        # it replaces the fact row of its (id, date) only when strictly newer.
        for r in staged.values():
            if any(r[c] is None for c in REQUIRED_COLUMNS) or r["amount"] <= 0 or r["product_id"] not in known:
                continue
            key = (r["transaction_id"], r["transaction_date"])
            if key not in fact or r["updated_at"] > fact[key][version]:
                fact[key] = tuple(r[c] for c in TXN_COLUMNS)

    rows = conform_types(table(spark, tables_dir, "txn_feed")).collect()
    files = [tuple(r) for r in table(spark, tables_dir, "landing_files").select("file_name", "header").collect()]
    staging = _replay(rows, files, _staged(spark, tables_dir), load)
    result = backfill_landing_files(spark, tables_dir)
    rebuilt = {
        name: result.where(F.col("table_name") == name).select(*TXN_COLUMNS).collect() for name in ("staging", "fact")
    }
    assert {r["transaction_id"]: tuple(r) for r in rebuilt["staging"]} == staging
    got_fact = Counter((r["transaction_id"], r["transaction_date"]) for r in rebuilt["fact"])
    assert max(got_fact.values()) == 1
    assert {(r["transaction_id"], r["transaction_date"]): tuple(r) for r in rebuilt["fact"]} == fact
