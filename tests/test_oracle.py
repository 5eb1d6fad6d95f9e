"""Jobs compared with their plain-SQL statements run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from ledgerline.plans import archive, checks, erasure, loading, reports, scans

TABLES = ["txn_feed", "landing_files", "staged_txns", "fact_txns", "error_store", "product_catalog"]


def _pairs():
    out = []
    for module in (archive, checks, scans, reports, loading, erasure):
        for const in dir(module):
            if const.endswith("_SQL"):
                job = getattr(module, const[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(module, const), id=job.__name__))
    return out


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, tables_dir, duck, job, sql):
    got = job(spark, tables_dir)
    cur = duck.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert got.columns == want_cols
    assert _sorted(got.collect()) == _sorted(want)
