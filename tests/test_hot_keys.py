"""Keys that hold a large share of the rows: results equal brute-force counts,
and the plans pre-aggregate per task instead of sending one key's rows to one task."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from collections import Counter

from pyspark.sql import functions as F

from helpers import txn, txns
from ledgerline.functions.keys import null_safe_anti, with_key_count
from ledgerline.operators.merge import newest_per_key
from ledgerline.operators.views import current_rows

HOT = "HOT"


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _version(i: int) -> str:
    return (dt.datetime(2026, 3, 1) + dt.timedelta(minutes=i)).strftime("%Y-%m-%d %H:%M")


def _skewed_ids(n: int) -> list:
    """A third of the ids are one hot id, a sixth are NULL, the rest mostly unique
    with a few repeats; the odd ids include an empty string and a padded one."""
    ids = []
    for i in range(n):
        if i % 3 == 0:
            ids.append(HOT)
        elif i % 6 == 1:
            ids.append(None)
        elif i % 50 == 2:
            ids.append("T2")
        else:
            ids.append(f"T{i}")
    ids[5] = ""
    ids[8] = " T8 "
    return ids


def test_key_count_equals_brute_force_with_hot_and_null_ids(spark):
    ids = _skewed_ids(600)
    df = txns(spark, [txn(t, version=_version(i)) for i, t in enumerate(ids)])
    counted = with_key_count(df, [], "transaction_id", "copies")
    want = Counter(ids)
    got = counted.select("transaction_id", "copies").collect()
    assert len(got) == len(ids)
    assert all(r["copies"] == want[r["transaction_id"]] for r in got)
    assert want[HOT] == 200 and want[None] == 100


def test_key_count_is_an_aggregate_not_a_window(spark):
    df = txns(spark, [txn(t) for t in _skewed_ids(60)])
    plan = plan_of(with_key_count(df, [], "transaction_id", "copies"))
    assert "Window" not in plan
    assert "partial_count" in plan


def test_null_safe_anti_matches_null_ids(spark):
    left_ids = _skewed_ids(120)
    right_ids = [HOT, None, "T4"]
    left = spark.createDataFrame([(t, "m") for t in left_ids], "transaction_id string, msg string")
    right = spark.createDataFrame([(t, "m") for t in right_ids], "transaction_id string, msg string")
    got = sorted(
        (r[0] is None, r[0] or "")
        for r in null_safe_anti(left, right, ["transaction_id", "msg"], "transaction_id").collect()
    )
    want = sorted((t is None, t or "") for t in left_ids if t not in right_ids)
    assert got == want


def test_newest_per_key_with_a_hot_incoming_key(spark):
    stored = [txn(HOT, amount="1.00", version=_version(100)), txn("S1", amount="1.00", version=_version(5))]
    incoming = [txn(HOT, amount=f"{i + 2}.00", version=_version(i)) for i in range(300)]
    incoming.append(txn("S1", amount="9.00", version=_version(5)))  # a tie: the stored row stays
    incoming.append(txn("N1", amount="3.00", version=_version(1)))
    merged = newest_per_key(txns(spark, stored), txns(spark, incoming), ["transaction_id"])
    got = {r["transaction_id"]: (r["updated_at"], str(r["amount"])) for r in merged.collect()}
    assert got == {
        HOT: (dt.datetime(2026, 3, 1) + dt.timedelta(minutes=299), "301.00"),
        "S1": (dt.datetime(2026, 3, 1, 0, 5), "1.00"),
        "N1": (dt.datetime(2026, 3, 1, 0, 1), "3.00"),
    }
    plan = plan_of(merged)
    assert "Window" not in plan and "partial_max" in plan


def test_newest_per_key_keeps_a_tied_stored_row_under_a_hot_key(spark):
    stored = [txn(HOT, amount="1.00", version=_version(50))]
    incoming = [txn(HOT, amount=f"{i + 2}.00", version=_version(min(i, 50))) for i in range(120)]
    merged = newest_per_key(txns(spark, stored), txns(spark, incoming), ["transaction_id"])
    assert [str(r["amount"]) for r in merged.collect()] == ["1.00"]


def test_current_view_of_a_transaction_with_many_dates(spark):
    rows = [
        txn(HOT, amount=f"{i + 1}.00", date=(dt.date(2026, 1, 1) + dt.timedelta(days=i)).isoformat(),
            version=_version(i // 2))
        for i in range(200)
    ]
    rows += [txn(f"T{i}", version=_version(i)) for i in range(50)]
    fact = txns(spark, rows)
    current = current_rows(fact)
    got = {r["transaction_id"]: r for r in current.collect()}
    assert len(got) == 51
    # Versions 99 are shared by the last two dates; the later date wins.
    assert got[HOT]["transaction_date"] == dt.date(2026, 1, 1) + dt.timedelta(days=199)
    assert str(got[HOT]["amount"]) == "200.00"
    narrow = current_rows(fact, ("customer_id", "amount"))
    assert narrow.columns == ["transaction_id", "customer_id", "amount"]
    assert sorted(map(tuple, narrow.collect())) == sorted(
        (r["transaction_id"], r["customer_id"], r["amount"]) for r in got.values()
    )
    plan = plan_of(current.where(F.col("transaction_id") == HOT))
    assert "Window" not in plan and "partial_max" in plan
