"""Properties of the keyed merges, checked on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import txn, txns
from ledgerline.operators.merge import newest_per_key

KEYS = st.sampled_from(["A", "B", "C", "D"])
HOURS = st.integers(min_value=0, max_value=5)
AMOUNTS = st.sampled_from(["1.00", "2.00", "3.00"])
ROW = st.tuples(KEYS, HOURS, AMOUNTS)


def _rows(spark, rows):
    return txns(spark, [txn(k, amount=a, version=f"2026-03-01 {h:02d}:00") for k, h, a in rows])


def _state(df):
    return sorted((r["transaction_id"], r["updated_at"], str(r["amount"])) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stored=st.lists(ROW, max_size=6, unique_by=lambda r: r[0]),
    incoming=st.lists(ROW, max_size=6, unique_by=lambda r: r[0]),
)
def test_staging_merge_properties(spark, stored, incoming):
    merged = newest_per_key(_rows(spark, stored), _rows(spark, incoming), ["transaction_id"])
    state = _state(merged)
    # Keys stay unique and cover both inputs.
    assert [k for k, _, _ in state] == sorted({r[0] for r in stored} | {r[0] for r in incoming})
    # Versions never go down, and only a strictly newer version replaces a stored row.
    old = {k: (h, a) for k, h, a in stored}
    new = {k: (h, a) for k, h, a in incoming}
    for k, version, amount in state:
        if k in old and (k not in new or new[k][0] <= old[k][0]):
            expect = old[k]
        else:
            expect = new[k]
        assert (version, amount) == (dt.datetime(2026, 3, 1, expect[0]), expect[1])
    # Replaying the same batch changes nothing.
    again = newest_per_key(merged, _rows(spark, incoming), ["transaction_id"])
    assert _state(again) == state
