"""Several scheduled days on one lasting warehouse and landing folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import products, txn, txns
from ledgerline.plans import days, reports
from ledgerline.plans.inputs import lasting_warehouse, table
from ledgerline.session import work_folder
from ledgerline.schema import CANONICAL_HEADER
from ledgerline.sources.landing import list_batches, newest_landing, write_batch
from ledgerline.sources.tables import Warehouse

AS_OF = "2026-07-01 02:00:00"


def contents(wh) -> list:
    return sorted(map(str, wh.tables().collect()))


def test_each_day_continues_the_one_before(spark, sf001):
    wh, folder = lasting_warehouse(spark, sf001, work_folder(spark, "lasting")), work_folder(spark, "landing")
    staged = wh.staging().count()
    got = days.run_days(wh, folder, 3, AS_OF, seed=1).collect()
    assert [r["run_day"] for r in got] == [1, 2, 3]
    assert [r["batch_file"][19:29] for r in got] == ["2026-07-01", "2026-07-02", "2026-07-03"]
    assert [(r["new_rows"], r["amended_rows"]) for r in got] == [(100, 0), (100, 10), (100, 10)]
    assert all((r["inserts"], r["updates"], r["ignores"]) == (r["new_rows"], r["amended_rows"], 0) for r in got)
    assert [r["staging_rows"] - staged for r in got] == [100, 200, 300]
    assert [r["fact_rows"] - got[0]["fact_rows"] for r in got] == [0, 100, 200]
    assert sorted(list_batches(spark, folder)) == [r["batch_file"] for r in got]
    # Reports over the warehouse show what the days brought.
    july = reports.monthly_fact_totals(spark, wh).where(F.col("txn_month") == F.lit("2026-07-01").cast("date"))
    assert july.agg(F.sum("transactions")).first()[0] == 300
    before = contents(wh)
    days.run_day(wh, folder, "2026-07-03 02:00:00")
    assert contents(wh) == before
    with pytest.raises(KeyError):
        table(spark, wh, "txn_feed")


def test_newest_file_without_a_byte_is_picked(spark, tmp_path):
    folder = str(tmp_path / "with space")
    wh = Warehouse(spark, work_folder(spark, "zero")).adopt(txns(spark, [txn("A")]), products=products(spark))
    days.run_day(wh, folder, AS_OF)  # no folder yet
    write_batch(txns(spark, [txn("B"), txn("C")]).repartition(2), folder, AS_OF)
    newest = tmp_path / "with space" / "daily_transactions_2026-07-02_00-00-00.csv"
    newest.touch()
    assert max(list_batches(spark, folder)) == newest.name
    days.run_day(wh, folder, AS_OF)
    assert {r[0] for r in wh.staging().select("transaction_id").collect()} == {"A"}
    newest.write_text(f"{CANONICAL_HEADER}\nD,C1,P001,5,2026-03-01,completed,2026-03-01 08:00:00\n")
    files = newest_landing(spark, folder).rows.inputFiles()
    assert [f.rsplit("/", 1)[1] for f in files] == [newest.name]  # only the newest batch is read
    days.run_day(wh, folder, AS_OF)
    assert {r[0] for r in wh.fact().select("transaction_id").collect()} == {"A", "D"}


@pytest.mark.parametrize("text", ["a,\r\nb", "\n", "\r", ' "x"\n\n,', "tail\n", "'\t"])
def test_line_breaks_in_fields_survive(spark, text):
    wh, folder = Warehouse(spark, work_folder(spark, "lines")), work_folder(spark, "landing")
    write_batch(txns(spark, [txn("A", status=text), txn("B", cust=text, status=text)]), folder, AS_OF)
    days.ingest_newest(wh, folder, AS_OF, multiline=True)
    assert {(r["transaction_id"], r["customer_id"], r["status"]) for r in wh.staging().collect()} == {("A", "C1", text), ("B", text, text)}
    assert wh.quarantine().count() == 0
