"""Rearranged texts against plain slicing in SQL, and their exact way back."""

import random

import duckdb
from corpora import documents, no_documents, odd_documents

from ledgerline.llm import fill_in_middle as fim


def test_every_cut_comes_back():
    text = "abé\U0001f600c".encode()
    for a in range(len(text) + 1):
        for b in range(a, len(text) + 1):
            pre, mid, suf = text[:a], text[a:b], text[b:]
            for form, want in (("psm", b"<P>%s<S>%s<M>%s" % (pre, suf, mid)), ("spm", b"<S>%s<P>%s<M>%s" % (suf, pre, mid))):
                assert fim.rearrange(text, (a, b), form) == want
                assert fim.restore(want, form) == text


def test_equals_sql(spark, tmp_path):
    r = random.Random(3)
    # Made up: text that looks like parts of markers, whole markers, and characters of one to four bytes.
    texts = ["".join(r.choices(["<", ">", "S", "P>", "a", "é", "一", "\U0001f600", " ", "\n"], k=r.randrange(40))) for _ in range(800)]
    docs = documents(spark, [*texts, None, "a <M> b", "x"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents.parquet/*.parquet'")
    got = sorted(tuple(x) for x in fim.middle_texts(spark, str(tmp_path)).collect())
    assert got == sorted(db.execute(fim.MIDDLE_TEXTS_SQL).fetchall())
    assert {x[2] for x in got} == {"psm", "spm", "plain"}


def test_odd_rows(spark):
    rows = fim.restore_texts(fim.fill_in_middle(odd_documents(spark))).collect()
    given = odd_documents(spark).collect()
    assert sorted(r["restored"] for r in rows) == sorted(r["text"] or "" for r in given)
    assert fim.restore_texts(fim.fill_in_middle(no_documents(spark))).count() == 0
