"""Document fingerprints: the edit against plain slicing, the likeness against true overlap."""

import hashlib

from corpora import documents, no_documents, odd_documents, sentence

from pyspark.sql import functions as F

from ledgerline.llm.fingerprints import SIZE, compare_edited, likeness, sketch


def test_edit_and_likeness(spark):
    texts = [sentence(i, 200) for i in range(30)] + ["", None, "é" * 9, "one", sentence(5, 200)]
    rows = {r["doc_id"]: r for r in compare_edited(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[5]["fingerprint"] == rows[34]["fingerprint"] != rows[6]["fingerprint"]
    # Half of the runs of each text stay, so about a third of all runs of both are common.
    assert 0.2 < sum(rows[i]["near_edited"] for i in range(30)) / 30 < 0.45
    assert max(rows[i]["near_next"] for i in range(1, 30)) < 0.1


def test_odd_rows(spark):
    assert compare_edited(odd_documents(spark)).count() == 10
    assert compare_edited(no_documents(spark)).count() == 0


def longest_chain(places):
    lengths = []
    for i, (_, b) in enumerate(places):
        lengths.append(1 + max((n for (_, c), n in zip(places, lengths) if c < b), default=0))
    return max(lengths, default=0)


def test_likeness_follows_places(spark):
    a, b, c = (sentence(i, 150) for i in (301, 302, 303))
    text = f"{a} {b} {c}"
    others = {
        "equal": text,
        "longer": f"{a} {sentence(304, 40)} {b} {c}",
        "moved": f"{c} {b} {a}",
        "repeated": f"{text} {text}",
        "other": sentence(305, 450),
        "empty": "",
    }
    rows = spark.createDataFrame([(k, text, v) for k, v in others.items()], "kind string, x string, y string")
    rows = rows.select("kind", sketch(F.col("x")).alias("x"), sketch(F.col("y")).alias("y"))
    got = {r["kind"]: r for r in rows.select("*", likeness(F.col("x"), F.col("y")).alias("like")).collect()}
    for r in got.values():
        x, y = ({h: at for h, at in r[k]} for k in "xy")
        union = sorted(set(x) | set(y))[:SIZE]
        places = sorted((x[h], y[h]) for h in union if h in x and h in y)
        assert r["like"] == longest_chain(places) / len(union)
    like = {k: r["like"] for k, r in got.items()}
    assert like["equal"] == 1 and like["longer"] > 0.8 and like["repeated"] > 0.9
    assert 0.2 < like["moved"] < 0.6
    assert like["other"] < 0.05 and like["empty"] == 0
