"""Toxicity scores on texts that the model has not seen; the marks of bad texts are invented."""

from corpora import documents, no_documents, odd_documents, sentence

from ledgerline.llm.toxicity import fit, score


def test_held_out_accuracy(spark):
    bad = ["zork you", "utter blarg", "grobnik now"]
    texts = [f"{sentence(i, 30, 400)} {bad[i % 3] if i % 4 == 0 else 'thank you now utter'} {sentence(900 + i, 20, 400)}" for i in range(600)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in score(docs, fit(docs, labels)).collect()}
    right = sum(rows[i]["predicted"] == int(i % 4 == 0) for i in range(400, 600))
    assert right >= 190
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_odd_rows_and_no_labels(spark):
    model = fit(odd_documents(spark), spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] for r in score(odd_documents(spark), model).collect()} == {0.5}
    assert score(no_documents(spark), model).count() == 0
