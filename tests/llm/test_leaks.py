"""Benchmark passages planted in documents, whole and edited."""

import random

import pyarrow as pa
import pytest
from corpora import documents, no_documents, odd_documents, sentence

from ledgerline.llm.leaks import Benchmark, find_leaks


def test_planted_items_are_found_despite_edits(spark):
    items = [sentence(1000 + i, 20 + i) for i in range(30)]
    r = random.Random(5)
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        for _ in range(i % 4):
            words[r.randrange(len(words))] = "changed"
        texts.append(f"{sentence(i, 40)} {' '.join(words)} {sentence(200 + i, 40)}")
    texts += [sentence(500 + i, 100) for i in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short"), (None, items[0])], "item_id long, text string")
    rows = find_leaks(documents(spark, texts), benchmark).collect()
    assert {(x["doc_id"], x["item_id"]) for x in rows} == {(i, i) for i in range(30)}
    assert all(x["edits"] <= x["doc_id"] % 4 for x in rows)
    assert all(x["first_word"] == 40 for x in rows if x["edits"] == 0)
    assert find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def edited(item: str, edits: int, r: random.Random, kinds: str) -> str:
    words = item.split()
    for _ in range(edits):
        at = r.randrange(len(words))
        match r.choice(kinds):
            case "r":
                words[at] = f"changed{r.randrange(99)}"
            case "i":
                words.insert(at, f"new{r.randrange(99)}")
            case "d":
                del words[at]
    return " ".join(words)


@pytest.mark.parametrize("kinds", ["r", "i", "d", "rid"])
def test_recall_up_to_the_limit(kinds):
    r, found, planted = random.Random(7), 0, 0
    for n in (8, 10, 15, 20, 30, 60):
        items = [(i, sentence(1000 * n + i, n)) for i in range(60)]
        texts = [f"{sentence(10**6 + i, 60)} {edited(t, n // 5, r, kinds)} {sentence(2 * 10**6 + i, 60)}" for i, t in items]
        rows = Benchmark(items, 0.2).search(pa.array(texts + [sentence(3 * 10**6, 3000)]))
        assert all(row == item and edits <= n // 5 for row, item, _, _, edits in rows)
        found, planted = found + len(rows), planted + len(items)
        assert len(rows) >= 0.9 * len(items), n
    assert found >= 0.95 * planted


def test_short_items_have_to_occur_exactly():
    items = [(1, "What is 2 + 2?"), (2, "what IS 2 2"), (3, "Yes!"), (4, " ?! "), (5, "one two three four five six seven")]
    texts = ["so what is 2, 2 then yes", "what is 2 and 2", "yes yes", "", "one two three four five six eleven", "what is 2", "2"]
    rows = Benchmark(items, 0.2).search(pa.array(texts))
    assert sorted(rows) == [(0, 1, 1, 4, 0), (0, 2, 1, 4, 0), (0, 3, 6, 1, 0), (2, 3, 0, 1, 0)]


def test_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, sentence(2, 50))], "item_id long, text string")
    assert sorted(str(r["doc_id"]) for r in find_leaks(odd_documents(spark), benchmark).collect()) == ["5", "5", "None"]
    assert find_leaks(no_documents(spark), benchmark).count() == 0
