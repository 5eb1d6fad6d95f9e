"""The interleaving of sources keeps to its weights at every slot."""

from collections import Counter

from corpora import documents, no_documents, odd_documents, sentence

from ledgerline.llm.mixing import mix_sources, period, schedule
from ledgerline.llm.ngram_join import keep_one_of_each


def test_every_prefix_of_a_period_is_less_than_one_block_off():
    weights = {"a": 5.0, "b": 3.0, "c": 1.5, "d": 0.5}
    taken = period(weights, 200)
    assert sorted(x for slots in taken.values() for x in slots) == list(range(200))
    for source, slots in taken.items():
        share = weights[source] / 10
        assert all(abs(sum(x < t for x in slots) - share * t) < 1 for t in range(201))


def test_rows_follow_the_weights_while_all_sources_last(spark):
    sources = ["big" if i % 3 else "small" for i in range(900)]
    docs = documents(spark, [sentence(i, 20) for i in range(900)], sources)
    rows = mix_sources(docs, {"big": 1, "small": 1}, block_chars=500).orderBy("mix_slot", "mix_place").collect()
    assert len(rows) == 900 and len({r["doc_id"] for r in rows}) == 900
    half = Counter(r["source"] for r in rows[:400])
    assert abs(half["big"] - half["small"]) < 40


def places(rows):
    """Every slot of a schedule with the source and the block that take it."""
    return sorted(
        (base + k // len(offsets) * length + offsets[k % len(offsets)], s, first + k)
        for s, first, n, base, length, offsets in rows for k in range(n)
    )


def test_every_block_has_one_slot_in_order_though_sources_run_out():
    blocks = {"a": 3000, "b": 700, "c": 41, "d": 1, "e": 0}
    rows = places(schedule(blocks, {"a": 1, "b": 5.5, "c": 0.3, "d": 2}, slots=100))
    assert [slot for slot, _, _ in rows] == list(range(3742))
    for s, n in blocks.items():
        assert [block for _, source, block in rows if source == s] == list(range(n))
    for t in (300, 600, 800):  # "d" runs out at once, the others last longer
        assert abs(sum(s == "b" for _, s, _ in rows[:t]) - t * 5.5 / 6.8) < 5


def test_thousands_of_sources():
    blocks = {f"s{i}": 1 + i % 50 for i in range(5000)}
    planned = schedule(blocks, {s: n**0.5 for s, n in blocks.items()})
    assert [slot for slot, _, _ in places(planned)] == list(range(sum(blocks.values())))
    assert len(planned) < 20 * len(blocks)


def test_columns_named_like_the_new_ones_are_replaced(spark):
    docs = documents(spark, ["one two", "three"]).selectExpr("*", "'old' as mix_slot", "'old' as mix_place", "1 as _row", "1 as at")
    mixed = mix_sources(docs)
    assert len(mixed.columns) == len(set(mixed.columns)) and mixed.where("mix_slot in (0, 1)").count() == 2
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and [tuple(r)[-4:] for r in kept.collect()] == [("old", "old", 1, 1)] * 2


def test_odd_rows(spark):
    assert mix_sources(odd_documents(spark)).count() == 10
    assert mix_sources(no_documents(spark)).count() == 0
