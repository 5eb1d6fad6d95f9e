"""Chat logs against a plain search for prefixes; all turns are made up for the test."""

import random

from ledgerline.llm.chats import render


def test_snapshots_and_copies_go(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    logs = {1: talk[:2], 2: talk[:3], 3: talk, 4: talk, 5: [("user", "hi"), ("assistant", "no")], 6: [("user", "hello")]}
    rows = [(c, t, r, x, "z", 0) for c, turns in logs.items() for t, (r, x) in enumerate(turns)] + [(None, 0, "user", "lost", "z", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string, part int")
    texts = {r["conv_id"]: r["text"] for r in render(turns).collect()}
    assert set(texts) == {3, 5, 6}
    assert texts[5] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert render(turns.limit(0)).count() == 0


def test_long_conversations_are_whole(spark):
    turns = spark.range(2500).selectExpr("1L as conv_id", "id * 7 as turn", "'user' as role", "string(id) as text")
    both = turns.unionByName(turns.where("turn < 16800").selectExpr("2L as conv_id", "turn", "role", "text"))
    (row,) = render(both).collect()
    assert (row["conv_id"], row["n_turns"]) == (1, 2500)
    assert row["text"] == "".join(f"<|im_start|>user\n{i}<|im_end|>\n" for i in range(2500))


def test_equal_to_a_plain_search(spark):
    r = random.Random(3)
    logs = {c: [(r.choice("ab"), r.choice(["x", "y", None])) for _ in range(r.randrange(1, 7))] for c in range(300)}
    turns = spark.createDataFrame(
        [(c, t, *turn) for c, log in logs.items() for t, turn in enumerate(log)], "conv_id long, turn int, role string, text string"
    )
    filled = {c: [(role, text or "") for role, text in log] for c, log in logs.items()}
    kept = {
        c for c, log in filled.items()
        if not any(o[: len(log)] == log and (len(o) > len(log) or d < c) for d, o in filled.items())
    }
    assert {row["conv_id"] for row in render(turns).collect()} == kept


def test_many_copies_of_one_conversation(spark):
    copies = spark.range(10_000).selectExpr("id as conv_id", "explode(array(0, 1)) as turn").selectExpr("*", "'user' as role", "string(turn) as text")
    assert [(row["conv_id"], row["n_turns"]) for row in render(copies).collect()] == [(0, 2)]
