"""Personal data; all addresses and numbers are made up for the test."""

import random
import re
import time

from corpora import documents, no_documents, odd_documents

from ledgerline.llm.pii import KINDS, all_spans, find_personal_data, luhn, mask_corpus, standard_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_standard_forms_equal_plain_patterns():
    r = random.Random(4)
    keep = {
        "email": lambda t: True,
        "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
        "card": lambda t: 12 <= len(d := re.sub("[^0-9]", "", t)) <= 19 and luhn(d),
        "phone": lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15,
    }
    parts = ["a", "-", ".", "@", "b.c", "+", "1", "00", "255", "256", " ", "4111 1111 1111 1111", "é", "(", "10.0.0.1", "%"]
    for _ in range(20_000):
        text = "".join(r.choices(parts, k=r.randrange(1, 25)))
        want = [(m.start(), m.end(), k) for k in KINDS for m in re.finditer(PLAIN[k], text) if keep[k](m[0])]
        assert standard_spans(text) == sorted(want, key=lambda s: (s[0], KINDS.index(s[2]))), text


def test_any_number_of_zeros():
    text = "0" * 5000 + "1.1.1.1 and " + "9" * 5000 + ".1.1.1"
    assert standard_spans(text) == [(0, 5007, "ip")]


def test_time_grows_with_the_text():
    def seconds(n: int) -> float:
        text, start = "my phone is a.b@c.example, " * n, time.process_time()
        assert len(all_spans(text, standard_spans(text), {"phone is": "phone"})) == n
        return time.process_time() - start

    assert min(seconds(20_000) for _ in range(3)) < 6 * min(seconds(5_000) for _ in range(3))


def test_context_words_of_any_length():
    text = f"my {'x' * 500} 555-1234 and call 555-1234"
    assert all_spans(text, [], {f"my {'x' * 500}": "phone"}) == [(504, 512, "phone")]


def test_standard_forms():
    text = "to a.b@c-d.example, 10.0.0.300 or 10.0.0.30; 4111 1111 1111 1111 or +49 (30) 1234-5678"
    assert [(k, text[a:b]) for a, b, k in standard_spans(text)] == [
        ("email", "a.b@c-d.example"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678"),
    ]


def test_contexts_of_known_forms_reveal_unknown_ones(spark):
    texts = [f"my phone is +4930{i:07d} thanks" for i in range(400)] + ["my phone is 555-{:04d} ok".format(i) for i in range(10)]
    texts += [f"the year is 19{i:02d}-0{i % 9 + 1} again" for i in range(60)]
    rows = {r["doc_id"]: r for r in find_personal_data(documents(spark, texts)).collect()}
    assert all(rows[i]["spans"] == rows[i]["standard"] == "phone:12:24" for i in range(400))
    assert all((rows[i]["spans"], rows[i]["standard"], rows[i]["n_phone"]) == ("phone:12:20", "", 0) for i in range(400, 410))
    assert all(rows[i]["spans"] == "" for i in range(410, 470))


def test_contexts_are_reached_through_shared_instances(spark):
    local = [f"555-{i:04d}" for i in range(32)]
    texts = [f"my phone is +4930{i:07d} thanks" for i in range(400)] + [f"my phone is {n} ok" for n in local[:30]]
    # No number of standard form follows these words, and the last two numbers occur nowhere else.
    texts += [f"desk line is {n} ok" for n in local]
    rows = {r["doc_id"]: r["spans"] for r in find_personal_data(documents(spark, texts)).collect()}
    assert all(rows[i] == "phone:13:21" for i in range(430, 462))


def test_corpus_stage_masks_and_odd_rows_pass(spark):
    docs = documents(spark, ["write to a@b.example now", None, ""])
    rows = [(r["text"], r["n_chars"]) for r in mask_corpus(spark, docs, "").orderBy("doc_id").collect()]
    assert rows == [("write to <EMAIL> now", 20), (None, None), ("", 0)]
    assert find_personal_data(odd_documents(spark)).count() == 10
    assert find_personal_data(no_documents(spark)).count() == 0
