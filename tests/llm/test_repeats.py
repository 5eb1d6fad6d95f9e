"""Repeated passages against a plain search for earlier windows."""

from corpora import BLANKS, documents, no_documents, odd_documents, sentence

from ledgerline.llm.repeats import WINDOW, remove_repeats


def expected(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = BLANKS.findall(text or "")
        gone = [False] * len(words)
        for a in range(len(words) - WINDOW + 1):
            window = tuple(words[a : a + WINDOW])
            if window in seen:
                gone[a : a + WINDOW] = [True] * WINDOW
            seen.add(window)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def test_passages_copies_and_loops_match_plain_search(spark):
    shared = sentence(9, 31)
    texts = [f"{sentence(i, 7 + i % 13)} {shared} {sentence(100 + i, 23)}" for i in range(40)]
    texts += [texts[3], texts[5] + " more", "a b c " * 30, shared.replace(" ", "\t\n"), sentence(9, 19), None, "", "Ünï çödé " * 15]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(documents(spark, texts)).collect()}
    assert got == expected(texts)


def test_odd_rows_keep_one_copy(spark):
    rows = [tuple(r) for r in remove_repeats(odd_documents(spark)).select("doc_id", "n_words", "n_removed").collect()]
    assert sorted(r for r in rows if r[0] is not None) == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 1, 0), (5, 50, 0), (5, 50, 50), (7, 60000, 0), (8, 60001, 60000)]
    assert sorted(r[1:] for r in rows if r[0] is None) == [(0, 0), (50, 50)]
    assert remove_repeats(no_documents(spark)).count() == 0
