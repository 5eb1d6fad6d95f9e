"""Groups of similar documents against all pairs compared one by one."""

from itertools import combinations

from corpora import BLANKS, SCHEMA, documents, lower, no_documents, odd_documents, sentence

from ledgerline.llm.ngram_join import keep_one_of_each, near_duplicates


def expected(texts, n, percent):
    sets = []
    for t in texts:
        words = BLANKS.findall(lower(t or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_chains_and_copies_match_all_pairs(spark):
    texts = [sentence(i, 60) for i in range(6)]
    for i in range(30):  # each differs from the one before in one more word
        words = texts[i if i else 0].split() if i < 6 else texts[-1].split()
        words[(7 * i) % len(words)] = f"new{i}"
        texts.append(" ".join(words))
    texts += [texts[0].upper(), texts[0], "one two", "ONE  two", None, "", "two one"]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(spark, texts), 3, 80).collect()}
    assert got == expected(texts, 3, 80)


def test_odd_rows_and_the_corpus_stage(spark):
    docs = odd_documents(spark)
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, 1, 2, 3, 4, 5, 7}
    assert near_duplicates(no_documents(spark)).count() == 0


def test_one_row_stays_of_repeated_and_null_ids(spark):
    a, b, c = (sentence(i, 60) for i in (901, 902, 903))
    rows = [(5, a), (5, a), (None, b), (None, b), (8, c), (None, c), (7, c + " end")]
    docs = spark.createDataFrame([(i, t, None, None, None, 1, 2, "x", "y") for i, t in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(5, a), (None, b), (7, c + " end")], key=str)
