"""Language scores: the single-word score against plain counting, the model on held-out texts."""

import math
from collections import Counter

import numpy as np
import pytest
from corpora import BLANKS, documents, lower, no_documents, odd_documents, sentence

from ledgerline.llm.ngram_model import CountFilter, score_texts


def test_scores(spark):
    phrase = "the Quick brown fox jumps over the lazy dog"
    texts = [f"{phrase} {sentence(i, 30, 300)} {phrase}" for i in range(100)] + [None, "", "unseen words only"]
    held_out = lambda i: i % 5 != 1
    rows = {r["doc_id"]: r for r in score_texts(documents(spark, texts), held_out).collect()}
    tokens = {i: [*BLANKS.findall(lower(t or "")), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if held_out(i) for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert rows[i]["base_score"] == pytest.approx(base, abs=1e-6)
    # The phrase makes words predictable, also in texts that were not learned from.
    assert all(rows[i]["score"] > rows[i]["base_score"] for i in range(1, 100, 5))


def plain_scores(texts, training):
    """Log10 probability of each text by plain counting of words and pairs."""
    tokens = [[*BLANKS.findall(lower(t)), None] for t in texts]
    words = Counter(w for i, ws in enumerate(tokens) if training(i) for w in ws)
    pairs = Counter(p for i, ws in enumerate(tokens) if training(i) for p in zip(ws, ws[1:]))
    alone = lambda w: (words[w] + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))
    after = lambda a, b: (pairs[a, b] + 4 * alone(b)) / (words[a] + 4)
    return [math.log10(alone(ws[0])) + sum(math.log10(after(*p)) for p in zip(ws, ws[1:])) for ws in tokens]


def assert_close(got, want):
    """Pairs are counted by a filter that seldom reads too much: most texts are exact, none is far off."""
    off = [abs(a - b) for a, b in zip(got, want, strict=True)]
    assert max(off) < 1 and sum(x > 1e-6 for x in off) <= 0.1 * len(off)


def test_counts_by_levels():
    r = np.random.default_rng(1)
    hashes, counts = r.integers(0, 2**63, 200_000, np.uint64), np.concatenate((r.geometric(0.6, 190_000), r.integers(1, 10**6, 10_000)))
    known = CountFilter(hashes, counts)
    got = known.counts(hashes)
    level = CountFilter.LEVELS[np.searchsorted(CountFilter.LEVELS, counts, "right") - 1]
    assert (got >= level).all() and (got > level).mean() < 0.001
    assert (level[counts <= 8] == counts[counts <= 8]).all() and (level > 0.8 * counts).all()
    assert (known.counts(r.integers(0, 2**63, 200_000, np.uint64)) > 0).mean() < 0.001
    assert not CountFilter(hashes[:0], counts[:0]).counts(hashes).any()


def test_scores_follow_exact_counts(spark):
    # Each text occurs three times or more, so no pair is a single one.
    texts = [sentence(i % 30, 200, 400) for i in range(100)] + [sentence(99, 200, 500)]
    training = lambda i: i < 100
    rows = {r["doc_id"]: r["score"] for r in score_texts(documents(spark, texts), training).collect()}
    assert_close([rows[i] for i in range(101)], plain_scores(texts, training))


def test_pairs_that_occur_once_count(spark):
    texts = [sentence(i, 200, 400) for i in range(20)] + [sentence(3, 100, 400)]
    training = lambda i: i < 20
    rows = {r["doc_id"]: r["score"] for r in score_texts(documents(spark, texts), training).collect()}
    assert_close([rows[i] for i in range(21)], plain_scores(texts, training))


def test_odd_rows(spark):
    assert score_texts(odd_documents(spark), lambda i: True).count() == 10
    assert score_texts(no_documents(spark), lambda i: True).count() == 0
