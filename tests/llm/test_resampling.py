"""Importance resampling against a plain computation over whole texts, without cutting them into lines."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from corpora import documents, lower, no_documents, odd_documents, sentence

from ledgerline.llm.resampling import resample

# Made up: short and empty lines, so that runs of words go on over several lines, and repeated lines.
PARTS = ["Common line here\n", "\n", "One\n", "two ", "ThrÉe-four ", "2024 ", "\n\n", "一二 "]


def corpus(n: int) -> list:
    r = random.Random(8)
    return ["".join(r.choices(PARTS, k=r.randrange(40))) + sentence(i, r.randrange(30), 50) for i in range(n)] + [None, ""]


def plain(texts, target, percent, min_words, buckets, max_n):
    """Every row as ``resample`` should return it."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, max_n + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(f.encode()) % buckets for f in runs]

    s, t = (Counter(f for x in side for f in features(x)[1]) for side in (texts, target))
    n_s, n_t = sum(s.values()), sum(t.values())
    rows, long_enough = {}, []
    for i, text in enumerate(texts):
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[f] + 1) * (n_s + buckets) / ((s[f] + 1) * (n_t + buckets)))) for f in found)
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [i, len(found), weight, score, None]
        if n_words >= min_words:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[: percent * len(long_enough) // 100], 1):
        rows[i][4] = rank
    return sorted(map(tuple, rows.values()))


@pytest.mark.parametrize("max_n", [1, 3])
def test_equals_plain_computation(spark, max_n):
    texts, target = corpus(400), [sentence(i, 40, 20) for i in range(30)] + [None]
    got = resample(documents(spark, texts), documents(spark, target), 10, 20, 500, max_n)
    assert sorted(tuple(r) for r in got.collect()) == plain(texts, target, 10, 20, 500, max_n)


def test_draws_resemble_the_target(spark):
    texts = [sentence(i, 60, 3000 if i % 4 else 40) for i in range(800)]
    drawn = resample(documents(spark, texts), documents(spark, [sentence(i + 5000, 60, 40) for i in range(50)])).where("rank is not null").collect()
    assert len(drawn) == 80 and sum(r["doc_id"] % 4 == 0 for r in drawn) >= 76


def test_odd_rows(spark):
    rows = resample(odd_documents(spark), odd_documents(spark), percent=100).collect()
    assert len(rows) == 10 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5]
    assert resample(no_documents(spark), no_documents(spark)).count() == 0
