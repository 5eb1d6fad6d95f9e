"""Small corpora for tests; all texts are invented."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cell int, bucket int, token string, row string"
BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed: int, words: int, vocabulary: int = 5000) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts, sources=None):
    """Rows numbered from 0, with columns whose names an operator could use itself."""
    rows = [(i, t, "en", sources[i] if sources else "s", len(t) if t else None, 1, 2, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null and empty texts, only blanks, one word, repeated rows, a null id and a very long text."""
    long = sentence(1, 60_000)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, sentence(2, 50)), (5, sentence(2, 50)), (None, sentence(2, 50)), (7, long), (8, long + " end"), (None, None)]
    return spark.createDataFrame([(i, t, None, None, None, 1, 2, "x", "y") for i, t in rows], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})
