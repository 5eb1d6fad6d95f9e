"""Personal data in texts: identifiers of known form, and others that appear in the same contexts.

Email addresses, IP addresses, payment cards and phone numbers of standard
form are found by their patterns.  They are the seeds of a bootstrap: the two
words in front of an identifier are a lexical pattern, and every token with a
digit or an ``@`` that follows such words anywhere in the corpus is an
instance of it.  Patterns and instances form a graph on which confidence is
passed back and forth: a pattern is as good as the share of its instances
believed to be of one kind, an instance as good as its best pattern.  Tokens
that follow a pattern of high confidence are added as findings.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import blocks
from ledgerline.plans.inputs import table

KINDS = ("email", "ip", "card", "phone")
#: What the corpus stage writes in place of a finding.
MASKS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>"}

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match begins inside a run of digits, so a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_BLANKS = "\x20\x09\x0A\x0B\x0C\x0D"
#: Characters of an identifier that is found by its context, at least.
MIN_LENGTH = 6
_TRIM = ".,;:!?()[]{}<>\"'|"

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Does a digit string pass the check sum of payment cards?"""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")  # however many there are
    return len(digits) < 4 and int(digits or 0) <= 255


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> list[Span]:
    """From left to right, the run of address characters around each ``@`` that a domain follows."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end, "email"))
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))
    return found


def standard_spans(text: str) -> list[Span]:
    """Identifiers of standard form as ``(start, end, kind)``, by start and then kind; kinds may overlap."""
    found = _emails(text)
    found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    found += [(m.start(), m.end(), "card") for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _word_before(text: str, end: int) -> tuple[int, int]:
    """Start and end of the last word before ``end``."""
    while end and text[end - 1] in _BLANKS:
        end -= 1
    start = end
    while start and text[start - 1] not in _BLANKS:
        start -= 1
    return start, end


def _instances(text: str, spans: list[Span]):
    """``(start, end, words before, findings)`` of each token that could be an identifier.

    The findings are those of ``spans`` that overlap the token.  Tokens and
    spans both go by their start, so one walk along the two is enough.
    """
    near, following = [], 0
    for m in _TOKEN.finditer(text):
        token = m[0]
        start = m.start() + len(token) - len(token.lstrip(_TRIM))
        end = m.end() - len(token) + len(token.rstrip(_TRIM))
        if end - start < MIN_LENGTH:
            continue
        second = _word_before(text, m.start())
        first = _word_before(text, second[0])
        near = [s for s in near if s[1] > start]
        while following < len(spans) and spans[following][0] < end:
            near += [spans[following]] if spans[following][1] > start else []
            following += 1
        if first[0] < first[1]:
            yield start, end, f"{text[slice(*first)]} {text[slice(*second)]}".lower(), near


def learn_patterns(docs: DataFrame, rounds: int = 3, min_instances: int = 20, min_score: float = 0.9) -> dict[str, str]:
    """Words that announce an identifier, with its kind.

    A pattern needs ``min_instances`` different instances and a confidence of
    ``min_score``.  With ``min_instances`` unlike instances each, accepted
    patterns are few against the text and are sent to every worker.
    """

    def edges(batches):
        for block in blocks(batches):
            rows = []
            for text in block.column("text").to_pylist():
                if text:
                    for start, end, before, near in _instances(text, standard_spans(text)):
                        # A longer identifier, such as a phone number with blanks, may go on after the token.
                        kind = next((k for a, b, k in near if a <= start and b >= end), None)
                        rows.append((before, text[start:end], kind))
            pattern, instance, kind = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in (pattern, instance, kind)], ["pattern", "instance", "kind"])

    graph = docs.select("text").mapInArrow(edges, "pattern string, instance string, kind string")
    graph = stored(graph.groupBy("pattern", "instance").agg(F.max("kind").alias("seed")), "instances")
    often = graph.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= min_instances)
    # Patterns without a seed stay: a later round reaches them through instances they share.
    graph = stored(graph.join(often, "pattern"), "patterns")
    kinds = F.explode(F.array(*map(F.lit, KINDS)))
    belief = graph.where("seed is not null").select("instance", F.col("seed").alias("kind"), F.lit(1.0).alias("belief")).distinct()
    for _ in range(rounds):
        scores = graph.join(belief, "instance").groupBy("pattern", "kind", "n").agg(F.sum("belief").alias("s"))
        scores = stored(scores.select("pattern", "kind", (F.col("s") / F.col("n")).alias("score")), "scores")
        spread = graph.where("seed is null").join(scores, "pattern").groupBy("instance", "kind").agg(F.max("score").alias("belief"))
        seeds = graph.where("seed is not null").select("instance", F.col("seed").alias("kind"), F.lit(1.0).alias("belief")).distinct()
        belief = seeds.unionByName(spread.join(seeds.select("instance"), "instance", "left_anti"))
    best = scores.where(F.col("score") >= min_score).groupBy("pattern").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    return {r["pattern"]: r["kind"] for r in best.collect()}


def all_spans(text: str, standard: list[Span], patterns: dict[str, str]) -> list[Span]:
    """Standard findings and, where they leave room, tokens after a learned pattern."""
    if not patterns:
        return standard
    more = [
        (start, end, patterns[before])
        for start, end, before, near in _instances(text, standard)
        if before in patterns and not near
    ]
    return sorted(standard + more, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, patterns: dict[str, str] | None = None) -> DataFrame:
    """Findings of every row: ``doc_id``, counts by kind, ``standard`` and ``spans``.

    ``spans`` lists all findings as ``kind:start:end`` in code points, end
    exclusive; ``standard`` and the counts cover those of standard form.
    ``patterns`` are learned from ``docs`` unless given.  Null and empty
    texts have no findings; repeated rows give repeated results.
    """
    learned = docs.sparkSession.sparkContext.broadcast(learn_patterns(docs) if patterns is None else patterns)

    def find(batches):
        for block in blocks(batches):
            each = [(standard_spans(t), t) if t else ([], "") for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    *(pa.array([sum(k == kind for *_, k in s) for s, _ in each], pa.int64()) for kind in KINDS),
                    pa.array([_joined(s) for s, _ in each], pa.string()),
                    pa.array([_joined(all_spans(t, s, learned.value)) for s, t in each], pa.string()),
                ],
                ["doc_id", *(f"n_{k}" for k in KINDS), "standard", "spans"],
            )

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, {counts}, standard string, spans string")


def mask(text: str | None, patterns: dict[str, str]) -> str | None:
    """``text`` with a placeholder for each finding; overlapping ones share that of the first."""
    spans = all_spans(text, standard_spans(text), patterns) if text else []
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], MASKS[kind]]
        at = max(at, end)
    return "".join(out) + text[at:] if spans else text


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = find_personal_data(table(spark, tables_dir, "documents"))
    counts = [f"n_{k}" for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("standard").cast("binary"), 256).alias("base_sha256"), "spans")


def mask_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Corpus stage: placeholders take the place of personal data; ``n_chars`` follows the new text."""
    learned = spark.sparkContext.broadcast(learn_patterns(docs))
    text, n_chars = docs.columns.index("text"), docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def clean(batches):
        for block in blocks(batches):
            texts = [mask(t, learned.value) for t in block.column("text").to_pylist()]
            columns = list(block.columns)
            columns[text] = pa.array(texts, columns[text].type)
            if n_chars is not None:
                columns[n_chars] = pa.array([None if t is None else len(t) for t in texts], columns[n_chars].type)
            yield pa.RecordBatch.from_arrays(columns, names=block.schema.names)

    return docs.mapInArrow(clean, docs.schema)
