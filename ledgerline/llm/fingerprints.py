"""Document fingerprints from closed syncmers.

A run of five words is kept when the smallest hash among its word pairs is that
of the first or the last pair.  Whether a run is kept depends on the run alone,
so the same passage gives the same anchors in every text, wherever it stands;
of any four neighbouring runs at least one is kept.  A fingerprint holds the
anchors with the smallest hashes of a text and their places; how many of them
two texts have in common, in the same order, tells how alike the texts are.
All of this is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.inputs import table

#: Words in a run, and hashes in a fingerprint.
RUN, SIZE = 5, 64
#: Marks of the beginning and end of a text, so that short texts have full runs too.
_EDGE = [-k for k in range(1, RUN)]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def anchors(text: Column) -> Column:
    """Closed syncmers of a text as an array of ``(at, hash)``; ``at`` counts words from 0.

    Words are separated by blanks.  Runs may reach over the edges of the text
    by up to four words, then ``at`` is negative or the run ends late.
    """
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    edge = F.array(*[F.lit(k).cast("long") for k in _EDGE])
    hashes = _let(words, lambda w: F.when(F.size(w) > 0, F.concat(edge, F.transform(w, lambda x: F.xxhash64(x)), edge)).otherwise(F.array().cast("array<long>")))
    pairs = _let(hashes, lambda h: F.zip_with(h, F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b)))

    def runs(p: Column) -> Column:
        inner = lambda i, k: F.get(p, i + k)
        each = F.transform(
            p,
            lambda first, i: F.when(
                F.least(first, inner(i, 3)) <= F.least(inner(i, 1), inner(i, 2)),
                F.struct((i - (RUN - 1)).alias("at"), F.hash(first, inner(i, 2), inner(i, 3)).alias("hash")),
            ),
        )
        # The last runs lack words: the last pair is no pair, and three more begin too late.
        return F.filter(F.slice(each, 1, F.greatest(F.size(p) - RUN + 1, F.lit(0))), lambda x: x.isNotNull())

    return _let(pairs, runs)


def sketch(text: Column) -> Column:
    """The anchors of a text with the ``SIZE`` smallest hashes, as an array of ``(hash, at)`` by hash; empty without words.

    Of anchors that repeat in a text, the first one counts.
    """

    def smallest(found: Column) -> Column:
        top = F.slice(F.sort_array(F.array_distinct(F.transform(found, lambda a: a["hash"]))), 1, SIZE)
        low = _let(F.array_max(top), lambda last: F.filter(found, lambda a: a["hash"] <= last))
        by_hash = F.sort_array(F.transform(low, lambda a: F.struct(a["hash"].alias("hash"), a["at"].alias("at"))))
        return _let(by_hash, lambda s: F.filter(s, lambda a, i: (i == 0) | (F.get(s, i - 1)["hash"] != a["hash"])))

    return _let(anchors(F.coalesce(text, F.lit(""))), smallest)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: for each anchor its hash in eight hexadecimal digits, a colon and its place in words."""
    digits = lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    return F.array_join(F.transform(fingerprint, lambda a: F.concat(digits(a["hash"]), F.lit(":"), a["at"].cast("string"))), ",")


def _in_order(places: Column) -> Column:
    """The length of the longest chain of ``(a, b)`` in which both places grow; ``places`` are sorted by ``a``."""
    chains = lambda done, x: F.concat(done, F.array(F.struct(x["b"].alias("b"), (F.coalesce(
        F.array_max(F.transform(F.filter(done, lambda y: y["b"] < x["b"]), lambda y: y["n"])), F.lit(0)) + 1).alias("n"))))
    none = F.array().cast("array<struct<b:int,n:int>>")
    return F.aggregate(places, none, chains, lambda done: F.coalesce(F.array_max(F.transform(done, lambda y: y["n"])), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that two texts have in common and in the same order, 0 to 1.

    Of the smallest hashes of both together, those count that are in both
    fingerprints and belong to the longest chain whose places grow in both
    texts.  Inserted or deleted passages move places without breaking a chain;
    passages that changed places break it.
    """
    hashes = lambda fingerprint: F.transform(fingerprint, lambda x: x["hash"])
    union = F.slice(F.sort_array(F.array_union(hashes(a), hashes(b))), 1, SIZE)

    def share(union: Column) -> Column:
        both = F.array_intersect(union, F.array_intersect(hashes(a), hashes(b)))
        # Both fingerprints are sorted by hash, so their common anchors stand side by side.
        shared = lambda common: F.zip_with(
            *(F.filter(x, lambda y: F.array_contains(common, y["hash"])) for x in (a, b)),
            lambda x, y: F.struct(x["at"].alias("a"), y["at"].alias("b")),
        )
        return F.when(F.size(union) == 0, 1.0).otherwise(_in_order(F.sort_array(_let(both, shared))) / F.size(union))

    return _let(union, share)


def with_next(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Each row with ``next``: ``columns`` of the row with the next smaller ``doc_id``; after the last comes the first.

    Rows are dealt into id ranges of about equal size, and the first row of
    each range is copied to the range before it, so every row finds its
    successor in its own range.  A null ``doc_id`` comes last; rows with equal
    ids follow each other by text.
    """
    ranges = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("double"))
    cuts = keyed.agg(F.percentile_approx("_key", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    splits = [float("-inf"), *sorted(set(cuts) | {0.0}), float("inf")]
    keyed = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(keyed)
    firsts = keyed.groupBy("_range").agg(F.max("_key").alias("_key")).orderBy(F.desc("_range")).collect()
    # One entry for each range: the key of its first row, and the range before it (before the first: the last).
    before = [x for i, (_, key) in enumerate(firsts) for x in (F.lit(key), F.lit(firsts[i - 1]["_range"]))]
    target = F.try_element_at(F.create_map(*before), F.col("_key")) if before else F.lit(None).cast("double")
    dealt = keyed.select(
        "*", F.explode(F.filter(F.array(F.struct(F.col("_range").alias("to"), F.lit(0).alias("copy")), F.struct(target.alias("to"), F.lit(1).alias("copy"))), lambda x: x["to"].isNotNull())).alias("_in")
    )
    order = Window.partitionBy("_in.to").orderBy("_in.copy", F.desc("_key"), F.desc("doc_id"), "text")
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("_in.copy = 0").drop("_key", "_range", "_in")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text before and after an edit, and how alike they are.

    The edit replaces the second half of a text by as many characters from the
    beginning of the next document, by descending ``doc_id``; after the last
    document comes the first.  Null texts count as empty; empty ones are alike.
    Rows without ``doc_id`` come last, rows that share one follow each other by
    text.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("own", sketch(F.col("text"))), ["text", "own"])
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = docs.select(
        "doc_id", length.cast("long").alias("n_chars"), "own", F.col("next.own").alias("theirs"),
        F.concat(F.left("text", length - half), F.left("next.text", half)).alias("edited"),
    )
    return edited.withColumn("changed", sketch(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("theirs")).alias("near_next"),
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the fingerprint of each document reacts to an edit of its second half."""
    return compare_edited(table(spark, tables_dir, "documents"))
