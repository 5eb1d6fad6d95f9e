"""URL filtering by rules and by the reputation of hosts.

Fixed rules come first.  For all other URLs the share of bad pages of a host
is estimated from labelled pages.  Most hosts have few of those, so estimates
are shrunk by beta-binomial priors: that of a suffix towards the average, that of
a registered domain towards its suffix, that of a host towards its domain.
How strongly depends on how much the groups of a level differ.  A host is
blocked when even the lower bound of its share is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.inputs import table

#: Rules as (host, path, verdict): they hold for the host with its subdomains and all paths that begin so.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: A registered domain: two labels, or three where countries register under names such as ``co.uk``.
_DOMAIN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty for null and without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def path(url: Column) -> Column:
    """The path of a URL; empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``, or null."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _with_domain(rows: DataFrame) -> DataFrame:
    """``rows`` with the registered domain and the suffix of ``host``; a single label is both."""
    found = F.regexp_extract("host", _DOMAIN, 0)
    return rows.withColumn("domain", F.when(found == "", F.col("host")).otherwise(found)).withColumn(
        "suffix", F.regexp_replace("domain", r"^[^.]*\.", "")
    )


def reputations(outcomes: DataFrame, quantile: float = 1.645) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Lower bounds of the share of bad pages, by host, by domain and by suffix, and for unknown suffixes.

    ``outcomes`` has a row for each labelled page: ``host`` and ``bad`` (0 or
    1; other values and null hosts are ignored).  The bound lies ``quantile``
    posterior standard deviations below the posterior mean.
    """
    counts = outcomes.where("host is not null and bad in (0, 1)").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    counts = _with_domain(counts)
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    average = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)

    def level(name: str, prior: DataFrame | None, by: str | None) -> DataFrame:
        groups = counts.groupBy(name, *([by] if by else [])).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.join(prior.select(by, F.col("mean").alias("m")), by) if by else groups.withColumn("m", F.lit(average))
        # How alike two pages of one group are, by the variance between groups.
        spread = groups.agg(
            F.sum((F.col("bad") - F.col("n") * F.col("m")) ** 2 / F.col("n") - F.expr("m * (1 - m)")).alias("over"),
            F.sum(F.expr("m * (1 - m) * (n - 1)")).alias("pairs"),
        ).first()
        alike = min(0.9, max(0.01, (spread["over"] or 0) / spread["pairs"])) if spread["pairs"] else 0.1
        weight = 1 / alike - 1
        a, b = F.expr(f"bad + {weight} * m"), F.expr(f"n - bad + {weight} * (1 - m)")
        mean = a / (a + b)
        return groups.select(name, mean.alias("mean"), (mean - quantile * F.sqrt(mean * (1 - mean) / (a + b + 1))).alias("bound"))

    suffixes = level("suffix", None, None)
    domains = level("domain", suffixes, "suffix")
    return level("host", domains, "domain"), domains, suffixes, average


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = RULES, limit: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    Without a rule, a page is blocked when the lower bound of the share of
    bad pages of its host exceeds ``limit``; a host without labelled pages
    counts as its domain, an unknown domain as its suffix.  Null URLs and URLs
    without ``://`` have an empty host and path and are judged like an
    unknown host.  Repeated rows give repeated results.
    """
    hosts, domains, suffixes, average = reputations(outcomes)
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    parts = _with_domain(parts.withColumn("fit", rule(F.col("host"), F.col("path"), rules)))
    for name, frame in (("host", hosts), ("domain", domains), ("suffix", suffixes)):
        parts = parts.join(frame.select(name, F.col("bound").alias(f"{name}_bound")), name, "left")
    bound = F.coalesce("host_bound", "domain_bound", "suffix_bound", F.lit(average))
    return parts.select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", F.when(bound > limit, "block").otherwise("allow")).alias("verdict")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page; a page counts as bad if the label of its number marks low quality or toxicity."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), F.expr("int(quality = 0 or toxic = 1)").alias("bad"))
    outcomes = pages.join(labels, "page_id").select(host(F.col("url")).alias("host"), "bad")
    return judge(pages, outcomes)
