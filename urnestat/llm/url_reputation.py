"""Host reputation for URL filtering, by empirical Bayes over the domain hierarchy.

Labelled page outcomes are counted per host. A host's share of good pages is shrunk towards
that of its registered domain, the domain's towards its public suffix's, and the suffix's
towards the share of all pages. How strongly is estimated from how much the groups of a
level differ (the precision of a beta-binomial). A host is blocked when even the upper end
of its posterior is bad.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.session import materialize
from urnestat.sources.tables import Tables

# (verdict, host, path): the longest rule that fits decides.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
# Public suffixes of two labels; all others are taken as one label.
DOUBLE_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au",
                   "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "net.au", "org.au", "org.uk")
# Words in a host that mark its pages as unwanted where nobody has rated them.
UNWANTED_HOST = r"(^|[.-])(adult|ads|casino|pills|porn|xxx)([.-]|$)"
# Runs of symbols and shouting in a page's text.
JUNK_TEXT = r"[%#$&*]{3}|!!"
BOUND_Z = 1.645
# A prior counts for at least this many pages, however much the groups differ.
LEAST_STRENGTH = 2
LEAST_GOOD = 0.5


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: str, group: int) -> Column:
    """1: the host, 2: the path; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def rule_column(column: str, rules=RULES) -> Column:
    """``column`` ("rule" or "verdict") of the longest rule for the url, else null."""
    def fits(host: str, path: str) -> Column:
        return (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(path))

    ordered = sorted(rules, key=lambda r: len(r[1] + r[2]))
    return reduce(lambda rest, r: F.when(fits(r[1], r[2]), F.lit(r[1] + r[2] if column == "rule" else r[0]))
                  .otherwise(rest), ordered, F.lit(None).cast("string"))


def _strength(groups: DataFrame) -> float:
    """Precision of the beta prior whose groups differ as ``groups(good, pages)`` do, from
    the intraclass correlation of an analysis of variance."""
    share = F.col("good") / F.col("pages")
    s = groups.agg(F.count("*").alias("k"), F.sum("pages").alias("n"), F.sum("good").alias("good"),
                   F.sum(F.col("pages").cast("double") ** 2).alias("n2"), F.sum(F.col("good") * share).alias("g2")).first()
    if s["k"] < 2 or s["n"] <= s["k"]:
        return float(LEAST_STRENGTH)
    mean = s["good"] / s["n"]
    between = (s["g2"] - s["n"] * mean * mean) / (s["k"] - 1)
    within = (s["good"] - s["g2"]) / (s["n"] - s["k"])
    size = (s["n"] - s["n2"] / s["n"]) / (s["k"] - 1)
    spread = between + (size - 1) * within
    alike = min(max((between - within) / spread if spread > 0 else 0.0, 1e-3), 1 / (1 + LEAST_STRENGTH))
    return (1 - alike) / alike


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, pages, good_share, upper)`` from ``outcomes(host, good)``: the posterior mean
    of a host's share of good pages and the upper end of its credible interval.

    Pages without an outcome or a host are left out; an empty table gives no hosts."""
    suffix_labels = F.when(F.substring_index("host", ".", -2).isin(*DOUBLE_SUFFIXES), 2).otherwise(1)
    hosts = materialize(
        outcomes.where("host <> '' and good is not null").groupBy("host")
        .agg(F.count("*").alias("pages"), F.sum(F.col("good").cast("int")).alias("good"))
        .withColumn("labels", suffix_labels)
        .withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
        .withColumn("domain", F.expr("substring_index(host, '.', -labels - 1)")))
    totals = hosts.agg(F.sum("good"), F.sum("pages")).first()
    prior = F.lit((totals[0] or 0) / (totals[1] or 1))
    above = None
    for level in ("suffix", "domain", "host"):
        keys = ["suffix", "domain", "host"][:["suffix", "domain", "host"].index(level) + 1]
        groups = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
        strength = _strength(groups)
        if above is not None:
            groups, prior = groups.join(above, keys[:-1]), F.col("prior")
        a = F.col("good") + strength * prior
        b = F.col("pages") - F.col("good") + strength * (1 - prior)
        mean = a / (a + b)
        above = groups.select(*keys, "pages", mean.alias("mean"),
                              F.sqrt(mean * (1 - mean) / (a + b + 1)).alias("sd"))
        if level != "host":
            above = above.select(*keys, F.col("mean").alias("prior"))
    return above.select("host", "pages", F.col("mean").alias("good_share"),
                        F.least(F.lit(1.0), F.col("mean") + BOUND_Z * F.col("sd")).alias("upper"))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules=RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, good_share)`` of every row of
    ``pages(page_id, url)``. Where no rule fits, hosts whose posterior stays below
    ``LEAST_GOOD`` are blocked; hosts without rated pages, and rows without one, are allowed."""
    rows = pages.select("page_id", ascii_lower(url_part("url", 1)).alias("host"), url_part("url", 2).alias("path"))
    method = F.when(F.col("upper") < LEAST_GOOD, "block").otherwise("allow")
    return (rows.join(reputation, "host", "left")
            .select("page_id", "host", "path", rule_column("rule", rules).alias("rule"),
                    F.coalesce(rule_column("verdict", rules), method).alias("verdict"), "good_share"))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``(host, good)`` for tables that nobody has rated: a page is bad when its host names an
    unwanted trade or its text holds junk; pages without html are not rated."""
    host = ascii_lower(url_part("url", 1))
    return pages.select(host.alias("host"), F.when(F.col("html").isNotNull(), ~(
        host.rlike(UNWANTED_HOST) | F.col("html").rlike(JUNK_TEXT))).alias("good"))


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    pages = Tables(spark, root).read("pages")
    return judge_urls(pages, host_reputation(page_outcomes(pages)))
