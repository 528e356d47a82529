"""Allow and block rules for web pages, matched by host suffix and path prefix.

Every URL is expanded into the (host suffix, path prefix) expressions that a
rule could be written as. The expressions meet the rules in an equi-join on a
short prefix of their SHA-256 digest; the full digest then confirms the match,
and the longest fitting rule decides. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.session import broadcast_if_small

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS = r"://([^/?#]*)([^?#]*)"
DIGEST_PREFIX = 8
# Rules up to this many rows travel to every task; more are joined by shuffle.
BROADCAST_RULES = 500_000


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1)
    return F.translate(host, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Path of a URL up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host`` (``com``), ``path`` (``/en/``) and ``verdict``
    (``allow`` or ``block``). A rule fits its host and all subdomains when the
    page's path starts with the rule's path. The longest rule wins; of equally
    long ones the longer host, then ``block``. Pages that no rule fits get the
    ``default`` verdict and a null rule: a block list lets the rest through.

    Rows are judged one by one, so repeated rows and repeated or null keys keep
    their own result. An empty rule table leaves every page at the default.
    Columns of ``pages`` named like a result column are replaced; the others
    travel along, so leave out page bodies that the caller doesn't need.
    """
    known = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
             .select(F.translate("host", UPPER, UPPER.lower()).alias("host"), "path", "verdict").distinct())
    # The shapes rules are written in: label counts of hosts and lengths of paths,
    # at most as many as the longest host or path has characters.
    shapes = known.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                       F.collect_set(F.length("path")).alias("lengths")).first()
    labels = F.array(*[F.lit(n) for n in sorted(shapes["labels"])] or [F.lit(1)])
    lengths = F.array(*[F.lit(n) for n in sorted(shapes["lengths"])] or [F.lit(0)])

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.monotonically_increasing_id().alias("_row"), F.struct(*kept).alias("_page"),
                        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    suffixes = F.transform(F.filter(labels, lambda n: n <= F.size(F.split("host", r"\."))),
                           lambda n: F.array_join(F.slice(F.split("host", r"\."), -n, n), "."))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                           lambda n: F.substring("path", F.lit(1), n))
    pairs = F.flatten(F.transform(suffixes, lambda h: F.transform(
        prefixes, lambda p: F.struct(h.alias("h"), p.alias("p")))))
    expressions = (rows.withColumn("_e", F.explode_outer(pairs))
                   .withColumn("_full", _digest(F.col("_e.h"), F.col("_e.p")))
                   .withColumn("_short", F.substring("_full", 1, DIGEST_PREFIX)))
    table = known.select(
        F.substring(_digest(F.col("host"), F.col("path")), 1, DIGEST_PREFIX).alias("_short"),
        _digest(F.col("host"), F.col("path")).alias("_rule_full"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                 (F.col("verdict") == "block").alias("block"), F.concat("host", "path").alias("rule"),
                 F.col("verdict").alias("verdict")).alias("_rule"))
    fitting = (expressions.join(broadcast_if_small(table, BROADCAST_RULES), "_short", "left")
               .withColumn("_rule", F.when(F.col("_full") == F.col("_rule_full"), F.col("_rule"))))
    best = fitting.groupBy("_row").agg(F.first("_page").alias("_page"), F.first("host").alias("host"),
                                       F.first("path").alias("path"), F.max("_rule").alias("_rule"))
    return best.select("_page.*", "host", "path", F.col("_rule.rule").alias("rule"),
                       F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"))
