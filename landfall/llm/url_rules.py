"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule is a host and a path.  It fits the host itself and all its subdomains,
where the URL's path starts with the rule's; of several rules the longest wins.
Each URL is expanded into every expression a rule could have for it (each
suffix of its host with each prefix of its path that ends in a slash, no longer
than the longest rules), the expressions meet the rules in an equi-join on a
four-byte hash prefix, and the full digests confirm each match.  All of it is
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import skew_safe_join
from landfall.operators.sizing import fits_broadcast

#: Verdict, host and path.
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
HASH_PREFIX = 8  # hex digits


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column, most: int) -> Column:
    """The host's last label, its last two, and so on up to ``most`` of them."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most + 1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _directories(path: Column, deepest: int) -> Column:
    """Every prefix of ``path`` that ends in one of its first ``deepest`` slashes."""
    parts = F.split(path, "/", deepest + 1)
    return F.transform(F.slice(F.sequence(F.lit(0), F.size(parts)), 2, F.size(parts) - 1),
                       lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))


def _extent(rules: DataFrame) -> tuple[int, int]:
    """Most labels of a rule's host and most slashes of a rule's path, each at least 1."""
    count = lambda column, char: F.max(F.length(column) - F.length(F.replace(column, F.lit(char))))
    dots, slashes = rules.agg(count(F.col("rule_host"), "."), count(F.col("rule_path"), "/")).first()
    return (dots or 0) + 1, max(1, slashes or 0)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules (verdict, host, path) as a table for :func:`judge_urls`."""
    return spark.createDataFrame([tuple(r) for r in rules], "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` has the columns verdict, host and path.  Where no rule fits,
    ``rule`` is null and the verdict is ``otherwise``.  A null URL, or one
    without ``://``, has an empty host and path and fits no rule.  Repeated
    rows are each judged.  An empty table of pages gives an empty result, without
    rules every verdict is ``otherwise``.  Long URLs are expanded no further than
    the rule with the most labels and slashes.  Of two rules for the same host and path, ``block``
    wins.
    """
    judged = pages.select(F.col(page_id).alias("id"), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    rule = rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropDuplicates()
    # A rule path such as /en also fits /english: it is found by its directory and compared in full.
    directory = F.regexp_extract("rule_path", r"^(?s:.*)/", 0)
    rule = rule.withColumn("digest", F.sha2(F.concat("rule_host", directory), 256)) \
        .withColumn("prefix", F.substring("digest", 1, HASH_PREFIX))

    labels, deepest = _extent(rule)
    expressions = judged.where("host != '' AND path != ''").distinct() \
        .withColumn("suffix", F.explode(_suffixes(F.col("host"), labels))) \
        .withColumn("expression", F.explode(F.transform(_directories(F.col("path"), deepest),
                                                        lambda d: F.concat("suffix", d)))) \
        .select("id", "host", "path", F.sha2("expression", 256).alias("full")) \
        .withColumn("prefix", F.substring("full", 1, HASH_PREFIX))
    met = expressions.join(F.broadcast(rule), "prefix") if fits_broadcast(rule) \
        else skew_safe_join(expressions, rule, "prefix", "inner")
    fits = met.where((F.col("full") == F.col("digest")) & F.startswith("path", "rule_path"))
    name = F.concat("rule_host", "rule_path")
    best = fits.groupBy("id", "host", "path").agg(
        F.max(F.struct(F.length(name).alias("length"), F.col("verdict"), name.alias("rule"))).alias("best"))
    same = F.expr("p.id <=> b.id AND p.host <=> b.host AND p.path <=> b.path")
    return judged.alias("p").join(best.alias("b"), same, "left").select(
        F.col("p.id").alias(page_id), "p.host", "p.path", F.col("b.best.rule").alias("rule"),
        F.coalesce("b.best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the crawl rules."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rule_table(spark, CRAWL_RULES))


PAGE_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
p AS (SELECT page_id, lower(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1), '')) AS host,
             coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1), '') AS path FROM pages),
m AS (SELECT p.page_id, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
             arg_max(r.verdict, length(r.host || r.path)) AS verdict
      FROM p JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
      GROUP BY p.page_id)
SELECT p.page_id, p.host, p.path, m.rule, coalesce(m.verdict, 'allow') AS verdict FROM p LEFT JOIN m USING (page_id)
"""
