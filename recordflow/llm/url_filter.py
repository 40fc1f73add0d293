"""Judging URLs by a table of host and path rules.

A URL is expanded into expressions, each a host suffix with a path prefix
that ends in ``/``.  Rules are stored under the same kind of expression, so
finding a URL's rules is an equi-join on a short prefix of the expressions'
SHA-256 digests.  What joins is then confirmed by the full digest and by the
rule's own path, and the most specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.lineage import save

RULES_SCHEMA = "host string, path string, verdict string"

#: Host, path and verdict of the rules that `page_verdicts` applies.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Hex digits of a digest that the join compares.
PREFIX_DIGITS = 8

PAGE_VERDICTS_SQL = """
WITH cut AS (
  SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), parts AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM cut
), rules(h, p, v) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
)
SELECT page_id, host, path,
       (SELECT h || p FROM rules WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
        ORDER BY length(h || p) DESC LIMIT 1) AS rule,
       coalesce((SELECT v FROM rules WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
                 ORDER BY length(h || p) DESC LIMIT 1), 'allow') AS verdict
FROM parts
"""


def url_host(url: Column) -> Column:
    """The text between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased.

    Empty for a null URL and for one without ``://``.
    """
    host = _after_scheme(url)
    for mark in "/?#":
        host = F.substring_index(host, mark, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no host part."""
    rest = _after_scheme(url)
    path = F.substr(rest, F.length(url_host(url)) + 1)
    return F.substring_index(F.substring_index(path, "?", 1), "#", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise("")


def _digest(host: str, folder: str) -> Column:
    return F.sha2(F.concat(F.col(host), F.lit("\n"), F.col(folder)), 256)


def _stored(rules: DataFrame) -> DataFrame:
    """The rules under the expression that finds them, with their order of precedence."""
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.col("host").alias("_rule_host"), F.col("path").alias("_rule_path"), "verdict",
        F.regexp_extract("path", "^(?s)(.*/)?", 0).alias("_rule_folder"),
    )
    return rules.select(
        "_rule_host", "_rule_path", "_rule_folder",
        _digest("_rule_host", "_rule_folder").alias("_rule_digest"),
        F.struct(
            (F.length("_rule_host") + F.length("_rule_path")).alias("length"),
            F.length("_rule_host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("_rule_host", "_rule_path").alias("rule"),
            F.col("verdict").alias("verdict"),
        ).alias("_found"),
    )


def _expressions(places: DataFrame, labels: int, folders: int) -> DataFrame:
    """Each place's host suffixes of up to ``labels`` labels with its path's first ``folders`` folders."""
    names, parts = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
        lambda n: F.array_join(F.slice(names, -n, n), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(folders))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )
    return places.withColumn("_suffix", F.explode(suffixes)).withColumn("_folder", F.explode(prefixes))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with the columns ``host``, ``path``, ``rule`` and ``verdict``.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains
    when the URL's path starts with the rule's.  The longest fitting rule (host
    and path together) decides; of equally long ones the one with the longer
    host, then a ``block``.  Without a fitting rule, ``rule`` is null and
    ``verdict`` is ``default``.  Rules with a null in any column are ignored.

    Every input row comes back once, repeated rows and null URLs included;
    input columns named like one of the four new ones are replaced.  URLs are
    matched once per distinct host and path, so a very common URL costs one
    row per task before the join.
    """
    own = urls.withColumns({"_host": url_host(F.col(url)), "_path": url_path(F.col(url))})
    own = own.drop("host", "path", "rule", "verdict").withColumnsRenamed({"_host": "host", "_path": "path"})
    stored = _stored(rules)
    deepest = stored.agg(
        F.max(F.size(F.split("_rule_host", r"\."))), F.max(F.size(F.split("_rule_folder", "/")) - 1)
    ).first()
    found = _expressions(own.select("host", "path").distinct(), deepest[0] or 1, deepest[1] or 0)
    found = found.withColumn("_digest", _digest("_suffix", "_folder"))
    fits = found.join(
        stored, F.substring("_digest", 1, PREFIX_DIGITS) == F.substring("_rule_digest", 1, PREFIX_DIGITS)
    ).where((F.col("_digest") == F.col("_rule_digest")) & F.startswith("path", "_rule_path"))
    # Saved, so that both sides of the join have an exchange of their own and a very common URL can be split.
    best = save(fits.groupBy("host", "path").agg(F.max("_found").alias("_found")))
    return own.join(best, ["host", "path"], "left").select(
        *[own[c] for c in own.columns],
        F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every crawled page under `PAGE_RULES`."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(PAGE_RULES, RULES_SCHEMA)).drop("url")
