"""URL filters: allow or block addresses by host and path rules.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains. Each address is expanded into expressions, one for every host
suffix and path prefix a rule could name. Expressions meet rules in an equi-join
on a short prefix of their hash; full digests then confirm the match, and of all
rules that fit, the longest decides (on equal length the longer host, and
``block`` before ``allow``).

Addresses without ``://`` and null ones have an empty host and path. Equal
addresses are judged once, so one popular host or page adds no work.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.joins import bounded_broadcast
from scorewright.sources.tables import read_table

# Verdict of an address that no rule fits.
UNLISTED = "allow"
# Hexadecimal digits of the digest that the join compares.
SHORT_DIGITS = 8

RULE_SCHEMA = "host string, path string, verdict string"
DEFAULT_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_host(url: Column | str) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What stands between the host and ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def _host_suffixes(host: Column, most_labels: int) -> Column:
    labels = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def _path_prefixes(path: Column, tail_lengths: Iterable[int], depth: int) -> Column:
    """The path's folders down to ``depth``, and with each as many characters more as rules have there."""
    folders = F.split(path, "/", depth + 1)
    ends = F.transform(
        F.sequence(F.lit(0), F.size(folders) - 1),
        lambda i: F.length(F.array_join(F.slice(folders, 1, i), "/")) + F.when(i > 0, 1).otherwise(0),
    )
    tails = F.array(*(F.lit(n) for n in sorted({0, *tail_lengths})))
    cuts = F.flatten(F.transform(ends, lambda end: F.transform(tails, lambda tail: end + tail)))
    possible = F.filter(F.array_distinct(cuts), lambda cut: cut <= F.length(path))
    return F.transform(possible, lambda cut: F.substring(path, F.lit(1), cut))


def judge_urls(urls: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """One row per distinct ``host`` and ``path`` of ``urls``: the ``rule`` that decides and its ``verdict``.

    ``rules`` has columns host, path and verdict; rules with a null are ignored.
    """
    rules = (
        rules.dropna()
        .withColumn("digest", _digest(F.col("host"), F.col("path")))
        .select(
            "digest",
            F.substring("digest", 1, SHORT_DIGITS).alias("short"),
            F.struct(
                (F.length("host") + F.length("path")).alias("length"),
                F.length("host").alias("host_length"),
                F.col("verdict"),
                F.concat("host", "path").alias("rule"),
            ).alias("fit"),
        )
    )
    # No rule can fit a longer host suffix or a deeper folder than the rules themselves have.
    tail = F.length(F.regexp_extract("fit.rule", r"(?s)([^/]*)$", 1))
    labels = F.size(F.split(F.substring_index("fit.rule", "/", 1), r"\.", -1))
    shape = rules.agg(
        F.collect_set(F.when(F.contains("fit.rule", F.lit("/")), tail)).alias("tails"),
        F.coalesce(F.max(labels), F.lit(1)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("fit.rule", "/", -1)) - 1), F.lit(0)).alias("depth"),
    ).first()
    targets = urls.select("host", "path").distinct()
    expressions = targets.select("host", "path", F.explode(_host_suffixes(F.col("host"), shape.labels)).alias("suffix")).select(
        "host", "path", "suffix", F.explode(_path_prefixes(F.col("path"), shape.tails, shape.depth)).alias("prefix")
    )
    expressions = expressions.select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("full"))
    fits = expressions.join(
        bounded_broadcast(rules),
        (F.substring("full", 1, SHORT_DIGITS) == F.col("short")) & (F.col("full") == F.col("digest")),
        "left",
    )
    return (
        fits.groupBy("host", "path")
        .agg(F.max("fit").alias("fit"))
        .select("host", "path", "fit.rule", F.coalesce("fit.verdict", F.lit(unlisted)).alias("verdict"))
    )


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the default rules on the address of every page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    verdicts = judge_urls(pages, spark.createDataFrame(DEFAULT_RULES, RULE_SCHEMA))
    return pages.join(verdicts, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")
