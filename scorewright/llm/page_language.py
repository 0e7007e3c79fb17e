"""Language of web pages by Bayesian fusion of several kinds of evidence.

Four sources speak for a page's language: the text itself (byte trigrams), the
language its markup declares, the suffix of its address, and the languages of
its host's other pages. How far a declaration or suffix can be trusted is
learned from all pages: grouped sums of the texts' own posteriors give the
chance of each value in each language. Host priors come from the same sums,
smoothed by the domain's, which are smoothed by those of all pages, so a host
with few pages borrows from its domain.

The trigram model is trained on a bounded sample of documents with a known
language. Pages without text are judged by the other evidence. Without
documents of a known language the result is null. Repeated rows keep one result
each.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.url_filter import url_host
from scorewright.sources.tables import read_table
from scorewright.workspace import run_dir, write_and_read

# The trigram model is trained on at most this many documents of each language,
# on at most so many characters of each, and for this many languages, the most frequent.
TRAINING_DOCUMENTS = 200
TRAINING_CHARS = 50_000
TRAINING_LANGUAGES = 64
TRIGRAM_BUCKETS = 1 << 15
# A text counts like one of at most this many trigrams, however long it is.
TEXT_WEIGHT = 60
# Pseudo-pages by which a host leans on its domain, and a domain on all pages.
PARENT_PAGES = 5.0

# What is not closed reaches to the end, so no part of a page is read twice.
_INVISIBLE = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*(?:>|\Z)")
DECLARED = r"""(?i)<html\b[^<>]*\slang\s*=\s*["']?([a-z]{2,3})\b"""


def visible_text(markup: str | None) -> str:
    return html.unescape(_INVISIBLE.sub(" ", markup or ""))


def _trigrams(text: str) -> np.ndarray:
    """Bucket of every byte trigram of a text; digits and marks count as spaces."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    octets = np.frombuffer(" ".join(letters.split()).encode(), np.uint8).astype(np.uint32)
    codes = octets[:-2] * np.uint32(65_599) ** 2 + octets[1:-1] * np.uint32(65_599) + octets[2:]
    return codes * np.uint32(2_654_435_761) >> np.uint32(32 - TRIGRAM_BUCKETS.bit_length() + 1)


def train_trigrams(texts: list[tuple[str, str]]) -> tuple[list[str], np.ndarray]:
    """Languages, and the log chance of every trigram bucket in each of them."""
    languages = sorted({language for language, _ in texts})
    counts = np.full((len(languages), TRIGRAM_BUCKETS), 0.1)
    for language, text in texts:
        np.add.at(counts[languages.index(language)], _trigrams(text), 1)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(markup: str | None, table: np.ndarray) -> list[float]:
    """Log likelihood of the visible text in each language, relative to the best."""
    codes = _trigrams(visible_text(markup))
    if not len(codes):
        return [0.0] * len(table)
    counts = np.bincount(codes, minlength=TRIGRAM_BUCKETS)
    scores = table @ counts * (min(len(codes), TEXT_WEIGHT) / len(codes))
    return (scores - scores.max()).tolist()


def _normalised(weights: Column) -> Column:
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def _sums(column: str, n: int) -> Column:
    return F.array(*(F.sum(F.col(column)[k]) for k in range(n)))


def fuse_evidence(pages: DataFrame, languages: list[str]) -> DataFrame:
    """Add ``language`` and its ``probability`` to pages with host, suffix, domain, declared and text scores.

    ``pages`` is a written table, as it is read several times.
    """
    n = len(languages)
    own = pages.withColumn("own", _normalised(F.transform("text_scores", F.exp)))
    everywhere = own.agg(_sums("own", n).alias("all"))
    total = F.broadcast(everywhere)  # one row

    def smoothed(counts: Column, parent: Column) -> Column:
        return _normalised(F.zip_with(counts, parent, lambda c, p: c + PARENT_PAGES * p))

    def chance_of(value: str) -> DataFrame:
        """log P(value | language), with one pseudo-page per language."""
        counts = own.groupBy(value).agg(_sums("own", n).alias("counts")).join(total)
        return counts.select(
            value, F.zip_with("counts", "all", lambda c, a: F.log((c + 0.5) / (a + 1))).alias(f"{value}_scores")
        )

    domains = own.groupBy("domain").agg(_sums("own", n).alias("counts")).join(total)
    domains = domains.select("domain", smoothed(F.col("counts"), _normalised(F.col("all"))).alias("domain_prior"))
    hosts = own.groupBy("domain", "host").agg(_sums("own", n).alias("host_counts")).join(domains, "domain")
    hosts = hosts.select("host", "host_counts", "domain_prior")
    joined = own.join(hosts, "host").join(chance_of("suffix"), "suffix").join(chance_of("declared"), "declared")
    # A page does not vote for its own prior.
    others = F.zip_with("host_counts", "own", lambda c, o: F.greatest(c - o, F.lit(0.0)))
    prior = F.transform(smoothed(others, F.col("domain_prior")), F.ln)
    scores = prior
    for evidence in ("text_scores", "suffix_scores", "declared_scores"):
        scores = F.zip_with(scores, evidence, lambda a, b: a + b)
    judged = joined.withColumn("scores", scores)
    best = F.array_max("scores")
    posterior = _normalised(F.transform("scores", lambda s: F.exp(s - best)))
    names = F.array(*map(F.lit, languages))
    return judged.withColumn("posterior", posterior).select(
        "page_id",
        "host",
        F.nullif("declared", F.lit("")).alias("declared"),
        F.element_at(names, F.array_position("scores", best).cast("int")).alias("language"),
        F.array_max("posterior").alias("probability"),
    )


def language_sample(documents: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> list[tuple[str, str]]:
    """Texts of at most ``per_language`` documents of every language, long ones cut out of any part of them."""
    known = documents.where("doc_id is not null and lang is not null").select("doc_id", "lang").distinct()
    languages = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(TRAINING_LANGUAGES)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = known.join(F.broadcast(languages.select("lang")), "lang").withColumn("rank", rank)
    ids = ids.where(F.col("rank") <= per_language).select("doc_id", "lang")
    spare = F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0))
    begin = (F.pmod(F.xxhash64("doc_id"), spare + 1) + 1).cast("int")
    part = F.substring("text", begin, F.lit(TRAINING_CHARS)).alias("text")
    texts = documents.where("text is not null").select("doc_id", "lang", part)
    rows = texts.join(F.broadcast(ids), ["doc_id", "lang"]).orderBy("doc_id").select("lang", "text").collect()
    return [tuple(row) for row in rows]


def identify(pages: DataFrame, sample: list[tuple[str, str]]) -> DataFrame:
    """Language of every page, from its text, declaration, address and host."""
    host = url_host(F.col("url"))
    if not sample:
        return pages.select(
            "page_id",
            host.alias("host"),
            F.nullif(F.lower(F.regexp_extract("html", DECLARED, 1)), F.lit("")).alias("declared"),
            F.lit(None).cast("string").alias("language"),
            F.lit(None).cast("double").alias("probability"),
        )
    languages, table = train_trigrams(sample)

    @F.pandas_udf("array<double>")
    def scores(markup: pd.Series) -> pd.Series:
        return pd.Series([text_evidence(m, table) for m in markup])

    evidence = pages.select(
        "page_id",
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.coalesce(F.lower(F.regexp_extract("html", DECLARED, 1)), F.lit("")).alias("declared"),
        scores("html").alias("text_scores"),
    )
    folder = run_dir(pages.sparkSession, "page_language")
    return fuse_evidence(write_and_read(evidence, f"{folder}/evidence"), languages)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page."""
    return identify(read_table(spark, data_dir, "pages"), language_sample(read_table(spark, data_dir, "documents")))
