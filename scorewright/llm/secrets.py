"""Secret scanning with an incremental ledger of file contents.

Every historical version of a file is addressed by the SHA-256 of its text.
The ledger records which content was scanned with which version of each rule,
and what was found, so a run scans only pairs of content and rule version that
no earlier run has seen. Findings are then joined back to every path that holds
the content. All steps are DataFrame expressions.

Null texts count as empty and hold no secrets. Repeated rows are separate
paths with the same findings.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.operators.joins import fits_broadcast
from scorewright.sources.tables import folder_exists, read_table
from scorewright.workspace import run_dir, table_dir, write_and_read


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``value_group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    value_group: int
    min_chars: int

    @property
    def version(self) -> str:
        parts = (self.pattern, self.value_group, self.min_chars)
        return f"{self.kind}-{hashlib.sha256(repr(parts).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 0, 32),
)

_KEY_LINE = r"-----{} [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
# What stands between a key's lines: line ends, also written as \n, and signs of quoting, comments and diffs.
_KEY_GAP = r"""(?:[\s"'`>,;+#*|-]|\\[nrt]|\\)"""
_LINE_END = r"(?:\r?\n|\\r|\\n)"
# All loops are possessive, so long texts neither recurse nor are read again.
_TO_END_LINE = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+" + _KEY_LINE.format("END")
# Without an END line: header fields, long runs of base64, lines of nothing but base64, and a last short run.
_KEY_BODY = (
    rf"(?:{_KEY_GAP}*+(?:(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\n\\]*+|[A-Za-z0-9+/=]{{16,}}+)"
    rf"|{_LINE_END}[ \t\"'>+#*|-]*+[A-Za-z0-9+/=]++(?=[ \t\"',;+]*+(?:{_LINE_END}|\z)))*+"
    r"(?:[ \t]++(?=[A-Za-z]*+[0-9+/=]|[A-Za-z]*?[a-z][A-Z])[A-Za-z0-9+/=]++)?+"
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", rf"{_KEY_LINE.format('BEGIN')}(?:{_TO_END_LINE}|{_KEY_BODY})", 0, 0),
)
REDACTED = "[secret]"

LEDGER_SCHEMA = (
    "blob string, rules array<string>,"
    " hits array<struct<rule:string, parts:array<struct<gap:int, size:int, value:int>>>>"
)


def blob_id(text: Column) -> Column:
    """Address of a file content."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _rule_hits(text: Column, rule: SecretRule) -> Column:
    """Lengths of each match, of its value and of the text before it; null without matches."""

    def matches(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))

    parts = F.zip_with(
        F.arrays_zip(matches(0).alias("match"), matches(rule.value_group).alias("value")),
        F.split(text, rule.pattern, -1),
        lambda m, gap: F.struct(
            F.length(gap).alias("gap"), F.length(m["match"]).alias("size"), F.length(m["value"]).alias("value")
        ),
    )
    # The text behind the last match is the last gap and has no match.
    found = F.filter(parts, lambda p: p["size"].isNotNull())
    return F.when(text.rlike(rule.pattern), F.struct(F.lit(rule.version).alias("rule"), found.alias("parts")))


def scan_unseen(versions: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Ledger rows for the contents of ``versions(text)`` and rules not in ``ledger`` yet.

    Addresses are compared first; then only texts with something left to scan are
    shuffled, as long as the list of their addresses is small enough to broadcast.
    """
    contents = versions.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    current = F.array(*(F.lit(rule.version) for rule in rules))
    due = (
        contents.select("blob").distinct().join(seen, "blob", "left")
        .withColumn("rules", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
        .select("blob", "rules")
    )
    due = write_and_read(due, f"{run_dir(versions.sparkSession, 'secrets')}/due")
    if fits_broadcast(due):
        contents = contents.join(F.broadcast(due.select("blob")), "blob", "left_semi")
    due = contents.groupBy("blob").agg(F.any_value("text").alias("text")).join(due, "blob")
    hits = F.array(
        *(F.when(F.array_contains("rules", r.version), _rule_hits(F.col("text"), r)) for r in rules)
    )
    return due.select("blob", "rules", F.array_compact(hits).alias("hits"))


def update_ledger(versions: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` lacks, append it and return the ledger.

    The folder is created by the first run, and each run adds a folder of its own
    to it. Two runs at once may both record a content; their rows agree.
    """
    spark = versions.sparkSession
    reader = spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true")
    if folder_exists(spark, ledger_path):
        ledger = reader.parquet(ledger_path)
    else:
        ledger = spark.range(0).select(F.from_json(F.lit("{}"), LEDGER_SCHEMA).alias("row")).select("row.*")
    scan_unseen(versions, ledger, rules).write.parquet(f"{ledger_path}/{uuid.uuid4().hex}")
    return reader.parquet(ledger_path)


def ledger_spans(ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Findings per content: ``spans``, an array of kind, start and end, ordered by start and rule.

    Offsets count characters and ends are exclusive. ``covered`` is how far
    earlier spans of the text reach.
    """
    details = F.array(
        *(
            F.struct(
                F.lit(r.version).alias("rule"),
                F.lit(i).alias("rank"),
                F.lit(r.kind).alias("kind"),
                F.lit(r.min_chars).alias("min_chars"),
            )
            for i, r in enumerate(rules)
        )
    )
    known = ledger.select("blob", F.explode("hits").alias("hit")).dropDuplicates(["blob", "hit"])
    known = known.select(
        "blob", F.filter(details, lambda d: d["rule"] == F.col("hit.rule"))[0].alias("rule"), "hit.parts"
    ).where("rule is not null")
    matches = known.select("blob", "rule", F.posexplode("parts").alias("i", "part"))
    in_text = Window.partitionBy("blob", "rule.rank").orderBy("i")
    end = F.sum(F.col("part.gap") + F.col("part.size")).over(in_text)
    spans = (
        matches.withColumn("end", end)
        .where("part.value >= rule.min_chars")
        .select("blob", "rule.rank", "rule.kind", (F.col("end") - F.col("part.size")).alias("start"), "end")
    )
    earlier = Window.partitionBy("blob").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return spans.groupBy("blob").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "covered"))).alias("spans")
    )


def redact_secrets(documents: DataFrame, ledger_path: str) -> DataFrame:
    """``documents`` with every found secret replaced; other texts and columns stay as they are.

    A column ``n_chars`` follows the length of changed texts.
    """
    findings = ledger_spans(update_ledger(documents, ledger_path))
    rows = documents.select(F.struct("*").alias("document"), blob_id(F.col("text")).alias("blob"))
    text = F.col("document.text")
    clean = F.transform(
        "spans",
        lambda s: F.concat(
            F.substring(text, s["covered"] + 1, F.greatest(s["start"] - s["covered"], F.lit(0))),
            F.when(s["start"] >= s["covered"], REDACTED).otherwise(""),
        ),
    )
    rest = F.substring(text, F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length(text))
    redacted = F.when(F.col("spans").isNotNull(), F.concat(F.array_join(clean, ""), rest)).otherwise(text)
    changed = rows.join(findings, "blob", "left").withColumn(
        "document", F.col("document").withField("text", redacted)
    )
    if "n_chars" in documents.columns:
        n_chars = F.when(F.col("spans").isNotNull(), F.length("document.text")).otherwise(F.col("document.n_chars"))
        changed = changed.withColumn(
            "document", F.col("document").withField("n_chars", n_chars.cast(documents.schema["n_chars"].dataType))
        )
    return changed.select("document.*")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; contents that an earlier run has scanned are not scanned again."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    findings = ledger_spans(update_ledger(documents, table_dir(spark, "tables", "secret_ledger")))
    none = F.array().cast(findings.schema["spans"].dataType)
    spans = F.coalesce("spans", none)
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_RULES))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [
        F.size(F.filter(kinds, F.lit(rule.kind).eqNullSafe)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES
    ]
    return (
        documents.select("doc_id", blob_id(F.col("text")).alias("blob"))
        .join(findings, "blob", "left")
        .select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
    )
