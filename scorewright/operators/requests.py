"""Scoring requests: validation, flattening and retry handling.

A request body is JSON text ``{"transactions": [ ... ]}`` whose elements
carry the 16 feed fields in CamelCase. Bodies are parsed into Spark's VARIANT
type, which keeps JSON types, so a missing field, a JSON null and a wrongly
typed value can be told apart without any Python code. One bad element
rejects the whole request.

A retry repeats a request id with the same body. Bodies are large (up to a
megabyte), so they are never shuffled to find copies: each arrival gets a
``copy_id`` in the scan, is validated and rolled up on its own inside the
map task, and only the small per-request results are deduplicated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.times import parse_event_time
from scorewright.sources.schemas import REQUEST_FIELDS

# Rejection reasons in order of precedence; the first that applies wins.
REASONS = [
    "malformed_json",
    "no_transactions",
    "empty_transactions",
    "missing_field",
    "null_field",
    "bad_type",
    "bad_time",
]
_CODE = {r: i + 1 for i, r in enumerate(REASONS)}
_OK = 99

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]


def with_copy_id(requests: DataFrame) -> DataFrame:
    """Tags every arrival with an id of its stored row, assigned in the scan.

    For file tables the id is a hash of the file path and the row's index in
    the file, so a task that runs again after a lost executor gives every row
    the same id. Rows built in memory (no file behind them) get Spark's
    increasing id instead.
    """
    meta = None
    try:
        if requests.inputFiles():
            meta = requests.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        meta = None
    if meta is not None:
        copy = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        return requests.withColumn("copy_id", copy)
    return requests.withColumn("copy_id", F.monotonically_increasing_id())


def outcomes(checked: DataFrame) -> DataFrame:
    """One row per request_id: earliest arrival and its (shared) validation result."""
    return checked.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"),
        F.bool_and("valid").alias("valid"),
        F.max("reason").alias("reason"),
        F.max("n_transactions").alias("n_transactions"),
    )


def quarantine(checked: DataFrame) -> DataFrame:
    """Rejected requests, one row each, with reason and body."""
    return (
        checked.where(~F.col("valid"))
        .groupBy("request_id")
        .agg(
            F.min("received_at").alias("received_at"),
            F.max("reason").alias("reason"),
            F.any_value("body").alias("body"),
        )
    )


def one_per_request(scored: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per-copy results reduced to one row per ``keys`` (copies score alike)."""
    pick = F.min_by(F.struct(*values), F.col("copy_id"))
    return scored.groupBy(*keys).agg(pick.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _fields(e: Column) -> Column:
    """Each of the 16 fields of one element as a variant (null when absent), and its parsed time, looked up once."""
    when_time = parse_event_time(F.try_variant_get(e, "$.TransactionStartTime", "string"))
    fields = [F.variant_get(e, f"$.{name}", "variant").alias(name) for name, _, _ in REQUEST_FIELDS]
    return F.struct(*fields, when_time.alias("when_time"))


def _type_ok(v: Column, kind: str) -> Column:
    t = F.schema_of_variant(v)
    if kind == "string":
        return t == "STRING"
    if kind == "integer":
        return t.isin(*_INTEGER_TYPES) & F.try_variant_get(v, "$", "int").isNotNull()
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _checked_element(f: Column) -> Column:
    """Reason code (99 when valid) and typed values of one element's field struct."""
    missing = F.lit(False)
    nulls = F.lit(False)
    bad_type = F.lit(False)
    for name, _, kind in REQUEST_FIELDS:
        v = f.getField(name)
        missing = missing | v.isNull()
        nulls = nulls | F.is_variant_null(v)
        bad_type = bad_type | ~_type_ok(v, kind)
    when_time = f.getField("when_time")
    code = (
        F.when(missing, F.lit(_CODE["missing_field"]))
        .when(nulls, F.lit(_CODE["null_field"]))
        .when(bad_type, F.lit(_CODE["bad_type"]))
        .when(when_time.isNull(), F.lit(_CODE["bad_time"]))
        .otherwise(F.lit(_OK))
    )
    typed = []
    for name, column, kind in REQUEST_FIELDS:
        v = f.getField(name)
        if column == "transaction_start_time":
            typed.append(when_time.alias(column))
        elif kind == "string":
            typed.append(F.try_variant_get(v, "$", "string").alias(column))
        elif kind == "integer":
            typed.append(F.try_variant_get(v, "$", "int").alias(column))
        else:
            typed.append(F.try_variant_get(v, "$", "double").alias(column))
    return F.struct(code.alias("code"), F.struct(*typed).alias("t"))


def validate(requests: DataFrame) -> DataFrame:
    """Adds ``valid``, ``reason``, ``n_transactions`` and typed ``transactions``.

    ``transactions`` is an array of typed element structs for valid requests
    and null otherwise; ``body`` is kept only for rejected requests. Each
    element's fields are looked up once; the checks and the typed values are
    derived from that lookup. Of a key that an object repeats, the last value
    counts; the session is set to parse such objects, which Spark refuses by default.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # A lenient parser stops at the end of the first value. With the body as the first of
    # two list elements, text behind it breaks the list or comes before the end mark,
    # which is the body's own hash and so cannot stand in the body.
    mark = F.xxhash64("body").cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get("_listed", "$[1]", "string") == mark
    parsed = requests.withColumn("_listed", listed).withColumn(
        "_v", F.when(alone, F.try_variant_get("_listed", "$[0]", "variant"))
    )
    elements = F.try_variant_get(F.col("_v"), "$.transactions", "array<variant>")
    checked = F.transform(F.transform(elements, _fields), _checked_element)
    with_elems = parsed.withColumn("_c", checked)
    code = (
        F.when(F.col("_v").isNull(), F.lit(_CODE["malformed_json"]))
        .when(F.col("_c").isNull(), F.lit(_CODE["no_transactions"]))
        .when(F.size("_c") == 0, F.lit(_CODE["empty_transactions"]))
        .otherwise(F.array_min(F.col("_c.code")))
    )
    names = F.array(*[F.lit(r) for r in REASONS])
    valid = F.col("_code") == _OK
    passthrough = [c for c in requests.columns if c not in ("body",)]
    return (
        with_elems.withColumn("_code", code)
        .select(
            *passthrough,
            valid.alias("valid"),
            F.when(~valid, F.element_at(names, F.col("_code"))).alias("reason"),
            F.when(F.col("_c").isNotNull(), F.size("_c")).cast("int").alias("n_transactions"),
            F.when(valid, F.col("_c.t")).alias("transactions"),
            F.when(~valid, F.col("body")).alias("body"),
        )
    )


def flatten(checked: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One typed row per element of each valid request, with its list position.

    Rejected requests have no ``transactions``, so they give no rows. They are
    dropped by their missing position: Spark would move a filter on ``valid``, or
    on the list, below the validation and so parse and check every body again for it.
    """
    exploded = checked.select(*keep, F.posexplode_outer("transactions").alias("position", "t"))
    return exploded.where(F.col("position").isNotNull()).select(
        *keep,
        F.col("position").cast("int").alias("position"),
        *[F.col(f"t.{column}").alias(column) for _, column, _ in REQUEST_FIELDS],
    )


def as_clean_rows(flat: DataFrame) -> DataFrame:
    """Flattened elements as clean feed rows: value = |amount|, position orders rows."""
    return flat.withColumn("value", F.abs(F.col("amount")))
