"""Exploratory profile of the raw feed, as tables.

Each profile is one or two scans with wide single-pass aggregations (partial
aggregation on the map side), so the work grows with the feed while the
results stay small. Multi-column profiles turn each row into narrow
(column, value) rows inside the map task and aggregate once, instead of one
pass per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions import numeric, times
from scorewright.operators import quantiles

HIST_BINS = 50
DENSITY_POINTS = 200
# Beyond this many bandwidths a Gaussian kernel term is exactly 0 in doubles.
KERNEL_REACH = 39.0
# Binary logarithm of the values that an approximate distinct count keeps per column.
SKETCH_SIZE_LOG2 = 14
APPROX_ACCURACY = 10_000
BOX_WHISKER = 1.5


def _double_cols(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}


def _missing(doubles: set[str], name: str) -> Column:
    return numeric.is_missing(F.col(name), name in doubles)


def table_overview(raw: DataFrame) -> DataFrame:
    """position, column_name, data_type, non_missing, total_rows, distinct_customers."""
    fields = raw.schema.fields
    doubles = _double_cols(raw)
    agg = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_distinct("customer_id").alias("_customers"),
        *[F.count_if(~_missing(doubles, f.name)).alias(f"_nm{i}") for i, f in enumerate(fields)],
    )
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nm{i}").alias("non_missing"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.explode(F.array(*items)).alias("c"), "_total", "_customers").select(
        F.col("c.position").cast("int").alias("position"),
        "c.column_name",
        "c.data_type",
        F.col("c.non_missing").cast("long").alias("non_missing"),
        F.col("_total").cast("long").alias("total_rows"),
        F.col("_customers").cast("long").alias("distinct_customers"),
    )


def missing_values(raw: DataFrame) -> DataFrame:
    """column_name, missing, percent for columns with at least one missing value."""
    fields = raw.schema.fields
    doubles = _double_cols(raw)
    agg = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(_missing(doubles, f.name)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    items = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, f in enumerate(fields)
    ]
    return (
        agg.select(F.explode(F.array(*items)).alias("c"), "_total")
        .where(F.col("c.missing") > 0)
        .select(
            "c.column_name",
            F.col("c.missing").cast("long").alias("missing"),
            (F.lit(100.0) * F.col("c.missing") / F.col("_total")).alias("percent"),
        )
    )


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, x) as doubles, missing values (null, NaN) left out."""
    items = [F.struct(F.lit(c).alias("column_name"), numeric.nan_to_null(F.col(c).cast("double")).alias("x")) for c in cols]
    return df.select(F.explode(F.array(*items)).alias("v")).select("v.column_name", "v.x").where(
        F.col("x").isNotNull()
    )


def _moments(df: DataFrame, cols: Sequence[str]):
    aggs = []
    for c in cols:
        x = numeric.nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"n_{c}"),
            F.avg(x).alias(f"mean_{c}"),
            F.stddev_samp(x).alias(f"std_{c}"),
            F.min(x).alias(f"min_{c}"),
            F.max(x).alias(f"max_{c}"),
        ]
    return df.agg(*aggs).first()


SUMMARY_SCHEMA = (
    "column_name string, n long, mean double, std double, min double, q25 double, "
    "q50 double, q75 double, max double"
)


def numeric_summary(df: DataFrame, cols: Sequence[str], approximate: bool = False) -> DataFrame:
    """n, mean, sample std, min, quartiles, max per column over non-missing values.

    Exact quartiles interpolate linearly at (n - 1) * p; the approximate mode
    reports values within a 1/10000 rank error in one extra pass.
    """
    m = _moments(df, cols)
    counts = {c: int(m[f"n_{c}"]) for c in cols}
    probs = (0.25, 0.5, 0.75)
    if approximate:
        row = df.agg(
            *[
                F.percentile_approx(numeric.nan_to_null(F.col(c).cast("double")), list(probs), APPROX_ACCURACY).alias(c)
                for c in cols
            ]
        ).first()
        q = {(c, p): (row[c][i] if row[c] else None) for c in cols for i, p in enumerate(probs)}
    else:
        q = quantiles.interpolated_quantiles(long_values(df, cols), counts, probs)
    rows = []
    for c in cols:
        n = counts[c]
        std = m[f"std_{c}"] if n >= 2 else None
        rows.append(
            (c, n, m[f"mean_{c}"], std, m[f"min_{c}"], q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)], m[f"max_{c}"])
        )
    return df.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)


def box_stats(df: DataFrame, col: str, approximate: bool = False) -> DataFrame:
    """n, q1, median, q3, whiskers (last values within 1.5 IQR) and outlier count."""
    summary = numeric_summary(df, [col], approximate=approximate).first()
    n = summary.n
    q1, med, q3 = summary.q25, summary.q50, summary.q75
    schema = "n long, q1 double, median double, q3 double, lower_whisker double, upper_whisker double, outliers long"
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None, None, 0)], schema)
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - BOX_WHISKER * iqr, q3 + BOX_WHISKER * iqr
    x = numeric.nan_to_null(F.col(col).cast("double"))
    return df.agg(
        F.lit(n).cast("long").alias("n"),
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.min(F.when(x >= F.lit(lo_fence), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.lit(hi_fence), x)).alias("upper_whisker"),
        F.count_if((x < F.lit(lo_fence)) | (x > F.lit(hi_fence))).cast("long").alias("outliers"),
    )


def histogram(values: DataFrame, x: str = "x", bins: int = HIST_BINS) -> DataFrame:
    """bin, lower, upper, rows over equal-width bins, last bin closed, empty bins 0.

    Bin edges are lo + i * width; each value's bin is corrected against those
    edges so bin membership agrees exactly with the reported edges.
    """
    v = values.select(F.col(x).alias("x")).where(F.col("x").isNotNull())
    ext = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = values.sparkSession
    if ext.lo is None:
        grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("rows"))
    lo, hi = float(ext.lo), float(ext.hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    raw_bin = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int")))

    def edge(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * F.lit(width)

    fixed = (
        F.when(F.col("x") < edge(F.col("b0")), F.col("b0") - 1)
        .when((F.col("b0") < bins - 1) & (F.col("x") >= edge(F.col("b0") + 1)), F.col("b0") + 1)
        .otherwise(F.col("b0"))
    )
    counts = v.select(raw_bin.alias("b0"), "x").select(fixed.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def abs_values(raw: DataFrame) -> DataFrame:
    return raw.select(F.abs(numeric.nan_to_null(F.col("value"))).alias("x")).where(F.col("x").isNotNull())


def log_values(raw: DataFrame) -> DataFrame:
    return raw.select(numeric.log_value(F.col("value")).alias("x")).where(F.col("x").isNotNull())


def kernel_density(values: DataFrame, variable: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth s * n^(-1/5) on an even grid.

    Equal values are grouped first; each distinct value then adds its term only
    to grid points within ``KERNEL_REACH`` bandwidths (beyond, the term is 0 in
    double precision), so the work is bounded by points per distinct value.
    """
    spark = values.sparkSession
    st = values.agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).first()
    n, s = int(st.n), st.s
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    if n == 0:
        return grid.select(F.lit(variable).alias("variable"), "point", F.lit(None).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density"))
    lo, hi = float(st.lo), float(st.hi)
    step = (hi - lo) / (points - 1)
    xs = F.lit(lo) + F.col("point").cast("double") * F.lit(step)
    if n < 2 or s is None or s == 0:
        return grid.select(F.lit(variable).alias("variable"), "point", xs.alias("x"),
                           F.lit(None).cast("double").alias("density"))
    h = float(s) * n ** (-0.2)
    reach = KERNEL_REACH * h
    distinct = values.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    first = F.greatest(F.lit(0), F.ceil((F.col("x") - F.lit(reach) - F.lit(lo)) / F.lit(step)).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("x") + F.lit(reach) - F.lit(lo)) / F.lit(step)).cast("int"))
    spread = distinct.where(first <= last).select(
        "x", "w", F.explode(F.sequence(first, last)).alias("point")
    )
    u = (F.lit(lo) + F.col("point").cast("double") * F.lit(step) - F.col("x")) / F.lit(h)
    sums = spread.groupBy("point").agg(F.sum(F.col("w") * F.exp(F.lit(-0.5) * u * u)).alias("k"))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    return grid.join(F.broadcast(sums), "point", "left").select(
        F.lit(variable).alias("variable"),
        "point",
        xs.alias("x"),
        (F.coalesce(F.col("k"), F.lit(0.0)) * F.lit(norm)).alias("density"),
    )


def category_counts(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, category (text), rows for every non-null value."""
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in cols]
    return (
        raw.select(F.explode(F.array(*items)).alias("v"))
        .select("v.column_name", "v.category")
        .where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def category_cardinality(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    counts = category_counts(raw, cols)
    found = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = raw.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(F.broadcast(found), "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values")
    )


def approx_category_cardinality(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values per column, from one theta sketch each in a single scan.

    A sketch is exact up to ``2 ** SKETCH_SIZE_LOG2`` values and within about 2%
    beyond. Values carry a mark in front, as sketches skip empty text.
    """
    marked = {c: F.concat(F.lit("="), F.col(c).cast("string")) for c in cols}
    sketches = [F.theta_sketch_agg(text, SKETCH_SIZE_LOG2).alias(c) for c, text in marked.items()]
    estimates = {c: F.coalesce(F.theta_sketch_estimate(c), F.lit(0).cast("long")) for c in cols}
    counts = [F.struct(F.lit(c).alias("column_name"), n.alias("distinct_values")) for c, n in estimates.items()]
    return raw.agg(*sketches).select(F.inline(F.array(*counts)))


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per column the k most frequent values (ties by text), via a per-group limit."""
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("category"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("column_name", "rank", "category", "rows")
    )


def parsed_times(raw: DataFrame) -> DataFrame:
    ts = times.parse_event_time(F.col("transaction_start_time"))
    return raw.select("row_seq", ts.alias("ts")).where(F.col("ts").isNotNull())


def daily_volume(raw: DataFrame) -> DataFrame:
    return parsed_times(raw).groupBy(times.utc_date(F.col("ts")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def hourly_volume(raw: DataFrame) -> DataFrame:
    return parsed_times(raw).groupBy(times.utc_hour(F.col("ts")).alias("transaction_hour")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def weekday_volume(raw: DataFrame) -> DataFrame:
    counts = parsed_times(raw).groupBy(
        times.weekday_number(times.utc_date(F.col("ts"))).alias("day_number")
    ).agg(F.count(F.lit(1)).alias("transactions"))
    days = raw.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("day_number"))
    names = F.array(*[F.lit(n) for n in times.WEEKDAY_NAMES])
    return days.join(F.broadcast(counts), "day_number", "left").select(
        "day_number",
        F.element_at(names, F.col("day_number")).alias("day_name"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
    )


CORRELATION_VARIABLES = ["amount", "value", "country_code", "pricing_strategy", "transaction_hour", "fraud_result"]


def correlation_variables(raw: DataFrame) -> DataFrame:
    ts = times.parse_event_time(F.col("transaction_start_time"))
    return raw.select(
        numeric.nan_to_null(F.col("amount")).alias("amount"),
        numeric.nan_to_null(F.col("value")).alias("value"),
        F.col("country_code").cast("double").alias("country_code"),
        F.col("pricing_strategy").cast("double").alias("pricing_strategy"),
        times.utc_hour(ts).cast("double").alias("transaction_hour"),
        F.col("fraud_result").cast("double").alias("fraud_result"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair over pairwise-complete rows, in one pass.

    Each row becomes one narrow (pair, a, b) row per unordered pair inside the
    map task, and one aggregation with four co-moment functions per pair runs
    on it; r is null with fewer than two complete rows or a constant
    variable, and the diagonal is 1 or null. A row without values is added, so
    an empty table has all pairs too.
    """
    blank = df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    items = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("ya"), F.col(b).alias("xb"))
        for a, b in pairs
    ]
    moments = (
        df.select(*cols)
        .union(blank)
        .select(F.explode(F.array(*items)).alias("v"))
        .select("v.*")
        .groupBy("col_a", "col_b")
        .agg(
            F.regr_count("ya", "xb").alias("n"),
            F.regr_sxy("ya", "xb").alias("sxy"),
            F.regr_syy("ya", "xb").alias("saa"),
            F.regr_sxx("ya", "xb").alias("sbb"),
        )
    )
    ok = (F.col("n") >= 2) & (F.col("saa") > 0) & (F.col("sbb") > 0)
    r = F.when(ok & (F.col("col_a") == F.col("col_b")), F.lit(1.0)).when(
        ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("saa") * F.col("sbb"))))
    )
    same = F.struct(F.col("col_a"), F.col("col_b"), r.alias("r"))
    swapped = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), r.alias("r"))
    both = F.when(F.col("col_a") == F.col("col_b"), F.array(same)).otherwise(F.array(same, swapped))
    return moments.select(F.explode(both).alias("m")).select("m.col_a", "m.col_b", F.col("m.r").cast("double").alias("r"))


def top_correlations(matrix: DataFrame, k: int = 10) -> DataFrame:
    w = Window.orderBy(F.desc("r"), F.asc("col_a"), F.asc("col_b"))
    return (
        matrix.where((F.col("col_a") < F.col("col_b")) & F.col("r").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "col_a", "col_b", "r")
    )
