"""Population stability of model features between two populations.

The population stability index of a feature compares its distribution in an
actual population (for example customers scored from requests) with an
expected one (the customers the model was built on). Bins are the expected
population's deciles, plus one bin for missing values; with shares e and a per
bin, PSI = sum((a - e) * ln(a / e)), shares floored at 1e-4. Common reading:
below 0.1 stable, 0.1 to 0.25 a moderate shift, above 0.25 a major shift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECILES = [i / 10 for i in range(1, 10)]
SHARE_FLOOR = 1e-4
APPROX_ACCURACY = 10_000


def decile_edges(expected: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Distinct decile edges of each feature in the expected population (one pass)."""
    row = expected.agg(
        *[F.percentile_approx(F.col(f), DECILES, APPROX_ACCURACY).alias(f) for f in features]
    ).first()
    return {f: sorted(set(row[f])) if row[f] else [] for f in features}


def _bin(x: Column, edges: list[float]) -> Column:
    """0 for x <= first edge, ..., len(edges) above the last; -1 when missing."""
    index = F.lit(0)
    for e in edges:
        index = index + (x > F.lit(e)).cast("int")
    return F.when(x.isNull() | F.isnan(x), F.lit(-1)).otherwise(index)


def _binned(df: DataFrame, features: Sequence[str], edges: dict[str, list[float]], population: str) -> DataFrame:
    items = [F.struct(F.lit(f).alias("feature"), _bin(F.col(f).cast("double"), edges[f]).alias("bin")) for f in features]
    return (
        df.select(F.explode(F.array(*items)).alias("b"))
        .groupBy("b.feature", "b.bin")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("population", F.lit(population))
    )


def population_stability(expected: DataFrame, actual: DataFrame, features: Sequence[str]) -> DataFrame:
    """feature, psi, bins, expected_rows, actual_rows, stability."""
    edges = decile_edges(expected, features)
    counts = _binned(expected, features, edges, "expected").unionByName(
        _binned(actual, features, edges, "actual")
    )
    per_bin = counts.groupBy("feature", "bin").agg(
        F.sum(F.when(F.col("population") == "expected", F.col("rows")).otherwise(0)).alias("e_rows"),
        F.sum(F.when(F.col("population") == "actual", F.col("rows")).otherwise(0)).alias("a_rows"),
    )
    totals = per_bin.groupBy("feature").agg(F.sum("e_rows").alias("e_total"), F.sum("a_rows").alias("a_total"))
    shares = per_bin.join(F.broadcast(totals), "feature").select(
        "feature",
        "e_rows",
        "a_rows",
        "e_total",
        "a_total",
        F.greatest(F.lit(SHARE_FLOOR), F.col("e_rows") / F.col("e_total")).alias("e"),
        F.greatest(F.lit(SHARE_FLOOR), F.col("a_rows") / F.col("a_total")).alias("a"),
    )
    psi = shares.groupBy("feature").agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"),
        F.count(F.lit(1)).alias("bins"),
        F.max("e_total").alias("expected_rows"),
        F.max("a_total").alias("actual_rows"),
    )
    band = (
        F.when(F.col("psi") < 0.1, F.lit("stable"))
        .when(F.col("psi") <= 0.25, F.lit("moderate shift"))
        .otherwise(F.lit("major shift"))
    )
    return psi.select(
        "feature",
        "psi",
        F.col("bins").cast("int").alias("bins"),
        F.col("expected_rows").cast("long").alias("expected_rows"),
        F.col("actual_rows").cast("long").alias("actual_rows"),
        band.alias("stability"),
    )
