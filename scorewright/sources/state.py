"""Frozen model state: the tables a fitted feature and scoring model leave behind.

Four tables make up the state:

- ``cluster_centers``: RFM segment centres in standardized space, the risky
  flag of each, and the snapshot instant recency counts from.
- ``feature_scales``: mean and population deviation of the three RFM inputs
  (scope ``rfm``) and of the nine scaled model features (scope ``matrix``).
- ``woe_values``: Weight of Evidence per (feature, category text); a null
  category is the missing-value bin.
- ``score_weights``: logistic weights of the 17 model features and the intercept.

The first, second and fourth have a fixed, small size, so they are loaded to
the driver once per run (behind a row bound) and turned into literal column
expressions. The WoE map stays a DataFrame and is joined, broadcast only when
its row count is under a limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.schemas import MODEL_FEATURES, RFM_FEATURES, SCALED_FEATURES
from scorewright.sources.tables import read_table

# Largest number of rows a frozen state table may have to be loaded to the driver.
MAX_STATE_ROWS = 10_000


@dataclass(frozen=True)
class Center:
    cluster_id: int
    coords: tuple[float, float, float]
    is_high_risk: int


@dataclass(frozen=True)
class FrozenState:
    snapshot_micros: int | None
    centers: tuple[Center, ...]
    rfm_scales: dict[str, tuple[float, float]]
    matrix_scales: dict[str, tuple[float, float]]
    weights: dict[str, float]
    woe: DataFrame | None


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_STATE_ROWS + 1).collect()
    if len(rows) > MAX_STATE_ROWS:
        raise ValueError(f"{what} has more than {MAX_STATE_ROWS} rows; refusing to load it")
    return rows


def load_centers(centers: DataFrame) -> tuple[tuple[Center, ...], int | None]:
    rows = _bounded_collect(
        centers.select(
            "cluster_id",
            "recency_z",
            "frequency_z",
            "monetary_z",
            "is_high_risk",
            F.unix_micros("snapshot_time").alias("snap"),
        ),
        "cluster_centers",
    )
    ids = [r.cluster_id for r in rows]
    if len(set(ids)) != len(ids):
        raise ValueError("cluster_centers repeats a cluster_id")
    snaps = {r.snap for r in rows if r.snap is not None}
    if len(snaps) > 1:
        raise ValueError("cluster_centers rows disagree on snapshot_time")
    out = tuple(
        sorted(
            (
                Center(
                    int(r.cluster_id),
                    (float(r.recency_z), float(r.frequency_z), float(r.monetary_z)),
                    int(r.is_high_risk),
                )
                for r in rows
            ),
            key=lambda c: c.cluster_id,
        )
    )
    return out, (snaps.pop() if snaps else None)


def load_scales(scales: DataFrame, scope: str, features: list[str]) -> dict[str, tuple[float, float]]:
    rows = _bounded_collect(
        scales.where((F.col("scope") == scope) & F.col("feature").isin(features)), "feature_scales"
    )
    out: dict[str, tuple[float, float]] = {}
    for r in rows:
        if r.feature in out:
            raise ValueError(f"feature_scales repeats {r.feature}")
        out[r.feature] = (float(r["mean"]), float(r["std"]))
    missing = [f for f in features if f not in out]
    if missing:
        raise ValueError(f"feature_scales lacks {missing} in scope {scope}")
    return out


def load_weights(weights: DataFrame) -> dict[str, float]:
    names = MODEL_FEATURES + ["intercept"]
    rows = _bounded_collect(weights.where(F.col("feature").isin(names)), "score_weights")
    out: dict[str, float] = {}
    for r in rows:
        if r.feature in out:
            raise ValueError(f"score_weights repeats {r.feature}")
        out[r.feature] = float(r.weight)
    missing = [f for f in names if f not in out]
    if missing:
        raise ValueError(f"score_weights lacks {missing}")
    return out


def woe_map(woe_values: DataFrame) -> DataFrame:
    """(feature, category, woe) with one row per (feature, category)."""
    return woe_values.groupBy("feature", "category").agg(F.max("woe").alias("woe"))


def load_frozen_state(
    spark: SparkSession, data_dir: str, *, weights: bool = False, woe: bool = True
) -> FrozenState:
    """Load the frozen state of ``data_dir`` once for a run."""
    centers, snap = load_centers(read_table(spark, data_dir, "cluster_centers"))
    scales = read_table(spark, data_dir, "feature_scales")
    return FrozenState(
        snapshot_micros=snap,
        centers=centers,
        rfm_scales=load_scales(scales, "rfm", RFM_FEATURES),
        matrix_scales=load_scales(scales, "matrix", SCALED_FEATURES),
        weights=load_weights(read_table(spark, data_dir, "score_weights")) if weights else {},
        woe=woe_map(read_table(spark, data_dir, "woe_values")) if woe else None,
    )
