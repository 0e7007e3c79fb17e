"""The 17 model features of a customer, built from frozen state.

The same builder serves every path: customers of the feed (grouped by
``customer_id``, kept row = highest ``row_seq``) and customers of a scoring
request (grouped by ``request_id, customer_id``, kept row = last list
position). Only a rollup's one shuffle is needed; the state is applied with
literal expressions and a broadcast WoE lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions import scores, times
from scorewright.operators import customers, encoding, segments
from scorewright.sources.schemas import (
    CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    PASSTHROUGH_FEATURES,
    RFM_FEATURES,
    SCALED_FEATURES,
)
from scorewright.sources.state import FrozenState


# Columns of a customer's kept row that the features are built from.
KEPT_COLUMNS = (*CATEGORICAL_FEATURES, "amount", "value", "country_code", "fraud_result", "transaction_start_time")


def feature_rollup(
    clean: DataFrame,
    keys: Sequence[str] = (customers.KEY,),
    order_col: str = "row_seq",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """The customer rollup with just the columns that :func:`engineered_rows` needs, and ``extra`` aggregates."""
    return customers.customer_rollup(clean, keys, order_col, (*KEPT_COLUMNS, order_col), extra)


def engineered_rows(
    rollup: DataFrame, snapshot: Column, keys: Sequence[str], order_col: str = "row_seq"
) -> DataFrame:
    """Unscaled customer rows: kept-row values, time parts, amount stats and RFM.

    ``row_seq`` is the kept row's ``order_col`` (its landing position, or its
    list position for request elements).
    """
    return rollup.select(
        *keys,
        *[F.col(f"kept.{c}").alias(c) for c in CATEGORICAL_FEATURES],
        F.col(f"kept.{order_col}").cast("long").alias("row_seq"),
        F.col("kept.amount").alias("amount"),
        F.col("kept.value").alias("value"),
        F.col("kept.country_code").alias("country_code"),
        F.col("kept.fraud_result").alias("fraud_result"),
        *customers.kept_time_parts(),
        "total_amount",
        "average_amount",
        F.col("frequency").cast("long").alias("transaction_count"),
        "std_amount",
        times.whole_days_between(snapshot, F.col("latest_micros")).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
    )


def with_frozen_cluster(rows: DataFrame, state: FrozenState) -> DataFrame:
    """Adds standardized RFM, the nearest frozen centre and its risk flag."""
    z = {
        f: segments.zscore(F.col(f), *state.rfm_scales[f]) for f in RFM_FEATURES
    }
    out = rows
    for f in RFM_FEATURES:
        out = out.withColumn(f"{f}_z", z[f])
    point = [F.col(f"{f}_z") for f in RFM_FEATURES]
    cluster = segments.nearest_center(point, state.centers)
    return out.withColumn("cluster_id", cluster.cast("int")).withColumn(
        "is_high_risk", segments.risk_flag(F.col("cluster_id"), state.centers)
    )


def model_matrix_from_state(
    engineered: DataFrame, state: FrozenState, keys: Sequence[str]
) -> DataFrame:
    """keys, the 17 features as doubles in model order, cluster_id, is_high_risk."""
    labelled = with_frozen_cluster(engineered, state)
    encoded = encoding.woe_encode(labelled, state.woe, CATEGORICAL_FEATURES)
    cols = [*keys]
    for f in CATEGORICAL_FEATURES:
        cols.append(F.col(f).cast("double").alias(f))
    for f in SCALED_FEATURES:
        cols.append(segments.zscore(F.col(f), *state.matrix_scales[f]).alias(f))
    for f in PASSTHROUGH_FEATURES:
        cols.append(F.col(f).cast("double").alias(f))
    cols += ["cluster_id", "is_high_risk"]
    return encoded.select(*cols)


def apply_feature_state(
    clean: DataFrame,
    state: FrozenState,
    keys: Sequence[str] = ("customer_id",),
    order_col: str = "row_seq",
) -> DataFrame:
    """Model features of each key group of clean rows, from frozen state only."""
    rollup = feature_rollup(clean, keys, order_col)
    snapshot = F.lit(state.snapshot_micros)
    engineered = engineered_rows(rollup, snapshot, keys, order_col)
    return model_matrix_from_state(engineered, state, keys)


def linear_score(weights: dict[str, float]) -> Column:
    """Intercept plus the weighted sum of the 17 features (null if any is null)."""
    z = F.lit(weights["intercept"])
    for f in MODEL_FEATURES:
        z = z + F.lit(weights[f]) * F.col(f)
    return z


def score(features: DataFrame, weights: dict[str, float], keys: Sequence[str]) -> DataFrame:
    """keys, risk_probability, credit_score, risk_category."""
    p = scores.logistic(linear_score(weights))
    return features.select(*keys, p.alias("risk_probability")).select(
        *keys,
        "risk_probability",
        scores.credit_score(F.col("risk_probability")).alias("credit_score"),
        scores.risk_band(F.col("risk_probability")).alias("risk_category"),
    )
