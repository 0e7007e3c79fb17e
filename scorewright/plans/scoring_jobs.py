"""Jobs that apply frozen model state: segments, WoE, features, scores, metrics.

The state tables of ``data_dir`` are loaded once per job; the feed is rolled
up per customer in one shuffle and everything else is column expressions or
joins against small, size-checked tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import workspace
from scorewright.functions import scores
from scorewright.operators import customers, encoding, explain, features, joins, metrics, replays
from scorewright.operators.cleaning import clean_rows
from scorewright.plans.customer_jobs import clean_feed
from scorewright.sources.schemas import CATEGORICAL_FEATURES, MODEL_FEATURES
from scorewright.sources.state import FrozenState, load_frozen_state
from scorewright.sources.tables import raw_transactions

KEY = "customer_id"


def _frozen_customers(spark: SparkSession, data_dir: str, state: FrozenState) -> DataFrame:
    """Engineered customers with recency from the frozen snapshot and frozen segment."""
    clean = clean_feed(spark, data_dir)
    rollup = features.feature_rollup(clean)
    rows = features.engineered_rows(rollup, F.lit(state.snapshot_micros), [KEY])
    return features.with_frozen_cluster(rows, state)


def assign_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    state = load_frozen_state(spark, data_dir, woe=False)
    return _frozen_customers(spark, data_dir, state).select(
        KEY, "recency", "frequency", "monetary", "recency_z", "frequency_z", "monetary_z",
        "cluster_id",
    )


def proxy_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frozen segment's label on every clean row (hot customers salted)."""
    state = load_frozen_state(spark, data_dir, woe=False)
    out = workspace.run_dir(spark, "proxy_risk_label")
    labels = _frozen_customers(spark, data_dir, state).select(KEY, "frequency", "is_high_risk")
    labels = workspace.write_and_read(labels, f"{out}/customer_labels")
    rows = clean_feed(spark, data_dir).select("row_seq", KEY)
    joined = joins.attach_per_key(rows, labels, KEY, "frequency", "row_seq")
    return joined.select("row_seq", KEY, "is_high_risk")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = assign_cluster(spark, data_dir)
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
    )


def high_risk_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = cluster_profile(spark, data_dir)
    return profile.orderBy(F.desc("mean_recency"), F.asc("cluster_id")).limit(1).select(
        "cluster_id", "mean_recency"
    )


def _labelled_kept(spark: SparkSession, data_dir: str, state: FrozenState) -> DataFrame:
    return _frozen_customers(spark, data_dir, state).select(
        KEY, *CATEGORICAL_FEATURES, "is_high_risk"
    )


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE per category against the frozen proxy label; saved as a state table."""
    state = load_frozen_state(spark, data_dir, woe=False)
    out = workspace.run_dir(spark, "woe_table")
    table = encoding.woe_table(
        _labelled_kept(spark, data_dir, state), CATEGORICAL_FEATURES, "is_high_risk"
    )
    saved = workspace.write_and_read(table, f"{out}/woe_values")
    return saved.select("feature", "category", "events", "non_events", "woe")


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    state = load_frozen_state(spark, data_dir, woe=False)
    table = encoding.woe_table(
        _labelled_kept(spark, data_dir, state), CATEGORICAL_FEATURES, "is_high_risk"
    )
    return encoding.information_value(table)


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    state = load_frozen_state(spark, data_dir)
    rollup = customers.customer_rollup(clean_feed(spark, data_dir), keep=CATEGORICAL_FEATURES)
    kept = customers.kept_rows(rollup, [KEY, *CATEGORICAL_FEATURES])
    return encoding.woe_encode(kept, state.woe, CATEGORICAL_FEATURES).select(
        KEY, *CATEGORICAL_FEATURES
    )


def apply_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    state = load_frozen_state(spark, data_dir)
    return features.apply_feature_state(clean_feed(spark, data_dir), state)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    state = load_frozen_state(spark, data_dir, weights=True)
    matrix = features.apply_feature_state(clean_feed(spark, data_dir), state)
    return features.score(matrix, state.weights, [KEY])


def score_customers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Probability, score and band per customer; written as the scores table.

    The table goes to ``path``, which it replaces, or else to a new run folder.
    """
    path = path or f"{workspace.run_dir(spark, 'score_customers')}/scores"
    return workspace.write_and_read(_scores(spark, data_dir), path)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raises or lowers every customer's risk, with ranked reasons."""
    state = load_frozen_state(spark, data_dir, weights=True)
    matrix = features.apply_feature_state(clean_feed(spark, data_dir), state).select(KEY, *MODEL_FEATURES)
    matrix = workspace.write_and_read(matrix, f"{workspace.run_dir(spark, 'explain_scores')}/features")
    return explain.contributions(matrix, state.weights, MODEL_FEATURES, KEY)


def _scores_with_counts(raw: DataFrame, state: FrozenState) -> DataFrame:
    keys = [KEY, "frequency"]
    rollup = features.feature_rollup(clean_rows(raw))
    rows = features.engineered_rows(rollup, F.lit(state.snapshot_micros), [KEY])
    return features.score(features.model_matrix_from_state(rows, state, keys), state.weights, keys)


def rescore_without_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's score from all feed lines and from one line per transaction.

    The reconciled feed, holding the last-landed line of each transaction, is
    written first. A customer without a clean line in it has null current scores.
    """
    state = load_frozen_state(spark, data_dir, weights=True)
    raw = raw_transactions(spark, data_dir)
    out = workspace.run_dir(spark, "rescore_without_replays")
    reconciled = workspace.write_and_read(replays.current_lines(raw), f"{out}/reconciled_feed")
    current = _scores_with_counts(reconciled, state).select(
        KEY,
        F.col("frequency").alias("current_transactions"),
        F.col("risk_probability").alias("current_probability"),
        F.col("credit_score").alias("current_score"),
        F.col("risk_category").alias("current_category"),
    )
    return _scores_with_counts(raw, state).join(current, KEY, "left").select(
        KEY,
        F.col("frequency").alias("transactions"),
        F.coalesce("current_transactions", F.lit(0).cast("long")).alias("current_transactions"),
        "risk_probability",
        "current_probability",
        "credit_score",
        "current_score",
        "risk_category",
        "current_category",
    )


def predict_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).select(
        KEY, "risk_probability", scores.hard_label(F.col("risk_probability")).alias("prediction")
    )


def _scored_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and proxy label per customer, from one feature pass."""
    state = load_frozen_state(spark, data_dir, weights=True)
    matrix = features.apply_feature_state(clean_feed(spark, data_dir), state)
    p = scores.logistic(features.linear_score(state.weights))
    return matrix.select(KEY, p.alias("risk_probability"), "is_high_risk", "cluster_id")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_with_label(spark, data_dir).where(F.col("risk_probability").isNotNull())
    return metrics.classification_metrics(
        scored.select(scores.hard_label(F.col("risk_probability")).alias("prediction"),
                      F.col("is_high_risk").alias("label"))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_with_label(spark, data_dir).where(F.col("risk_probability").isNotNull())
    return metrics.roc_auc(scored, "risk_probability", "is_high_risk")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_with_label(spark, data_dir).where(F.col("risk_probability").isNotNull())
    return metrics.binned_roc_auc(scored, "risk_probability", "is_high_risk")


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scores(spark, data_dir)
    return scored.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("risk_probability").alias("mean_probability"),
        F.min("credit_score").alias("min_score"),
        F.max("credit_score").alias("max_score"),
    )


def cluster_risk_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments crossed with risk bands, from one feature pass."""
    state = load_frozen_state(spark, data_dir, weights=True)
    matrix = features.apply_feature_state(clean_feed(spark, data_dir), state)
    p = scores.logistic(features.linear_score(state.weights))
    banded = matrix.select("cluster_id", "is_high_risk", scores.risk_band(p).alias("risk_category"))
    return banded.groupBy("cluster_id", "risk_category").agg(
        F.max("is_high_risk").alias("is_high_risk"), F.count(F.lit(1)).alias("customers")
    ).select("cluster_id", "risk_category", "is_high_risk", "customers")

