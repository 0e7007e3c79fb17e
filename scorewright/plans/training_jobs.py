"""Training jobs: split, folds, model fits, grid search, run records, promotion.

Two sources of labelled customers:

- the frozen feature state (``stratified_split`` through ``grid_search``),
  which fixes the features and proxy label;
- the feed alone (``training_runs``, ``promote_models``, ``train_and_select``,
  ``model_roundtrip``): segments are fitted on all customers to label them,
  customers are split 70/30 by label, and WoE and scaling are fitted on the
  train split only, so holdout metrics carry no leakage.

Every run is recorded with the data it was trained on and becomes the next model
version when its holdout ROC AUC exceeds 0.65. A feed keeps its versions as it
grows (see :mod:`scorewright.sources.registry`).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import workspace
from scorewright.functions import scores
from scorewright.operators import features, metrics, models, sampling
from scorewright.plans.customer_jobs import clean_feed
from scorewright.sources.registry import ModelRegistry
from scorewright.sources.schemas import MODEL_FEATURES
from scorewright.sources.state import FrozenState, load_frozen_state
from scorewright.sources.tables import table_id

KEY = "customer_id"
LABEL = "is_high_risk"
SEED = 42
PROMOTION_AUC = 0.65
MODEL_NAME = "credit_risk_model"
METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]
RUN_COLUMNS = ["run_id", "recorded_at", "model", "params", *METRICS, "run_order", "trained_on"]

def labelled_customers(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The 17 frozen-state features and proxy label per customer, written once."""
    state = load_frozen_state(spark, data_dir)
    matrix = features.apply_feature_state(clean_feed(spark, data_dir), state)
    table = workspace.write_and_read(matrix.select(KEY, *MODEL_FEATURES, LABEL), f"{out}/customers")
    return table


def split_customers(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    customers = labelled_customers(spark, data_dir, out)
    split = sampling.stratified_split(customers, KEY, LABEL, 0.3, SEED)
    return workspace.write_and_read(split, f"{out}/split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.run_dir(spark, "stratified_split")
    return split_customers(spark, data_dir, out).select(KEY, LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.run_dir(spark, "stratified_folds")
    return sampling.stratified_folds(split_customers(spark, data_dir, out)).select(KEY, LABEL, "fold")


def _train_test(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    split = split_customers(spark, data_dir, out)
    train = split.where(F.col("split") == "train")
    n_train = train.count()
    train = models.pinned(models.prepared(train, LABEL), KEY, n_train).cache()
    test = models.prepared(split.where(F.col("split") == "test"), LABEL)
    return train, test


def _fit_and_predict(spark: SparkSession, data_dir: str, job: str, classifier) -> DataFrame:
    """Fit on train, save the model, reload it and predict the holdout."""
    out = workspace.run_dir(spark, job)
    train, test = _train_test(spark, data_dir, out)
    model = models.fit_pipeline(train, classifier)
    train.unpersist()
    model.write().overwrite().save(f"{out}/model")
    reloaded = PipelineModel.load(f"{out}/model")
    scored = models.class1_probability(reloaded, test)
    return scored.select(
        KEY, "risk_probability", scores.hard_label(F.col("risk_probability")).alias("prediction")
    )


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(
        spark, data_dir, "logistic_regression_fit", models.PenalizedLogisticRegression(C=1.0, penalty="l2")
    )


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "random_forest_fit", models.forest(100, 10, SEED))


def _grid(spark: SparkSession, train: DataFrame, out: str):
    """Cross-validated candidates of both families and each family's refit winner."""
    folds = sampling.stratified_folds(train.withColumn("split", F.lit("train")))
    folds = folds.cache()
    rows, winners = [], {}
    for family in ("logistic_regression", "random_forest"):
        fam_rows, best_model, _ = models.cross_validate(folds, family)
        rows += fam_rows
        winners[family] = (best_model, next(r[1] for r in fam_rows if r[3]))
    folds.unpersist()
    table = spark.createDataFrame(rows, "model string, params string, mean_auc double, best boolean")
    return workspace.write_and_read(table.coalesce(1), f"{out}/grid"), winners


def _grid_inputs(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    split = split_customers(spark, data_dir, out)
    train = split.where(F.col("split") == "train")
    n = train.count()
    return models.pinned(models.prepared(train, LABEL), KEY, n)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.run_dir(spark, "grid_search")
    table, _ = _grid(spark, _grid_inputs(spark, data_dir, out), out)
    return table


def _evaluate(model, test: DataFrame) -> dict[str, float]:
    scored = models.class1_probability(model, test).select(
        F.col("risk_probability"), F.col(models.LABEL).cast("int").alias("label")
    )
    predicted = scored.select(scores.hard_label(F.col("risk_probability")).alias("prediction"), "label")
    cm = metrics.classification_metrics(predicted).first()
    auc = metrics.roc_auc(scored, "risk_probability", "label").first()
    return {
        "accuracy": cm.accuracy,
        "precision": cm.precision,
        "recall": cm.recall,
        "f1_score": cm.f1_score,
        "roc_auc": auc.roc_auc,
    }


def registry(spark: SparkSession, data_dir: str, model: str = MODEL_NAME) -> ModelRegistry:
    """Runs and versions of a model of this feed; they stay when lines are added to it."""
    feed = table_id(spark, data_dir, "raw_transactions")
    return ModelRegistry(spark, workspace.table_dir(spark, "models", feed, model))


def data_trained_on(rollup: DataFrame) -> str:
    """Which clean lines a model was trained on: how many, the last to land, and a digest of all."""
    row = rollup.agg(F.sum("frequency"), F.max("last_landed").cast("string"), F.sum("digest")).first()
    return f"{row[0]} lines landed by {row[1]}, digest {row[2]}"


def record_runs(spark: SparkSession, data_dir: str, runs: list[tuple[str, str, object]], test: DataFrame, out: str) -> DataFrame:
    """Evaluate each (model, params, fitted) on the holdout, record it and register the good ones.

    ``out`` is the folder that the models' features were fitted in.
    """
    trained_on = data_trained_on(spark.read.parquet(f"{out}/rollup"))
    rows = []
    for name, params, fitted in runs:
        path = f"{out}/models/{uuid.uuid4().hex}"
        fitted.write().save(path)
        where = {"model_path": path, "state_path": f"{out}/state", "trained_on": trained_on}
        rows.append({"model": name, "params": params, **where, **_evaluate(fitted, test)})
    kept = registry(spark, data_dir)
    ids = kept.record(rows)
    kept.promote(PROMOTION_AUC)
    return kept.runs().where(F.col("run_id").isin(ids))


def fitted_train_test(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Train and holdout model matrices fitted from the feed alone (train-only WoE and scaling)."""
    from scorewright.operators.features import model_matrix_from_state
    from scorewright.plans.customer_jobs import fit_model_state

    table, state = fit_model_state(spark, data_dir, out, train_only=True)
    keys = [KEY, "split", "class_rank", "_n_test"]
    matrix = workspace.write_and_read(model_matrix_from_state(table, state, keys), f"{out}/matrix")
    train = matrix.where(F.col("split") == "train")
    train = models.pinned(models.prepared(train, LABEL), KEY, train.count()).cache()
    test = models.prepared(matrix.where(F.col("split") == "test"), LABEL)
    return train, test


def training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both model families with default settings and record their holdout runs."""
    out = workspace.run_dir(spark, "training_runs")
    train, test = fitted_train_test(spark, data_dir, out)
    runs = [
        ("logistic_regression", "penalty=l2,C=1", models.fit_pipeline(train, models.PenalizedLogisticRegression())),
        ("random_forest", "trees=100,depth=10", models.fit_pipeline(train, models.forest(100, 10, SEED))),
    ]
    train.unpersist()
    return record_runs(spark, data_dir, runs, test, out).select(*RUN_COLUMNS)


@dataclass(frozen=True)
class RegisteredModel:
    """A registered version: its fitted model and the feature state saved with it."""

    version: int
    model: PipelineModel
    state: FrozenState

    def score(self, matrix: DataFrame, keys: Sequence[str]) -> DataFrame:
        """keys, risk_probability, credit_score, risk_category of every row of the feature matrix."""
        p = F.col("risk_probability")
        return models.class1_probability(self.model, matrix).select(
            *keys, p, scores.credit_score(p).alias("credit_score"), scores.risk_band(p).alias("risk_category")
        )


def load_registered(spark: SparkSession, data_dir: str, version: int | None = None) -> RegisteredModel:
    """The registered ``version``, or the one with the highest AUC; fails if absent."""
    row = registry(spark, data_dir).version(version)
    if row is None:
        raise LookupError(f"no registered version {version or ''} of {MODEL_NAME}")
    return RegisteredModel(row.version, PipelineModel.load(row.model_path), load_frozen_state(spark, row.state_path))


def ensure_registered(spark: SparkSession, data_dir: str) -> None:
    """Train and register models when no model of this feed is registered yet."""
    if registry(spark, data_dir).versions().isEmpty():
        training_runs(spark, data_dir)


def promote_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record this run's models, then register every qualifying run of the feed."""
    training_runs(spark, data_dir)
    columns = ["version", "run_id", "model", "params", "roc_auc", "recorded_at", "trained_on"]
    return registry(spark, data_dir).versions().select(F.lit(MODEL_NAME).alias("registered_model"), *columns)


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, split, tune both families by 3-fold AUC, refit winners, record and promote."""
    out = workspace.run_dir(spark, "train_and_select")
    train, test = fitted_train_test(spark, data_dir, out)
    _, winners = _grid(spark, train, out)
    train.unpersist()
    runs = [(family, params, model) for family, (model, params) in winners.items()]
    recorded = record_runs(spark, data_dir, runs, test, out)
    versions = registry(spark, data_dir).versions()
    return recorded.join(versions.select("run_id", "version"), "run_id", "left").select(
        "run_id", "model", "params", "accuracy", "precision", "recall", "f1_score", "roc_auc", "version"
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, record and register a model, load it back by version, and predict the holdout.

    Returns each holdout customer's probability from the model as fitted and
    from the model loaded from the registry; they agree when the round trip
    preserves the model.
    """
    out = workspace.run_dir(spark, "model_roundtrip")
    train, test = fitted_train_test(spark, data_dir, out)
    fitted = models.fit_pipeline(train, models.PenalizedLogisticRegression())
    train.unpersist()
    run = record_runs(spark, data_dir, [("logistic_regression", "penalty=l2,C=1", fitted)], test, out).first()
    version_row = registry(spark, data_dir).versions().where(F.col("run_id") == run.run_id).first()
    if version_row is None:
        raise RuntimeError(f"run {run.run_id} did not reach the promotion threshold {PROMOTION_AUC}")
    loaded = load_registered(spark, data_dir, version_row.version)
    direct = models.class1_probability(fitted, test).select(KEY, F.col("risk_probability").alias("fitted_probability"))
    again = models.class1_probability(loaded.model, test).select(KEY, "risk_probability")
    return again.join(direct, KEY).select(KEY, F.lit(loaded.version).alias("version"), "risk_probability", "fitted_probability")


def score_with_promoted_model(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Score every customer with a registered model of this feed: ``version``, or else the best.

    Trains and registers models first when the feed has none. Features come
    from the feature state saved with the model's run, so the model sees
    exactly the encoding and scaling it was trained with. Same columns as
    the frozen scorer's scores, plus the model version used.
    """
    ensure_registered(spark, data_dir)
    registered = load_registered(spark, data_dir, version)
    matrix = features.apply_feature_state(clean_feed(spark, data_dir), registered.state)
    return registered.score(matrix, [KEY]).withColumn("model_version", F.lit(registered.version))
