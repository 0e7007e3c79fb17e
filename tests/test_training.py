"""Split, folds and model fits: exact sizes, reproducibility, holdout quality."""

from __future__ import annotations

import itertools
import math
import threading

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import functions as F

from scorewright.operators import models, sampling
from scorewright.plans import customer_jobs, scoring_jobs, training_jobs
from scorewright.sources.schemas import MODEL_FEATURES
from tests.rows import feed, feed_row


def test_split_sizes_are_exact_per_class(spark, mid_dir):
    split = training_jobs.stratified_split(spark, mid_dir)
    counts = {(r.is_high_risk, r.split): r.n for r in split.groupBy("is_high_risk", "split").agg(F.count("*").alias("n")).collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts.get((label, "test"), 0) == math.ceil(0.3 * n)
    customers = scoring_jobs.apply_feature_state(spark, mid_dir)
    assert split.count() == customers.count()


def test_split_ignores_partitioning_and_order(spark, mid_dir):
    customers = scoring_jobs.apply_feature_state(spark, mid_dir).select("customer_id", "is_high_risk").cache()
    a = sampling.stratified_split(customers.repartition(1), "customer_id", "is_high_risk")
    b = sampling.stratified_split(customers.repartition(5).orderBy(F.rand(3)), "customer_id", "is_high_risk")
    left = {r.customer_id: r.split for r in a.collect()}
    right = {r.customer_id: r.split for r in b.collect()}
    assert left == right


def test_folds_are_balanced(spark, mid_dir):
    folds = training_jobs.stratified_folds(spark, mid_dir)
    sizes = {}
    for r in folds.groupBy("is_high_risk", "fold").agg(F.count("*").alias("n")).collect():
        sizes.setdefault(r.is_high_risk, []).append(r.n)
    for label, ns in sizes.items():
        assert max(ns) - min(ns) <= 1, (label, ns)
    split = training_jobs.stratified_split(spark, mid_dir)
    assert folds.count() == split.where("split = 'train'").count()


def test_logistic_fits_of_all_folds_run_side_by_side(spark, monkeypatch):
    fits = 3 * len(models.LOGISTIC_GRID)
    together, calls = threading.Barrier(fits), itertools.count()

    def fit(self, dataset):
        if next(calls) < fits:
            together.wait(timeout=60)
        return LogisticRegression(maxIter=10).fit(dataset)

    monkeypatch.setattr(models.PenalizedLogisticRegression, "_fit", fit)
    n = F.col("id")
    values = [(n % (i + 2)).cast("double").alias(c) for i, c in enumerate(MODEL_FEATURES)]
    rows = spark.range(60).select(*values, (n % 2).cast("double").alias("label"), (n % 3).cast("int").alias("fold"))
    found, _, _ = models.cross_validate(rows, "logistic_regression")
    assert [r[2] for r in found] == [1.0] * len(models.LOGISTIC_GRID)


def test_forests_of_two_depths_share_a_fit(spark, monkeypatch):
    n = F.col("id")
    values = [F.pmod(F.xxhash64(n, F.lit(i)), F.lit(50)).cast("double").alias(c) for i, c in enumerate(MODEL_FEATURES)]
    rows = spark.range(600).select(*values, F.pmod(F.hash(n), F.lit(3)).alias("fold"))
    first, second, third = (F.col(c) for c in MODEL_FEATURES[:3])
    rows = rows.withColumn("label", (first + second * third / 25 > 60).cast("double")).cache()
    data = Pipeline(stages=models.feature_stages()).fit(rows).transform(rows)
    alone = []
    for trees, depth in [(5, 2), (5, 6)]:
        aucs = []
        for fold in range(models.FOLDS):
            model = models.forest(trees, depth).fit(data.where(F.col("fold") != fold))
            aucs.append(models.exact_auc_evaluator().evaluate(model.transform(data.where(F.col("fold") == fold))))
        alone.append(sum(aucs) / models.FOLDS)
    fits, fit = [], RandomForestClassifier._fit
    monkeypatch.setattr(RandomForestClassifier, "_fit", lambda self, df: fits.append(self.getMaxDepth()) or fit(self, df))
    monkeypatch.setattr(models, "FOREST_GRID", [(5, 2), (5, 6)])
    found, _, _ = models.cross_validate(rows, "random_forest")
    assert [r[2] for r in found] == alone
    assert len(set(alone)) == 2
    assert fits[:-1] == [6] * models.FOLDS


def _holdout_auc(spark, predictions, mid_dir):
    from scorewright.operators import metrics

    labels = training_jobs.stratified_split(spark, mid_dir).where("split = 'test'")
    joined = predictions.join(labels, "customer_id")
    assert joined.count() == labels.count() == predictions.count()
    return metrics.roc_auc(joined, "risk_probability", "is_high_risk").first().roc_auc


def test_logistic_regression_holdout(spark, mid_dir):
    preds = training_jobs.logistic_regression_fit(spark, mid_dir).cache()
    assert preds.where((F.col("risk_probability") < 0) | (F.col("risk_probability") > 1)).count() == 0
    assert _holdout_auc(spark, preds, mid_dir) >= 0.65
    again = training_jobs.logistic_regression_fit(spark, mid_dir)
    diff = preds.join(again.withColumnRenamed("risk_probability", "p2"), "customer_id")
    assert diff.agg(F.max(F.abs(F.col("risk_probability") - F.col("p2")))).first()[0] < 1e-6


def test_random_forest_holdout(spark, mid_dir):
    preds = training_jobs.random_forest_fit(spark, mid_dir)
    assert _holdout_auc(spark, preds, mid_dir) >= 0.65


def test_feature_state_survives_save_and_load(spark, mid_dir):
    from scorewright.plans import customer_jobs
    from tests.oracle import assert_same

    fitted = customer_jobs.model_matrix(spark, mid_dir)
    applied = customer_jobs.feature_state_roundtrip(spark, mid_dir)
    assert_same(applied, fitted.toPandas(), rel=1e-9, abs_=1e-9)


def test_registered_model_predicts_like_the_fitted_one(spark, mid_dir):
    rows = training_jobs.model_roundtrip(spark, mid_dir).collect()
    assert rows
    assert all(abs(r.risk_probability - r.fitted_probability) < 1e-12 for r in rows)


def test_train_and_select_records_and_promotes(spark, mid_dir):
    runs = training_jobs.train_and_select(spark, mid_dir).collect()
    assert sorted(r.model for r in runs) == ["logistic_regression", "random_forest"]
    for r in runs:
        assert 0.0 <= r.roc_auc <= 1.0
        assert (r.version is not None) == (r.roc_auc > training_jobs.PROMOTION_AUC)


def test_scoring_with_the_registered_model(spark, small_dir):
    scored = training_jobs.score_with_promoted_model(spark, small_dir).cache()
    customers = scoring_jobs.apply_feature_state(spark, small_dir).count()
    assert scored.count() == customers
    assert scored.where("risk_probability < 0 OR risk_probability > 1").count() == 0
    assert scored.where("credit_score < 300 OR credit_score > 850").count() == 0
    assert scored.select("model_version").distinct().count() == 1


def test_training_data_is_described_by_the_rollup_it_was_fitted_on(spark, scratch_dir):
    times = ["2024-01-01T00:00:00Z", "2024-01-03 10:00:00+02:00", "2024-01-02T00:00:00", "not a time"]
    rows = [feed_row(i, f"CU{i % 2}", t, 10.0 * i) for i, t in enumerate(times)]
    feed(spark, [*rows, rows[0]]).write.parquet(f"{scratch_dir}/raw_transactions.parquet")
    clean = customer_jobs.clean_feed(spark, scratch_dir)
    digest = sum(r[0] for r in clean.select(F.xxhash64("row_seq", "customer_id", "amount", "transaction_start_time")).collect())
    customers, snapshot = customer_jobs.engineered_customers(spark, scratch_dir, f"{scratch_dir}/out")
    assert customers.count() == 2
    assert snapshot == 1_704_355_200_000_000  # 2024-01-04T08:00:00Z
    trained_on = training_jobs.data_trained_on(spark.read.parquet(f"{scratch_dir}/out/rollup"))
    assert trained_on == f"4 lines landed by 2024-02-01 00:00:00, digest {digest}"
