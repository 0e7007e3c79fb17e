"""Saved pipeline stages, versions that stay, and models trained quarter by quarter."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from scorewright.operators import history, stages
from scorewright.operators.customers import customer_rollup
from scorewright.plans import customer_jobs, lifecycle_jobs, training_jobs
from scorewright.sources.registry import ModelRegistry
from scorewright.sources.schemas import MODEL_FEATURES
from scorewright.sources.tables import raw_transactions

KEY = "customer_id"


def differing(left, right, keys, tolerance=1e-9):
    """Rows that only one side has, or whose numbers differ."""
    columns = [c for c in left.columns if c not in keys]
    both = left.alias("l").join(right.alias("r"), keys, "full")
    same = F.lit(True)
    for c in columns:
        near = F.abs(F.col(f"l.{c}") - F.col(f"r.{c}")) <= tolerance * (1 + F.abs(F.col(f"r.{c}")))
        same = same & (F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) | F.coalesce(near, F.lit(False)))
    return both.where(~same).count() + abs(left.count() - right.count())


def feed_folder(rows, path):
    rows.write.mode("append").parquet(f"{path}/raw_transactions.parquet")
    return path


def test_saved_stages_give_the_model_matrix(spark, small_dir, scratch_dir):
    clean = customer_jobs.clean_feed(spark, small_dir)
    parts = [stages.CustomerRollup(), stages.RiskSegments(), stages.WoeEncoder(), stages.FeatureScaler()]
    Pipeline(stages=parts).save(f"{scratch_dir}/unfitted")
    fitted = Pipeline.load(f"{scratch_dir}/unfitted").fit(clean)
    fitted.save(f"{scratch_dir}/fitted")
    columns = [KEY, *MODEL_FEATURES, "is_high_risk"]
    made = PipelineModel.load(f"{scratch_dir}/fitted").transform(clean).select(columns)
    assert differing(made, customer_jobs.model_matrix(spark, small_dir), [KEY]) == 0


def test_classifier_follows_the_stages_in_one_object(spark, small_dir, scratch_dir):
    clean = customer_jobs.clean_feed(spark, small_dir)
    parts = [stages.CustomerRollup(), stages.RiskSegments(), *lifecycle_jobs.risk_classifier()]
    fitted = Pipeline(stages=parts).fit(clean)
    fitted.save(f"{scratch_dir}/model")
    columns = [KEY, "prediction"]
    nulls = clean.withColumn("country_code", F.lit(None).cast("int"))
    again = PipelineModel.load(f"{scratch_dir}/model")
    assert differing(again.transform(nulls).select(columns), fitted.transform(nulls).select(columns), [KEY]) == 0


def test_stages_without_input(spark, small_dir):
    with pytest.raises(ValueError, match="no transaction"):
        stages.CustomerRollup().fit(customer_jobs.clean_feed(spark, small_dir).limit(0))


def test_new_lines_leave_the_past_and_other_customers_alone(spark, small_dir, scratch_dir):
    made = lifecycle_jobs.apply_saved_stages(spark, small_dir).cache()
    assert made.select("data_set").distinct().count() == 2
    raw = raw_transactions(spark, small_dir)
    latest = raw.agg(F.max("loaded_at")).first()[0]
    gone = made.where("data_set = 'new'").select(KEY).orderBy(KEY).limit(9)
    new = F.col("loaded_at") >= F.lit(latest) - F.expr("interval 80 days")
    dropped = raw.where(new & (F.col("loaded_at") < F.lit(latest))).join(gone, KEY, "left_semi").select("row_seq")
    kept = feed_folder(raw.join(dropped, "row_seq", "left_anti").select(raw.columns), scratch_dir)
    others = lifecycle_jobs.apply_saved_stages(spark, kept)
    mine = F.col("data_set") == "past"
    keys = ["data_set", KEY]
    assert differing(others.where(mine), made.where(mine), keys) == 0
    rest = [df.join(gone, KEY, "left_anti").where(~mine) for df in (others, made)]
    assert differing(*rest, keys) == 0


def test_running_rollup_equals_a_rollup_of_all_lines_so_far(spark, small_dir):
    clean = customer_jobs.clean_feed(spark, small_dir)
    month = F.trunc(F.to_date("loaded_at"), "month")
    running = history.running_rollup(history.period_sums(clean, month)).cache()
    columns = [KEY, "latest_micros", "frequency", "monetary", "total_amount", "average_amount", "std_amount"]
    for cutoff in ("2025-03-01", "2025-11-01", "2027-01-01"):
        date = F.lit(cutoff).cast("date")
        found, expected = history.as_of(running, date), customer_rollup(clean.where(F.to_date("loaded_at") < date))
        assert differing(found.select(columns), expected.select(columns), [KEY]) == 0
        rows = [df.select(KEY, "kept.row_seq") for df in (found, expected)]
        assert differing(*rows, [KEY]) == 0


def test_versions_claimed_at_once_are_distinct_and_stay(spark, scratch_dir):
    kept = ModelRegistry(spark, f"{scratch_dir}/models")
    assert kept.versions().count() == 0 and kept.version() is None
    runs = kept.record([{"model": "m", "roc_auc": 0.6 + i / 100} for i in range(8)])
    with ThreadPoolExecutor(8) as pool:
        versions = list(pool.map(kept.register, runs + runs[:4]))
    assert sorted(versions[:8]) == list(range(1, 9))
    assert versions[8:] == versions[:4]
    better = kept.record([{"model": "m", "roc_auc": 0.9}, {"model": "m", "roc_auc": 0.5}])
    for _ in range(2):
        kept.promote(0.65)
    found = {r.run_id: r.version for r in kept.versions().collect()}
    assert found == {**dict(zip(runs, versions)), better[0]: 9}
    assert kept.version().run_id == better[0] and kept.version(versions[0]).run_id == runs[0]


def test_quarterly_models_stay_as_the_feed_grows(spark, small_dir, scratch_dir):
    raw = raw_transactions(spark, small_dir)
    early = F.col("loaded_at") < F.lit("2025-10-05").cast("timestamp")
    before = lifecycle_jobs.retrain_as_feed_grows(spark, feed_folder(raw.where(early), scratch_dir))
    keys = ["cutoff_date", KEY]
    columns = [*keys, "is_high_risk", "new_version", "new_probability", "current_version", "current_probability"]
    assert before.columns == columns
    assert before.where("new_probability not between 0 and 1 or new_probability is null").count() == 0
    kept = training_jobs.registry(spark, scratch_dir, lifecycle_jobs.QUARTERLY_MODEL)
    versions = {r.version: r.run_id for r in kept.versions().collect()}
    assert sorted(versions) == list(range(1, len(versions) + 1)) and versions
    late = ~early & (F.col("loaded_at") < F.lit("2026-01-02").cast("timestamp"))
    after = lifecycle_jobs.retrain_as_feed_grows(spark, feed_folder(raw.where(late), scratch_dir))
    assert after.select("cutoff_date").distinct().count() == before.select("cutoff_date").distinct().count() + 1
    same = after.where(F.col("cutoff_date") <= F.lit("2025-10-01").cast("date"))
    assert differing(same, before, keys) == 0
    grown = {r.version: r.run_id for r in kept.versions().collect()}
    assert {v: grown[v] for v in versions} == versions and len(grown) <= len(versions) + 1


def test_a_grown_feed_keeps_version_one(spark, small_dir, scratch_dir):
    raw = raw_transactions(spark, small_dir)
    first = F.col("row_seq") < 1400
    feed_folder(raw.where(first), scratch_dir)
    training_jobs.ensure_registered(spark, scratch_dir)
    kept = training_jobs.registry(spark, scratch_dir).version(1)
    assert "lines landed by" in kept.trained_on
    feed_folder(raw.where(~first), scratch_dir)
    training_jobs.ensure_registered(spark, scratch_dir)
    assert training_jobs.registry(spark, scratch_dir).version(1) == kept
