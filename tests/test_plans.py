"""Plan shape: no Python in the hot path, one feed-sized shuffle, pushdown."""

from __future__ import annotations

import re

import pytest

from scorewright.operators import models
from scorewright.plans import customer_jobs, profile_jobs, request_jobs, scoring_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        customer_jobs.customer_rfm,
        customer_jobs.last_row_per_customer,
        customer_jobs.attach_customer_stats,
        scoring_jobs.apply_feature_state,
        scoring_jobs.cluster_risk_crosstab,
        profile_jobs.correlation_matrix,
        profile_jobs.category_counts,
        request_jobs.flatten_requests,
    ],
)
def test_no_python_in_plans(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), text


def test_rollup_shuffles_the_feed_once(spark, small_dir):
    df = scoring_jobs.apply_feature_state(spark, small_dir)
    text = plan_text(df)
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id", text)) == 1, text


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    text = plan_text(customer_jobs.customer_rfm(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"customer_id", "amount", "transaction_start_time"}
    assert "IsNotNull(customer_id)" in text


def test_features_read_only_their_columns(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    text = plan_text(scoring_jobs.apply_feature_state(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert {c.split(":")[0] for c in schema.split(",")} == {
        "row_seq", "customer_id", "country_code", "provider_id", "product_id", "product_category", "channel_id",
        "amount", "transaction_start_time", "pricing_strategy", "fraud_result",
    }


def test_frozen_state_is_broadcast(spark, small_dir):
    text = plan_text(scoring_jobs.woe_encode(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scores_do_not_depend_on_partitioning(spark, mid_dir):
    from scorewright.operators import features
    from scorewright.plans import customer_jobs as cj
    from scorewright.sources.state import load_frozen_state

    state = load_frozen_state(spark, mid_dir, weights=True)
    clean = cj.clean_feed(spark, mid_dir)
    a = features.score(features.apply_feature_state(clean, state), state.weights, ["customer_id"])
    b = features.score(features.apply_feature_state(clean.repartition(13).sortWithinPartitions("amount"), state), state.weights, ["customer_id"])
    left = {r.customer_id: (r.risk_probability, r.credit_score) for r in a.collect()}
    right = {r.customer_id: (r.risk_probability, r.credit_score) for r in b.collect()}
    assert left.keys() == right.keys()
    assert all(abs(left[k][0] - right[k][0]) < 1e-9 and left[k][1] == right[k][1] for k in left)


def test_request_bodies_are_parsed_once(spark, small_dir):
    plan = request_jobs.flatten_requests(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(") == 1


def test_training_rows_are_dealt_to_many_tasks(spark):
    rows = spark.range(100_000).withColumnRenamed("id", "customer_id")
    assert models.pinned(rows, "customer_id", 100_000).rdd.getNumPartitions() == 4


def test_logistic_fits_pass_over_few_partitions(spark):
    rows = spark.range(100_000).withColumnRenamed("id", "customer_id")
    fitted_on, n = models.for_short_passes(models.pinned(rows, "customer_id", 100_000))
    assert fitted_on.rdd.getNumPartitions() == 1
    assert n == fitted_on.distinct().count() == 100_000
