"""Explained and reconciled scores, and labels and models held against later payments."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewright.operators import explain, replays
from scorewright.plans import customer_jobs, outcome_jobs, scoring_jobs
from scorewright.sources.state import load_frozen_state
from scorewright.sources.tables import raw_transactions
from tests.rows import feed, feed_row


def test_contributions_by_hand(spark):
    rows = [("a", 1.0, 4.0), ("b", 3.0, None), ("c", 2.0, 4.0)]
    matrix = spark.createDataFrame(rows, "customer string, x double, y double")
    got = {(r[0], r[1]): tuple(r[2:]) for r in explain.contributions(matrix, {"x": -2.0, "y": 5.0}, ["y", "x"], "customer").collect()}
    assert got == {
        ("a", "x"): (1.0, 2.0, 1),
        ("a", "y"): (4.0, 0.0, 2),
        ("b", "x"): (3.0, -2.0, 1),
        ("b", "y"): (None, None, None),
        ("c", "x"): (2.0, 0.0, 1),  # a tie goes by the feature's name
        ("c", "y"): (4.0, 0.0, 2),
    }


def test_contributions_add_up_to_the_score(spark, small_dir):
    parts = scoring_jobs.explain_scores(spark, small_dir).toPandas()
    weights = load_frozen_state(spark, small_dir, weights=True).weights
    means = parts.groupby("feature").value.mean()
    average = weights["intercept"] + sum(weights[f] * m for f, m in means.items())
    scored = {r.customer_id: r.risk_probability for r in scoring_jobs.score_customers(spark, small_dir).collect()}
    complete = parts.groupby("customer_id").filter(lambda rows: rows.contribution.notna().all())
    for customer, total in complete.groupby("customer_id").contribution.sum().items():
        assert math.isclose(1 / (1 + math.exp(-(total + average))), scored[customer], rel_tol=1e-5, abs_tol=1e-9)


def test_current_lines_keep_the_last_landed(spark):
    day = "2025-01-01T00:00:00Z"
    rows = [
        feed_row(1, "CU1", day, 5.0, transaction_id="TX1"),
        feed_row(2, "CU1", day, 6.0, transaction_id="TX2"),
        feed_row(3, None, day, 7.0, transaction_id="TX1"),  # chosen although it is not clean
        feed_row(4, "CU2", day, 8.0, transaction_id=None),
        feed_row(5, "CU2", day, 9.0, transaction_id=None),
    ]
    assert sorted(r.row_seq for r in replays.current_lines(feed(spark, rows)).collect()) == [2, 3, 4, 5]


def test_scores_change_only_with_replayed_lines(spark, small_dir):
    rows = scoring_jobs.rescore_without_replays(spark, small_dir).toPandas().set_index("customer_id")
    scored = scoring_jobs.score_customers(spark, small_dir).toPandas().set_index("customer_id")
    assert rows.risk_probability.sort_index().equals(scored.risk_probability.sort_index())
    raw = raw_transactions(spark, small_dir).toPandas()
    replayed = set(raw.customer_id[raw.transaction_id.duplicated(keep=False)])
    assert replayed & set(rows.index)
    for customer, r in rows.iterrows():
        assert r.current_transactions <= r.transactions
        if customer not in replayed:
            assert r.current_transactions == r.transactions
            assert pd.isna(r.current_probability) or math.isclose(r.current_probability, r.risk_probability)


def test_backtest_by_brute_force(spark, small_dir):
    clean = customer_jobs.clean_feed(spark, small_dir).toPandas()
    state = load_frozen_state(spark, small_dir, woe=False)
    span = pd.Timedelta(days=90)
    last = clean.transaction_start_time.max() + pd.Timedelta(days=1) - span
    expected = {}
    for cutoff in clean.loaded_at.dt.to_period("M").dt.start_time.unique():
        if cutoff > last:
            continue
        paid = clean.transaction_start_time
        back = set(clean.customer_id[(paid >= cutoff) & (paid < cutoff + span)])
        for customer, rows in clean[clean.loaded_at < cutoff].groupby("customer_id"):
            rfm = ((cutoff - rows.transaction_start_time.max()).days, len(rows), rows.value.sum())
            z = [(v - m) / s for v, (m, s) in zip(rfm, state.rfm_scales.values())]
            risk = min(state.centers, key=lambda c: (math.dist(z, c.coords), c.cluster_id)).is_high_risk
            n, returned = expected.get((cutoff.date(), risk), (0, 0))
            expected[cutoff.date(), risk] = (n + 1, returned + (customer in back))
    assert expected
    got = outcome_jobs.proxy_label_backtest(spark, small_dir).collect()
    assert {(r.cutoff_date, r.is_high_risk): (r.customers, r.returned) for r in got} == expected


def test_forward_model_ranks_the_inactive_and_ignores_later_lines(spark, mid_dir, scratch_dir):
    first = outcome_jobs.forward_risk_model(spark, mid_dir).toPandas().set_index("customer_id").sort_index()
    ranks = first.risk_probability.rank()
    inactive = first.inactive == 1
    pairs = inactive.sum() * (~inactive).sum()
    assert (ranks[inactive].sum() - inactive.sum() * (inactive.sum() + 1) / 2) / pairs >= 0.65

    raw = raw_transactions(spark, mid_dir)
    snapshot = customer_jobs.snapshot_date(spark, mid_dir).first().snapshot_time
    later = F.col("loaded_at") >= F.lit(snapshot) - F.expr("interval 90 days")
    # The latest event stays, so that the periods are the same; other late amounts change.
    raw.withColumn("amount", F.when(later, F.lit(1.0)).otherwise(F.col("amount"))).write.parquet(
        f"{scratch_dir}/raw_transactions.parquet"
    )
    again = outcome_jobs.forward_risk_model(spark, scratch_dir).toPandas().set_index("customer_id").sort_index()
    assert again.risk_probability.to_list() == pytest.approx(first.risk_probability.to_list(), abs=1e-6)
