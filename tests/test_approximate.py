"""Approximate jobs stay within their stated bounds of the exact results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from scorewright.plans import profile_jobs, scoring_jobs, training_jobs


def _values(data_dir: str, column: str) -> np.ndarray:
    raw = pq.read_table(f"{data_dir}/raw_transactions.parquet", columns=[column]).to_pandas()[column]
    v = pd.to_numeric(raw, errors="coerce").astype(float)
    return np.sort(v[~np.isnan(v)].to_numpy())


def _within_rank(values: np.ndarray, q: float, p: float) -> bool:
    n = len(values)
    lo = max(0, math.floor((p - 0.01) * (n - 1)))
    hi = min(n - 1, math.ceil((p + 0.01) * (n - 1)))
    return values[lo] <= q <= values[hi] and q in set(values[lo : hi + 1])


@pytest.mark.parametrize("dir_fixture", ["mid_dir", "odd_dir"])
def test_approx_numeric_summary_bounds(spark, request, dir_fixture):
    data_dir = request.getfixturevalue(dir_fixture)
    exact = {r.column_name: r for r in profile_jobs.numeric_summary(spark, data_dir).collect()}
    approx = {r.column_name: r for r in profile_jobs.approx_numeric_summary(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for c, e in exact.items():
        a = approx[c]
        assert a.n == e.n
        for f in ("mean", "std", "min", "max"):
            assert getattr(a, f) == pytest.approx(getattr(e, f), rel=1e-9)
        values = _values(data_dir, c)
        for f, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _within_rank(values, getattr(a, f), p), (c, f)


def test_approx_box_stats_consistent_with_own_fences(spark, mid_dir):
    a = profile_jobs.approx_value_box_stats(spark, mid_dir).first()
    values = _values(mid_dir, "value")
    assert a.n == len(values)
    for f, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert _within_rank(values, getattr(a, f), p)
    iqr = a.q3 - a.q1
    lo, hi = a.q1 - 1.5 * iqr, a.q3 + 1.5 * iqr
    assert a.lower_whisker == values[values >= lo].min()
    assert a.upper_whisker == values[values <= hi].max()
    assert a.outliers == int(((values < lo) | (values > hi)).sum())


def test_exact_box_stats_by_brute_force(spark, mid_dir):
    e = profile_jobs.value_box_stats(spark, mid_dir).first()
    values = _values(mid_dir, "value")
    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    assert (e.q1, e.median, e.q3) == pytest.approx((q1, med, q3), rel=1e-12)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert e.outliers == int(((values < lo) | (values > hi)).sum())


def test_approx_cardinality_bounds(spark, mid_dir):
    approx = {r.column_name: r.distinct_values for r in profile_jobs.approx_category_cardinality(spark, mid_dir).collect()}
    raw = pq.read_table(f"{mid_dir}/raw_transactions.parquet").to_pandas()
    assert set(approx) == set(profile_jobs.TOP_COLUMNS) | {"customer_id"}
    for c, est in approx.items():
        exact = raw[c].dropna().nunique()
        if exact < 100:
            assert est == exact, c
        else:
            assert abs(est - exact) <= 0.05 * exact, c


def test_approx_auc_within_one_percent(spark, mid_dir):
    exact = scoring_jobs.roc_auc(spark, mid_dir).first()
    approx = scoring_jobs.approx_roc_auc(spark, mid_dir).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.roc_auc - exact.roc_auc) <= 0.01 * exact.roc_auc


def test_grid_search_rows(spark, small_dir):
    rows = training_jobs.grid_search(spark, small_dir).collect()
    assert len(rows) == 10
    for model, n in (("logistic_regression", 6), ("random_forest", 4)):
        mine = [r for r in rows if r.model == model]
        assert len(mine) == n
        assert sum(r.best for r in mine) == 1
        best = next(r for r in mine if r.best)
        assert best.mean_auc == max(r.mean_auc for r in mine)
        assert all(0.0 <= r.mean_auc <= 1.0 for r in mine)
    assert {r.params for r in rows} >= {"penalty=l1,C=0.1", "trees=50,depth=5"}


def test_promotions_follow_run_order(spark, small_dir):
    versions = training_jobs.promote_models(spark, small_dir).orderBy("version").collect()
    assert [r.version for r in versions] == list(range(1, len(versions) + 1))
    assert all(r.roc_auc > training_jobs.PROMOTION_AUC for r in versions)
    stamps = [(r.recorded_at) for r in versions]
    assert stamps == sorted(stamps)


def test_profile_index_lists_every_section(spark, small_dir):
    index = {r.section: r.rows for r in profile_jobs.profile_transactions(spark, small_dir).collect()}
    assert set(index) == set(profile_jobs.PROFILE_SECTIONS)
    assert index["value_histogram"] == 50 and index["weekday_volume"] == 7
