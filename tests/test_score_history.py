"""The score history against scoring the feed as it stood, and approvals against plain counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scorewright.plans import history_jobs, outcome_jobs, scoring_jobs
from scorewright.sources.tables import raw_transactions
from tests.rows import feed

STATE_TABLES = ["cluster_centers", "feature_scales", "woe_values", "score_weights"]
FIGURES = ["risk_probability", "credit_score", "risk_category"]


def folder_with_state(source: str, folder: str) -> str:
    for name in STATE_TABLES:
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def by_day(df) -> dict:
    return {(r.customer_id, r.valid_from): r for r in df.collect()}


def test_history_grows_and_keeps_earlier_rows(spark, small_dir, scratch_dir):
    folder = folder_with_state(small_dir, scratch_dir)
    table = f"{folder}/raw_transactions.parquet"
    raw = raw_transactions(spark, small_dir)
    days = [dt.date(2025, 7, 1), dt.date(2025, 12, 1), dt.date(2100, 1, 1)]
    landed = F.to_date("loaded_at")
    before, since = {}, dt.date(2000, 1, 1)
    for until in days:
        raw.where((landed >= F.lit(since)) & (landed < F.lit(until))).write.mode("append").parquet(table)
        rows = by_day(history_jobs.score_history(spark, folder))
        for key, row in before.items():
            assert rows[key][3:] == row[3:]  # all but the day on which it ends
            assert row.valid_to in (None, rows[key].valid_to)
        current = {c: r for (c, _), r in rows.items() if r.valid_to is None}
        scores = {r.customer_id: r for r in scoring_jobs.score_customers(spark, folder).collect()}
        assert current.keys() == scores.keys()
        for customer, row in current.items():
            assert row.risk_probability == pytest.approx(scores[customer].risk_probability, abs=1e-9)
            assert (row.credit_score, row.risk_category) == scores[customer][2:]
        before, since = rows, until
    assert by_day(history_jobs.score_history(spark, folder)) == before
    assert by_day(history_jobs.score_history(spark, small_dir)).keys() == before.keys()


def test_approvals_equal_plain_counts(spark, small_dir, scratch_dir):
    got = {r.cutoff: r for r in outcome_jobs.approval_cutoffs(spark, small_dir).collect()}
    assert sorted(got) == list(range(300, 851))
    clean = outcome_jobs.clean_feed(spark, small_dir).toPandas()
    begin = clean.transaction_start_time.max() - dt.timedelta(days=89)
    folder = folder_with_state(small_dir, scratch_dir)
    raw = raw_transactions(spark, small_dir)
    raw.where(F.col("loaded_at") < F.lit(begin.tz_localize("UTC"))).write.parquet(f"{folder}/raw_transactions.parquet")
    paid = set(clean.customer_id[clean.transaction_start_time >= begin])
    known = scoring_jobs.score_customers(spark, folder).where("credit_score is not null").collect()
    scores = [(r.credit_score, r.customer_id in paid) for r in known]
    active = sum(p for _, p in scores)
    for cutoff, row in got.items():
        approved = [p for score, p in scores if score >= cutoff]
        lost = len(approved) - sum(approved)
        assert row[1:4] == (len(approved), lost, active - sum(approved))
        assert row.approval_rate == pytest.approx(len(approved) / len(scores))
        assert row.inactive_rate == (pytest.approx(lost / len(approved)) if approved else None)
        assert row.separation == pytest.approx(sum(approved) / active - lost / (len(scores) - active))


def test_empty_feed(spark, small_dir, scratch_dir):
    folder = folder_with_state(small_dir, scratch_dir)
    feed(spark, []).write.parquet(f"{folder}/raw_transactions.parquet")
    assert history_jobs.score_history(spark, folder).count() == 0
    rows = outcome_jobs.approval_cutoffs(spark, folder).collect()
    assert len(rows) == 551 and {r[1:] for r in rows} == {(0, 0, 0, None, None, None)}
