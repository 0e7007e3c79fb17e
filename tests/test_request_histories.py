"""Sent histories against scoring the feed as it stood when each request came in."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from scorewright.operators import features
from scorewright.operators.cleaning import clean_rows
from scorewright.plans import history_jobs, request_jobs
from scorewright.sources.schemas import SCORE_REQUESTS
from scorewright.sources.state import load_frozen_state
from scorewright.sources.tables import raw_transactions
from tests.rows import feed, feed_row
from tests.test_requests import element
from tests.test_score_history import folder_with_state

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def by_key(df) -> dict:
    return {(r.request_id, r.customer_id): r for r in df.collect()}


def test_known_rows_are_those_landed_before(spark, small_dir, scratch_dir):
    folder = folder_with_state(small_dir, scratch_dir)
    second = dt.timedelta(seconds=1)
    landed = [NOON - dt.timedelta(days=3), NOON - second, NOON, NOON + second, NOON + 90 * second, NOON - second]
    rows = [feed_row(i, "CU1", "2025-12-01T10:00:00Z", 100.0 * (i + 1), loaded_at=at) for i, at in enumerate(landed)]
    rows.append(feed_row(9, "CU2", "2025-12-01T10:00:00Z", 5.0, loaded_at=NOON))
    rows.append(feed_row(10, "CU1", None, 5.0, loaded_at=landed[0]))
    feed(spark, rows).write.parquet(f"{folder}/raw_transactions.parquet")
    # Requests made up for the test; each sends a line of every id, the first one twice.
    ids = [f"TX{i:012d}" for i in (0, 0, 1, 2, 3, 4, 10)]
    sent = [element(TransactionId=i, CustomerId=c) for c in ("CU1", "CU2", "CU3") for i in ids]
    body = json.dumps({"transactions": sent})
    times = {"early": -10**7, "noon": 0, "tick": 0.5, "next": 1, "later": 1.5, "minute": 60, "end": 90.5}
    asked = [(name, NOON + s * second, body) for name, s in times.items()]
    asked.append(("noon", NOON + 500 * second, body))  # a retry
    spark.createDataFrame(asked, SCORE_REQUESTS).write.parquet(f"{folder}/score_requests.parquet")
    got = by_key(history_jobs.check_request_histories(spark, folder))
    assert len(got) == 3 * len(times)
    for name, s in times.items():
        at = NOON + s * second
        known = [i for i, when in enumerate(landed) if when < at]
        row = got[name, "CU1"]
        assert (row.sent_transactions, row.known_transactions) == (7, len(known)), name
        assert row.unmatched_transactions == sum(int(i[2:]) not in known for i in ids), name
        assert (row.known_score is None) == (not known)
        assert got[name, "CU2"].known_transactions == (at > NOON)
        assert got[name, "CU3"][3:5] == (0, 7) and got[name, "CU3"].score_difference is None


def test_scores_equal_the_feed_cut_off_at_each_request(spark, small_dir):
    got = by_key(history_jobs.check_request_histories(spark, small_dir))
    batch = by_key(request_jobs.score_requests_batch(spark, small_dir))
    assert got.keys() == batch.keys()
    assert all(got[k].sent_score == r.credit_score for k, r in batch.items())
    state = load_frozen_state(spark, small_dir, weights=True)
    pairs = request_jobs.validate_requests(spark, small_dir).select("request_id", "received_at")
    pairs = pairs.join(spark.createDataFrame(list(got), "request_id string, customer_id string"), "request_id")
    lines = clean_rows(raw_transactions(spark, small_dir)).join(pairs, "customer_id").where("loaded_at < received_at")
    keys = ["request_id", "customer_id"]
    expected = by_key(features.score(features.apply_feature_state(lines, state, keys), state.weights, keys))
    counts = by_key(lines.groupBy(*keys).agg(F.count("*").alias("n")))
    assert expected
    for key, row in got.items():
        assert row.known_transactions == (counts[key].n if key in counts else 0)
        if key in expected:
            assert row.known_probability == pytest.approx(expected[key].risk_probability, abs=1e-9)
            assert row.known_score == expected[key].credit_score
            assert row.score_difference == row.sent_score - row.known_score
        else:
            assert row.known_probability is None and row.known_score is None


def test_empty_tables(spark, small_dir, scratch_dir):
    folder = folder_with_state(small_dir, scratch_dir)
    feed(spark, []).write.parquet(f"{folder}/raw_transactions.parquet")
    spark.createDataFrame([], SCORE_REQUESTS).write.parquet(f"{folder}/score_requests.parquet")
    assert history_jobs.check_request_histories(spark, folder).count() == 0
