"""Request validation reasons, flattening and per-request scoring.

The request bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from scorewright.operators import requests
from scorewright.plans import request_jobs, scoring_jobs
from scorewright.sources.schemas import SCORE_REQUESTS
from scorewright.sources.state import load_frozen_state

T0 = dt.datetime(2026, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def element(**over):
    e = {
        "TransactionId": "TX1",
        "BatchId": "BT1",
        "AccountId": "AC1",
        "SubscriptionId": "SB1",
        "CustomerId": "CU1",
        "CurrencyCode": "TZS",
        "CountryCode": 255,
        "ProviderId": 3,
        "ProductId": "PR001",
        "ProductCategory": "airtime",
        "ChannelId": 2,
        "Amount": -1000.5,
        "Value": 1000.5,
        "TransactionStartTime": "2025-03-04T10:11:12+03:00",
        "PricingStrategy": 2,
        "FraudResult": 0,
    }
    e.update(over)
    return e


def body(*elements):
    return json.dumps({"transactions": list(elements)})


def without(field):
    e = element()
    del e[field]
    return e


CASES = [
    ("ok", body(element(), element(CustomerId="CU2")), None, 2),
    ("bad-json", '{"transactions": [{"TransactionId": "TX1"', "malformed_json", None),
    ("text-behind", body(element()) + " more", "malformed_json", None),
    ("two-objects", body(element()) + body(element()), "malformed_json", None),
    ("stray-brace", body(element()) + "}", "malformed_json", None),
    ("second-element", body(element()) + ',"#end"', "malformed_json", None),
    ("time-and-line-break", body(element(TransactionStartTime="2025-03-04T10:11:12Z\n")), "bad_time", 1),
    ("no-key", json.dumps({"items": []}), "no_transactions", None),
    ("not-array", json.dumps({"transactions": {"a": 1}}), "no_transactions", None),
    ("null-list", json.dumps({"transactions": None}), "no_transactions", None),
    ("empty", body(), "empty_transactions", 0),
    ("missing", body(element(), without("Amount")), "missing_field", 2),
    ("null", body(element(ChannelId=None)), "null_field", 1),
    ("text-int", body(element(CountryCode="two-five-five")), "bad_type", 1),
    ("text-amount", body(element(Amount="1,000.50")), "bad_type", 1),
    ("float-int", body(element(ProviderId=3.5)), "bad_type", 1),
    ("number-id", body(element(CustomerId=7)), "bad_type", 1),
    ("bad-time", body(element(TransactionStartTime="31/02/2026 10:00")), "bad_time", 1),
    ("impossible-date", body(element(TransactionStartTime="2026-02-31T10:00:00Z")), "bad_time", 1),
    ("precedence", body(element(ChannelId=None), without("Amount"), element(Amount="x")), "missing_field", 3),
    ("extra-field", body(element(Extra="ignored")), None, 1),
    ("repeated-extra", body(element(Extra=1)).replace('"Extra": 1', '"Extra": 1, "Extra": "x"'), None, 1),
    ("repeated-behind", body(element())[:-1] + ', "Extra": 1, "Extra": 2}', None, 1),
    ("repeated-field", body(element()).replace('"ChannelId": 2', '"ChannelId": 2, "ChannelId": null'), "null_field", 1),
    ("not-object", body(5), "missing_field", 1),
]


@pytest.fixture()
def request_table(spark):
    rows = [(rid, T0 + dt.timedelta(minutes=i), b) for i, (rid, b, _, _) in enumerate(CASES)]
    rows.append(("ok", T0 - dt.timedelta(days=1), CASES[0][1]))
    return spark.createDataFrame(rows, SCORE_REQUESTS)


def test_reasons(request_table):
    checked = requests.validate(requests.with_copy_id(request_table))
    got = {r.request_id: r for r in requests.outcomes(checked).collect()}
    assert len(got) == len(CASES)
    for rid, _, reason, n in CASES:
        assert got[rid].reason == reason, rid
        assert got[rid].valid == (reason is None), rid
        assert got[rid].n_transactions == n, rid
    assert got["ok"].received_at == (T0 - dt.timedelta(days=1)).replace(tzinfo=None)


def test_flatten_keeps_position_types_and_text(request_table):
    checked = requests.validate(requests.with_copy_id(request_table))
    flat = requests.flatten(checked.where("valid")).where(F.col("request_id") == "ok").orderBy("position").collect()
    assert [r.position for r in flat] == [0, 0, 1, 1]
    flat = flat[::2]
    assert [r.customer_id for r in flat] == ["CU1", "CU2"]
    assert flat[0].amount == -1000.5 and flat[0].value == 1000.5 and flat[0].country_code == 255
    assert flat[0].transaction_start_time == dt.datetime(2025, 3, 4, 7, 11, 12)


def test_request_scores_match_feed_scoring(spark, mid_dir):
    """A request holding exactly a customer's clean feed rows scores like the feed."""
    state = load_frozen_state(spark, mid_dir, weights=True)
    feed_scores = scoring_jobs.score_customers(spark, mid_dir)
    clean = scoring_jobs.clean_feed(spark, mid_dir)
    fields = [c for c in clean.columns if c not in ("row_seq", "loaded_at")]
    incomplete = F.max(F.greatest(*[F.col(c).isNull().cast("int") for c in fields]))
    complete = clean.groupBy("customer_id").agg(incomplete.alias("bad"), F.count("*").alias("n"))
    customer = complete.where("bad = 0 AND n > 3").orderBy("customer_id").first().customer_id
    rows = clean.where(F.col("customer_id") == customer).orderBy("row_seq").collect()
    elems = [
        element(
            TransactionId=r.transaction_id, BatchId=r.batch_id, AccountId=r.account_id,
            SubscriptionId=r.subscription_id, CustomerId=r.customer_id, CurrencyCode=r.currency_code,
            CountryCode=r.country_code, ProviderId=r.provider_id, ProductId=r.product_id,
            ProductCategory=r.product_category, ChannelId=r.channel_id, Amount=r.amount, Value=r.value,
            TransactionStartTime=r.transaction_start_time.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            PricingStrategy=r.pricing_strategy, FraudResult=r.fraud_result,
        )
        for r in rows
    ]
    reqs = spark.createDataFrame([("one", T0, body(*elems))], SCORE_REQUESTS)
    scored = request_jobs.score_checked(requests.validate(requests.with_copy_id(reqs)), state).first()
    expected = feed_scores.where(F.col("customer_id") == customer).first()
    assert scored.risk_probability == pytest.approx(expected.risk_probability, rel=1e-9)
    assert scored.credit_score == expected.credit_score


def test_retried_copies_score_once(spark, request_table, mid_dir):
    state = load_frozen_state(spark, mid_dir, weights=True)
    scored = request_jobs.score_checked(requests.validate(requests.with_copy_id(request_table)), state)
    pairs = [(r.request_id, r.customer_id) for r in scored.collect()]
    once = ["extra-field", "repeated-extra", "repeated-behind"]
    assert sorted(pairs) == sorted([("ok", "CU1"), ("ok", "CU2"), *((request, "CU1") for request in once)])
    quarantined = requests.quarantine(requests.validate(requests.with_copy_id(request_table)))
    assert quarantined.count() == sum(1 for _, _, reason, _ in CASES if reason)


def test_one_score_per_request_and_customer(spark, mid_dir):
    scored = request_jobs.score_requests_batch(spark, mid_dir)
    assert scored.count() == scored.select("request_id", "customer_id").distinct().count()
    valid = request_jobs.validate_requests(spark, mid_dir).where("valid")
    flat = request_jobs.flatten_requests(spark, mid_dir)
    assert scored.count() == flat.select("request_id", "customer_id").distinct().count()
    assert flat.select("request_id").distinct().count() == valid.count()


def test_latest_scores_are_stable_on_rerun(spark, mid_dir):
    first = {tuple(r) for r in request_jobs.latest_request_scores(spark, mid_dir).collect()}
    second = {tuple(r) for r in request_jobs.latest_request_scores(spark, mid_dir).collect()}
    assert first == second
    customers = request_jobs.score_requests_batch(spark, mid_dir).select("customer_id").distinct().count()
    assert len(first) == customers


def test_population_stability_by_brute_force(spark, small_dir):
    import numpy as np

    from scorewright.operators import drift, features
    from scorewright.sources.schemas import MODEL_FEATURES

    state = load_frozen_state(spark, small_dir)
    expected = features.apply_feature_state(scoring_jobs.clean_feed(spark, small_dir), state).toPandas()
    actual = request_jobs.request_features(request_jobs.checked_requests(spark, small_dir), state).toPandas()
    edges = drift.decile_edges(spark.createDataFrame(expected), MODEL_FEATURES)
    got = {r.feature: r for r in request_jobs.score_population_drift(spark, small_dir).collect()}
    assert set(got) == set(MODEL_FEATURES)
    for f in MODEL_FEATURES:
        def shares(values):
            v = values.astype(float).to_numpy()
            bins = np.where(np.isnan(v), -1, np.searchsorted(np.array(edges[f]), v, side="left"))
            labels, counts = np.unique(bins, return_counts=True)
            return dict(zip(labels.tolist(), (counts / len(v)).tolist()))
        e, a = shares(expected[f]), shares(actual[f])
        psi = 0.0
        for b in set(e) | set(a):
            eb, ab = max(1e-4, e.get(b, 0.0)), max(1e-4, a.get(b, 0.0))
            psi += (ab - eb) * np.log(ab / eb)
        assert got[f].psi == pytest.approx(psi, rel=1e-9, abs=1e-12), f
        assert got[f].expected_rows == len(expected) and got[f].actual_rows == len(actual)


def test_latest_scores_upsert_in_place(spark, scratch_dir):
    import os

    root = os.path.join(scratch_dir, "latest")
    cols = "customer_id string, request_id string, received_at timestamp, risk_probability double, credit_score int, risk_category string"
    day = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame(
        [(f"C{i}", f"R{i}", day, 0.1, 795, "Low Risk") for i in range(200)], cols
    )
    request_jobs.merge_into_latest(spark, root, first)
    buckets_before = {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("bucket=")}
    later = spark.createDataFrame(
        [("C1", "R900", day + dt.timedelta(days=1), 0.7, 465, "High Risk"),
         ("C2", "R000", day - dt.timedelta(days=1), 0.9, 355, "High Risk")],
        cols,
    )
    merged = {r.customer_id: r for r in request_jobs.merge_into_latest(spark, root, later).collect()}
    assert len(merged) == 200
    assert merged["C1"].request_id == "R900" and merged["C1"].credit_score == 465
    assert merged["C2"].request_id == "R2"
    touched = {f"bucket={r.b}" for r in later.selectExpr("cast(pmod(xxhash64(customer_id), 64) as int) as b").collect()}
    for d, files in buckets_before.items():
        if d not in touched:
            assert sorted(os.listdir(os.path.join(root, d))) == files


def _folder_with_requests(spark, folder, state_dir, rows):
    """A data folder with the given requests and the frozen state of ``state_dir``."""
    for name in ("cluster_centers", "feature_scales", "woe_values", "score_weights"):
        spark.read.parquet(f"{state_dir}/{name}.parquet").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(rows, SCORE_REQUESTS).write.mode("overwrite").parquet(f"{folder}/score_requests.parquet")


def test_latest_scores_follow_replaced_requests(spark, small_dir, scratch_dir):
    for customers in (("CU1", "CU2"), ("CU3",)):
        rows = [(f"RQ-{c}", T0, body(element(CustomerId=c))) for c in customers]
        _folder_with_requests(spark, scratch_dir, small_dir, rows)
        for _ in range(2):
            latest = request_jobs.latest_request_scores(spark, scratch_dir).collect()
            assert sorted(r["customer_id"] for r in latest) == list(customers)


def test_new_request_files_are_merged_without_the_old_ones(spark, small_dir, scratch_dir, monkeypatch):
    later = T0 + dt.timedelta(days=1)
    batches = [
        [("RQ-1", T0, body(element(CustomerId="CU1"))), ("RQ-2", T0, body(element(CustomerId="CU2")))],
        [("RQ-3", later, body(element(CustomerId="CU2"))), ("RQ-1", later, body(element(CustomerId="CU1")))],
        [],
    ]
    _folder_with_requests(spark, scratch_dir, small_dir, batches[0])
    checked = []
    check = request_jobs.check_arrivals
    monkeypatch.setattr(request_jobs, "check_arrivals", lambda rows: checked.append(rows.count()) or check(rows))
    request_jobs.latest_request_scores(spark, scratch_dir)
    for batch in batches[1:]:
        if batch:
            new = spark.createDataFrame(batch, SCORE_REQUESTS)
            new.write.mode("append").parquet(f"{scratch_dir}/score_requests.parquet")
        latest = {r.customer_id: r.request_id for r in request_jobs.latest_request_scores(spark, scratch_dir).collect()}
        assert latest == {"CU1": "RQ-1", "CU2": "RQ-3"}
    assert checked == [2, 2]


def test_new_score_of_the_same_request_wins(spark):
    schema = (
        "customer_id string, request_id string, received_at timestamp, risk_probability double, "
        "credit_score int, risk_category string"
    )
    stored = spark.createDataFrame([("CU1", "RQ1", T0, 0.9, 400, "high")], schema)
    again = spark.createDataFrame([("CU1", "RQ1", T0, 0.1, 800, "low")], schema)
    assert request_jobs.merge_latest(stored, again).first()["credit_score"] == 800


def test_requests_scored_by_a_registered_model(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/scores"
    scored = request_jobs.score_requests_with_model(spark, small_dir, path=path)
    frozen = request_jobs.score_requests_batch(spark, small_dir)
    keys = ["request_id", "customer_id"]
    assert sorted(scored.select(keys).collect()) == sorted(frozen.select(keys).collect())
    assert scored.where("risk_probability is null or risk_probability not between 0 and 1").count() == 0
    assert [r[0] for r in scored.select("model_version").distinct().collect()] == [1]
    assert spark.read.parquet(path).count() == scored.count()
    with pytest.raises(LookupError):
        request_jobs.score_requests_with_model(spark, small_dir, version=1_000)


def test_registered_model_scores_a_request_like_the_feed(spark, small_dir):
    from scorewright.operators.features import apply_feature_state
    from scorewright.plans import customer_jobs, training_jobs
    from scorewright.sources.schemas import REQUEST_FIELDS
    from scorewright.sources.tables import raw_transactions

    training_jobs.ensure_registered(spark, small_dir)
    model = training_jobs.load_registered(spark, small_dir, 1)
    fields = [F.col(column).alias(name) for name, column, _ in REQUEST_FIELDS]
    usable = customer_jobs.clean_feed(spark, small_dir).select("row_seq")
    rows = raw_transactions(spark, small_dir).join(usable, "row_seq").dropna()
    elements = F.sort_array(F.collect_list(F.struct("row_seq", F.struct(*fields).alias("e")))).getField("e")
    sent = rows.groupBy(F.col("customer_id").alias("request_id")).agg(
        F.lit(T0).alias("received_at"), F.to_json(F.struct(elements.alias("transactions"))).alias("body")
    )
    checked = requests.validate(requests.with_copy_id(sent.checkpoint()))
    got = {r.customer_id: r.risk_probability for r in request_jobs.score_with_model(checked, model).collect()}
    kept = customer_jobs.clean_feed(spark, small_dir).join(rows.select("row_seq"), "row_seq")
    expected = model.score(apply_feature_state(kept, model.state), ["customer_id"]).collect()
    assert len(got) == len(expected) > 0
    assert all(abs(got[r.customer_id] - r.risk_probability) < 1e-9 for r in expected)
