"""Fitted segments are a settled 3-means solution, whatever the input partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorewright.operators import segments
from scorewright.plans import customer_jobs

Z = ["recency_z", "frequency_z", "monetary_z"]


def _check_settled(points):
    """Every point is nearest its cluster mean and no single move lowers the SSE."""
    rows = points.collect()
    clusters = sorted({r.cluster_id for r in rows})
    assert clusters == [0, 1, 2]
    means, sizes = {}, {}
    for c in clusters:
        members = [r for r in rows if r.cluster_id == c]
        sizes[c] = len(members)
        means[c] = [sum(getattr(r, z) for r in members) / len(members) for z in Z]
    for r in rows:
        x = [getattr(r, z) for z in Z]
        d = {c: sum((a - b) ** 2 for a, b in zip(x, means[c])) for c in clusters}
        own = r.cluster_id
        assert d[own] <= min(d.values()) + 1e-9
        if sizes[own] > 1:
            loss = sizes[own] / (sizes[own] - 1) * d[own]
            for c in clusters:
                if c != own:
                    assert sizes[c] / (sizes[c] + 1) * d[c] >= loss - 1e-9


def test_customer_features_are_settled_segments(spark, mid_dir):
    table = customer_jobs.customer_features(spark, mid_dir)
    rfm = customer_jobs.standardize_rfm(spark, mid_dir)
    joined = table.select("customer_id", "cluster_id", "is_high_risk", "recency").join(rfm, "customer_id")
    _check_settled(joined)
    prof = {
        r.cluster_id: r.m
        for r in joined.groupBy("cluster_id").agg(F.avg("recency").alias("m")).collect()
    }
    risky = {r.cluster_id for r in joined.where("is_high_risk = 1").select("cluster_id").distinct().collect()}
    top = max(prof, key=lambda c: (prof[c], -c))
    assert risky == {top}


def test_one_row_per_clean_customer(spark, mid_dir):
    table = customer_jobs.customer_features(spark, mid_dir)
    clean = customer_jobs.clean_feed(spark, mid_dir)
    assert table.count() == clean.select("customer_id").distinct().count()
    assert {r.is_high_risk for r in table.select("is_high_risk").distinct().collect()} <= {0, 1}


def test_kmeans_fit_is_independent_of_partitioning(spark, mid_dir):
    rfm = customer_jobs.standardize_rfm(spark, mid_dir).cache()
    a, _ = segments.fit_kmeans(rfm.repartition(1), Z, "customer_id")
    b, _ = segments.fit_kmeans(rfm.repartition(7), Z, "customer_id")
    for ca, cb in zip(sorted(c.coords for c in a), sorted(c.coords for c in b)):
        assert all(abs(x - y) < 1e-9 for x, y in zip(ca, cb))


def test_kmeans_rejects_too_few_points(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0, 1.0), ("b", 1.0, 1.0, 1.0), ("c", 2.0, 2.0, 2.0)], "k string, recency_z double, frequency_z double, monetary_z double")
    try:
        segments.fit_kmeans(df, Z, "k")
    except ValueError as e:
        assert "distinct" in str(e)
    else:
        raise AssertionError("expected a failure with two distinct points")


def test_rfm_kmeans_fit_rows(spark, mid_dir):
    centres = customer_jobs.rfm_kmeans_fit(spark, mid_dir).collect()
    assert len(centres) == 3
    assert sum(c.customers for c in centres) == customer_jobs.customer_rfm(spark, mid_dir).count()
    assert sum(c.high_risk for c in centres) == 1
    assert all(c.customers > 0 for c in centres)


def test_model_matrix_is_centered_and_binary_labelled(spark, mid_dir):
    matrix = customer_jobs.model_matrix(spark, mid_dir)
    mean_amount = matrix.agg(F.avg("amount")).first()[0]
    assert abs(mean_amount) < 0.1
    assert {r.is_high_risk for r in matrix.select("is_high_risk").distinct().collect()} <= {0, 1}
    assert len(matrix.columns) == 19


def test_clean_feed_has_value_and_customer(spark, mid_dir):
    clean = customer_jobs.clean_transactions(spark, mid_dir)
    assert {"value", "customer_id"} <= set(clean.columns)
    assert clean.where(F.col("value").isNull()).count() == 0
    assert clean.count() > 0


def test_ordinal_matrix_uses_frozen_codes(spark, mid_dir):
    matrix = customer_jobs.model_matrix(spark, mid_dir, encoding_kind="ordinal")
    codes = customer_jobs.category_codes(spark, mid_dir)
    n_channel = codes.where("feature = 'channel_id'").count()
    got = {r.channel_id for r in matrix.select("channel_id").distinct().collect()}
    assert got <= set(float(c) for c in range(-1, n_channel))
    assert matrix.columns == customer_jobs.model_matrix(spark, mid_dir).columns


def test_unknown_encoding_fails(spark, mid_dir):
    import pytest

    with pytest.raises(ValueError, match="unknown encoding"):
        customer_jobs.model_matrix(spark, mid_dir, encoding_kind="target")


def test_unsettled_segments_are_an_error(spark):
    points = spark.createDataFrame([(float(x), 0.0, 0.0) for x in (0, 1, 2, 10, 11, 30)], "recency_z double, frequency_z double, monetary_z double")
    far_off = [segments.Center(i, (float(i), 0.0, 0.0), 0) for i in range(3)]
    with pytest.raises(RuntimeError):
        segments.settle(points, Z, far_off, max_rounds=1)
    centres, sizes = segments.settle(points, Z, far_off)
    assert sorted(c.coords[0] for c in centres) == [1.0, 10.5, 30.0] and sum(sizes.values()) == 6


def test_moves_of_one_pass_each_lower_the_total(spark):
    from scorewright.operators import segments

    rows = [(float(x), float(y), 0.0) for x in range(12) for y in range(12)]
    points = spark.createDataFrame(rows, "a double, b double, c double")
    start = [segments.Center(i, (5.5, 5.5 + i, 0.0), 0) for i in range(3)]
    centers, sizes = segments.settle(points, ["a", "b", "c"], start)
    assert sum(sizes.values()) == len(rows)
    assert segments._best_moves(points, ["a", "b", "c"], centers, sizes) == []


def test_large_lookups_are_salted_and_equal(spark, monkeypatch):
    from scorewright.operators import encoding

    rows = spark.createDataFrame([(i, "x" if i % 3 else None, i % 4) for i in range(60)], "id int, p string, q int")
    woe = spark.createDataFrame([("p", "x", 1.0), ("p", None, 2.0), ("q", "3", 3.0)], "feature string, category string, woe double")
    small = sorted(encoding.woe_encode(rows, woe, ["p", "q"]).collect())
    monkeypatch.setattr(encoding, "fits_broadcast", lambda table: False)
    assert sorted(encoding.woe_encode(rows, woe, ["p", "q"]).collect()) == small
    assert small[:2] == [(0, 2.0, 0.0), (1, 1.0, 0.0)]
