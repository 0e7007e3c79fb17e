"""Hand-sized cases with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from scorewright.functions import scores, times
from scorewright.operators import cleaning, customers, encoding, metrics, profile
from scorewright.sources.schemas import RAW_COLUMNS
from tests.rows import feed, feed_row


@pytest.fixture()
def cleaning_case(spark):
    rows = [
        feed_row(0, "A", "2024-01-10T12:00:00Z", 100.0, 100.0),
        feed_row(1, "B", "2024-01-09T23:00:00Z", 50.0, 55.0),
        feed_row(2, "A", "2024-01-01T08:00:00Z", -40.0, None),
        feed_row(3, "C", "2024-01-02T12:00:00Z", 0.0, 0.0),
        feed_row(4, None, "2024-01-20T00:00:00Z", 10.0, 10.0),
        feed_row(5, "D", "2024-01-05T00:00:00Z", None, 7.0),
        feed_row(6, "B", None, 5.0, 5.0),
        feed_row(7, "E", "2024-01-05T00:00:00Z", float("nan"), 1.0),
        feed_row(8, "F", "2024-02-30T00:00:00Z", 1.0, 1.0),
    ]
    return feed(spark, rows)


def test_cleaning_drops_and_recomputes_value(cleaning_case):
    clean = cleaning.clean_rows(cleaning_case)
    got = {r.row_seq: r for r in clean.collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert got[1].value == 50.0
    assert got[2].value == 40.0
    assert clean.columns == RAW_COLUMNS
    reasons = {r.row_seq: r.drop_reason for r in cleaning.with_outcome(cleaning_case).collect()}
    assert reasons[4] == "missing_customer"
    assert reasons[5] == "missing_amount"
    assert reasons[6] == "null_time"
    assert reasons[7] == "missing_amount"
    assert reasons[8] == "unparseable_time"


def test_customer_features_by_hand(cleaning_case):
    clean = cleaning.clean_rows(cleaning_case)
    rollup = customers.customer_rollup(clean)
    snap = customers.snapshot_micros(clean)
    rfm = {r.customer_id: r for r in customers.rfm(rollup, snap).collect()}
    stats = {r.customer_id: r for r in customers.amount_stats(rollup).collect()}
    kept = {r.customer_id: r.row_seq for r in customers.kept_rows(rollup, RAW_COLUMNS).collect()}
    expected = {
        "A": (1, 2, 140.0, 60.0, 30.0, 98.994949, 2),
        "B": (1, 1, 50.0, 50.0, 50.0, 0.0, 1),
        "C": (9, 1, 0.0, 0.0, 0.0, 0.0, 3),
    }
    assert set(rfm) == set(expected)
    for c, (rec, freq, mon, tot, avg, std, seq) in expected.items():
        assert (rfm[c].recency, rfm[c].frequency) == (rec, freq)
        assert rfm[c].monetary == pytest.approx(mon)
        assert stats[c].total_amount == pytest.approx(tot)
        assert stats[c].average_amount == pytest.approx(avg)
        assert stats[c].std_amount == pytest.approx(std, abs=1e-6)
        assert kept[c] == seq


def test_snapshot_is_latest_clean_time_plus_a_day(spark, cleaning_case):
    clean = cleaning.clean_rows(cleaning_case)
    snap = spark.range(1).select(F.timestamp_micros(customers.snapshot_micros(clean)).alias("s")).first().s
    assert snap == dt.datetime(2024, 1, 11, 12, 0)


def test_time_parsing_rules(spark):
    texts = [
        ("2025-03-04T10:11:12Z", dt.datetime(2025, 3, 4, 10, 11, 12)),
        ("2025-03-04T10:11:12+03:00", dt.datetime(2025, 3, 4, 7, 11, 12)),
        ("2025-03-04T10:11:12-05:00", dt.datetime(2025, 3, 4, 15, 11, 12)),
        ("2025-03-04 10:11:12", dt.datetime(2025, 3, 4, 10, 11, 12)),
        ("2025-03-04T10:11:12.123456Z", dt.datetime(2025, 3, 4, 10, 11, 12, 123456)),
        ("2025-02-30T10:00:00Z", None),
        ("2025-03-04T24:00:00Z", None),
        ("31/02/2026 10:00", None),
        ("yesterday", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    ts = times.parse_event_time(F.col("t"))
    got = df.select("t", ts.alias("ts"), times.time_status(F.col("t"), ts).alias("s")).collect()
    for (text, exp), row in zip(texts, got):
        assert row.ts == exp, text
        assert row.s == ("null" if text is None else "ok" if exp else "unparseable")


def test_utc_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([("2025-03-04T01:30:00+03:00",)], "t string")
    ts = times.parse_event_time(F.col("t"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(times.utc_hour(ts).alias("h"), times.utc_day(ts).alias("d"), times.utc_date(ts).alias("dt")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.h, row.d, row.dt) == (22, 3, dt.date(2025, 3, 3))


def test_weight_of_evidence_by_hand(spark):
    rows = [("a", 1)] * 3 + [("a", 0)] + [("b", 1)] + [("b", 0)] * 3 + [("c", 0)] * 2
    df = spark.createDataFrame(rows, "f string, y int")
    woe = {r.category: r for r in encoding.woe_table(df, ["f"], "y").collect()}
    assert woe["a"].woe == pytest.approx(1.504077, abs=1e-6)
    assert woe["b"].woe == pytest.approx(-0.693147, abs=1e-6)
    assert woe["c"].woe == pytest.approx(-1.203973, abs=1e-6)
    iv = encoding.information_value(encoding.woe_table(df, ["f"], "y")).first()
    assert iv.iv == pytest.approx(1.451990, abs=1e-6)
    assert iv.categories == 3
    probe = spark.createDataFrame([("a",), ("z",), (None,)], "f string")
    wmap = encoding.woe_table(df, ["f"], "y").select("feature", "category", "woe")
    enc = [r.f for r in encoding.woe_encode(probe, wmap, ["f"]).collect()]
    assert sorted(enc) == [0.0, 0.0, pytest.approx(1.504077, abs=1e-6)]


def test_weight_of_evidence_fails_on_one_class(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0)], "f string, y int")
    with pytest.raises(Exception, match="both label classes"):
        encoding.woe_table(df, ["f"], "y").collect()


def test_null_category_is_its_own_woe_bin(spark):
    rows = [(None, 1), (None, 0), ("a", 1), ("a", 0), ("a", 0)]
    df = spark.createDataFrame(rows, "f string, y int")
    woe = {r.category: r for r in encoding.woe_table(df, ["f"], "y").collect()}
    assert set(woe) == {None, "a"}
    assert (woe[None].events, woe[None].non_events) == (1, 1)


def test_metrics_by_hand(spark):
    labels = [1, 1, 0, 0, 1, 0]
    probs = [0.9, 0.5, 0.5, 0.2, 0.4, 0.7]
    df = spark.createDataFrame(list(zip(probs, labels)), "p double, label int")
    pred = df.select(scores.hard_label(F.col("p")).alias("prediction"), "label")
    m = metrics.classification_metrics(pred).first()
    assert m.accuracy == pytest.approx(0.5)
    assert m.precision == pytest.approx(0.5)
    assert m.recall == pytest.approx(1 / 3)
    assert m.f1_score == pytest.approx(0.4)
    auc = metrics.roc_auc(df, "p", "label").first()
    assert auc.roc_auc == pytest.approx(0.611111, abs=1e-6)
    assert (auc.positives, auc.negatives) == (3, 3)
    binned = metrics.binned_roc_auc(df, "p", "label").first()
    assert binned.roc_auc == pytest.approx(0.611111, rel=0.01)


def test_metrics_without_predicted_positives(spark):
    df = spark.createDataFrame([(0, 1), (0, 0)], "prediction int, label int")
    m = metrics.classification_metrics(df).first()
    assert (m.precision, m.f1_score, m.recall) == (0.0, 0.0, 0.0)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "p double, label int")
    assert metrics.roc_auc(df, "p", "label").first().roc_auc is None


def test_auc_matches_rank_formula_with_ties(spark):
    import random

    rng = random.Random(7)
    rows = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(2000)]
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    won = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    df = spark.createDataFrame(rows, "p double, label int")
    assert metrics.roc_auc(df, "p", "label").first().roc_auc == pytest.approx(won / (len(pos) * len(neg)))


def test_score_and_band(spark):
    cases = [
        (0.0, 850, "Low Risk"),
        (0.001, 849, "Low Risk"),
        (0.3, 685, "Low Risk"),
        (0.31, 679, "Medium Risk"),
        (0.6, 520, "Medium Risk"),
        (0.61, 514, "High Risk"),
        (0.999, 300, "High Risk"),
        (1.0, 300, "High Risk"),
        (None, None, None),
    ]
    df = spark.createDataFrame([(p,) for p, _, _ in cases], "p double")
    got = df.select(scores.credit_score(F.col("p")).alias("s"), scores.risk_band(F.col("p")).alias("b")).collect()
    for (p, s, b), row in zip(cases, got):
        assert (row.s, row.b) == (s, b), p


def test_category_codes_by_hand(spark):
    df = spark.createDataFrame([("b", 10), (None, 2), ("a", 9)], "s string, n int")
    codes = {(r.feature, r.category): r.code for r in encoding.category_codes(df, ["s", "n"]).collect()}
    assert codes == {("s", "a"): 0, ("s", "b"): 1, ("n", "2"): 0, ("n", "9"): 1, ("n", "10"): 2}
    enc = encoding.encode_codes(df, encoding.category_codes(df, ["s", "n"]), ["s", "n"])
    assert sorted((r.s, r.n) for r in enc.collect()) == sorted([(1, 2), (-1, 0), (0, 1)])


def test_codes_keep_case_and_spaces_distinct(spark):
    df = spark.createDataFrame([("airtime",), ("Airtime",), (" airtime",)], "s string")
    codes = {r.category: r.code for r in encoding.category_codes(df, ["s"]).collect()}
    assert codes == {" airtime": 0, "Airtime": 1, "airtime": 2}


def test_quartiles_and_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    s = profile.numeric_summary(df, ["x"]).first()
    assert (s.n, s.q25, s.q50, s.q75) == (4, 1.75, 2.5, 4.75)
    assert s.std == pytest.approx(4.082483, abs=1e-6)


def test_exact_quantiles_many_passes(spark, monkeypatch):
    from scorewright.operators import quantiles

    monkeypatch.setattr(quantiles, "FINAL_ROWS", 10)
    monkeypatch.setattr(quantiles, "BUCKETS", 4)
    values = [float(i * i % 977) for i in range(3000)] + [1e12, -1e12]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    s = profile.numeric_summary(df, ["x"]).first()
    srt = sorted(values)
    n = len(srt)

    def q(p):
        pos = (n - 1) * p
        lo = math.floor(pos)
        return srt[lo] + (srt[min(lo + 1, n - 1)] - srt[lo]) * (pos - lo)

    assert (s.q25, s.q50, s.q75) == (q(0.25), q(0.5), q(0.75))


def test_histogram_edges_and_closed_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (10.0,)], "x double")
    h = {r.bin: r for r in profile.histogram(df).collect()}
    assert len(h) == 50
    assert h[0].rows == 1 and h[5].rows == 1 and h[25].rows == 1 and h[49].rows == 1
    assert h[0].lower == 0.0 and h[49].upper == pytest.approx(10.0)
    const = profile.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double")).collect()
    assert min(r.lower for r in const) == 2.5 and sum(r.rows for r in const) == 2


def test_density_matches_direct_sum(spark):
    values = [1.0, 2.0, 2.0, 3.5, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.point: r for r in profile.kernel_density(df, "v").collect()}
    n = len(values)
    mean = sum(values) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = s * n ** (-0.2)
    for point in (0, 57, 199):
        x = 1.0 + point * 9.0 / 199
        exp = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert got[point].density == pytest.approx(exp, rel=1e-9)
    const = profile.kernel_density(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "v").collect()
    assert all(r.density is None for r in const)


def test_correlation_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    r = {(x.col_a, x.col_b): x.r for x in profile.correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "a")] == 1.0 and r[("b", "b")] is None and r[("a", "b")] is None


def test_category_codes_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(encoding, "RANK_ROWS_PER_PARTITION", 7)
    words = [f"w{i:03d}" for i in range(60)] + ["W", " w", "é"]
    rows = [(w, i % 13 * 10 - 40) for i, w in enumerate(words)] + [(None, None)]
    df = spark.createDataFrame(rows, "s string, n int")
    codes = {(r.feature, r.category): r.code for r in encoding.category_codes(df, ["s", "n"]).collect()}
    text = sorted(w for w in words)
    ints = sorted({n for _, n in rows if n is not None})
    expected = {("s", w): i for i, w in enumerate(text)}
    expected.update({("n", str(v)): i for i, v in enumerate(ints)})
    assert codes == expected


def test_correlations_of_an_empty_feed_have_all_pairs(spark):
    from scorewright.operators import profile

    variables = profile.correlation_variables(feed(spark, []))
    rows = profile.correlation_matrix(variables, profile.CORRELATION_VARIABLES).collect()
    assert len(rows) == 36 and all(r.r is None for r in rows)
