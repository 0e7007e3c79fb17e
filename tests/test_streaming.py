"""Streams equal their batch jobs, survive restarts and do not double count.

Tables are landed into a folder in row_seq chunks, one Parquet file per
chunk, the way a feed lands over time.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scorewright.plans import customer_jobs, profile_jobs, request_jobs
from scorewright.sources.schemas import RAW_TRANSACTIONS, SCORE_REQUESTS
from scorewright.sources.state import load_frozen_state
from scorewright.streaming import feed_stream, request_stream
from tests.oracle import assert_same, rows_of


def _land(table_path: str, landing: str, chunks: int, order: str, which: range) -> None:
    table = pq.read_table(table_path).sort_by(order)
    step = -(-table.num_rows // chunks)
    os.makedirs(landing, exist_ok=True)
    for i in which:
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"part-{i:04d}.parquet"))


def _source(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def _same(spark_df, expected_df):
    assert_same(spark_df, expected_df.toPandas(), rel=1e-9, abs_=1e-6)


def test_streamed_rfm_equals_batch_across_restart(spark, mid_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    raw = os.path.join(mid_dir, "raw_transactions.parquet")
    _land(raw, landing, 6, "row_seq", range(0, 3))
    feed_stream.start_customer_rfm(_source(spark, landing, RAW_TRANSACTIONS), out).awaitTermination()
    _land(raw, landing, 6, "row_seq", range(3, 6))
    feed_stream.start_customer_rfm(_source(spark, landing, RAW_TRANSACTIONS), out).awaitTermination()
    feed_stream.start_customer_rfm(_source(spark, landing, RAW_TRANSACTIONS), out).awaitTermination()
    _same(feed_stream.customer_rfm_view(spark, out), customer_jobs.customer_rfm(spark, mid_dir))


def test_streamed_daily_volume_updates_late_days(spark, mid_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    raw = os.path.join(mid_dir, "raw_transactions.parquet")
    _land(raw, landing, 5, "row_seq", range(0, 5))
    feed_stream.start_daily_volume(_source(spark, landing, RAW_TRANSACTIONS), out).awaitTermination()
    batches = spark.read.parquet(os.path.join(out, "daily_volume"))
    assert batches.select("batch_id").distinct().count() == 5
    assert batches.groupBy("event_date").count().where("count > 1").count() > 0
    _same(feed_stream.daily_volume_view(spark, out), profile_jobs.daily_volume(spark, mid_dir))


def test_request_stream_equals_batch_and_scores_retries_once(spark, mid_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    reqs = os.path.join(mid_dir, "score_requests.parquet")
    state = load_frozen_state(spark, mid_dir, weights=True)
    _land(reqs, landing, 4, "received_at", range(0, 2))
    request_stream.start_request_scoring(_source(spark, landing, SCORE_REQUESTS), state, out).awaitTermination()
    _land(reqs, landing, 4, "received_at", range(2, 4))
    request_stream.start_request_scoring(_source(spark, landing, SCORE_REQUESTS), state, out).awaitTermination()
    # A late copy of every request lands again; none may be scored twice.
    pq.write_table(pq.read_table(reqs), os.path.join(landing, "part-replay.parquet"))
    request_stream.start_request_scoring(_source(spark, landing, SCORE_REQUESTS), state, out).awaitTermination()
    streamed = request_stream.scores_view(spark, out)
    batch = request_jobs.score_requests_batch(spark, mid_dir)
    _same(streamed, batch)
    rejected = request_stream.rejects_view(spark, out)
    checked = request_jobs.validate_requests(spark, mid_dir)
    assert rejected.count() == checked.where(~F.col("valid")).count()
    assert sorted(rows_of(rejected.select("request_id", "reason").toPandas())) == sorted(
        rows_of(checked.where(~F.col("valid")).select("request_id", "reason").toPandas())
    )


def test_stream_scores_with_a_registered_model(spark, small_dir, scratch_dir):
    from scorewright.plans import request_jobs, training_jobs
    from scorewright.sources.tables import stream_table

    batch = request_jobs.score_requests_with_model(spark, small_dir).drop("model_version")
    model = training_jobs.load_registered(spark, small_dir, 1)
    source = stream_table(spark, small_dir, "score_requests")
    request_stream.start_request_scoring(source, model, scratch_dir).awaitTermination()
    streamed = {(r[0], r[1]): r[2] for r in request_stream.scores_view(spark, scratch_dir).collect()}
    expected = {(r[0], r[1]): r[2] for r in batch.collect()}
    assert streamed.keys() == expected.keys()
    assert all(abs(streamed[k] - p) < 1e-9 for k, p in expected.items())
