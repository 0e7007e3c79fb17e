"""Scoring requests as they arrive, with rejects kept in their own sink.

The request table is read as a file stream with its declared schema. A
streaming ``dropDuplicates`` on ``request_id`` keeps the first arrival of
each request, so a retry is scored once. Each micro-batch is validated,
written (rejects to their own sink), and its valid requests are scored with
the frozen state loaded once before the stream starts. Sinks are idempotent
per batch id and the checkpoint holds offsets and the dedup state, so a
restart neither loses nor repeats requests.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorewright import workspace
from scorewright.operators import requests
from scorewright.plans import request_jobs
from scorewright.plans.training_jobs import RegisteredModel
from scorewright.sources.schemas import SCORE_REQUESTS
from scorewright.sources.state import FrozenState, load_frozen_state
from scorewright.sources.tables import stream_table
from scorewright.streaming import sinks

SCORES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("risk_probability", T.DoubleType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("risk_category", T.StringType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def score_batch(batch: DataFrame, scorer: FrozenState | RegisteredModel, out_dir: str, batch_id: int) -> None:
    """Validate the requests that are new in one micro-batch, write its rejects and its scores.

    The batch names new requests and the files they came in. The files are read
    here, so bodies are checked in the tasks that read them and never shuffled.
    """
    spark = batch.sparkSession
    new = workspace.write_and_read(batch, sinks.batch_path(f"{out_dir}/requests", batch_id))
    files = [unquote(r.file_path) for r in new.select("file_path").distinct().collect()]
    if not files:
        return
    score = request_jobs.score_with_model if isinstance(scorer, RegisteredModel) else request_jobs.score_checked
    arrivals = spark.read.schema(SCORE_REQUESTS).parquet(*files)
    checked_path = sinks.batch_path(f"{out_dir}/checked", batch_id)
    checked = workspace.write_and_read(requests.validate(requests.with_copy_id(arrivals)), checked_path, ["valid"])
    for rows, name in ((requests.quarantine(checked), "rejected"), (score(checked, scorer), "scores")):
        sinks.write_batch(rows.join(new.select("request_id"), "request_id", "left_semi"), f"{out_dir}/{name}", batch_id)


def start_request_scoring(
    source: DataFrame, scorer: FrozenState | RegisteredModel, out_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Score the requests of a file stream as they arrive, with frozen weights or with a registered model.

    Only request ids and file names pass the check for repeated requests.
    """
    arrived = source.select("request_id", "_metadata.file_path").dropDuplicates(["request_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        score_batch(batch, scorer, out_dir, batch_id)
        sinks.merge_batches(batch.sparkSession, f"{out_dir}/scores", batch_id, SCORES)

    writer = arrived.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scores_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/scores", SCORES).drop("batch_id")


def rejects_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/rejected", REJECTS).drop("batch_id")


def score_request_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the request table through to the end; return all scores."""
    state = load_frozen_state(spark, data_dir, weights=True)
    out = workspace.run_dir(spark, "score_request_stream")
    source = stream_table(spark, data_dir, "score_requests", files_per_batch)
    start_request_scoring(source, state, out).awaitTermination()
    return scores_view(spark, out)
