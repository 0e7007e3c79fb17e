"""Streaming aggregates of the payment feed as it lands.

The feed is read as a file stream with its declared schema and cleaned with
the same expressions as the batch jobs. Aggregations run in update mode with
no watermark: lines may land weeks late and none may be dropped, and the
state (one row per customer, or per day) is what the results need anyway.
On a cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so per-customer state lives off the JVM heap.

Each micro-batch's changed keys go to an idempotent batch folder (see
:mod:`scorewright.streaming.sinks`); the checkpoint folder records offsets
and state, so a restart resumes where it stopped without losing or
recounting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorewright import workspace
from scorewright.functions import times
from scorewright.operators import cleaning
from scorewright.sources.tables import stream_table
from scorewright.streaming import sinks

RFM_STATE = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("latest_micros", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)

DAILY_STATE = T.StructType(
    [T.StructField("event_date", T.DateType()), T.StructField("transactions", T.LongType())]
)


def _start(agg: DataFrame, key: str, out_dir: str, name: str, available_now: bool) -> StreamingQuery:
    root = f"{out_dir}/{name}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, root, batch_id)
        sinks.merge_batches(batch.sparkSession, root, batch_id, batch.schema, [key])

    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint_{name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_customer_rfm(feed: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-customer latest event, line count and total value up to date."""
    clean = cleaning.clean_rows(feed)
    agg = clean.groupBy("customer_id").agg(
        F.max(F.unix_micros("transaction_start_time")).alias("latest_micros"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("value").alias("monetary"),
    )
    return _start(agg, "customer_id", out_dir, "customer_rfm", available_now)


def customer_rfm_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """customer_id, recency, frequency, monetary from the streamed state so far."""
    state = sinks.latest_per_key(spark, f"{out_dir}/customer_rfm", RFM_STATE, ["customer_id"])
    snapshot = state.agg(F.max("latest_micros")).scalar() + F.lit(times.MICROS_PER_DAY)
    return state.select(
        "customer_id",
        times.whole_days_between(snapshot, F.col("latest_micros")).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
    )


def start_daily_volume(feed: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-day line counts up to date; late lines update their past day."""
    ts = F.col("ts")
    parsed = feed.select(times.parse_event_time(F.col("transaction_start_time")).alias("ts")).where(
        ts.isNotNull()
    )
    agg = parsed.groupBy(times.utc_date(ts).alias("event_date")).agg(F.count(F.lit(1)).alias("transactions"))
    return _start(agg, "event_date", out_dir, "daily_volume", available_now)


def daily_volume_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, f"{out_dir}/daily_volume", DAILY_STATE, ["event_date"])


def streaming_customer_rfm(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed once through to the end and return the customer RFM.

    ``files_per_batch`` bounds a micro-batch; by default it takes all files that are there.
    """
    out = workspace.run_dir(spark, "streaming_customer_rfm")
    start_customer_rfm(stream_table(spark, data_dir, "raw_transactions", files_per_batch), out).awaitTermination()
    return customer_rfm_view(spark, out)


def streaming_daily_volume(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    out = workspace.run_dir(spark, "streaming_daily_volume")
    start_daily_volume(stream_table(spark, data_dir, "raw_transactions", files_per_batch), out).awaitTermination()
    return daily_volume_view(spark, out)
