"""Per-customer rollup of clean transactions.

One ``groupBy`` computes, in a single shuffle with map-side partial
aggregation, everything the customer features need: recency inputs, counts,
sums, mean and sample deviation of amounts, and the last-landed row. The
heavy aggregator customer is collapsed on the map side, so no task receives
its raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions import times

KEY = "customer_id"


def customer_rollup(
    clean: DataFrame,
    keys: Sequence[str] = (KEY,),
    order_col: str = "row_seq",
    keep: Sequence[str] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per key group of clean rows.

    ``kept`` is the row with the highest ``order_col`` (the last landed, not
    the latest in time), with the columns ``keep`` or else all; only these are
    read and shuffled. ``latest_micros`` is the latest event instant. ``extra``
    are further aggregates to take in the same pass.
    """
    keys = list(keys)
    kept_cols = [c for c in clean.columns if c not in keys and (keep is None or c in keep)]
    amount = F.col("amount")
    return clean.groupBy(*keys).agg(
        F.max_by(F.struct(*kept_cols), F.col(order_col)).alias("kept"),
        F.max(F.unix_micros(F.col("transaction_start_time"))).alias("latest_micros"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.abs(amount)).alias("monetary"),
        F.sum(amount).alias("total_amount"),
        F.avg(amount).alias("average_amount"),
        F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("std_amount"),
        *extra,
    )


def snapshot_micros(clean: DataFrame) -> Column:
    """Latest clean event instant plus exactly 24 hours, as a scalar subquery.

    Taken from the clean rows, not from the rollup, so the subquery is a light
    global max over the scan (partial max per task) and adds no shuffle.
    """
    latest = clean.agg(F.max(F.unix_micros(F.col("transaction_start_time"))).alias("m")).scalar()
    return latest + F.lit(times.MICROS_PER_DAY)


def rfm(rollup: DataFrame, snapshot: Column, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Recency (whole days before the snapshot), frequency and monetary value."""
    return rollup.select(
        *keys,
        times.whole_days_between(snapshot, F.col("latest_micros")).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary"),
    )


def amount_stats(rollup: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    return rollup.select(
        *keys,
        "total_amount",
        "average_amount",
        F.col("frequency").cast("long").alias("transaction_count"),
        "std_amount",
    )


def kept_rows(rollup: DataFrame, columns: Sequence[str], keys: Sequence[str] = (KEY,)) -> DataFrame:
    """The kept row of each group in the given column order."""
    keys = list(keys)
    return rollup.select(
        *[F.col(c) if c in keys else F.col(f"kept.{c}").alias(c) for c in columns]
    )


def kept_time_parts(prefix: str = "kept.") -> list[Column]:
    ts = F.col(f"{prefix}transaction_start_time")
    return [
        times.utc_hour(ts).alias("transaction_hour"),
        times.utc_day(ts).alias("transaction_day"),
        times.utc_month(ts).alias("transaction_month"),
        times.utc_year(ts).alias("transaction_year"),
    ]


def last_vs_latest(rollup: DataFrame) -> DataFrame:
    """Customers whose last-landed row is not their latest by event time."""
    kept_micros = F.unix_micros(F.col("kept.transaction_start_time"))
    return rollup.where(kept_micros < F.col("latest_micros")).select(
        KEY,
        F.col("kept.row_seq").alias("kept_row_seq"),
        F.col("kept.transaction_start_time").alias("kept_time"),
        F.timestamp_micros(F.col("latest_micros")).alias("latest_time"),
        times.whole_seconds_between(F.col("latest_micros"), kept_micros).alias("lag_seconds"),
    )


def time_features(clean: DataFrame) -> DataFrame:
    ts = F.col("transaction_start_time")
    return clean.select(
        "row_seq",
        times.utc_hour(ts).alias("transaction_hour"),
        times.utc_day(ts).alias("transaction_day"),
        times.utc_month(ts).alias("transaction_month"),
        times.utc_year(ts).alias("transaction_year"),
    )
