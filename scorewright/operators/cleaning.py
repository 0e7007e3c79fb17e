"""Cleaning the landed payment feed.

A feed line is usable for customer features when it has a customer, an event
time that parses and an amount (NaN counts as missing). ``value`` is always
recomputed as ``abs(amount)``; the feed's own value is not trusted. Repeated
lines are kept: each landed line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numeric import nan_to_null
from scorewright.functions.times import parse_event_time, time_status
from scorewright.sources.schemas import RAW_COLUMNS

# Why a feed line is left out of the clean table, checked in this order.
DROP_REASONS = ["missing_customer", "null_time", "unparseable_time", "missing_amount"]


def with_event_time(raw: DataFrame) -> DataFrame:
    """Adds ``event_time`` (UTC instant) and ``time_status`` to raw feed rows."""
    parsed = parse_event_time(F.col("transaction_start_time"))
    return raw.withColumn("event_time", parsed).withColumn(
        "time_status", time_status(F.col("transaction_start_time"), F.col("event_time"))
    )


def with_outcome(raw: DataFrame) -> DataFrame:
    """Raw rows with ``event_time`` and ``drop_reason`` (null for a clean row)."""
    df = with_event_time(raw)
    amount = nan_to_null(F.col("amount"))
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit(DROP_REASONS[0]))
        .when(F.col("time_status") == "null", F.lit(DROP_REASONS[1]))
        .when(F.col("time_status") == "unparseable", F.lit(DROP_REASONS[2]))
        .when(amount.isNull(), F.lit(DROP_REASONS[3]))
    )
    return df.withColumn("drop_reason", reason)


def clean_rows(raw: DataFrame) -> DataFrame:
    """The clean feed: feed columns, time as a UTC timestamp, value = |amount|.

    The filter uses only column expressions, so it runs inside the scan's
    whole-stage-codegen span and the column list prunes the Parquet read.
    """
    parsed = parse_event_time(F.col("transaction_start_time"))
    amount = nan_to_null(F.col("amount"))
    cols = []
    for name in RAW_COLUMNS:
        if name == "transaction_start_time":
            cols.append(parsed.alias(name))
        elif name == "value":
            cols.append(F.abs(amount).alias(name))
        elif name == "amount":
            cols.append(amount.alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols).where(
        F.col("customer_id").isNotNull()
        & F.col("transaction_start_time").isNotNull()
        & F.col("amount").isNotNull()
    )


def clean_from_outcome(outcome: DataFrame) -> DataFrame:
    """Clean rows in feed layout from rows annotated by :func:`with_outcome`."""
    cols = []
    for name in RAW_COLUMNS:
        if name == "transaction_start_time":
            cols.append(F.col("event_time").alias(name))
        elif name == "value":
            cols.append(F.abs(F.col("amount")).alias(name))
        else:
            cols.append(F.col(name))
    return outcome.where(F.col("drop_reason").isNull()).select(*cols)
