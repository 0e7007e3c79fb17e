"""Builders for small feed rows written by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scorewright.sources.schemas import RAW_TRANSACTIONS

LOADED = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def feed_row(row_seq, customer, time_text, amount, value=None, **extra):
    base = {
        "row_seq": row_seq,
        "transaction_id": f"TX{row_seq:012d}",
        "batch_id": "BT1",
        "account_id": "AC1",
        "subscription_id": "SB1",
        "customer_id": customer,
        "currency_code": "TZS",
        "country_code": 255,
        "provider_id": 1,
        "product_id": "PR001",
        "product_category": "airtime",
        "channel_id": 1,
        "amount": amount,
        "value": value,
        "transaction_start_time": time_text,
        "pricing_strategy": 2,
        "fraud_result": 0,
        "loaded_at": LOADED,
    }
    base.update(extra)
    return tuple(base[f.name] for f in RAW_TRANSACTIONS.fields)


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)
