"""Joins against small lookup tables and skew-safe per-key attachment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000
# ... and at most this many bytes of values.
BROADCAST_MAX_BYTES = 256 << 20
# A key is hot when it holds more than this share of all rows.
HOT_KEY_SHARE = 1e-4
# Number of salt buckets a hot key is spread over.
SALT_BUCKETS = 64


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether a lookup table is within both bounds; reads at most ``max_rows + 1`` rows of it."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in small.dtypes if kind == "string"]
    width = F.lit(8 * len(small.columns)).cast("long")
    for text in texts:
        width = width + text
    size = small.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(width).alias("bytes")).first()
    return size.rows <= max_rows and (size.bytes or 0) <= max_bytes


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when its rows and bytes are within bounds.

    Beyond them the hint is left off and Spark plans a shuffle join instead.
    """
    return F.broadcast(small) if fits_broadcast(small, max_rows) else small


def attach_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    weight_col: str,
    salt_col: str,
    hot_share: float = HOT_KEY_SHARE,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Left-join a one-row-per-key table onto many rows, splitting hot keys.

    A key whose ``weight_col`` (its row count) exceeds ``hot_share`` of the
    total is hot. There are at most ``1 / hot_share`` hot keys, so their list
    is broadcast. Rows of a hot key get a salt from ``salt_col`` and the hot
    keys' per-key rows are repeated once per salt, so one customer holding a
    third of the feed is joined by ``buckets`` tasks instead of one.
    """
    total = per_key.agg(F.sum(weight_col)).scalar()
    is_hot = F.col(weight_col) > total * F.lit(hot_share)
    hot_keys = per_key.where(is_hot).select(F.col(key).alias("_hot_key"), F.lit(True).alias("_hot"))
    salted_rows = (
        rows.join(F.broadcast(hot_keys), F.col(key) == F.col("_hot_key"), "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))).otherwise(
                F.lit(0)
            ),
        )
        .drop("_hot_key", "_hot")
    )
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_keys = per_key.select("*", F.explode(salts).alias("_salt")).withColumn(
        "_salt", F.col("_salt").cast("long")
    )
    joined = salted_rows.join(salted_keys, [key, "_salt"], "left")
    return joined.drop("_salt")
