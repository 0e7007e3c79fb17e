"""Reproducible stratified splits and folds without a per-class task.

Each row gets a seeded 64-bit hash of its key; ordering by that hash within a
class is a uniformly random order that depends only on the key and the seed,
not on partitioning. The exact rank of every row within its class is
computed without sending a class to one task: rows are bucketed by the top
bits of the hash, bucket counts (a table of at most 2^BUCKET_BITS rows per
class) give each bucket's offset, and a window ranks rows inside their
bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def seeded_hash(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def class_ranks(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Adds ``class_rank`` (0-based, random order within label) and ``class_size``."""
    h = seeded_hash(F.col(key), seed)
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS))
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    per_class = Window.partitionBy(label).orderBy("_b")
    offsets = counts.select(
        label,
        "_b",
        F.coalesce(
            F.sum("_n").over(per_class.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(label)).alias("class_size"),
    )
    inside = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (
        hashed.join(F.broadcast(offsets), [label, "_b"])
        .withColumn("class_rank", F.col("_offset") + F.row_number().over(inside) - 1)
        .drop("_h", "_b", "_offset")
    )


def test_size(n: Column, share: float) -> Column:
    return F.ceil(n * F.lit(share)).cast("long")


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly ceil(test_share * n) of each class are 'test'."""
    ranked = class_ranks(df, key, label, seed)
    n_test = test_size(F.col("class_size"), test_share)
    return ranked.withColumn(
        "split", F.when(F.col("class_rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
    ).withColumn("_n_test", n_test)


def stratified_folds(split: DataFrame, folds: int = 3) -> DataFrame:
    """Train rows of :func:`stratified_split` with ``fold``; sizes per class differ by at most one."""
    return split.where(F.col("split") == "train").withColumn(
        "fold", F.pmod(F.col("class_rank") - F.col("_n_test"), F.lit(folds)).cast("int")
    )
