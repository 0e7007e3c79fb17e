"""Spreading small inputs before heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer splits.

    A table stored as one small file is read by one task; per-row work that
    is expensive (such as parsing and checking JSON bodies) would then run on
    one core. Large inputs already have at least as many splits as cores and
    are returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
