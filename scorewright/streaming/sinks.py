"""Idempotent micro-batch sinks on plain Parquet.

``foreachBatch`` is at-least-once: after a failure the last micro-batch runs
again with the same batch id. Every sink here writes batch ``N`` to its own
folder ``batch_id=N`` with overwrite, so a replay replaces the batch instead
of adding to it. A keyed table built from update-mode output keeps, per key,
the row of the highest batch id.

Batches are merged as they come in: every ``MERGE_WIDTH`` batches into one
folder, as many of those into a larger one, and so on. A reader takes the
largest merged folders there are and the few batches behind them, so what it
opens hardly grows with the number of batches. Each row is merged once a level.
Batches stay where they are, for a reader that has already listed them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.sources.tables import file_system, folder_exists

# Batches, or merged folders of one level, that go into one folder of the next.
MERGE_WIDTH = 16


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def _merged_path(root: str, level: int, number: int) -> str:
    """Folder of the batches from ``number * MERGE_WIDTH ** level`` on, beside the batches themselves."""
    return f"{root}_merged/level={level}/part={number}"


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbers N of the sub-folders NAME=N."""
    if not folder_exists(spark, folder):
        return []
    found = file_system(spark, folder).listStatus(spark._jvm.org.apache.hadoop.fs.Path(folder))
    return sorted(int(f.getPath().getName().split("=")[1]) for f in found if "=" in f.getPath().getName())


def _folders(
    spark: SparkSession, root: str, batches: list[int], levels: Sequence[int]
) -> tuple[list[str], list[str]]:
    """The fewest merged and single folders that hold ``batches``, with merged ones of ``levels`` only."""
    known = {level: set(_numbers(spark, f"{root}_merged/level={level}")) for level in levels}
    merged, single = [], []
    covered = 0
    for batch in batches:
        if batch < covered:
            continue
        for level in sorted(levels, reverse=True):
            width = MERGE_WIDTH**level
            number = batch // width
            path = _merged_path(root, level, number)
            if number * width >= covered and number in known[level] and folder_exists(spark, f"{path}/_SUCCESS"):
                merged.append(path)
                covered = (number + 1) * width
                break
        else:
            single.append(batch_path(root, batch))
            covered = batch + 1
    return merged, single


def _read(spark: SparkSession, root: str, merged: list[str], single: list[str], schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    tables = []
    if merged:
        tables.append(spark.read.schema(full).parquet(*merged))
    if single:
        tables.append(spark.read.schema(full).option("basePath", root).parquet(*single))
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], full)


def _newest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the highest batch id per key, with that id."""
    values = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(*keys, "v.*")


def merge_batches(
    spark: SparkSession, root: str, batch_id: int, schema: T.StructType, keys: Sequence[str] | None = None
) -> None:
    """Merge the batches up to ``batch_id`` on every level that it completes.

    With ``keys``, only the newest row of each key is kept. A batch that runs
    again after a failure replaces what it merged; until a merged folder is
    complete, readers use the folders it is made of.
    """
    level = 1
    while (batch_id + 1) % MERGE_WIDTH**level == 0:
        width = MERGE_WIDTH**level
        number = batch_id // width
        batches = [b for b in _numbers(spark, root) if number * width <= b <= batch_id]
        if batches:
            rows = _read(spark, root, *_folders(spark, root, batches, range(1, level)), schema)
            rows = _newest(rows, keys) if keys else rows.hint("rebalance")
            rows.write.mode("overwrite").parquet(_merged_path(root, level, number))
        level += 1


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows under ``root`` with ``batch_id``; of a keyed log at least the newest of each key."""
    levels = _numbers(spark, f"{root}_merged")
    return _read(spark, root, *_folders(spark, root, _numbers(spark, root), levels), schema)


def latest_per_key(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row per key over all batches of an update-mode log."""
    return _newest(read_batches(spark, root, schema), keys).select(*schema.names)
