"""Merged stream batches hold what the batches hold, in few folders."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from scorewright.streaming import sinks

SCHEMA = T.StructType([T.StructField("day", T.LongType()), T.StructField("n", T.LongType())])


def rows(spark, batch: int):
    return spark.createDataFrame([(batch % 3, batch), (100 + batch, batch)], SCHEMA)


def folders(df) -> set[str]:
    return {path.rsplit("/", 1)[0] for path in df.inputFiles()}


@pytest.mark.parametrize("keys", [None, ["day"]])
def test_merged_batches(spark, scratch_dir, monkeypatch, keys):
    monkeypatch.setattr(sinks, "MERGE_WIDTH", 3)
    root = f"{scratch_dir}/log"
    assert sinks.read_batches(spark, root, SCHEMA).count() == 0
    missing = {4, 9, 10, 11}  # batches without any output
    for batch in range(20):
        if batch not in missing:
            sinks.write_batch(rows(spark, batch).coalesce(1), root, batch)
        sinks.merge_batches(spark, root, batch, SCHEMA, keys)
    written = [b for b in range(20) if b not in missing]
    log = sinks.read_batches(spark, root, SCHEMA)
    # 0 to 8 and 9 to 17 on the second level, and two batches.
    assert len(folders(log)) == 4
    if keys is None:
        found = sorted((r.day, r.n, r.batch_id) for r in log.collect())
        assert found == sorted((d, b, b) for b in written for d in (b % 3, 100 + b))
    latest = {r.day: r.n for r in sinks.latest_per_key(spark, root, SCHEMA, ["day"]).collect()}
    assert latest == {b % 3: b for b in written} | {100 + b: b for b in written}


def test_batch_that_runs_again_and_unfinished_merge(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_WIDTH", 2)
    root = f"{scratch_dir}/log"
    for batch in (0, 1, 1):
        sinks.write_batch(rows(spark, batch), root, batch)
        sinks.merge_batches(spark, root, batch, SCHEMA)
    assert sinks.read_batches(spark, root, SCHEMA).count() == 4
    # A second merge that stopped before its end: a folder without the mark of success.
    for batch in (2, 3):
        sinks.write_batch(rows(spark, batch), root, batch)
    rows(spark, 2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}_merged/level=1/part=1"
    )
    assert sinks.read_batches(spark, root, SCHEMA).count() == 8
