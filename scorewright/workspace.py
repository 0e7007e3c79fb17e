"""Where jobs write their tables: a shared folder named by the cluster.

Jobs write state tables, quarantines and results under the folder that the
session names in ``spark.checkpoint.dir`` (the shared, fault-tolerant storage
that checkpoints also use). Each job run takes its own fresh sub-folder, so
runs never overwrite each other. Only on a ``local`` master with no folder
configured does the library choose a temporary one, as tests do.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one on local masters."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF, None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set; name a shared folder for job output and checkpoints"
        )
    local = tempfile.mkdtemp(prefix="scorewright-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CONF, local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return "/".join([shared_dir(spark), "scorewright", job, f"{stamp}-{uuid.uuid4().hex[:8]}"])


def table_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared folder (for append-only tables)."""
    return "/".join([shared_dir(spark), "scorewright", *parts])


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Reading back cuts the lineage: later steps start from the written table
    and a lost executor never forces the upstream stages to run again.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

