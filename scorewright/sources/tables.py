"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``NAME.parquet``.
Every reader applies the declared schema from :mod:`scorewright.sources.schemas`.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, for folders on any storage that Spark can reach."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    return file_system(spark, path).exists(spark._jvm.org.apache.hadoop.fs.Path(path))


def table_id(spark: SparkSession, data_dir: str, name: str) -> str:
    """A short name for a growing table: its path and the least of its rows by their first two columns.

    Rows that are added behind it do not change the name; another table at the same path does.
    """
    rows = read_table(spark, data_dir, name)
    row = rows.agg(F.min(F.struct(*rows.columns[:2]))).first()
    return hashlib.sha1(repr((table_path(data_dir, name), row[0])).encode()).hexdigest()[:12]


def table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``path``, ``modificationTime`` and ``length`` of a table's files; none of them is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
    return files.select("path", "modificationTime", "length")


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def _is_directory(spark: SparkSession, path: str) -> bool:
    return file_system(spark, path).getFileStatus(spark._jvm.org.apache.hadoop.fs.Path(path)).isDirectory()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a file stream with its declared schema.

    A table stored as a folder of Parquet files is streamed file by file as
    files land in it; a table stored as one file is streamed from its parent
    folder with a filter on the file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
