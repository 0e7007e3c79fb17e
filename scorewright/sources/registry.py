"""Training runs and registered versions of one model, kept in a shared folder.

``runs/run_id=...`` holds a record of every training run, with the data it was
trained on. ``versions/version=N`` names the run that became version N. Nothing
is ever rewritten, so a version stays what it was however the feed grows.

A version number is claimed by renaming a prepared folder to ``version=N``. Only
one of several runs at the same time can succeed; the others find the number
taken, see whose it is, and try the next. This needs a file system that renames
folders in one step, as HDFS and local disks do; object stores without it need
one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.tables import file_system

RUN_SCHEMA = (
    "run_order int, recorded_at timestamp, model string, params string, trained_on string, accuracy double, "
    "precision double, recall double, f1_score double, roc_auc double, model_path string, state_path string"
)
VERSION_SCHEMA = "registered_run string, version int"


class ModelRegistry:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = file_system(spark, folder)

    def _path(self, *parts: str):
        return self._spark._jvm.org.apache.hadoop.fs.Path("/".join([self._folder, *parts]))

    def _read(self, schema: str, *parts: str) -> DataFrame:
        """The record files directly in the folders of a pattern; an empty table when there are none yet."""
        files = "/".join([self._folder, *parts, "part-*"])
        if not self._files.globStatus(self._path(*parts, "part-*")):
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).option("basePath", f"{self._folder}/{parts[0]}").parquet(files)

    def runs(self) -> DataFrame:
        return self._read(f"{RUN_SCHEMA}, run_id string", "runs", "run_id=*")

    def record(self, runs: list[dict]) -> list[str]:
        """Keep a record of each run, in order; returns their ids."""
        ids = []
        for order, run in enumerate(runs):
            ids.append(uuid.uuid4().hex)
            columns = [c.split()[0] for c in RUN_SCHEMA.split(", ")]
            row = self._spark.createDataFrame([tuple({**run, "run_order": order}.get(c) for c in columns)], RUN_SCHEMA)
            row = row.withColumn("recorded_at", F.current_timestamp())
            row.coalesce(1).write.parquet(f"{self._folder}/runs/run_id={ids[-1]}")
        return ids

    def versions(self) -> DataFrame:
        """Registered runs with their ``version``."""
        versions = self._read(VERSION_SCHEMA, "versions", "version=*")
        return versions.join(self.runs(), F.col("registered_run") == F.col("run_id")).drop("registered_run")

    def register(self, run_id: str) -> int:
        """Give a run the next free version number, or return the one it has."""
        holders = {r.version: r.registered_run for r in self._read(VERSION_SCHEMA, "versions", "version=*").collect()}
        claim = f"claim-{uuid.uuid4().hex}"
        record = self._spark.createDataFrame([(run_id,)], "registered_run string")
        record.coalesce(1).write.parquet(f"{self._folder}/claims/{claim}")
        self._files.mkdirs(self._path("versions"))
        version = 1
        while True:
            number = f"version={version}"
            if version not in holders and not self._files.exists(self._path("versions", number)):
                self._files.rename(self._path("claims", claim), self._path("versions", number))
                # A folder that was there first takes the claim in instead of giving way.
                if not self._files.exists(self._path("versions", number, claim)):
                    return version
                self._files.rename(self._path("versions", number, claim), self._path("claims", claim))
            holder = holders.get(version) or self._read(VERSION_SCHEMA, "versions", number).first().registered_run
            if holder == run_id:
                self._files.delete(self._path("claims", claim), True)
                return version
            version += 1

    def promote(self, threshold: float) -> None:
        """Register every run whose ROC AUC exceeds ``threshold`` and that has no version, in run order."""
        known = self.versions().select("run_id")
        good = self.runs().where(F.col("roc_auc") > threshold).join(known, "run_id", "left_anti")
        for run in good.orderBy("recorded_at", "run_order", "run_id").select("run_id").collect():
            self.register(run.run_id)

    def version(self, number: int | None = None) -> Row | None:
        """The record of a version, or of the one with the highest ROC AUC."""
        versions = self.versions()
        if number is not None:
            versions = versions.where(F.col("version") == number)
        return versions.orderBy(F.desc("roc_auc"), F.desc("version")).first()
