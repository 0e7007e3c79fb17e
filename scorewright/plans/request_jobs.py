"""Batch jobs over the table of scoring requests.

Every arrival is validated and flattened in the map task that reads it; the
large bodies are never shuffled. A (request copy, customer) rollup has all
its elements in one input row, so its aggregation collapses on the map side,
and retried copies are reduced to one result per request only at the end,
on small rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scorewright import workspace
from scorewright.functions import times
from scorewright.operators import features, partitioning, requests
from scorewright.plans.training_jobs import RegisteredModel, ensure_registered, load_registered
from scorewright.sources.schemas import MODEL_FEATURES, SCORE_REQUESTS
from scorewright.sources.state import FrozenState, load_frozen_state
from scorewright.sources.tables import folder_exists, score_requests, table_files, table_path

KEYS = ["request_id", "customer_id"]
SCORES = ["risk_probability", "credit_score", "risk_category"]


def check_arrivals(arrivals: DataFrame) -> DataFrame:
    """Every arrival with its validation result and typed elements."""
    return requests.validate(partitioning.spread(requests.with_copy_id(arrivals)))


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_arrivals(score_requests(spark, data_dir))


def validation_result(checked: DataFrame) -> DataFrame:
    return requests.outcomes(checked).select("request_id", "received_at", "valid", "reason", "n_transactions")


def write_checked(checked: DataFrame, path: str) -> DataFrame:
    """Write validated arrivals partitioned by ``valid``; read them back."""
    return workspace.write_and_read(checked, path, ["valid"])


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid / rejected per distinct request; rejects written to a quarantine table."""
    out = workspace.run_dir(spark, "validate_requests")
    checked = write_checked(checked_requests(spark, data_dir).drop("transactions"), f"{out}/requests_checked")
    requests.quarantine(checked).write.mode("overwrite").parquet(f"{out}/quarantine")
    return validation_result(checked)


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed element rows of each valid request, once per request_id."""
    flat = requests.flatten(checked_requests(spark, data_dir))
    return flat.dropDuplicates(["request_id", "position"])


COPY_GROUP = ["request_id", "copy_id", "customer_id"]


def copy_features(checked: DataFrame, state: FrozenState) -> DataFrame:
    """Model features per (request copy, customer), from that copy's own elements."""
    flat = requests.flatten(checked, keep=("request_id", "copy_id"))
    return features.apply_feature_state(requests.as_clean_rows(flat), state, keys=COPY_GROUP, order_col="position")


def request_features(checked: DataFrame, state: FrozenState) -> DataFrame:
    """Model features per (request, customer), one row per pair."""
    return requests.one_per_request(copy_features(checked, state), KEYS, MODEL_FEATURES)


def score_checked(checked: DataFrame, state: FrozenState) -> DataFrame:
    """Scores per (request, customer) from validated arrivals, one row per pair."""
    scored = features.score(copy_features(checked, state), state.weights, COPY_GROUP)
    return requests.one_per_request(scored, KEYS, SCORES)


def score_requests_batch(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Score stored requests in one run; rejected requests go to their own table.

    The scores go to ``path``, which they replace, or else to a new run folder.
    """
    state = load_frozen_state(spark, data_dir, weights=True)
    out = workspace.run_dir(spark, "score_requests_batch")
    checked = write_checked(checked_requests(spark, data_dir), f"{out}/requests_checked")
    requests.quarantine(checked).write.mode("overwrite").parquet(f"{out}/rejected")
    return workspace.write_and_read(score_checked(checked, state), path or f"{out}/scores")


def score_with_model(checked: DataFrame, registered: RegisteredModel) -> DataFrame:
    """Scores per (request, customer) from a registered model and the feature state saved with it."""
    scored = registered.score(copy_features(checked, registered.state), COPY_GROUP)
    return requests.one_per_request(scored, KEYS, SCORES)


def score_requests_with_model(
    spark: SparkSession, data_dir: str, version: int = 1, path: str | None = None
) -> DataFrame:
    """Score every valid request with one pinned version of the registered model.

    Models are trained and registered first when the feed has none; a version
    that is not registered is an error. The scores go to ``path``, which they
    replace, or else to a new run folder.
    """
    ensure_registered(spark, data_dir)
    registered = load_registered(spark, data_dir, version)
    scored = score_with_model(checked_requests(spark, data_dir), registered)
    scored = scored.select(*KEYS, F.lit(registered.version).alias("model_version"), *SCORES)
    path = path or f"{workspace.run_dir(spark, 'score_requests_with_model')}/scores"
    return workspace.write_and_read(scored, path)


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Keep, per customer, the score of the latest request (ties: greatest request_id).

    A new score of a request replaces the stored one.
    """
    rows = updates.withColumn("is_update", F.lit(True))
    if current is not None:
        rows = rows.unionByName(current.withColumn("is_update", F.lit(False)))
    order = F.struct("received_at", "request_id", "is_update")
    best = F.max_by(
        F.struct("request_id", "received_at", "risk_probability", "credit_score", "risk_category"), order
    )
    return rows.groupBy("customer_id").agg(best.alias("b")).select(
        "customer_id",
        "b.request_id",
        "b.received_at",
        "b.risk_probability",
        "b.credit_score",
        "b.risk_category",
    )


# Hash buckets of the customer-keyed score table; a merge rewrites only touched buckets.
LATEST_BUCKETS = 64

LATEST_SCHEMA = (
    "customer_id string, request_id string, received_at timestamp, risk_probability double, "
    "credit_score int, risk_category string, bucket int"
)


def merge_into_latest(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Upsert per-customer scores into the bucketed table at ``root``; return the table.

    Only the buckets that hold an updated customer are read, merged and
    overwritten (dynamic partition overwrite); the merged rows are
    checkpointed first so the write never reads the files it replaces.
    """
    bucket = F.pmod(F.xxhash64(F.col("customer_id")), F.lit(LATEST_BUCKETS)).cast("int")
    updates = updates.withColumn("bucket", bucket)
    touched = [r.bucket for r in updates.select("bucket").distinct().collect()]
    current = None
    if touched and folder_exists(spark, root):
        current = spark.read.schema(LATEST_SCHEMA).parquet(root).where(F.col("bucket").isin(touched)).drop("bucket")
    merged = merge_latest(current, updates.drop("bucket")).withColumn("bucket", bucket)
    workspace.shared_dir(spark)
    merged.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket"
    ).parquet(root)
    return spark.read.schema(LATEST_SCHEMA).parquet(root).drop("bucket")


APPLIED_SCHEMA = "path string, modificationTime timestamp, length long, table string"


def _unapplied_files(spark: SparkSession, data_dir: str, root: str) -> tuple[str, list[Row]]:
    """The score table under ``root`` that belongs to the request files present, and the files it lacks.

    A table stands for all files merged into it. When one of them is gone or
    has changed, its scores can't be taken back, so another table is begun.
    """
    present = table_files(spark, data_dir, "score_requests")
    applied = spark.createDataFrame([], APPLIED_SCHEMA)
    if folder_exists(spark, f"{root}/applied"):
        applied = spark.read.schema(APPLIED_SCHEMA).parquet(f"{root}/applied")
    found = present.withColumn("present", F.lit(True))
    known = applied.join(found, present.columns, "left").groupBy("table")
    known = known.agg(F.count_if(F.isnull("present")).alias("gone"), F.count("*").alias("n"))
    best = known.where("gone = 0").orderBy(F.desc("n"), "table").first()
    table = best.table if best else uuid.uuid4().hex
    new = present.join(applied.where(F.col("table") == table), present.columns, "left_anti")
    return table, new.collect()


def latest_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scores of new request files into the customer-keyed score table.

    Each customer keeps the score of its latest request; rows are updated in
    place bucket by bucket. Files and requests merged before are not scored
    again, so a re-run or a late copy of a request changes no row.
    """
    state = load_frozen_state(spark, data_dir, weights=True)
    scorer = (state.snapshot_micros, state.centers, state.rfm_scales, state.matrix_scales, state.weights)
    name = hashlib.sha1(repr((table_path(data_dir, "score_requests"), scorer)).encode()).hexdigest()[:12]
    root = workspace.table_dir(spark, "tables", "latest_request_scores", name)
    table, files = _unapplied_files(spark, data_dir, root)
    if not files:
        return spark.read.schema(LATEST_SCHEMA).parquet(f"{root}/{table}/scores").drop("bucket")
    out = workspace.run_dir(spark, "latest_request_scores")
    new = spark.read.schema(SCORE_REQUESTS).parquet(*[f.path for f in files])
    checked = write_checked(check_arrivals(new), f"{out}/requests_checked")
    arrivals = requests.outcomes(checked).where(F.col("valid")).select("request_id", "received_at")
    ids = f"{root}/{table}/requests"
    if folder_exists(spark, ids):
        arrivals = arrivals.join(spark.read.schema("request_id string").parquet(ids), "request_id", "left_anti")
    arrivals = workspace.write_and_read(arrivals, f"{out}/arrivals")
    updates = score_checked(checked, state).join(arrivals, "request_id").select("customer_id", "request_id", "received_at", *SCORES)
    merged = merge_into_latest(spark, f"{root}/{table}/scores", workspace.write_and_read(updates, f"{out}/updates"))
    arrivals.select("request_id").write.mode("append").parquet(ids)
    applied = spark.createDataFrame([(*f, table) for f in files], APPLIED_SCHEMA)
    applied.coalesce(1).write.mode("append").parquet(f"{root}/applied")
    return merged


def score_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of each model feature: request customers vs feed customers.

    Both populations get their 17 features from the same frozen state; the
    feed's customers are the expected population, the (request, customer)
    pairs of valid requests the actual one.
    """
    from scorewright.operators import drift
    from scorewright.operators.cleaning import clean_rows
    from scorewright.sources.tables import raw_transactions

    state = load_frozen_state(spark, data_dir)
    expected = features.apply_feature_state(clean_rows(raw_transactions(spark, data_dir)), state)
    actual = request_features(checked_requests(spark, data_dir), state)
    return drift.population_stability(expected, actual, MODEL_FEATURES)


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = validation_result(checked_requests(spark, data_dir))
    outcome = F.when(F.col("valid"), F.lit("valid")).otherwise(F.col("reason"))
    day = times.utc_date(F.col("received_at"))
    return checked.groupBy(day.alias("received_date"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce(F.col("n_transactions"), F.lit(0))).cast("long").alias("transactions"),
    )
