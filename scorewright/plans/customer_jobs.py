"""Customer-feature jobs over the landed payment feed.

Every function takes ``(spark, data_dir)``, reads the feed of ``data_dir`` with
its declared schema and returns a DataFrame. Jobs that fit state save it under
a fresh run folder of the session's shared folder (see
:mod:`scorewright.workspace`) and return tables read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import workspace
from scorewright.functions import times
from scorewright.operators import cleaning, customers, encoding, joins, sampling, segments
from scorewright.operators import features as feature_ops
from scorewright.operators.features import engineered_rows, feature_rollup, model_matrix_from_state
from scorewright.sources.schemas import (
    CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    RAW_COLUMNS,
    RFM_FEATURES,
    SCALED_FEATURES,
)
from scorewright.sources.state import FrozenState, load_frozen_state
from scorewright.sources.tables import raw_transactions

KEY = "customer_id"


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_rows(raw_transactions(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed; write clean rows and the quarantine in one pass.

    Output is one Parquet dataset partitioned by ``outcome`` (``clean`` or
    ``quarantine``); quarantined rows keep their raw time text and a
    ``drop_reason``. The result is the clean partition in feed layout.
    """
    out = workspace.run_dir(spark, "clean_transactions")
    annotated = cleaning.with_outcome(raw_transactions(spark, data_dir)).withColumn(
        "outcome", F.when(F.col("drop_reason").isNull(), "clean").otherwise("quarantine")
    )
    written = workspace.write_and_read(annotated.drop("time_status"), out, ["outcome"])
    return cleaning.clean_from_outcome(written.where(F.col("outcome") == "clean"))


def cleaning_loss_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: lines landed, kept by cleaning, and dropped for each reason."""
    annotated = cleaning.with_outcome(raw_transactions(spark, data_dir))
    reason = F.col("drop_reason")
    counts = [F.count_if(reason == r).alias(f"dropped_{r}") for r in cleaning.DROP_REASONS]
    return annotated.groupBy(times.utc_date(F.col("loaded_at")).alias("landed_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(reason.isNull()).alias("kept"), *counts
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.with_event_time(raw_transactions(spark, data_dir))
    return df.select("row_seq", "event_time", F.col("time_status").alias("status"))


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_feed(spark, data_dir)
    latest = F.max(F.unix_micros(F.col("transaction_start_time")))
    return clean.agg(
        F.timestamp_micros(latest + F.lit(times.MICROS_PER_DAY)).alias("snapshot_time")
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_feed(spark, data_dir)
    rollup = customers.customer_rollup(clean)
    return customers.rfm(rollup, customers.snapshot_micros(clean))


def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.amount_stats(customers.customer_rollup(clean_feed(spark, data_dir)))


def last_row_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_feed(spark, data_dir)
    return customers.kept_rows(customers.customer_rollup(clean), RAW_COLUMNS)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.time_features(clean_feed(spark, data_dir))


def last_vs_latest_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_feed(spark, data_dir)
    return customers.last_vs_latest(customers.customer_rollup(clean, keep=["row_seq", "transaction_start_time"]))


def attach_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row widened with its customer's amount statistics.

    The per-customer statistics are written once (a table 1/28 the size of
    the feed) and read back, so the feed is scanned twice in all: once for
    the statistics and once for the rows. The aggregator customer's rows are
    spread over salt buckets for the join.
    """
    out = workspace.run_dir(spark, "attach_customer_stats")
    clean = clean_feed(spark, data_dir)
    stats = customers.amount_stats(customers.customer_rollup(clean))
    stats = workspace.write_and_read(stats, f"{out}/customer_stats")
    rows = clean.select("row_seq", KEY, *customers.kept_time_parts(prefix=""))
    joined = joins.attach_per_key(rows, stats, KEY, "transaction_count", "row_seq")
    return joined.select(
        "row_seq",
        KEY,
        "transaction_hour",
        "transaction_day",
        "transaction_month",
        "transaction_year",
        "total_amount",
        "average_amount",
        "transaction_count",
        "std_amount",
    )


def _scaled(df: DataFrame, cols: list[str], scales: dict[str, tuple[float, float]], suffix: str):
    return [segments.zscore(F.col(c), *scales[c]).alias(f"{c}{suffix}") for c in cols]


def _rfm_table(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    """RFM per customer written under a new run folder, read back."""
    out = workspace.run_dir(spark, job)
    rfm = customer_rfm(spark, data_dir)
    return workspace.write_and_read(rfm, f"{out}/customer_rfm"), out


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm, _ = _rfm_table(spark, data_dir, "standardize_rfm")
    scales = segments.fit_scales(rfm, RFM_FEATURES)
    return rfm.select(KEY, *_scaled(rfm, RFM_FEATURES, scales, "_z"))


def _save_scales(spark: SparkSession, scales: dict[str, tuple[float, float]], scope: str, path: str):
    rows = [(f, scope, m, s) for f, (m, s) in scales.items()]
    df = spark.createDataFrame(rows, "feature string, scope string, mean double, std double")
    return workspace.write_and_read(df.coalesce(1), path)


def _fit_segments(spark: SparkSession, customers_df: DataFrame, out: str, snapshot_micros: int):
    """Fit RFM scaling and three settled segments; save them and the snapshot as state tables.

    Returns (cluster_id and is_high_risk as columns over RFM rows, centres table, RFM scales).
    """
    fitted = segments.fit_segments(customers_df, KEY, out)
    rows = [(c.cluster_id, *c.coords, fitted.sizes[c.cluster_id], c.is_high_risk) for c in fitted.centers]
    centres = spark.createDataFrame(
        rows,
        "cluster_id int, recency_z double, frequency_z double, monetary_z double, "
        "customers long, high_risk int",
    )
    centres = workspace.write_and_read(
        centres.coalesce(1).withColumn("snapshot_time", F.timestamp_micros(F.lit(snapshot_micros))),
        f"{out}/cluster_centers",
    )
    _save_scales(spark, fitted.scales, "rfm", f"{out}/rfm_scales")
    snapshot_table = spark.createDataFrame([(snapshot_micros,)], "m long").select(
        F.timestamp_micros("m").alias("snapshot_time")
    )
    workspace.write_and_read(snapshot_table, f"{out}/snapshot")
    cluster, flag = segments.segment_columns(fitted.scales, fitted.centers)
    return [cluster.alias("cluster_id"), flag.alias("is_high_risk")], centres, fitted.scales


def rfm_kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_feed(spark, data_dir)
    out = workspace.run_dir(spark, "rfm_kmeans_fit")
    snap_row = clean.agg(F.max(F.unix_micros("transaction_start_time")).alias("m")).first()
    snapshot = int(snap_row.m) + times.MICROS_PER_DAY
    rfm = customers.rfm(customers.customer_rollup(clean), F.lit(snapshot))
    rfm = workspace.write_and_read(rfm, f"{out}/customer_rfm")
    _, centres, _ = _fit_segments(spark, rfm, out, snapshot)
    return centres.select(
        "cluster_id", "recency_z", "frequency_z", "monetary_z", "customers", "high_risk"
    )


def engineered_customers(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, int]:
    """Unscaled engineered customer rows and the snapshot, from a rollup written under ``out``.

    The feed is read once: the rollup also gives the snapshot and, per customer,
    when the last line landed and a digest of all lines.
    """
    digest = F.sum(F.xxhash64("row_seq", KEY, "amount", "transaction_start_time").cast("decimal(38,0)"))
    landed = [F.max("loaded_at").alias("last_landed"), digest.alias("digest")]
    rollup = feature_rollup(clean_feed(spark, data_dir), extra=landed)
    rollup = workspace.write_and_read(rollup, f"{out}/rollup")
    snapshot = int(rollup.agg(F.max("latest_micros")).first()[0]) + times.MICROS_PER_DAY
    return engineered_rows(rollup, F.lit(snapshot), [KEY]), snapshot


CUSTOMER_FEATURE_COLUMNS = [
    KEY,
    "row_seq",
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
    "total_amount",
    "average_amount",
    "transaction_count",
    "std_amount",
    "recency",
    "frequency",
    "monetary",
    "cluster_id",
    "is_high_risk",
]


def fit_customer_table(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Engineered customers with fitted segments and proxy label, written under ``out``."""
    table, _, _ = _fit_customer_table(spark, data_dir, out)
    return table


def _fit_customer_table(spark: SparkSession, data_dir: str, out: str):
    engineered, snapshot = engineered_customers(spark, data_dir, out)
    labels, centres, rfm_scales = _fit_segments(spark, engineered.select(KEY, *RFM_FEATURES), out, snapshot)
    return workspace.write_and_read(engineered.select("*", *labels), f"{out}/customers"), centres, rfm_scales


def save_model_state(
    spark: SparkSession,
    state_dir: str,
    centres: DataFrame,
    rfm_scales: dict[str, tuple[float, float]],
    matrix_scales: dict[str, tuple[float, float]],
    woe: DataFrame,
) -> FrozenState:
    """Write fitted state in the layout of the frozen state tables and load it back.

    ``state_dir`` then holds ``cluster_centers``, ``feature_scales`` and
    ``woe_values`` exactly as a scoring run reads them.
    """
    workspace.write_and_read(
        centres.select(
            "cluster_id", "recency_z", "frequency_z", "monetary_z",
            F.col("high_risk").alias("is_high_risk"), "snapshot_time",
        ).coalesce(1),
        f"{state_dir}/cluster_centers.parquet",
    )
    rows = [(f, "rfm", m, sd) for f, (m, sd) in rfm_scales.items()]
    rows += [(f, "matrix", m, sd) for f, (m, sd) in matrix_scales.items()]
    scales = spark.createDataFrame(rows, "feature string, scope string, mean double, std double")
    workspace.write_and_read(scales.coalesce(1), f"{state_dir}/feature_scales.parquet")
    workspace.write_and_read(woe.select("feature", "category", "woe"), f"{state_dir}/woe_values.parquet")
    return load_frozen_state(spark, state_dir)


def fit_model_state(spark: SparkSession, data_dir: str, out: str, train_only: bool = False):
    """Fit segments on all customers, then WoE and scaling; save and reload the state.

    With ``train_only`` the customers are first split 70/30 by label and WoE
    and scaling are fitted on the train split only, so the holdout leaks
    nothing into the features. Returns (customer table, state); the table has
    a ``split`` column when ``train_only``.
    """
    table, centres, rfm_scales = _fit_customer_table(spark, data_dir, out)
    fit_on = table
    if train_only:
        table = workspace.write_and_read(
            sampling.stratified_split(table, KEY, "is_high_risk", 0.3, 42), f"{out}/split"
        )
        fit_on = table.where(F.col("split") == "train")
    woe = encoding.woe_table(fit_on, CATEGORICAL_FEATURES, "is_high_risk")
    matrix_scales = segments.fit_scales(fit_on, SCALED_FEATURES)
    state = save_model_state(spark, f"{out}/state", centres, rfm_scales, matrix_scales, woe)
    return table, state


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit snapshot, RFM scaling and segments; one engineered row per customer."""
    out = workspace.run_dir(spark, "customer_features")
    return fit_customer_table(spark, data_dir, out).select(*CUSTOMER_FEATURE_COLUMNS)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.run_dir(spark, "category_codes")
    rollup = customers.customer_rollup(clean_feed(spark, data_dir), keep=CATEGORICAL_FEATURES)
    kept = workspace.write_and_read(customers.kept_rows(rollup, CATEGORICAL_FEATURES), f"{out}/kept")
    codes = encoding.category_codes(kept, CATEGORICAL_FEATURES)
    return workspace.write_and_read(codes, f"{out}/category_codes")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.run_dir(spark, "standardize_features")
    clean = clean_feed(spark, data_dir)
    rows = engineered_rows(feature_rollup(clean), F.lit(0), [KEY]).select(
        KEY, *SCALED_FEATURES
    )
    rows = workspace.write_and_read(rows, f"{out}/matrix_inputs")
    scales = segments.fit_scales(rows, SCALED_FEATURES)
    _save_scales(spark, scales, "matrix", f"{out}/matrix_scales")
    return rows.select(KEY, *_scaled(rows, SCALED_FEATURES, scales, ""))


def model_matrix(spark: SparkSession, data_dir: str, encoding_kind: str = "woe") -> DataFrame:
    """The 17-feature matrix with fitted encodings and scaling, plus the label.

    Fits everything on the input (segments, category encoding, scaling) and
    saves the fitted state. With ``encoding_kind="woe"`` (the default) the
    state is written in the frozen-state layout and the matrix is built from
    the reloaded state, so what a scoring run reads is exactly what was
    fitted. With ``"ordinal"`` categories become their frozen dictionary codes
    (null and unseen are -1) and the dictionary is saved next to the matrix.
    """
    out = workspace.run_dir(spark, "model_matrix")
    if encoding_kind == "woe":
        table, state = fit_model_state(spark, data_dir, out)
        matrix = model_matrix_from_state(table, state, [KEY])
        return workspace.write_and_read(matrix.select(KEY, *MODEL_FEATURES, "is_high_risk"), f"{out}/matrix")
    if encoding_kind != "ordinal":
        raise ValueError(f"unknown encoding {encoding_kind!r}; use 'woe' or 'ordinal'")
    table = fit_customer_table(spark, data_dir, out)
    codes = workspace.write_and_read(encoding.category_codes(table, CATEGORICAL_FEATURES), f"{out}/category_codes")
    scales = segments.fit_scales(table, SCALED_FEATURES)
    _save_scales(spark, scales, "matrix", f"{out}/matrix_scales")
    encoded = encoding.encode_codes(table, codes, CATEGORICAL_FEATURES)
    cols = [KEY, *[F.col(f).cast("double").alias(f) for f in CATEGORICAL_FEATURES]]
    cols += _scaled(encoded, SCALED_FEATURES, scales, "")
    cols += [F.col(f).cast("double").alias(f) for f in ("country_code", "fraud_result", "transaction_year")]
    return workspace.write_and_read(encoded.select(*cols, "is_high_risk"), f"{out}/matrix")


def feature_state_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature state, reload it, and build features from the feed.

    The result is the apply-time feature table (the frozen-state features of
    every customer, from a fresh rollup of the feed); it equals the fit-time
    model matrix when the state survives the save and load.
    """
    out = workspace.run_dir(spark, "feature_state_roundtrip")
    _, state = fit_model_state(spark, data_dir, out)
    reloaded = load_frozen_state(spark, f"{out}/state")
    applied = feature_ops.apply_feature_state(clean_feed(spark, data_dir), reloaded)
    return applied.select(KEY, *MODEL_FEATURES, "is_high_risk")
