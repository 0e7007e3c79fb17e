"""Jobs that hold risk labels and models against what customers did afterwards.

A cut-off splits the feed by landing time: customers are described only by
lines that had landed before it, and judged by whether they paid again in the
90 days from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright import workspace
from scorewright.functions import times
from scorewright.functions.scores import SCORE_MAX, SCORE_MIN
from scorewright.operators import encoding, features, models
from scorewright.plans.customer_jobs import clean_feed
from scorewright.sources.schemas import CATEGORICAL_FEATURES
from scorewright.sources.state import load_frozen_state

KEY = "customer_id"
OUTCOME_DAYS = 90
OUTCOME_MICROS = OUTCOME_DAYS * times.MICROS_PER_DAY
INACTIVE = "inactive"
# Skewed amounts and counts enter the model as logarithms.
LOG_INPUTS = ["recency", "frequency", "monetary", "average_value", "std_amount"]

_EPOCH = dt.date(1970, 1, 1)


def _event_micros() -> Column:
    return F.unix_micros("transaction_start_time")


def _month_start(ts: Column) -> Column:
    return F.trunc(times.utc_date(ts), "month")


def _micros(day: Column) -> Column:
    return F.unix_date(day).cast("long") * F.lit(times.MICROS_PER_DAY)


def monthly_cutoffs(clean: DataFrame) -> list[dt.date]:
    """First days of the landing months whose 90 days end by the feed's snapshot.

    One value per month of the feed's time span comes to the driver.
    """
    row = clean.agg(
        F.max(_event_micros()).alias("latest"), F.collect_set(_month_start(F.col("loaded_at"))).alias("months")
    ).first()
    if row.latest is None:
        return []
    last = row.latest + times.MICROS_PER_DAY - OUTCOME_MICROS
    return sorted(m for m in row.months if (m - _EPOCH).days * times.MICROS_PER_DAY <= last)


def proxy_label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and proxy label: how many customers returned within 90 days.

    Lines are first summed up per customer and landing month; only those sums
    are spread over the cut-offs that follow them.
    """
    clean = clean_feed(spark, data_dir)
    state = load_frozen_state(spark, data_dir, woe=False)
    cutoffs = F.lit(monthly_cutoffs(clean)).cast("array<date>")

    monthly = clean.groupBy(KEY, _month_start(F.col("loaded_at")).alias("landed")).agg(
        F.max(_event_micros()).alias("latest"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("value").alias("monetary"),
    )
    later = F.filter(cutoffs, lambda c: c > F.col("landed"))
    known = monthly.select("*", F.explode(later).alias("cutoff_date")).groupBy("cutoff_date", KEY).agg(
        times.whole_days_between(_micros(F.col("cutoff_date")), F.max("latest")).alias("recency"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )
    labelled = features.with_frozen_cluster(known, state).select("cutoff_date", KEY, "is_high_risk")

    event = _event_micros()
    within = F.filter(cutoffs, lambda c: (_micros(c) <= event) & (event < _micros(c) + F.lit(OUTCOME_MICROS)))
    returned = clean.select(KEY, F.explode(within).alias("cutoff_date")).distinct().withColumn("back", F.lit(True))
    judged = labelled.join(returned, ["cutoff_date", KEY], "left")
    counts = judged.groupBy("cutoff_date", "is_high_risk").agg(
        F.count(F.lit(1)).alias("customers"), F.count("back").alias("returned")
    )
    return counts.withColumn("return_rate", F.col("returned") / F.col("customers"))


def with_outcome(customers: DataFrame, clean: DataFrame, cutoff: int) -> DataFrame:
    """Adds ``inactive``: 0 for customers who paid in the 90 days from ``cutoff``, else 1."""
    event, micros = _event_micros(), F.lit(cutoff)
    active = clean.where((event >= micros) & (event < micros + F.lit(OUTCOME_MICROS))).select(KEY).distinct()
    joined = customers.join(active.withColumn("_active", F.lit(True)), KEY, "left")
    return joined.withColumn(INACTIVE, F.when(F.col("_active"), 0).otherwise(1)).drop("_active")


def customers_at(clean: DataFrame, cutoff: int) -> DataFrame:
    """Customers known at ``cutoff``, their features from before it, and ``inactive`` after it."""
    micros = F.lit(cutoff)
    before = clean.where(F.unix_micros("loaded_at") < micros)
    rows = features.engineered_rows(features.feature_rollup(before), micros, [KEY])
    rows = rows.withColumn("average_value", F.col("monetary") / F.col("frequency"))
    return with_outcome(rows, clean, cutoff).select(
        KEY, *CATEGORICAL_FEATURES, *[F.log1p(F.greatest(F.col(c), F.lit(0))).alias(c) for c in LOG_INPUTS], INACTIVE
    )


def fit_forward_model(train: DataFrame, out: str) -> tuple[PipelineModel, DataFrame]:
    """Fit category encoding, scaling and a logistic model; save all under ``out`` and load them back."""
    woe = encoding.woe_table(train, CATEGORICAL_FEATURES, INACTIVE).select("feature", "category", "woe")
    woe = workspace.write_and_read(woe, f"{out}/woe_values.parquet")
    encoded = encoding.woe_encode(train, woe, CATEGORICAL_FEATURES)
    rows = models.pinned(models.prepared(encoded, INACTIVE), KEY, train.count()).cache()
    stages = [
        VectorAssembler(inputCols=[*CATEGORICAL_FEATURES, *LOG_INPUTS], outputCol="inputs"),
        StandardScaler(inputCol="inputs", outputCol=models.FEATURES, withMean=True),
        LogisticRegression(featuresCol=models.FEATURES, labelCol=models.LABEL, regParam=0.01, standardization=False),
    ]
    Pipeline(stages=stages).fit(rows).write().save(f"{out}/model")
    rows.unpersist()
    return PipelineModel.load(f"{out}/model"), woe


def forward_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a customer pays nothing in the feed's last 90 days, and whether they did.

    The model learns from the 90 days before those. Lines that landed later
    than that take no part in it, nor in any customer's features.
    """
    clean = clean_feed(spark, data_dir)
    latest = clean.agg(F.max(_event_micros())).first()[0]
    if latest is None:
        raise ValueError("the feed has no clean line to learn from")
    out = workspace.run_dir(spark, "forward_risk_model")
    test_cutoff = latest + times.MICROS_PER_DAY - OUTCOME_MICROS
    landed = clean.where(F.unix_micros("loaded_at") < F.lit(test_cutoff))
    train = workspace.write_and_read(customers_at(landed, test_cutoff - OUTCOME_MICROS), f"{out}/train")
    model, woe = fit_forward_model(train, out)
    test = encoding.woe_encode(customers_at(clean, test_cutoff), woe, CATEGORICAL_FEATURES)
    return models.class1_probability(model, test).select(KEY, "risk_probability", INACTIVE)


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every possible score cut-off: who would be approved, and who of them stopped paying.

    Customers are scored from the lines that had landed 90 days before the
    feed's snapshot, and judged by those 90 days. Shares of nobody are null.
    """
    state = load_frozen_state(spark, data_dir, weights=True)
    clean = clean_feed(spark, data_dir)
    latest = clean.agg(F.max(_event_micros())).first()[0] or 0
    cutoff = latest + times.MICROS_PER_DAY - OUTCOME_MICROS
    before = clean.where(F.unix_micros("loaded_at") < F.lit(cutoff))
    scored = features.score(features.apply_feature_state(before, state), state.weights, [KEY])
    judged = with_outcome(scored.where("credit_score is not null"), clean, cutoff)
    counts = judged.groupBy(F.col("credit_score").alias("cutoff")).agg(
        F.count_if(F.col(INACTIVE) == 0).alias("_active"), F.count_if(F.col(INACTIVE) == 1).alias("_inactive")
    )
    every = spark.range(SCORE_MIN, SCORE_MAX + 1).select(F.col("id").cast("int").alias("cutoff"))
    table = every.join(counts, "cutoff", "left").na.fill(0)
    whole = Window.partitionBy(F.lit(0))  # one row for each possible score
    from_here = whole.orderBy(F.desc("cutoff"))
    table = table.select(
        "cutoff",
        *[F.sum(c).over(from_here).alias(f"approved{c}") for c in ("_active", "_inactive")],
        *[F.sum(c).over(whole).alias(f"all{c}") for c in ("_active", "_inactive")],
    )
    approved = F.col("approved_active") + F.col("approved_inactive")
    share = {c: F.try_divide(f"approved{c}", f"all{c}") for c in ("_active", "_inactive")}
    return table.select(
        "cutoff",
        approved.alias("approved"),
        "approved_inactive",
        (F.col("all_active") - F.col("approved_active")).alias("declined_active"),
        F.try_divide(approved, F.col("all_active") + F.col("all_inactive")).alias("approval_rate"),
        F.try_divide("approved_inactive", approved).alias("inactive_rate"),
        (share["_active"] - share["_inactive"]).alias("separation"),
    )
