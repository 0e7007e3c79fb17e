"""Jobs that fit models on what had landed by some date and use them on what landed later."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import workspace
from scorewright.functions import times
from scorewright.operators import features, history, metrics, models, sampling, segments, stages
from scorewright.plans.customer_jobs import clean_feed
from scorewright.plans.training_jobs import PROMOTION_AUC, registry
from scorewright.sources.registry import ModelRegistry
from scorewright.sources.schemas import MODEL_FEATURES

KEY = "customer_id"
LABEL = "is_high_risk"
NEW_DAYS = 90
QUARTERLY_MODEL = "quarterly_risk_model"
# Quarters whose models are trained at the same time.
QUARTERS_AT_ONCE = 6


def apply_saved_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label of customers in the past and in the last 90 days, by stages fitted on the past.

    The stages are saved and loaded as one object before they are used. Each
    data set's customers are built from its own lines only.
    """
    clean = clean_feed(spark, data_dir)
    landed = F.unix_micros("loaded_at")
    latest = clean.agg(F.max(landed)).first()[0]
    if latest is None:
        raise ValueError("the feed has no clean line to learn from")
    boundary = F.lit(latest - NEW_DAYS * times.MICROS_PER_DAY)
    past, new = clean.where(landed < boundary), clean.where(landed >= boundary)
    out = workspace.run_dir(spark, "apply_saved_stages")
    rollup = stages.CustomerRollup().fit(past)
    customers = workspace.write_and_read(rollup.transform(past), f"{out}/past")
    fitted = Pipeline(stages=[stages.RiskSegments(), stages.WoeEncoder(), stages.FeatureScaler()]).fit(customers)
    PipelineModel([rollup, *fitted.stages]).save(f"{out}/stages")
    loaded = PipelineModel.load(f"{out}/stages")
    columns = [KEY, *[F.col(f).cast("double").alias(f) for f in MODEL_FEATURES], LABEL]
    sets = [loaded.transform(rows).select(F.lit(name).alias("data_set"), *columns) for name, rows in (("past", past), ("new", new))]
    return sets[0].union(sets[1])


@dataclass(frozen=True)
class Cutoff:
    """A date, and the clean lines landed before it: their last event and a description."""

    date: dt.date
    latest_micros: int
    trained_on: str


def _quarter(ts: Column) -> Column:
    return F.trunc(times.utc_date(ts), "quarter")


def quarter_cutoffs(clean: DataFrame) -> list[Cutoff]:
    """First days of the quarters after the first landing and not after the last, in order.

    One row per quarter with lines comes to the driver; their digests add up.
    """
    digest = F.xxhash64("row_seq", KEY, "amount", "transaction_start_time").cast("decimal(38,0)")
    quarters = clean.groupBy(_quarter(F.col("loaded_at")).alias("start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(digest).alias("digest"),
        F.max(F.unix_micros("transaction_start_time")).alias("latest"),
    )
    found = sorted(quarters.collect())
    cutoffs = []
    date = found[0].start if found else None
    while found and date < found[-1].start:
        date = (date.replace(day=1) + dt.timedelta(days=100)).replace(day=1)
        before = [q for q in found if q.start < date]
        lines, total = sum(q.lines for q in before), sum(q.digest for q in before)
        cutoffs.append(
            Cutoff(date, max(q.latest for q in before), f"{lines} lines landed before {date}, digest {total}")
        )
    return cutoffs


def risk_classifier() -> list:
    """Stages that learn the label from customer rows with their features not yet encoded."""
    return [
        stages.WoeEncoder(),
        stages.FeatureScaler(),
        stages.MissingValues(),
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol=models.FEATURES),
        models.PenalizedLogisticRegression(labelCol=LABEL),
    ]


# Stages of a saved model that make customer rows and label them; the classifier's follow.
LABELLING_STAGES = 2


def _probabilities(model: PipelineModel, customers: DataFrame, name: str) -> DataFrame:
    classifier = PipelineModel(model.stages[LABELLING_STAGES:])
    return models.class1_probability(classifier, customers).select(KEY, F.col("risk_probability").alias(name))


@dataclass(frozen=True)
class QuarterModel:
    """A model with the record of its run, the run's id once it is kept, and the customers to test it on."""

    cutoff: Cutoff
    model: PipelineModel
    run: dict
    run_id: str | None
    test: DataFrame


def _labelled_split(labels: stages.RiskSegmentsModel, customers: DataFrame, out: str) -> DataFrame:
    return workspace.write_and_read(sampling.stratified_split(labels.transform(customers), KEY, LABEL, 0.3, 42), out)


def _train(cutoff: Cutoff, customers: DataFrame, out: str) -> QuarterModel | None:
    """Label and split the customers, train on one part and measure on the other; None if there is nothing to learn."""
    try:
        labels = stages.RiskSegments().fit(customers)
    except segments.TooFewCustomers:
        return None
    split = _labelled_split(labels, customers, f"{out}/split")
    train, test = (split.where(F.col("split") == name) for name in ("train", "test"))
    counts = train.groupBy(LABEL).count().collect()
    if len(counts) < 2:
        return None
    train = models.pinned(train, KEY, sum(r["count"] for r in counts)).cache()
    rollup = stages.CustomerRollupModel(cutoff.latest_micros + times.MICROS_PER_DAY)
    model = PipelineModel([rollup, labels, *Pipeline(stages=risk_classifier()).fit(train).stages])
    train.unpersist()
    model.save(f"{out}/model")
    scored = _probabilities(model, test, "p").join(test.select(KEY, LABEL), KEY)
    auc = metrics.roc_auc(scored, "p", LABEL).first().roc_auc
    run = {"model": "logistic_regression", "trained_on": cutoff.trained_on, "roc_auc": auc, "model_path": f"{out}/model"}
    return QuarterModel(cutoff, model, run, None, test)


def _quarter_model(kept: ModelRegistry, running: DataFrame, cutoff: Cutoff, out: str) -> QuarterModel | None:
    """The kept model of the cut-off's lines, or else a new one."""
    snapshot = F.lit(cutoff.latest_micros + times.MICROS_PER_DAY)
    rows = features.engineered_rows(history.as_of(running, F.lit(cutoff.date)), snapshot, [KEY])
    customers = workspace.write_and_read(rows, f"{out}/customers")
    known = kept.runs().where(F.col("trained_on") == cutoff.trained_on).orderBy("recorded_at", "run_id").first()
    if known is None:
        return _train(cutoff, customers, out)
    model = PipelineModel.load(known.model_path)
    test = _labelled_split(model.stages[1], customers, f"{out}/split").where(F.col("split") == "test")
    return QuarterModel(cutoff, model, known.asDict(), known.run_id, test)


def retrain_as_feed_grows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's new model and the version in use before it, on the quarter's test customers.

    The feed is read once into sums per customer and quarter. A quarter whose
    lines have been trained on before keeps its model and version number, so
    only new quarters are trained. Quarters are trained side by side, and their
    models registered in order.
    """
    clean = clean_feed(spark, data_dir)
    kept = registry(spark, data_dir, QUARTERLY_MODEL)
    out = workspace.run_dir(spark, "retrain_as_feed_grows")
    sums = history.period_sums(clean, _quarter(F.col("loaded_at")))
    running = workspace.write_and_read(history.running_rollup(sums), f"{out}/running")

    @inheritable_thread_target(spark)
    def prepare(cutoff: Cutoff) -> QuarterModel | None:
        return _quarter_model(kept, running, cutoff, f"{out}/{cutoff.date}")

    with ThreadPoolExecutor(QUARTERS_AT_ONCE) as pool:
        prepared = list(pool.map(prepare, quarter_cutoffs(clean)))
    current: tuple[int, PipelineModel] | None = None
    results = spark.createDataFrame(
        [],
        "cutoff_date date, customer_id string, is_high_risk int, new_version int, new_probability double, "
        "current_version int, current_probability double",
    )
    for quarter in filter(None, prepared):
        run_id = quarter.run_id or kept.record([quarter.run])[0]
        version = kept.register(run_id) if (quarter.run["roc_auc"] or 0) > PROMOTION_AUC else None
        model, test = quarter.model, quarter.test
        compared = test.select(KEY, LABEL).join(_probabilities(model, test, "new_probability"), KEY)
        if current:
            compared = compared.join(_probabilities(current[1], test, "current_probability"), KEY)
        else:
            compared = compared.withColumn("current_probability", F.lit(None).cast("double"))
        compared = compared.select(
            F.lit(quarter.cutoff.date).alias("cutoff_date"),
            KEY,
            LABEL,
            F.lit(version).cast("int").alias("new_version"),
            "new_probability",
            F.lit(current[0] if current else None).cast("int").alias("current_version"),
            "current_probability",
        )
        results = results.union(workspace.write_and_read(compared, f"{out}/{quarter.cutoff.date}/compared"))
        current = (version, model) if version else current
    return results
