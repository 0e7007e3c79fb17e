"""Classifiers of the proxy label on the 17 model features (MLlib).

Inputs are pinned to a partitioning fixed by the data (hash of the key into
a count-derived number of partitions, sorted within), so the same data and
seed give the same model however it was read. Missing feature values are
imputed with training means inside the pipeline.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target, keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.operators import forests
from scorewright.sources.schemas import MODEL_FEATURES

LABEL = "label"
FEATURES = "features"
# Small enough for a few hundred thousand customers to keep a cluster's cores busy in every step of a fit.
ROWS_PER_PARTITION = 25_000
# A logistic fit takes hundreds of short passes, whose cost is mostly that of starting tasks.
LOGISTIC_ROWS_PER_PARTITION = 250_000

FOLDS = 3
# Candidate grids, in listed order: logistic (penalty, C) and forest (trees, depth).
LOGISTIC_GRID = [("l1", 0.1), ("l1", 1.0), ("l1", 10.0), ("l2", 0.1), ("l2", 1.0), ("l2", 10.0)]
FOREST_GRID = [(50, 5), (50, 10), (100, 5), (100, 10)]


def pinned(df: DataFrame, key: str, rows: int) -> DataFrame:
    parts = max(1, math.ceil(rows / ROWS_PER_PARTITION))
    return df.repartition(parts, key).sortWithinPartitions(key)


def for_short_passes(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` in no more partitions than a logistic fit needs, and its number of rows.

    Rows are dealt and sorted by their content, so the same rows give the same fit.
    """
    rows = df.count()
    parts = max(1, math.ceil(rows / LOGISTIC_ROWS_PER_PARTITION))
    if df.rdd.getNumPartitions() <= parts:
        return df, rows
    content = F.xxhash64(*df.columns)
    return df.repartition(parts, content).sortWithinPartitions(content), rows


def prepared(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn(LABEL, F.col(label).cast("double"))


def feature_stages() -> list:
    imputed = [f"_{c}" for c in MODEL_FEATURES]
    return [
        Imputer(inputCols=MODEL_FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol=FEATURES),
    ]


class PenalizedLogisticRegression(Estimator, HasFeaturesCol, HasLabelCol):
    """Logistic regression with penalty strength given as C (weight 1/C on the penalty).

    The objective sum(loss) + ||w||^2 / (2C) (or ||w||_1 / C) equals MLlib's
    mean-loss form with regParam = 1 / (C * n), n the rows of the fit, so the
    wrapper counts its input before fitting.
    """

    C = Param(Params._dummy(), "C", "inverse penalty strength", typeConverter=TypeConverters.toFloat)
    penalty = Param(Params._dummy(), "penalty", "l1 or l2", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol: str = FEATURES, labelCol: str = LABEL, C: float = 1.0, penalty: str = "l2"):
        super().__init__()
        self._setDefault(C=1.0, penalty="l2", featuresCol=FEATURES, labelCol=LABEL)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        columns = [self.getOrDefault(self.featuresCol), self.getOrDefault(self.labelCol)]
        dataset, n = for_short_passes(dataset.select(*columns))
        c = self.getOrDefault(self.C)
        l1 = self.getOrDefault(self.penalty) == "l1"
        lr = LogisticRegression(
            featuresCol=self.getOrDefault(self.featuresCol),
            labelCol=self.getOrDefault(self.labelCol),
            regParam=1.0 / (c * max(n, 1)),
            elasticNetParam=1.0 if l1 else 0.0,
            standardization=False,
            maxIter=100,
            tol=1e-6,
        )
        return lr.fit(dataset)


def forest(trees: int = 100, depth: int = 10, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )


def fit_pipeline(train: DataFrame, classifier) -> PipelineModel:
    return Pipeline(stages=[*feature_stages(), classifier]).fit(train)


def class1_probability(model, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    p = vector_to_array(F.col("probability")).getItem(1)
    return out.withColumn("risk_probability", p)


def exact_auc_evaluator() -> BinaryClassificationEvaluator:
    """Area under ROC with no binning of scores (ties count half)."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol=LABEL, metricName="areaUnderROC", numBins=0
    )


def shared_fits(grid: list[dict]) -> list[list[int]]:
    """Places in ``grid`` of the candidates that one fit serves, the one to fit first.

    Forests that differ in depth only share the fit of the deepest.
    """
    fits: dict[frozenset, list[int]] = {}
    depth = {}
    for i, params in enumerate(grid):
        named = {param.name: value for param, value in params.items()}
        depth[i] = named.pop("maxDepth", 0)
        fits.setdefault(frozenset(named.items()), []).append(i)
    return [sorted(places, key=lambda i: -depth[i]) for places in fits.values()]


def fold_aucs(data: DataFrame, est: Estimator, grid: list[dict], fold_col: str, at_once: int) -> list[list[float]]:
    """AUC of every candidate of ``grid`` (rows) on every fold (columns), fitted on the other folds.

    Folds do not wait for each other: ``at_once`` fits run side by side, whatever their fold.
    """
    columns = [FEATURES, LABEL]
    held_out, others = [], []
    for fold in range(FOLDS):
        held_out.append(data.where(F.col(fold_col) == fold).select(*columns).cache())
        rest = data.where(F.col(fold_col) != fold).select(*columns)
        if isinstance(est, PenalizedLogisticRegression):
            # Dealt once here, so that no candidate's fit has to do it again.
            rest, _ = for_short_passes(rest)
        others.append(rest.cache())
    evaluator = exact_auc_evaluator()

    @inheritable_thread_target(data.sparkSession)
    def aucs(job: tuple[int, list[int]]) -> dict[tuple[int, int], float]:
        fold, (fitted, *shallower) = job
        model = est.fit(others[fold], grid[fitted])
        found = {(fitted, fold): evaluator.evaluate(model.transform(held_out[fold]))}
        if shallower:
            trees = forests.saved_trees(model, data)
            reached = model.setLeafCol(forests.LEAVES).transform(held_out[fold])
            for i in shallower:
                votes = forests.votes_at_depth(trees, grid[i][est.maxDepth])
                found[i, fold] = evaluator.evaluate(reached.select(votes.alias("rawPrediction"), LABEL))
        return found

    try:
        with ThreadPool(at_once) as pool:
            jobs = [(fold, places) for fold in range(FOLDS) for places in shared_fits(grid)]
            found = {k: auc for part in pool.map(aucs, jobs, chunksize=1) for k, auc in part.items()}
    finally:
        for part in (*held_out, *others):
            part.unpersist()
    return [[found[i, fold] for fold in range(FOLDS)] for i in range(len(grid))]


def cross_validate(train: DataFrame, family: str, fold_col: str = "fold", parallelism: int | None = None):
    """Mean 3-fold AUC per candidate of one family; returns (rows, best refit model).

    ``parallelism`` fits run at once. By default these are all logistic fits, as
    their short passes leave most cores idle, and as many forests as there are
    forests to fit or cluster cores, whichever is fewer.
    """
    features = Pipeline(stages=feature_stages()).fit(train)
    data = features.transform(train)
    if family == "logistic_regression":
        est = PenalizedLogisticRegression()
        grid = [{est.penalty: p, est.C: c} for p, c in LOGISTIC_GRID]
        names = [f"penalty={p},C={c:g}" for p, c in LOGISTIC_GRID]
        at_once = FOLDS * len(grid)
    else:
        est = forest()
        grid = [{est.numTrees: t, est.maxDepth: d} for t, d in FOREST_GRID]
        names = [f"trees={t},depth={d}" for t, d in FOREST_GRID]
        at_once = max(1, min(FOLDS * len(shared_fits(grid)), train.sparkSession.sparkContext.defaultParallelism))
    aucs = fold_aucs(data, est, grid, fold_col, parallelism or at_once)
    means = [sum(of_folds) / FOLDS for of_folds in aucs]
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    rows = [(family, names[i], float(means[i]), i == best) for i in range(len(means))]
    return rows, PipelineModel(stages=[*features.stages, est.fit(data, grid[best])]), grid[best]
