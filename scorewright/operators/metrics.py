"""Classification metrics and the area under the ROC curve.

All metrics are single aggregations over (prediction or probability, label)
rows. The exact AUC is computed from distinct score values with a
distributed prefix sum: no task sees more than one score bucket. The binned
AUC needs only one small aggregation and is meant for very many customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score buckets per unit of log-odds for the exact AUC's prefix sums.
EXACT_BUCKETS_PER_LOGIT = 256
# Bins per unit of log-odds for the binned AUC.
BINNED_BINS_PER_LOGIT = 1024
# Log-odds are clipped to this range when bucketing (p of exactly 0 or 1).
LOGIT_LIMIT = 50.0


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """customers, accuracy, precision, recall, f1_score; class 1 is positive."""
    pred, lab = F.col(prediction), F.col(label)
    counts = df.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(pred == lab).alias("correct"),
        F.count_if((pred == 1) & (lab == 1)).alias("tp"),
        F.count_if(pred == 1).alias("pp"),
        F.count_if(lab == 1).alias("ap"),
    )
    precision = _safe_ratio(F.col("tp"), F.col("pp"))
    recall = _safe_ratio(F.col("tp"), F.col("ap"))
    return counts.select(
        "customers",
        _safe_ratio(F.col("correct"), F.col("customers")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _safe_ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1_score"),
    )


def _logit_bucket(p: Column, per_unit: int) -> Column:
    """A bucket number that never decreases as p grows (log-odds, clipped)."""
    logit = F.log(p / (F.lit(1.0) - p))
    clipped = F.when(p <= 0, F.lit(-LOGIT_LIMIT)).when(p >= 1, F.lit(LOGIT_LIMIT)).otherwise(
        F.greatest(F.lit(-LOGIT_LIMIT), F.least(F.lit(LOGIT_LIMIT), logit))
    )
    return F.floor(clipped * F.lit(per_unit)).cast("long")


def _finish(pairs: DataFrame) -> DataFrame:
    """From columns won (decimal), pos, neg: roc_auc, positives, negatives."""
    return pairs.agg(
        F.sum("won").alias("won"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")
    ).select(
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("won").cast("double")
            / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("roc_auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
    )


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked right, ties half.

    Twice the pairs won are summed exactly as decimals, from per-score counts:
    for each distinct score, pos * (2 * negatives below + negatives at).
    Negatives below come from bucket offsets (a table with one row per
    occupied log-odds bucket) plus a running sum inside each bucket.
    """
    lab = F.col(label).cast("long")
    per_score = df.groupBy(F.col(score).alias("s")).agg(
        F.sum(lab).alias("pos"), F.sum(F.lit(1) - lab).alias("neg")
    ).withColumn("b", _logit_bucket(F.col("s"), EXACT_BUCKETS_PER_LOGIT))
    per_bucket = per_score.groupBy("b").agg(F.sum("neg").alias("bneg"))
    offsets = per_bucket.select(
        "b",
        (F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("before"),
    ).fillna(0, subset=["before"])
    inside = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(F.broadcast(offsets), "b").withColumn(
        "below", F.coalesce(F.sum("neg").over(inside), F.lit(0)) + F.col("before")
    )
    dec = "decimal(38,0)"
    won2 = F.col("pos").cast(dec) * (F.lit(2).cast(dec) * F.col("below").cast(dec) + F.col("neg").cast(dec))
    pairs = ranked.select((won2 / F.lit(2)).alias("won"), "pos", "neg")
    return _finish(pairs)


def binned_roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """AUC from scores binned on a fine log-odds grid; pairs in one bin count half."""
    lab = F.col(label).cast("long")
    bins = df.groupBy(_logit_bucket(F.col(score), BINNED_BINS_PER_LOGIT).alias("b")).agg(
        F.sum(lab).alias("pos"), F.sum(F.lit(1) - lab).alias("neg")
    )
    below = F.sum("neg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1))
    ranked = bins.withColumn("below", F.coalesce(below, F.lit(0)))
    won = F.col("pos").cast("double") * (F.col("below").cast("double") + F.lit(0.5) * F.col("neg").cast("double"))
    return _finish(ranked.select(won.alias("won"), "pos", "neg"))
