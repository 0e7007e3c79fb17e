"""What each model feature adds to a customer's risk score.

The score is a weighted sum, so a feature's part in it is its weight times how
far the customer's value lies from the average customer's. Positive parts make
the customer riskier than average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIMALS = 9


def contributions(
    matrix: DataFrame, weights: dict[str, float], features: Sequence[str], key: str
) -> DataFrame:
    """(key, feature, value, contribution, reason_rank): one row per customer and feature.

    ``reason_rank`` numbers a customer's contributions from the highest, ties by
    feature name. A null value has neither and leaves the customer's other
    features as they are. ``matrix`` is a written table, as it is read twice.
    Customers are ranked inside their own row, so nothing is shuffled.
    """
    means = matrix.agg(*[F.avg(f).alias(f) for f in features]).first()
    parts = []
    for f in sorted(features):
        gap = F.col(f) - F.lit(means[f]).cast("double")
        part = F.round(F.lit(weights[f]) * gap, DECIMALS) + F.lit(0.0)  # no negative zero
        parts.append(
            F.struct(
                part.isNull().alias("unknown"),
                (-part).alias("order"),
                F.lit(f).alias("feature"),
                F.col(f).alias("value"),
                part.alias("contribution"),
            )
        )
    ranked = matrix.select(key, F.posexplode(F.array_sort(F.array(*parts))).alias("position", "p"))
    return ranked.select(
        key,
        "p.feature",
        "p.value",
        "p.contribution",
        F.when(~F.col("p.unknown"), F.col("position") + 1).cast("int").alias("reason_rank"),
    )
