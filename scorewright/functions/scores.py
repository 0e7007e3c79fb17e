"""Mapping a default probability to a credit score and a risk band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_MIN = 300
SCORE_MAX = 850
# Probability above which a customer is in each band (strictly greater).
HIGH_RISK_ABOVE = 0.6
MEDIUM_RISK_ABOVE = 0.3


def logistic(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def credit_score(p: Column) -> Column:
    """floor(850 - 550 p), limited to 300..850; null for a null or NaN p."""
    raw = F.floor(F.lit(float(SCORE_MAX)) - p * F.lit(float(SCORE_MAX - SCORE_MIN)))
    bounded = F.greatest(F.lit(SCORE_MIN), F.least(F.lit(SCORE_MAX), raw.cast("int")))
    return F.when(p.isNotNull() & ~F.isnan(p), bounded)


def risk_band(p: Column) -> Column:
    """'High Risk' above 0.6, 'Medium Risk' above 0.3, else 'Low Risk'."""
    return (
        F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
        .when(p > HIGH_RISK_ABOVE, F.lit("High Risk"))
        .when(p > MEDIUM_RISK_ABOVE, F.lit("Medium Risk"))
        .otherwise(F.lit("Low Risk"))
    )


def hard_label(p: Column, threshold: float = 0.5) -> Column:
    """1 when p exceeds the threshold, 0 otherwise, null for a null p."""
    return F.when(p.isNotNull(), (p > threshold).cast("int"))
