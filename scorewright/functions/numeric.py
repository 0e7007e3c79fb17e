"""Numeric helpers: NaN handling and the log transform of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(x: Column) -> Column:
    """A double with NaN turned into null, so NaN counts as missing."""
    return F.when(~F.isnan(x), x)


def is_missing(x: Column, is_double: bool) -> Column:
    return (x.isNull() | F.isnan(x)) if is_double else x.isNull()


def log_value(v: Column) -> Column:
    """ln(1 + |v|) where |v| > 0; null for zero, null or NaN."""
    a = F.abs(nan_to_null(v))
    return F.when(a > 0, F.log1p(a))
