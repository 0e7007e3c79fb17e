"""Replayed and corrected feed lines: one current line per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.operators.joins import bounded_broadcast


def current_lines(raw: DataFrame) -> DataFrame:
    """The last-landed line of every ``transaction_id``; lines without an id all stay.

    Only ids and positions are grouped. The few ids that repeat then mark the
    superseded lines, so whole feed lines are not shuffled.
    """
    repeated = (
        raw.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max("row_seq").alias("_last"), F.count(F.lit(1)).alias("_lines"))
        .where(F.col("_lines") > 1)
        .select("transaction_id", "_last")
    )
    marked = raw.join(bounded_broadcast(repeated), "transaction_id", "left")
    current = F.col("_last").isNull() | (F.col("row_seq") == F.col("_last"))
    return marked.where(current).select(*raw.columns)
