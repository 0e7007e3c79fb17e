"""Customer rollups as they stood after each landing period, from one pass over the feed.

Lines are summed up per customer and period first, so a customer with a tenth of
the feed has no more rows than there are periods. Running totals over these rows
then give the rollup of everything landed up to each period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.operators.customers import KEY
from scorewright.operators.features import KEPT_COLUMNS


def period_sums(clean: DataFrame, period: Column) -> DataFrame:
    """Per customer and ``period``: sums that can be added up over periods."""
    amount = F.col("amount")
    kept = F.struct("row_seq", *KEPT_COLUMNS)
    return clean.groupBy(KEY, period.alias("period")).agg(
        F.max_by(kept, "row_seq").alias("kept"),
        F.max(F.unix_micros("transaction_start_time")).alias("latest_micros"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.abs(amount)).alias("monetary"),
        F.sum(amount).alias("total_amount"),
        F.avg(amount).alias("_mean"),
        (F.var_pop(amount) * F.count(F.lit(1))).alias("_spread"),
    )


def running_rollup(sums: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """One row per key and period, with the columns of a customer rollup over all periods up to it.

    Deviations are taken from the key's first mean, so that sums of squares stay
    small and an unvarying amount keeps a deviation of zero.
    """
    so_far = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.first("_mean").over(so_far)
    rows = sums.withColumn("_shift", F.col("_mean") - base)
    squares = F.col("_spread") + F.col("frequency") * F.col("_shift") * F.col("_shift")
    rows = rows.select(
        *keys,
        "period",
        F.max("kept").over(so_far).alias("kept"),
        F.max("latest_micros").over(so_far).alias("latest_micros"),
        *[F.sum(c).over(so_far).alias(c) for c in ("frequency", "monetary", "total_amount")],
        F.sum(F.col("frequency") * F.col("_shift")).over(so_far).alias("_shifts"),
        F.sum(squares).over(so_far).alias("_squares"),
    )
    n = F.col("frequency")
    variance = (F.col("_squares") - F.col("_shifts") * F.col("_shifts") / n) / F.greatest(n - 1, F.lit(1))
    std = F.when(n > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).otherwise(0.0)
    return rows.withColumn("average_amount", F.col("total_amount") / n).withColumn("std_amount", std).drop(
        "_shifts", "_squares"
    )


def as_of(running: DataFrame, before: Column, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """The rollup of every key from the periods before ``before``."""
    columns = [c for c in running.columns if c not in keys]
    latest = F.max_by(F.struct(*columns), "period").alias("_latest")
    return running.where(F.col("period") < before).groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def _minute(instant: str) -> Column:
    return F.date_trunc("minute", instant)


def landed_before(lines: DataFrame, instants: DataFrame, landed: str = "loaded_at") -> DataFrame:
    """``lines`` with a ``period``: the first instant at which the line is known.

    ``instants`` holds the times ``at`` at which a customer's lines are asked for.
    For each of them, the customer's lines with a period up to it are exactly
    those that landed before it. All other lines share the end of their minute.
    Lines and instants meet by customer and minute, so a customer with a third of
    the feed is spread over as many groups as there are minutes.
    """
    cuts = instants.where("at is not null").groupBy(KEY, _minute("at").alias("_minute"))
    cuts = cuts.agg(F.array_sort(F.collect_set("at")).alias("_cuts"))
    placed = lines.withColumn("_minute", _minute(landed)).join(cuts, [KEY, "_minute"], "left")
    following = F.filter("_cuts", lambda cut: cut > F.col(landed))
    period = F.coalesce(F.get(following, F.lit(0)), F.col("_minute") + F.make_dt_interval(mins=F.lit(1)))
    return placed.withColumn("period", period).drop("_minute", "_cuts")


def known_at(running: DataFrame, asked: DataFrame, at: str) -> DataFrame:
    """Every row of ``asked`` with the ``rollup`` of its customer at the time ``at``, null before the first period.

    Both tables are sorted together, so no row meets more than one rollup.
    """
    rollup = F.struct(*[c for c in running.columns if c not in (KEY, "period")]).alias("rollup")
    events = running.select(KEY, "period", rollup).unionByName(
        asked.select(KEY, F.col(at).alias("period"), F.struct(*asked.columns).alias("asked")), allowMissingColumns=True
    )
    # The frame takes in all rows of the same time, whichever comes first.
    so_far = Window.partitionBy(KEY).orderBy("period").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last("rollup", ignorenulls=True).over(so_far)
    return events.select("asked", latest.alias("rollup")).where("asked is not null").select("asked.*", "rollup")
