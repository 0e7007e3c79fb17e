"""Exact order statistics of very large columns, in bounded memory.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, so at scale one task would hold a whole column. Here each wanted rank
is found by narrowing an interval instead: every pass counts the values of the
current interval in a fixed number of buckets (one small aggregation with
map-side partial counts), keeps the bucket that holds the rank, and stops once
the bucket holds few values; those are then ranked by a window over at most
``FINAL_ROWS`` values. The bucket number never decreases as the value grows,
so buckets are contiguous value ranges and the counting is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS = 4096
FINAL_ROWS = 50_000
MAX_PASSES = 64


@dataclass
class _Target:
    column: str
    rank: int
    lo: float
    hi: float
    below: int
    count: int
    value: float | None = None


def _probe_table(spark: SparkSession, targets: list[_Target]) -> DataFrame:
    probes = sorted({(t.column, t.lo, t.hi) for t in targets})
    return spark.createDataFrame(
        [(i, c, lo, hi) for i, (c, lo, hi) in enumerate(probes)],
        "probe int, column_name string, lo double, hi double",
    ), {p: i for i, p in enumerate(probes)}


def _in_probe(values: DataFrame, probes: DataFrame) -> DataFrame:
    return values.join(
        F.broadcast(probes),
        (values["column_name"] == probes["column_name"])
        & (F.col("x") >= F.col("lo"))
        & (F.col("x") <= F.col("hi")),
    ).select("probe", "x", "lo", "hi")


def order_statistics(values: DataFrame, ranks: dict[str, Sequence[int]]) -> dict[tuple[str, int], float]:
    """Values at 0-based ``ranks`` of each column in sorted order.

    ``values`` is long: (column_name, x) with no nulls or NaN. Ranks out of
    range are ignored.
    """
    spark = values.sparkSession
    stats = {
        r.column_name: r
        for r in values.groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        .collect()
    }
    targets: list[_Target] = []
    for col, rs in ranks.items():
        st = stats.get(col)
        if st is None:
            continue
        for r in sorted(set(rs)):
            if 0 <= r < st.n:
                targets.append(_Target(col, r, float(st.lo), float(st.hi), 0, int(st.n)))
    for _ in range(MAX_PASSES):
        for t in targets:
            if t.value is None and t.lo == t.hi:
                t.value = t.lo
        open_ = [t for t in targets if t.value is None and t.count > FINAL_ROWS]
        if not open_:
            break
        probes, index = _probe_table(spark, open_)
        scaled = (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(BUCKETS))
        bucket = F.least(F.lit(BUCKETS - 1), F.floor(scaled).cast("int"))
        hist = (
            _in_probe(values, probes)
            .groupBy("probe", bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"))
            .collect()
        )
        by_probe: dict[int, list] = {}
        for h in hist:
            by_probe.setdefault(h.probe, []).append(h)
        for t in open_:
            rows = sorted(by_probe.get(index[(t.column, t.lo, t.hi)], []), key=lambda h: h.b)
            need = t.rank - t.below
            seen = 0
            for h in rows:
                if need < seen + h.n:
                    t.below += seen
                    t.lo, t.hi, t.count = float(h.mn), float(h.mx), int(h.n)
                    break
                seen += h.n
    pending = [t for t in targets if t.value is None]
    if pending:
        if any(t.count > FINAL_ROWS for t in pending):
            raise RuntimeError("order statistics did not narrow within the pass limit")
        probes, index = _probe_table(spark, pending)
        w = Window.partitionBy("probe").orderBy("x")
        ranked = _in_probe(values, probes).select("probe", "x", (F.row_number().over(w) - 1).alias("i"))
        wanted = spark.createDataFrame(
            [(index[(t.column, t.lo, t.hi)], t.rank - t.below) for t in pending], "probe int, i long"
        )
        found = {
            (r.probe, r.i): float(r.x)
            for r in ranked.join(F.broadcast(wanted), ["probe", "i"]).collect()
        }
        for t in pending:
            t.value = found[(index[(t.column, t.lo, t.hi)], t.rank - t.below)]
    return {(t.column, t.rank): t.value for t in targets}


def interpolated_quantiles(
    values: DataFrame, counts: dict[str, int], probs: Sequence[float]
) -> dict[tuple[str, float], float | None]:
    """Linearly interpolated quantiles at position (n - 1) * p, counting from 0."""
    ranks: dict[str, list[int]] = {}
    for col, n in counts.items():
        rs = []
        for p in probs:
            pos = (n - 1) * p
            lo = math.floor(pos)
            rs += [lo, min(lo + 1, n - 1)]
        ranks[col] = rs
    stats = order_statistics(values, ranks)
    out: dict[tuple[str, float], float | None] = {}
    for col, n in counts.items():
        for p in probs:
            if n <= 0:
                out[(col, p)] = None
                continue
            pos = (n - 1) * p
            lo = math.floor(pos)
            frac = pos - lo
            a = stats[(col, lo)]
            b = stats[(col, min(lo + 1, n - 1))]
            out[(col, p)] = a + (b - a) * frac if frac > 0 else a
    return out
