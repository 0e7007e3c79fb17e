"""RFM segments: standardization, nearest-centre assignment and 3-means fitting.

Centres are few (k of them), so assignment is a column expression over literal
centres: no join, and it stays inside whole-stage codegen. Fitting uses MLlib
k-means and then settles the result exactly: Lloyd steps until no centre moves
and single-point moves until none lowers the within-cluster sum of squares.
Each step is one distributed aggregation whose result has k rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.sources.schemas import RFM_FEATURES
from scorewright.sources.state import Center
from scorewright.workspace import write_and_read

# Rows per partition when pinning the fitting input (makes fits repeatable).
FIT_ROWS_PER_PARTITION = 50_000
# Single moves that one pass over the points collects; later passes find the rest.
MOVES_PER_PASS = 1_000
# A move must lower the total squared distance by more than this.
MIN_GAIN = 1e-12


class TooFewCustomers(ValueError):
    """There are fewer distinct customers than segments."""


def fit_scales(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column (one global aggregation)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        out[c] = (float(m) if m is not None else 0.0, float(s) if s is not None else 0.0)
    return out


def zscore(x: Column, mean: float, std: float) -> Column:
    """(x - mean) / std, dividing by 1 when the deviation is zero."""
    return (x.cast("double") - F.lit(mean)) / F.lit(std if std != 0 else 1.0)


def squared_distance(point: Sequence[Column], center: Sequence[float]) -> Column:
    terms = [(p - F.lit(c)) * (p - F.lit(c)) for p, c in zip(point, center)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_center(point: Sequence[Column], centers: Sequence[Center]) -> Column:
    """Id of the centre nearest to ``point``; the lowest id on a tie."""
    if len(centers) == 1:
        return F.lit(centers[0].cluster_id)
    candidates = [
        F.struct(squared_distance(point, c.coords).alias("d"), F.lit(c.cluster_id).alias("id"))
        for c in centers
    ]
    return F.least(*candidates).getField("id")


def risk_flag(cluster: Column, centers: Sequence[Center]) -> Column:
    """The high-risk flag of the given cluster id."""
    flags = F.create_map(*[x for c in centers for x in (F.lit(c.cluster_id), F.lit(c.is_high_risk))])
    return F.element_at(flags, cluster).cast("int")


def _centers_from(rows) -> list[Center]:
    return [
        Center(int(r.cid), (float(r.c0), float(r.c1), float(r.c2)), 0)
        for r in sorted(rows, key=lambda r: r.cid)
    ]


def _cluster_means(points: DataFrame, cols: Sequence[str], centers: Sequence[Center]):
    pt = [F.col(c) for c in cols]
    assigned = points.select(*cols, nearest_center(pt, centers).alias("cid"))
    return assigned.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"c{i}") for i, c in enumerate(cols)]
    ).collect()


def _best_moves(points: DataFrame, cols: Sequence[str], centers: Sequence[Center], sizes: dict[int, int]) -> list:
    """The points whose move to another cluster lowers the total SSE the most, best first.

    Moving x from a (size na) to b (size nb) changes the SSE by
    nb/(nb+1)*|x-cb|^2 - na/(na-1)*|x-ca|^2.
    """
    pt = [F.col(c) for c in cols]
    own = nearest_center(pt, centers)
    moves = []
    for a in centers:
        na = sizes[a.cluster_id]
        if na <= 1:
            continue
        da = squared_distance(pt, a.coords) * F.lit(na / (na - 1))
        for b in centers:
            if b.cluster_id == a.cluster_id:
                continue
            nb = sizes[b.cluster_id]
            gain = da - squared_distance(pt, b.coords) * F.lit(nb / (nb + 1))
            move = F.struct(gain.alias("gain"), F.lit(a.cluster_id).alias("a"), F.lit(b.cluster_id).alias("b"))
            moves.append(F.when(own == a.cluster_id, move))
    if not moves:
        return []
    best = F.greatest(*moves) if len(moves) > 1 else moves[0]
    gaining = points.select(best.alias("m"), *cols).where(F.col("m.gain") > MIN_GAIN)
    return gaining.orderBy(F.desc("m.gain"), *cols).limit(MOVES_PER_PASS).collect()


def _apply_moves(moves: list, cols: Sequence[str], centers: Sequence[Center], sizes: dict[int, int]) -> list[Center]:
    """Centres after each move in turn that still lowers the total SSE when its turn comes."""
    means = {c.cluster_id: [float(v) for v in c.coords] for c in centers}
    sizes = dict(sizes)
    for row in moves:
        a, b = row.m.a, row.m.b
        x = [float(row[c]) for c in cols]
        na, nb = sizes[a], sizes[b]
        if na <= 1:
            continue
        from_a = math.dist(x, means[a]) ** 2 * na / (na - 1)
        if from_a - math.dist(x, means[b]) ** 2 * nb / (nb + 1) <= 0:
            continue
        means[a] = [(m * na - v) / (na - 1) for m, v in zip(means[a], x)]
        means[b] = [(m * nb + v) / (nb + 1) for m, v in zip(means[b], x)]
        sizes[a], sizes[b] = na - 1, nb + 1
    return [Center(c.cluster_id, tuple(means[c.cluster_id]), c.is_high_risk) for c in centers]


def _same_centers(a: Sequence[Center], b: Sequence[Center], tol: float = 1e-12) -> bool:
    """Equal up to float noise from summing in a different order."""
    return all(
        x.cluster_id == y.cluster_id
        and all(abs(u - v) <= tol * (1.0 + abs(v)) for u, v in zip(x.coords, y.coords))
        for x, y in zip(a, b)
    )


def settle(
    points: DataFrame, cols: Sequence[str], centers: Sequence[Center], max_rounds: int = 10_000
) -> tuple[list[Center], dict[int, int]]:
    """Lloyd steps to a fixed point, then improving single moves, repeated.

    Returns centres equal to their clusters' means and the cluster sizes. Every
    round lowers the total squared distance, so this ends by itself; if
    ``max_rounds`` come first it fails rather than return unsettled centres.
    """
    centers = list(centers)
    for _ in range(max_rounds):
        rows = _cluster_means(points, cols, centers)
        if len(rows) < len(centers):
            raise ValueError("a segment lost all its customers while fitting")
        new = _centers_from(rows)
        sizes = {int(r.cid): int(r.n) for r in rows}
        if _same_centers(new, centers):
            moves = _best_moves(points, cols, centers, sizes)
            if not moves:
                return centers, sizes
            new = _apply_moves(moves, cols, centers, sizes)
        centers = new
    raise RuntimeError(f"segments did not settle within {max_rounds} rounds")


def pinned(points: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Points in a partitioning fixed by the data alone, for repeatable fits."""
    parts = max(1, math.ceil(n_rows / FIT_ROWS_PER_PARTITION))
    return points.repartition(parts, key).sortWithinPartitions(key)


def distinct_points(points: DataFrame, cols: Sequence[str], k: int) -> int:
    """How many distinct points there are, counting up to ``k``.

    Each probe asks for one point unlike those found so far; a probe with a
    limit stops scanning as soon as it finds one, so this never aggregates the
    whole table.
    """
    found: list[tuple] = []
    for _ in range(k):
        cond = F.lit(True)
        for p in found:
            same = F.lit(True)
            for c, v in zip(cols, p):
                same = same & (F.col(c) == F.lit(v))
            cond = cond & ~same
        row = points.select(*cols).where(cond).limit(1).collect()
        if not row:
            break
        found.append(tuple(row[0]))
    return len(found)


def fit_kmeans(points: DataFrame, cols: Sequence[str], key: str, k: int = 3, seed: int = 42):
    """Fit k centres on ``cols`` of ``points``; returns (centres, sizes).

    Fails when there are fewer than k distinct points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    distinct = distinct_points(points, cols, k)
    if distinct < k:
        raise TooFewCustomers(f"need at least {k} distinct points to fit {k} segments, got {distinct}")
    n = points.count()
    data = pinned(points.select(key, *cols), key, n)
    vec = VectorAssembler(inputCols=list(cols), outputCol="features").transform(data)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-9, featuresCol="features").fit(vec)
    centers = [
        Center(i, tuple(float(v) for v in c), 0) for i, c in enumerate(model.clusterCenters())
    ]
    return settle(points.select(*cols), cols, centers)


def renumber(centers: Sequence[Center], order_key: dict[int, float]) -> dict[int, int]:
    """Old id -> new id, numbering clusters by ascending ``order_key`` then old id."""
    ordered = sorted(centers, key=lambda c: (order_key[c.cluster_id], c.cluster_id))
    return {c.cluster_id: i for i, c in enumerate(ordered)}


@dataclass(frozen=True)
class FittedSegments:
    """RFM scaling, centres numbered by rising mean recency, and each one's number of customers."""

    scales: dict[str, tuple[float, float]]
    centers: tuple[Center, ...]
    sizes: dict[int, int]


def fit_segments(customers: DataFrame, key: str, out: str, k: int = 3, seed: int = 42) -> FittedSegments:
    """Fit RFM scaling and ``k`` settled segments; the one with the highest mean recency is high-risk.

    The scaled points are written under ``out``, as every step of the fit reads them.
    """
    scales = fit_scales(customers, RFM_FEATURES)
    zcols = [f"{f}_z" for f in RFM_FEATURES]
    scaled = [zscore(F.col(f), *scales[f]).alias(z) for f, z in zip(RFM_FEATURES, zcols)]
    points = write_and_read(customers.select(key, "recency", *scaled), f"{out}/rfm_points").cache()
    centers, _ = fit_kmeans(points, zcols, key, k, seed)
    assigned = points.select("recency", nearest_center([F.col(c) for c in zcols], centers).alias("cluster_id"))
    profile = assigned.groupBy("cluster_id").agg(F.avg("recency").alias("recency"), F.count(F.lit(1)).alias("n")).collect()
    points.unpersist()
    recency = {r.cluster_id: r.recency for r in profile}
    number = renumber(centers, recency)
    top = max(recency, key=lambda c: (recency[c], -c))
    fitted = sorted((number[c.cluster_id], c.coords, int(c.cluster_id == top)) for c in centers)
    return FittedSegments(scales, tuple(Center(*c) for c in fitted), {number[r.cluster_id]: r.n for r in profile})


def segment_columns(scales: Mapping[str, tuple[float, float]], centers: Sequence[Center]) -> tuple[Column, Column]:
    """``cluster_id`` and ``is_high_risk`` of rows with unscaled recency, frequency and monetary value."""
    cluster = nearest_center([zscore(F.col(f), *scales[f]) for f in RFM_FEATURES], centers).cast("int")
    return cluster, risk_flag(cluster, centers)
