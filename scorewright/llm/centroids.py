"""Centroid clustering of embeddings with dictionaries of subvectors.

Components are scaled to integers, so every distance and mean is exact. A
vector is cut into blocks of a few neighbouring dimensions. Vectors are held in
chunks, and each chunk keeps, per block, the distinct subvectors that occur in
it and one small code per vector: nothing is lost and little is stored. A round
measures every distinct subvector against every centroid once; a vector's
distance to a centroid is the sum of what its codes point to. Sums for the new
centroids are counts of codes times their subvectors. Only these sums, a few
numbers per centroid, reach the driver.

Vectors of another length, null vectors and those with a null or non-finite
component are left out. Repeated rows are clustered each on their own; an
empty table gives no rows. With fewer vectors than centroids wanted, every
vector starts one. A component beyond 2^21 in size could not be squared exactly
in 64 bits and is an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.tables import read_table
from scorewright.workspace import run_dir, write_and_read

DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
# Components become floor(SCALE * x).
SCALE = 64
# Neighbouring dimensions that share a dictionary.
BLOCK_DIMENSIONS = 2
# Vectors per chunk at most; a code then fits 16 bits.
CHUNK_VECTORS = 1 << 16
# Scaled components up to this size have exact squared distances in 64 bits.
LARGEST = 1 << 27

CHUNK_SCHEMA = "vec_ids array<long>, codes binary, subvectors array<binary>"


def usable(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has the right length and only finite components."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & ~unusable, F.lit(False))


def _scaled(values: np.ndarray) -> np.ndarray:
    scaled = np.floor(SCALE * values.astype(np.float64))
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component beyond {LARGEST // SCALE} can't be measured exactly")
    return scaled.astype(np.int32)


def encode_chunk(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes (block, vector) and each block's distinct subvectors, of integer vectors."""
    codes, subvectors = [], []
    for start in range(0, vectors.shape[1], BLOCK_DIMENSIONS):
        distinct, code = np.unique(vectors[:, start : start + BLOCK_DIMENSIONS], axis=0, return_inverse=True)
        codes.append(code.reshape(-1).astype("<u2"))
        subvectors.append(distinct)
    return np.array(codes, "<u2"), subvectors


def _encoder(dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encoded(ids: list[pa.Array], parts: list[np.ndarray]) -> pa.RecordBatch:
        codes, subvectors = encode_chunk(np.concatenate(parts))
        return pa.RecordBatch.from_pydict(
            {
                "vec_ids": pa.array([pa.concat_arrays(ids)], pa.list_(pa.int64())),
                "codes": [codes.tobytes()],
                "subvectors": [[s.astype("<i4").tobytes() for s in subvectors]],
            }
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, waiting = [], [], 0
        for whole in batches:
            for start in range(0, whole.num_rows, CHUNK_VECTORS):
                batch = whole.slice(start, CHUNK_VECTORS)
                if waiting + batch.num_rows > CHUNK_VECTORS:
                    yield encoded(ids, parts)
                    ids, parts, waiting = [], [], 0
                ids.append(batch.column(0))
                parts.append(_scaled(batch.column(1).flatten().to_numpy()).reshape(-1, dimensions))
                waiting += batch.num_rows
        if waiting:
            yield encoded(ids, parts)

    return encode


def _read_chunk(codes: bytes, subvectors: list[bytes], dimensions: int) -> tuple[np.ndarray, list[np.ndarray]]:
    widths = [min(BLOCK_DIMENSIONS, dimensions - start) for start in range(0, dimensions, BLOCK_DIMENSIONS)]
    distinct = [np.frombuffer(s, "<i4").reshape(-1, w).astype(np.int64) for s, w in zip(subvectors, widths)]
    return np.frombuffer(codes, "<u2").reshape(len(widths), -1), distinct


def nearest(codes: np.ndarray, subvectors: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of every vector's nearest centroid; ties go to the smaller number."""
    distances = np.zeros((codes.shape[1], len(centroids)), np.int64)
    start = 0
    for code, distinct in zip(codes, subvectors):
        parts = centroids[:, start : start + distinct.shape[1]]
        partial = ((distinct[:, None, :] - parts[None, :, :]) ** 2).sum(axis=2)
        distances += partial[code]
        start += distinct.shape[1]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def cluster_sums(codes: np.ndarray, subvectors: list[np.ndarray], cluster: np.ndarray, k: int) -> np.ndarray:
    """Per cluster: the sum of each dimension over its vectors, then their number."""
    sums = []
    for code, distinct in zip(codes, subvectors):
        counts = np.bincount(cluster * len(distinct) + code, minlength=k * len(distinct))
        sums.append(counts.reshape(k, len(distinct)) @ distinct)
    return np.hstack([*sums, np.bincount(cluster, minlength=k)[:, None]])


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the rounded-down mean of its vectors; empty ones stay."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["codes", "subvectors"]).to_pylist():
                codes, subvectors = _read_chunk(row["codes"], row["subvectors"], dimensions)
                cluster, _ = nearest(codes, subvectors, centroids)
                found = cluster_sums(codes, subvectors, cluster, k)
                number, part = np.indices(found.shape).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([number, part, found.ravel()], ["cluster", "part", "total"])

    partial = chunks.select("codes", "subvectors").mapInArrow(sums, "cluster long, part long, total long")
    totals = np.zeros((k, dimensions + 1), np.int64)
    for row in partial.groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
        totals[row.cluster, row.part] = row.total
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def _assigned(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    dimensions = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, vec_ids in enumerate(batch.column("vec_ids")):
                codes = batch.column("codes")[i].as_py()
                cluster, distance = nearest(
                    *_read_chunk(codes, batch.column("subvectors")[i].as_py(), dimensions), centroids
                )
                columns = [vec_ids.values, cluster.astype(np.int32), distance]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return chunks.mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, folder: str, dimensions: int = DIMENSIONS, k: int = CENTROIDS, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of every usable row of ``vectors(vec_id, embedding)``, and the centroids.

    The first centroids are the ``k`` vectors whose ids have the smallest
    hashes. Chunks and assignments are written to ``folder``.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(usable(F.col("embedding"), dimensions))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "embedding").limit(k).collect()
    centroids = _scaled(np.array([r.embedding for r in first]).reshape(-1, dimensions)).astype(np.int64)
    chunks = write_and_read(rows.mapInArrow(_encoder(dimensions), CHUNK_SCHEMA), f"{folder}/chunks")
    for _ in range(rounds if first else 0):
        centroids = _moved(chunks, centroids)
    return write_and_read(_assigned(chunks, centroids), f"{folder}/assigned"), centroids


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the spread of its cluster and of all."""
    folder = run_dir(spark, "centroids")
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"), folder)
    spread = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(i, spread.get(i, 0), sum(spread.values()), digest) for i, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
