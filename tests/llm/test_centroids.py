"""Clusters and centroids against a plain computation over whole integer vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from scorewright.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, label int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


def plain_clusters(rows, k, rounds=3):
    """(id, cluster, distance) rows and final centroids, vector by vector."""
    points = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows]
    ranked = sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())
    centres = [p for _, p in ranked[:k]]

    def assign():
        for i, p in points:
            found = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres]
            yield i, found.index(min(found)), min(found), p

    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, cluster, _, p in assign():
            members[cluster].append(p)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    return sorted((i, c, d) for i, c, d, _ in assign()), centres


def test_clusters_equal_the_plain_computation(spark, scratch_dir):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(i % 7, 0.4, 5).round(1).tolist()) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(60)]
    unusable = [(900, None), (901, [1.0] * 4), (902, [1.0, None, 0.0, 0.0, 0.0]), (903, [math.nan] * 5)]
    unusable += [(904, [math.inf] * 5), (905, [])]
    table = vectors(spark, rows + unusable).repartition(6)
    found, centres = centroids.cluster_vectors(table, scratch_dir, dimensions=5, k=9)
    expected, expected_centres = plain_clusters(rows, 9)
    assert sorted(map(tuple, found.collect())) == expected
    assert centres.tolist() == expected_centres


def test_few_vectors_ties_and_repeats(spark, scratch_dir):
    rows = [(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 1.0])]
    found, centres = centroids.cluster_vectors(vectors(spark, rows + rows), scratch_dir, dimensions=2, k=16)
    assert len(centres) == 6
    expected, _ = plain_clusters(rows + rows, 16)
    assert sorted(map(tuple, found.collect())) == expected


def test_subvector_codes_lose_nothing():
    whole = np.random.default_rng(1).integers(-9, 9, (1000, 5)).astype(np.int32)
    codes, subvectors = centroids.encode_chunk(whole)
    assert (np.hstack([s[c] for s, c in zip(subvectors, codes)]) == whole).all()


def test_table_of_results(spark, scratch_dir):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 1, 64).tolist()) for i in range(50)] + [(None, [0.5] * 64)]
    vectors(spark, rows).write.parquet(f"{scratch_dir}/full/embeddings.parquet")
    found = centroids.cluster_embeddings(spark, f"{scratch_dir}/full").collect()
    assert len(found) == 51
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for cluster in {r.cluster for r in found}:
        members = [r for r in found if r.cluster == cluster]
        assert {r.cluster_inertia for r in members} == {sum(r.distance for r in members)}
        assert len({r.centroid_sha256 for r in members}) == 1


def test_empty_table(spark, scratch_dir):
    vectors(spark, []).write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    assert centroids.cluster_embeddings(spark, f"{scratch_dir}/none").count() == 0


def test_too_large_components_are_an_error(spark, scratch_dir):
    with pytest.raises(ValueError, match="exactly"):
        centroids.cluster_vectors(vectors(spark, [(1, [1e30, 0.0])]), scratch_dir, dimensions=2)
