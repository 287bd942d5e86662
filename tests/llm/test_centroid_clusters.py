import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from docforge.llm import centroid_clusters as cc

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, block string"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "c", "b") for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def plain(ids, vectors, clusters, rounds, scale=1024):
    """Lloyd's algorithm with Python's own numbers."""
    rows = [[int(np.floor(float(np.float32(x)) * scale)) for x in v] for v in vectors]
    start = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest()))[:clusters]
    centres = [rows[i] for i in start]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(r, c)), k) for k, c in enumerate(centres)) for r in rows]

    for _ in range(rounds):
        labels = [k for _, k in assign()]
        for k in range(len(centres)):
            own = [r for r, label in zip(rows, labels) if label == k]
            if own:
                centres[k] = [sum(col) // len(own) for col in zip(*own)]
    return {i: (k, d) for i, (d, k) in zip(ids, assign())}, centres


def start():
    return F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)


@pytest.mark.parametrize("broadcast_rows", [1000, 100])
def test_equal_to_plain_lloyd_over_shards_and_blocks(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(cc, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(cc, "BLOCK_ROWS", 37)
    monkeypatch.setattr(cc, "SHARD_COLUMNS", 4)
    vectors = np.random.default_rng(2).standard_normal((300, 10)).round(1).tolist()
    found, centroids = cc.cluster_vectors(table(spark, vectors).repartition(3), 7, 4, start(), 10)
    expected, centres = plain(range(300), vectors, 7, 4)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centroids.tolist() == centres


def test_embedding_clusters_match_plain_lloyd(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()
    expected, centres = plain([r.vec_id for r in rows], [r.embedding for r in rows], 8, 10)
    got = cc.embedding_clusters(spark, f"{data_dir}/sf0.001").collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected
    for r in got:
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.cluster_inertia == sum(d for k, d in expected.values() if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_odd_vectors(spark):
    odd = [None, [1, None], [1, float("nan")], [float("-inf"), 1], [1, 2, 3], [], [0, 0], [0, 0], [9, 9], [3e38, -3e38]]
    found, centroids = cc.cluster_vectors(table(spark, odd, [1, 2, 3, 4, 5, 6, 7, 7, None, 9]), 3, 2, start(), 2)
    rows = found.collect()
    assert sorted((r.id or 0) for r in rows) == [0, 7, 7, 9] and len(centroids) == 3
    assert all(r.distance >= 0 for r in rows)


def test_fewer_vectors_than_clusters_and_none(spark):
    found, centroids = cc.cluster_vectors(table(spark, [[1, 2]]), 5, 3, start(), 2)
    assert [tuple(r) for r in found.collect()] == [(0, 0, 0)] and len(centroids) == 1
    found, centroids = cc.cluster_vectors(table(spark, []), 5, 3, start(), 2)
    assert found.collect() == [] and len(centroids) == 0
