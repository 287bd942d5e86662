"""Exact k-means on whole numbers, sharded by dimension.

Vectors are cut into blocks, and each block into shards of a few columns.  A round has three steps:

1. Every shard computes the partial distances of its columns to its slice of the centroids.
2. The partial distances of a block are added up over its shards, which gives each vector's
   nearest centroid.
3. Every shard adds up its columns by centroid, and the sums make the new slice.

Between the steps only distances, labels and sums move, while the shards stay where they are.  Labels
take a byte a vector or two.  Up to a number of vectors they are broadcast; beyond it the shards are
dealt by block and shard once, and the labels are dealt to them in the same way.  Whole numbers make
sums exact, so the result depends neither on the order of the rows nor on how they are split.

The centroids are a model of bounded size.  They travel with the tasks of each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.vectors import blocks, usable_vectors, vector_rows
from docforge.runtime import work_dir
from docforge.sources.tables import table

#: Vectors of a block and columns of a shard.
BLOCK_ROWS, SHARD_COLUMNS = 2_048, 32

#: Most components of all centroids together: they are sent to every task.
MODEL_CELLS = 1 << 22

#: Vectors up to which their labels are broadcast.
BROADCAST_ROWS = 1 << 24

SHARD = "block bigint, shard int, cells binary"


def whole_numbers(cells: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)``, kept within bounds that let squared distances fit 64 bits."""
    most = 2.0 ** ((61 - int(np.ceil(np.log2(max(1, cells.shape[1]))))) // 2)
    return np.clip(np.floor(cells.astype(np.float64) * scale), -most, most).astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers in the shortest type that holds them; the first byte is its length."""
    reach = max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)))
    size = next(s for s in (1, 2, 4, 8) if reach < 1 << 8 * s - 1)
    return bytes([size]) + numbers.astype(f"i{size}").tobytes()


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, f"i{data[0]}", offset=1).reshape(-1, columns).astype(np.int64)


def _cut(dimensions: int, scale: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows, cells in blocks(batches, dimensions, BLOCK_ROWS):
            numbers = whole_numbers(cells, scale)
            shards = [_packed(numbers[:, c:c + SHARD_COLUMNS]) for c in range(0, dimensions, SHARD_COLUMNS)]
            ids = pa.array([rows["id"].to_pylist()] + [None] * (len(shards) - 1), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"block": [number] * len(shards), "shard": pa.array(range(len(shards)), pa.int32()),
                                              "cells": shards, "ids": ids})

    return cut


def _partial_distances(centroids: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, shard, cells in zip(*(c.to_pylist() for c in batch.select(["block", "shard", "cells"]).columns)):
                part = centroids[:, shard * SHARD_COLUMNS:(shard + 1) * SHARD_COLUMNS]
                numbers = _unpacked(cells, part.shape[1])
                apart = np.stack([((numbers - centre) ** 2).sum(axis=1) for centre in part], axis=1)
                yield pa.RecordBatch.from_pydict({"block": [number], "distances": [_packed(apart)]})

    return measure


def _nearest(count: int):
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, parts in zip(batch.column("block").to_pylist(), batch.column("parts").to_pylist()):
                apart = sum(_unpacked(part, count) for part in parts)
                label = apart.argmin(axis=1)
                yield pa.RecordBatch.from_pydict({"block": [number], "labels": [_packed(label)],
                                                  "distances": [_packed(apart[np.arange(len(label)), label])]})

    return nearest


def _labels(shards: DataFrame, centroids: np.ndarray, tasks: int) -> DataFrame:
    """``(block, labels, distances)``: the nearest centroid of every vector; ties go to the smaller number."""
    parts = shards.mapInArrow(_partial_distances(centroids), "block bigint, distances binary")
    whole = parts.groupBy("block").agg(F.collect_list("distances").alias("parts")).coalesce(tasks)
    return whole.mapInArrow(_nearest(len(centroids)), "block bigint, labels binary, distances binary")


def _sums(count: int, dimensions: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dimensions), np.int64), {}
        for batch in batches:
            for shard, cells, labels in zip(*(batch.column(c).to_pylist() for c in ("shard", "cells", "labels"))):
                first = shard * SHARD_COLUMNS
                numbers, label = _unpacked(cells, min(SHARD_COLUMNS, dimensions - first)), _unpacked(labels, 1)[:, 0]
                order = np.argsort(label, kind="stable")
                found, starts, n = np.unique(label[order], return_index=True, return_counts=True)
                sums[found, first:first + numbers.shape[1]] += np.add.reduceat(numbers[order], starts, axis=0)
                sizes.setdefault(shard, np.zeros(count, np.int64))[found] += n
        for shard, size in sizes.items():
            used = np.flatnonzero(size)
            part = sums[used, shard * SHARD_COLUMNS:(shard + 1) * SHARD_COLUMNS]
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard] * len(used), pa.int32()), "cluster": pa.array(used, pa.int32()),
                                              "size": size[used], "sums": pa.array(list(part), pa.list_(pa.int64()))})

    return add


def _moved(shards: DataFrame, labels: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a round: each shard's slice from its own columns; empty clusters stay."""
    count, dimensions = centroids.shape
    parts = shards.join(labels, ["block", "shard"]).mapInArrow(
        _sums(count, dimensions), "shard int, cluster int, size bigint, sums array<bigint>")
    total = [F.sum(F.get("sums", F.lit(i))).alias(f"c{i}") for i in range(min(SHARD_COLUMNS, dimensions))]
    moved = centroids.copy()
    for row in parts.groupBy("shard", "cluster").agg(F.sum("size").alias("size"), *total).collect():
        for i, value in enumerate(row[3:]):
            if value is not None:
                moved[row.cluster, row.shard * SHARD_COLUMNS + i] = value // row.size
    return moved


def _results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, labels, apart in zip(batch.column("ids"), *(batch.column(c).to_pylist() for c in ("labels", "distances"))):
            yield pa.RecordBatch.from_pydict({"id": ids.values, "cluster": pa.array(_unpacked(labels, 1)[:, 0], pa.int32()),
                                              "distance": _unpacked(apart, 1)[:, 0]})


def _first_centroids(rows: DataFrame, order: Column, count: int, dimensions: int, scale: int) -> np.ndarray:
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, cells = usable_vectors(batch.column("vector"), dimensions)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id").take(pa.array(places)),
                                              "numbers": pa.array(list(whole_numbers(cells, scale)), pa.list_(pa.int64()))})

    kept = rows.mapInArrow(usable, "id bigint, numbers array<bigint>")
    first = kept.orderBy(order.asc_nulls_last(), "id", "numbers").limit(count).collect()
    return np.array([row.numbers for row in first], np.int64).reshape(-1, dimensions)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, order: Column, dimensions: int, scale: int = 1024,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``(id, cluster, distance)`` of every vector after ``rounds`` rounds, and the final centroids.

    A component ``x`` counts as ``floor(scale * x)``; where that is so large that squared distances
    would not fit 64 bits, the largest number that does stands for it.  The first centroids are the
    vectors that come first by ``order``, an expression on ``id``; ties go by id and components.
    There are fewer clusters where there are fewer vectors, and none in an empty table.

    Vectors that are null, of another length than ``dimensions``, or that hold null or non-finite
    components are left out.  Rows that repeat count each time.  A null id is kept.  Columns beside
    the id and the vector are ignored.
    """
    if clusters * dimensions > MODEL_CELLS:
        raise ValueError(f"{clusters} centroids of {dimensions} components exceed {MODEL_CELLS} numbers")
    spark = vectors.sparkSession
    folder = work_dir(spark, "centroid-clusters")
    rows = vector_rows(vectors, id_col, vector_col, BLOCK_ROWS)
    centroids = _first_centroids(rows, order, clusters, dimensions, scale)
    if not len(centroids):
        return spark.createDataFrame([], "id bigint, cluster int, distance bigint"), centroids
    rows.mapInArrow(_cut(dimensions, scale), SHARD + ", ids array<bigint>").write.parquet(f"{folder}/shards")
    stored = spark.read.parquet(f"{folder}/shards")
    tasks = max(spark.sparkContext.defaultParallelism, stored.rdd.getNumPartitions())
    few = stored.agg(F.sum(F.size("ids"))).first()[0] <= BROADCAST_ROWS
    shards = stored.drop("ids") if few else stored.drop("ids").repartition(tasks, "block", "shard")
    shards = shards.persist(StorageLevel.MEMORY_AND_DISK)
    every_shard = F.explode(F.sequence(F.lit(0), F.lit((dimensions - 1) // SHARD_COLUMNS))).alias("shard")
    try:
        for _ in range(rounds):
            labels = _labels(shards, centroids, tasks).select("block", "labels", every_shard)
            centroids = _moved(shards, F.broadcast(labels) if few else labels, centroids)
        ids = stored.where("shard = 0").select("block", "ids")
        ids.join(_labels(shards, centroids, tasks), "block").mapInArrow(_results, "id bigint, cluster int, distance bigint").write.parquet(
            f"{folder}/clusters")
    finally:
        shards.unpersist()
    return spark.read.parquet(f"{folder}/clusters"), centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings in eight clusters after ten rounds, with each cluster's inertia and centroid."""
    start = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    found, centroids = cluster_vectors(table(spark, base_dir, "embeddings"), clusters=8, rounds=10, order=start, dimensions=64)
    inertia = {row.cluster: int(row.inertia) for row in
               found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids.tolist())]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
