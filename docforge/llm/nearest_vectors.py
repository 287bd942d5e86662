"""Nearest neighbours by collision-counting hashing.

The vectors are cut into blocks.  Within a block, every direction of an orthonormal set gives one
sorted array of projections.  Around a query's own projection a window opens in each array, and a
vector collides with the query where it lies within the window.  Vectors that collide often enough
are verified by their exact distance.  While a block has not given as many neighbours as asked for
within the current radius, all windows widen in proportion (virtual rehashing), so that one set of
arrays serves every radius.  Windows that hold the whole block verify all of it, so the search
always ends with enough neighbours if there are as many.

The needed number of collisions follows from how many a vector at the current radius has: it is
missed with the probability ``MISSED`` at most.  Nearer vectors collide more often.

Every query meets every block.  A block sends on its best few for each query, and a window with a
limit merges them before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docforge.llm.vectors import blocks, vector_rows
from docforge.runtime import work_dir
from docforge.sources.tables import table

#: Vectors of a block (its ranks fit 16 bits), and the most directions with a sorted array.
BLOCK_ROWS, DIRECTIONS = 16_384, 64

#: Half a window's width as a multiple of the radius, the share of vectors at the radius that may
#: collide too seldom, and the factor by which the radius grows at first.
HALF_WIDTH, MISSED, GROWTH = 1.6, 0.1, 1.05

#: Rows of a block whose neighbours set the first radius.
SAMPLE_ROWS = 32

#: Queries of up to so many bytes are broadcast; more are joined block by block.
BROADCAST_BYTES = 64 << 20

BLOCK = "block bigint, ids array<bigint>, cells binary, places array<int>, query_ids array<bigint>, queries binary"
FOUND = "asker bigint, place int, query_id bigint, vec_id bigint, score double"


def directions(dimensions: int, count: int = DIRECTIONS, seed: int = 7) -> np.ndarray:
    """``count`` directions as columns, orthonormal but for their length of sqrt(dimensions)."""
    rng = np.random.default_rng(seed)
    bases = [np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-count // dimensions))]
    return np.concatenate(bases, axis=1)[:, :count] * np.sqrt(dimensions)


def needed_collisions(dimensions: int, count: int) -> int:
    """Collisions that all but ``MISSED`` of the vectors at the current radius reach."""
    normal = NormalDist()
    inside = 2 * normal.cdf(HALF_WIDTH) - 1
    # Squared projections on a whole basis add up to the squared distance, so collisions vary less.
    tied = min(count, dimensions) / dimensions * 2 * (HALF_WIDTH * normal.pdf(HALF_WIDTH)) ** 2
    spread = np.sqrt(count * max(inside * (1 - inside) - tied, 0.0))
    return max(1, int(count * inside + normal.inv_cdf(MISSED) * spread))


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    apart = vectors - query
    return np.sqrt((apart * apart).sum(axis=1))


class SortedProjections:
    """One block of vectors with a sorted array of projections for each direction."""

    def __init__(self, ids: pa.Array, vectors: np.ndarray, neighbours: int):
        self.missing = ids.is_null().to_numpy(zero_copy_only=False)
        self.ids = ids.fill_null(2**63 - 1).to_numpy(zero_copy_only=False)
        self.vectors = vectors.astype(np.float64)
        self.neighbours = neighbours
        rows, dimensions = vectors.shape
        self.directions = directions(dimensions)
        self.needed = needed_collisions(dimensions, self.directions.shape[1])
        projections = (self.vectors @ self.directions).T.copy()
        order = np.argsort(projections, axis=1)
        self.arrays = np.take_along_axis(projections, order, axis=1)
        self.ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.ranks, order, np.arange(rows, dtype=np.uint16)[None], axis=1)
        last = min(neighbours, rows - 1)
        sample = self.vectors[:: max(1, rows // SAMPLE_ROWS)][:SAMPLE_ROWS]
        self.radius = float(np.median([np.partition(distances(self.vectors, row), last)[last] for row in sample]))

    def candidates(self, projected: np.ndarray, radius: float) -> np.ndarray:
        """Rows that collide with a query in enough of the windows."""
        reach = HALF_WIDTH * radius
        first = np.array([a.searchsorted(p - reach, "left") for a, p in zip(self.arrays, projected)])
        after = np.array([a.searchsorted(p + reach, "right") for a, p in zip(self.arrays, projected)])
        # Ranks before the window wrap around to large numbers.
        inside = (self.ranks - first.astype(np.uint16)[:, None]) < (after - first).astype(np.uint16)[:, None]
        return np.flatnonzero(np.add.reduce(inside, axis=0, dtype=np.uint8) >= self.needed)

    def nearest(self, query: np.ndarray, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the nearest vectors found, nearest first, and their distances; never row ``own``."""
        projected, radius, growth = query @ self.directions, self.radius, GROWTH
        wanted = self.neighbours + (own is not None)
        while True:
            rows = self.candidates(projected, radius)
            apart = distances(self.vectors[rows], query)
            if len(rows) == len(self.ids) or np.count_nonzero(apart <= radius) >= wanted:
                break
            radius, growth = max(radius * growth, np.finfo(float).tiny), growth * growth
        if own is not None:
            rows, apart = rows[rows != own], apart[rows != own]
        best = np.lexsort((self.missing[rows], self.ids[rows], apart))[: self.neighbours]
        return rows[best], apart[best]


def _matrix(cells: bytes, rows: int) -> np.ndarray:
    """A block's matrix; its first byte says how long a float is."""
    return np.frombuffer(cells, f"f{cells[0]}", offset=1).reshape(rows, -1)


def _packed(cells: np.ndarray) -> bytes:
    return bytes([cells.itemsize]) + cells.tobytes()


def _pack(dimensions: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows, cells in blocks(batches, dimensions, BLOCK_ROWS):
            used = np.flatnonzero(cells.any(axis=1))
            rows, cells = rows.take(pa.array(used)).combine_chunks(), cells[used]
            places = np.flatnonzero(rows["asked"].to_numpy())
            ids = rows["id"].to_pylist()
            if ids:
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "ids": pa.array([ids], pa.list_(pa.int64())), "cells": [_packed(cells)],
                    "places": pa.array([places], pa.list_(pa.int32())),
                    "query_ids": pa.array([[ids[i] for i in places]], pa.list_(pa.int64())), "queries": [_packed(cells[places])]})

    return pack


def _search(neighbours: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = block = None
        for batch in batches:
            for pair in range(len(batch)):
                row = {name: batch.column(name)[pair] for name in batch.schema.names}
                if row["block"].as_py() != number:
                    number, ids = row["block"].as_py(), row["ids"].values
                    block = SortedProjections(ids, _matrix(row["cells"].as_py(), len(ids)), neighbours)
                places, asker = row["places"].as_py(), row["asker"].as_py()
                queries = _matrix(row["queries"].as_py(), len(places)).astype(np.float64)
                found = [block.nearest(q, p if asker == number else None) for p, q in zip(places, queries)]
                rows = np.concatenate([r for r, _ in found])
                query = np.repeat(np.arange(len(places)), [len(r) for r, _ in found])
                yield pa.RecordBatch.from_pydict({
                    "asker": pa.array(np.full(len(rows), asker)), "place": pa.array(np.array(places, np.int32)[query]),
                    "query_id": row["query_ids"].values.take(pa.array(query)),
                    "vec_id": pa.array(block.ids[rows], mask=block.missing[rows]), "score": np.concatenate([a for _, a in found])})

    return search


def nearest_vectors(vectors: DataFrame, asked: Column, neighbours: int = 10, dimensions: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest rows by Euclidean distance of every row for
    which ``asked`` holds.

    All other rows are candidates, copies of the query under its own id too.  Ranks go from 1;
    ties go to the smaller id, null ids last.  If there are fewer candidates than ``neighbours``,
    all are returned.  A query id that repeats has an answer for each of its rows.

    Vectors that are null, zero, of another length than ``dimensions``, or that hold null or
    non-finite components take no part.  An empty table gives an empty result.  Columns beside the
    id and the vector are ignored.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "nearest-vectors")
    rows = vector_rows(vectors, id_col, vector_col, BLOCK_ROWS, asked=F.coalesce(asked, F.lit(False)))
    rows.mapInArrow(_pack(dimensions), BLOCK).write.parquet(f"{folder}/blocks")
    stored = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    queries = stored.where(F.size("places") > 0).select(F.col("block").alias("asker"), "places", "query_ids", "queries")
    size = queries.agg(F.sum(F.octet_length("queries"))).first()[0] or 0
    pairs = stored.select("block", "ids", "cells").crossJoin(F.broadcast(queries) if size <= BROADCAST_BYTES else queries)
    pairs.mapInArrow(_search(neighbours), FOUND).write.parquet(f"{folder}/found")
    best = Window.partitionBy("asker", "place").orderBy("score", F.col("vec_id").asc_nulls_last())
    found = spark.read.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by id."""
    return nearest_vectors(table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
