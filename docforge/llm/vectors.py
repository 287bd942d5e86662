"""Array columns of vectors as NumPy matrices, in blocks that tasks compute on."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def usable_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector has ``dimensions`` components, all finite, and those vectors as a matrix.

    The matrix holds 32-bit floats if the column does, else 64-bit ones.
    """
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == dimensions)
    cells = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    if cells.dtype != np.float32:
        cells = cells.astype(np.float64)
    cells = cells.reshape(-1, dimensions)
    finite = np.isfinite(cells).all(axis=1)
    return rows[finite], cells[finite]


def blocks(batches: Iterator[pa.RecordBatch], dimensions: int, size: int) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Cut the usable vectors of a task into blocks of at most ``size``: a number that no other
    block has, the columns beside ``vector``, and the matrix."""
    number = TaskContext.get().partitionId() << 33
    tables, matrices, held = [], [], 0

    def block() -> tuple[int, pa.Table, np.ndarray]:
        return number, pa.concat_tables(tables), np.concatenate(matrices)

    for batch in batches:
        rows, cells = usable_vectors(batch.column("vector"), dimensions)
        table = pa.Table.from_batches([batch]).drop_columns(["vector"]).take(pa.array(rows))
        while len(cells):
            room = size - held
            tables.append(table[:room])
            matrices.append(cells[:room])
            held += len(matrices[-1])
            table, cells = table[room:], cells[room:]
            if held == size:
                yield block()
                number, tables, matrices, held = number + 1, [], [], 0
    if held:
        yield block()


def vector_rows(vectors: DataFrame, id_col: str, vector_col: str, size: int, **more: Column) -> DataFrame:
    """``id``, ``vector`` and ``more`` columns, in no more partitions than there are full blocks."""
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
                          *(column.alias(name) for name, column in more.items()))
    return rows.coalesce(max(1, math.ceil(rows.count() / size)))
