"""Document sinks.

* ``append_batch`` writes a batch under ``batch_id=<n>`` with dynamic partition
  overwrite, so writing the same batch again replaces its earlier output instead of
  duplicating it (``foreachBatch`` is at-least-once).
* ``upsert`` keeps one row per key: the change with the greatest log position wins, and
  deletes stay in the state as markers with their offset, so an old replay can never revive
  a deleted key.  A merge writes only the rows that it brings; readers take the latest of
  each key, and after a number of merges they are put together into a new base.  Tables
  that support ``MERGE`` can use ``merge_into_table`` instead.
* ``write_to_store`` hands documents to any DataFrame writer (``mongodb`` where its
  connector is installed), keyed by an id field when the store supports replacement.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from docforge.operators.records import latest_per_key
from docforge.runtime import path_names, persist_cut

ORDER = ("offset", "partition")


def append_batch(df: DataFrame, target: str, batch_id: int, fmt: str = "parquet") -> None:
    """Append a batch to ``target``, replacing any earlier write of the same batch."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(fmt)
        .save(target)
    )


def read_appended(spark: SparkSession, target: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """The rows of all batches; a target that may hold none needs the ``schema`` of its rows."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField("batch_id", IntegerType())]))
    return reader.load(target).drop("batch_id")


def write_to_store(df: DataFrame, fmt: str, options: dict, id_fields: list[str] | None = None) -> None:
    """Append documents to an external store; with ``id_fields`` (e.g. ``["partition",
    "offset"]`` or ``["job_id"]``) the MongoDB connector replaces documents by key."""
    writer = df.write.format(fmt).mode("append").options(**options)
    if id_fields and fmt == "mongodb":
        writer = writer.option("idFieldList", ",".join(id_fields)).option("operationType", "replace")
    writer.save()


# ---------------------------------------------------------------- keyed upsert


#: Merges after which a keyed target is written anew as a whole.
MOST_MERGES = 16


def _parts(spark: SparkSession, target: str) -> tuple[str | None, list[tuple[int, str]]]:
    """The key of a keyed target, and its newest base and the merges after it as ``(number, folder)``."""
    found = [(int(m[3]), m[1], m[2], m[0]) for name in path_names(spark, target) or ()
             if (m := re.fullmatch(r"(base|merge)-(.+)-(\d+)", name)) and "_SUCCESS" in (path_names(spark, f"{target}/{name}") or ())]
    first = max((number for number, kind, _, _ in found if kind == "base"), default=-1)
    used = sorted((number, name) for number, kind, _, name in found if (kind == "base" and number == first) or number > first)
    return (found[0][2] if found else None), used


def read_state(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest row of every key of a keyed target, delete markers included; none before the first merge."""
    key, parts = _parts(spark, target)
    if not parts:
        return None
    state = spark.read.parquet(*(f"{target}/{name}" for _, name in parts))
    if len(parts) == 1:
        return state
    # A part has one row per key, so the latest are found by position alone; whole documents are not sorted for it.
    rows = state.withColumn("_part", F.col("_metadata.file_path"))
    place = [key, *ORDER, "_part"]
    latest = rows.groupBy(key).agg(F.max(F.struct(*ORDER, "_part")).alias("_latest")).select(key, "_latest.*")
    same = [F.col(f"r.{name}").eqNullSafe(F.col(f"l.{name}")) for name in place]
    return rows.alias("r").join(latest.alias("l"), same, "left_semi").drop("_part")


def read_live(spark: SparkSession, target: str) -> DataFrame | None:
    state = read_state(spark, target)
    return None if state is None else state.where(F.col("op") != "d")


def changed_rows(changes: DataFrame, key: str, enrich: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The state rows that a slice of changes brings: one per key, enriched, or a delete marker.

    ``changes`` are raw row changes (any order, repeats allowed); only the latest of each key
    are enriched.
    """
    latest = persist_cut(latest_per_key(changes, key))
    fresh = enrich(latest.where(F.col("op") != "d"))
    return fresh.unionByName(_delete_markers(latest, fresh, key))


def _delete_markers(latest: DataFrame, like: DataFrame, key: str) -> DataFrame:
    """Delete changes as state rows: key, op, position; every other column null."""
    deletes = latest.where(F.col("op") == "d")
    cols = [
        F.col(f.name) if f.name in (key, "op", "partition", "offset") else F.lit(None).cast(f.dataType).alias(f.name)
        for f in like.schema.fields
    ]
    return deletes.select(*cols)


def replace_index(spark: SparkSession, rows: DataFrame, target: str, key: str) -> None:
    """Make ``rows``, one per key, the whole content of a keyed target."""
    _, parts = _parts(spark, target)
    rows.write.mode("overwrite").parquet(f"{target}/base-{key}-{parts[-1][0] + 1 if parts else 0}")


def upsert(
    spark: SparkSession,
    changes: DataFrame,
    target: str,
    key: str,
    enrich: Callable[[DataFrame], DataFrame],
    number: int | None = None,
) -> None:
    """Merge ``changes`` into the keyed target.

    ``number`` names the merge, such as a micro-batch's id.  The same merge may run again and
    changes nothing then.
    """
    _, parts = _parts(spark, target)
    if number is None:
        number = parts[-1][0] + 1 if parts else 0
    changed_rows(changes, key, enrich).write.mode("overwrite").parquet(f"{target}/merge-{key}-{number}")
    if len(parts) >= MOST_MERGES:
        read_state(spark, target).write.mode("overwrite").parquet(f"{target}/base-{key}-{number}")


def merge_into_table(changes_latest: DataFrame, table: str, key: str) -> None:
    """Keyed upsert into a table that supports ``MERGE`` (for example Iceberg or Delta):
    newer offsets replace rows, delete markers remove them."""
    src = changes_latest.alias("s")
    cond = f"t.{key} = s.{key}"
    (
        src.mergeInto(table, F.expr(cond))
        .whenMatched(F.expr("s.op = 'd' AND s.offset >= t.offset"))
        .delete()
        .whenMatched(F.expr("s.op <> 'd' AND s.offset >= t.offset"))
        .updateAll()
        .whenNotMatched(F.expr("s.op <> 'd'"))
        .insertAll()
        .merge()
    )
