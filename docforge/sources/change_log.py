"""Read change records: from a topic as a stream, or from an archive as a batch.

Both paths produce Spark's Kafka record schema, so every flow runs unchanged on
either.  Archives can repeat whole rows; ``distinct_records`` keeps one row per
(topic, partition, offset).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.cdc import topic_db_table
from docforge.schemas import RECORD_COLUMNS, RECORD_KEY, RECORD_SCHEMA


def read_change_archive(
    spark: SparkSession, path: str, topics: list[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Archived records with the record schema, optionally limited to some topics.

    The topic filter is pushed into the scan.
    """
    df = spark.read.format(fmt).schema(RECORD_SCHEMA).load(path).select(*RECORD_COLUMNS)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_change_stream(
    spark: SparkSession,
    *,
    fmt: str = "kafka",
    topics: list[str] | None = None,
    tables: list[str] | None = None,
    path: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A change stream starting at the earliest offset.

    ``fmt="kafka"`` subscribes to ``topics``, or to the topics of ``tables`` such as
    ``portal.job`` (``kafka.bootstrap.servers`` goes in ``options``).  Any file format reads an archive folder as a stream, file by file,
    with ``maxFilesPerTrigger`` bounding the batch size.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        elif tables:
            reader = reader.option("subscribePattern", "|".join(rf".*\.{re.escape(name)}" for name in tables))
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.load().select(*RECORD_COLUMNS)
    reader = spark.readStream.format(fmt).schema(RECORD_SCHEMA)
    for k, v in opts.items():
        reader = reader.option(k, v)
    df = reader.load(path).select(*RECORD_COLUMNS)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    if tables:
        df = df.where(topic_db_table("topic").isin(list(tables)))
    return df


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per delivered record (topic, partition, offset).

    Copies are whole repeated rows, so any projection that keeps the record key repeats
    with them; a plain ``distinct`` then removes them as a hash aggregate (no sort of
    wide rows).  Frames with map columns, which cannot be grouped, fall back to
    de-duplication on the key.
    """
    from pyspark.sql import types as T

    if any(isinstance(f.dataType, T.MapType) for f in df.schema.fields):
        return df.dropDuplicates(RECORD_KEY)
    return df.distinct()


def change_stream_read(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """The archive from its earliest offset, each record once, schema unchanged."""
    return distinct_records(read_change_archive(spark, path, topics))


def stream_glob(path: str) -> str:
    """A path a file stream source accepts: folders stay as they are; a single archive
    file becomes a glob that matches only that file."""
    name = path.rstrip("/").rsplit("/", 1)
    if len(name) == 2 and "." in name[1] and not any(ch in name[1] for ch in "*?[{"):
        head, tail = name
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path
