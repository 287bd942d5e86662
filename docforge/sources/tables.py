"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docforge.sources.change_log import read_change_archive


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def change_log(spark: SparkSession, base_dir: str, topics: list[str] | None = None) -> DataFrame:
    return read_change_archive(spark, f"{base_dir.rstrip('/')}/change_log.parquet", topics)
