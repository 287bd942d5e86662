"""Exact de-duplication through a stateful stream.

Every document becomes one narrow arrival: the SHA-256 digest of its normalised text, its
id and the file that holds its content.  A stream aggregates the arrivals by digest in
RocksDB state that never expires, so a later run over the same state folder sees every
text that came before.  The state of a digest holds the largest id, that document's
locator and the number of arrivals; texts never enter it.  Where a digest occurs more
than once, the texts themselves are compared, those of earlier runs through their locators.

The aggregate reduces each task's arrivals before they are shuffled, so a text that makes
up a third of the corpus costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.rows import one_row_each
from docforge.llm.text import fold_ascii
from docforge.runtime import path_names, persist_cut, work_dir
from docforge.sources.tables import table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: State settings for the time of a run: disk-backed, with one memory bound per executor, and
#: without the megabytes that each of many small stores would otherwise reserve for its logs.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}

ARRIVAL = "digest STRING, doc_id BIGINT, locator STRING"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(spark: SparkSession, state: str) -> DataFrame:
    """Feed the arrivals that the state has not seen yet to it.

    ``state`` is a shared folder that holds the arrivals of all runs, the stream's checkpoint
    and the latest value of each digest that a run touched.  Returns ``(digest, keep_id, locator, group_size)`` for
    every digest seen so far.  A batch that runs again after a failure overwrites its own
    output.
    """
    retained = (
        spark.readStream.schema(ARRIVAL).option("recursiveFileLookup", "true").parquet(f"{state}/arrivals")
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/updates/batch={batch_id}")

    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (
            retained.writeStream.outputMode("update").foreachBatch(save)
            .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    schema = "digest STRING, keep STRUCT<doc_id: BIGINT, locator: STRING>, group_size BIGINT, batch INT"
    updates = spark.read.schema(schema).parquet(f"{state}/updates")
    # Sizes only grow, so the largest is the latest.
    latest = updates.groupBy("digest").agg(F.max(F.struct("group_size", "keep")).alias("last"))
    return latest.select("digest", F.col("last.keep.doc_id").alias("keep_id"),
                         F.col("last.keep.locator").alias("locator"), F.col("last.group_size").alias("group_size"))


def _contents(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), fold_ascii(F.col("text")).alias("text"),
                        F.input_file_name().alias("locator"))
    return texts.withColumn("digest", digest(F.col("text")))


def _name(arrivals: DataFrame) -> str:
    """A name that the same arrivals always have, whatever their order and place."""
    marks = [F.xxhash64("digest", "doc_id", F.lit(i)).cast("decimal(38,0)") for i in range(2)]
    return "-".join(str(x or 0) for x in arrivals.agg(F.count(F.lit(1)), *map(F.sum, marks)).first())


def _collisions(texts: DataFrame) -> DataFrame:
    """Digests under which not all texts are the same, byte by byte."""
    ends = texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most"))
    return ends.where(F.col("least") != F.col("most")).select("digest")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                     state: str | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size, kept)`` for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Of equal
    texts the row with the largest ``doc_id`` stays; null ids come last.  A row that repeats
    with its id is kept each time here; :func:`drop_duplicates` leaves one.  Different texts
    that share a digest are told apart by their bytes.  Columns other than ``doc_id`` and
    ``text`` are ignored.

    By default each call starts afresh.  ``state`` names a shared folder whose state the
    documents continue; a run over the same documents may be repeated and changes nothing. ``earlier`` holds the documents that it has seen, whose texts the
    new ones are compared with.
    """
    spark = docs.sparkSession
    texts = _contents(docs, digest)
    arrivals = texts.select("digest", "doc_id", "locator")
    if state is None:
        state = work_dir(spark, "exact-dedup")
        run = f"{state}/arrivals/first"
    else:
        arrivals = persist_cut(arrivals)
        run = f"{state}/arrivals/{_name(arrivals)}"
    if "_SUCCESS" not in (path_names(spark, run) or ()):
        arrivals.write.mode("overwrite").parquet(run)
    retained = persist_cut(update_state(spark, state))
    arrivals = spark.read.schema(ARRIVAL).parquet(run).drop("locator")
    verdicts = arrivals.join(retained.drop("locator"), "digest")
    repeated = retained.where("group_size > 1").select("digest")
    texts = texts.join(repeated, "digest", "left_semi")
    everything = texts
    if earlier is not None:
        # Only the documents that the state retained, found by their files and ids.
        places = retained.where("group_size > 1").select("digest", F.col("keep_id").alias("doc_id"), "locator").distinct()
        same = [F.col("old.digest") == F.col("at.digest"), F.col("old.locator") == F.col("at.locator"),
                F.col("old.doc_id").eqNullSafe(F.col("at.doc_id"))]
        everything = texts.unionByName(_contents(earlier, digest).alias("old").join(places.alias("at"), same, "left_semi"))
    collided = persist_cut(_collisions(everything))
    if not collided.isEmpty():
        unsure = texts.join(collided, "digest")
        groups = everything.join(collided, "digest").groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        verdicts = verdicts.join(collided, "digest", "left_anti").unionByName(
            unsure.join(groups, ["digest", "text"]).select("digest", "doc_id", "keep_id", "group_size"))
    return verdicts.select("doc_id", "digest", "keep_id", "group_size",
                           F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; one row of each distinct text."""
    verdicts = persist_cut(exact_duplicates(docs))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       sha256(fold_ascii(F.col("text"))).alias("digest"))
    same = rows["id"].eqNullSafe(F.col("doc_id")) & (rows["digest"] == F.col("gone"))
    dropped = verdicts.where("not kept").select("doc_id", F.col("digest").alias("gone")).distinct()
    return one_row_each(rows.join(dropped, same, "left_anti"), "digest").select("row.*")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the equal document that stays, the size of its group and its digest."""
    found = exact_duplicates(table(spark, base_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


DOCUMENT_DUPLICATES_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
