"""Résumés that arrive after the change that names them.

Changes and uploads are read as one stream.  Each micro-batch matches its changes with all files
so far, and its files with all changes so far, so every pair is found once, whichever came first.
A change whose file has not come within the time limit is rejected when the stream's clock, the
latest time seen, passes the limit.  Should the file turn up later in the stream but have been
uploaded in time, its document is still written, and counts in place of the reject.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docforge.functions.attachments import is_unsafe_path
from docforge.functions.text import clean_text
from docforge.plans.candidates import attachment_requests
from docforge.runtime import persist_cut, work_dir
from docforge.schemas import RECORD_COLUMNS, USER_APP
from docforge.sinks.documents import append_batch, read_appended
from docforge.sources.change_log import distinct_records, read_change_stream, stream_glob
from docforge.sources.object_store import extract_page_text
from docforge.streaming.flows import run
from docforge.streaming.seen import SeenRecords

STORE = "path string, content binary, last_modified timestamp"
REQUEST = "partition int, offset bigint, user_id int, resume_path string, timestamp timestamp"
FILE = "path string, last_modified timestamp, reason string, document string, tokens array<string>"
OUTCOME = "partition int, offset bigint, user_id int, resume_path string, outcome string, ready_at timestamp, document string, tokens array<string>"
GOOD = ("on_time", "late")


def changes_and_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """One stream of change records and stored files."""
    return records.withColumn("is_file", F.lit(False)).unionByName(files.withColumn("is_file", F.lit(True)), allowMissingColumns=True)


def _deadline(wait_days: int):
    return F.col("timestamp") + F.make_dt_interval(days=F.lit(wait_days))


def _outcomes(requests: DataFrame, files: DataFrame, wait_days: int) -> DataFrame:
    """What each safe request gets from a file that was uploaded in time."""
    pairs = requests.where(~is_unsafe_path("resume_path")).join(
        files, (F.col("resume_path") == F.col("path")) & (F.col("last_modified") <= _deadline(wait_days)))
    good = F.col("reason").isNull()
    timing = F.when(F.col("last_modified") <= F.col("timestamp"), "on_time").otherwise("late")
    return pairs.select("partition", "offset", "user_id", "resume_path", F.coalesce("reason", timing).alias("outcome"),
                        F.when(good, F.greatest("timestamp", "last_modified")).alias("ready_at"), "document", "tokens")


def _reject(requests: DataFrame, reason: str) -> DataFrame:
    empty = StructType.fromDDL(OUTCOME)
    return requests.withColumn("outcome", F.lit(reason)).select(
        *(F.col(f.name) if f.name in (*requests.columns, "outcome") else F.lit(None).cast(f.dataType).alias(f.name) for f in empty))


def late_files_handler(root: str, wait_days: int = 30) -> Callable[[DataFrame, int], None]:
    """Per micro-batch of changes and files: append documents that became ready to ``documents`` and
    changes that got none to ``rejects``, both below ``root``.  A batch may run again."""
    seen = SeenRecords(f"{root}/seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def earlier(name: str, schema: str) -> DataFrame:
            rows = spark.read.schema(f"{schema}, batch_id int").parquet(f"{root}/{name}") if batch_id else spark.createDataFrame([], f"{schema}, batch_id int")
            return rows.where(F.col("batch_id") < batch_id).drop("batch_id")

        batch = batch.persist()
        try:
            records = seen.admit(distinct_records(batch.where("NOT is_file").select(*RECORD_COLUMNS)), batch_id)
            requests = persist_cut(attachment_requests(records).select("partition", "offset", "user_id", "resume_path", "timestamp"))
            texts = extract_page_text(batch.where("is_file").select("path", "content", "last_modified"))
            reason = F.coalesce("error", F.when(F.length("text") == 0, "empty"))
            texts = texts.select("path", "last_modified", reason.alias("reason"), F.when(reason.isNull(), F.col("text")).alias("document"))
            cleaned = clean_text(texts, "document").select(
                "path", "last_modified", "reason", *(F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in ("document", "tokens")))
            old_files, old_requests = earlier("files", FILE), earlier("requests", REQUEST)
            files = persist_cut(cleaned.join(old_files.select("path"), "path", "left_anti").dropDuplicates(["path"]))

            ready = persist_cut(_outcomes(requests, old_files.unionByName(files), wait_days).unionByName(_outcomes(old_requests, files, wait_days)))
            before = earlier("clock", "now timestamp").agg(F.max("now")).first()[0]
            times = requests.select("timestamp").union(files.select("last_modified")).agg(F.max("timestamp")).first()[0]
            now = max((t for t in (before, times) if t is not None), default=None)
            due = requests.where(_deadline(wait_days) < F.lit(now))
            if before is not None:
                due = due.unionByName(old_requests.where((_deadline(wait_days) < F.lit(now)) & (_deadline(wait_days) >= F.lit(before))))
            waited = due.where(~is_unsafe_path("resume_path")).alias("r").join(
                old_files.unionByName(files).alias("f"),
                (F.col("resume_path") == F.col("path")) & (F.col("last_modified") <= _deadline(wait_days)), "left_anti")

            append_batch(ready.where(F.col("outcome").isin(*GOOD)), f"{root}/documents", batch_id)
            rejects = ready.where(~F.col("outcome").isin(*GOOD)).unionByName(_reject(requests.where(is_unsafe_path("resume_path")), "unsafe"))
            append_batch(rejects.unionByName(_reject(waited, "missing")), f"{root}/rejects", batch_id)
            append_batch(requests, f"{root}/requests", batch_id)
            append_batch(files, f"{root}/files", batch_id)
            append_batch(spark.createDataFrame([(now,)], "now timestamp"), f"{root}/clock", batch_id)
            seen.record(records, batch_id)
        finally:
            batch.unpersist()

    return handle


def final_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every change read so far; those still waiting for a file count as missing."""
    read = lambda name, schema: read_appended(spark, f"{root}/{name}", schema=StructType.fromDDL(schema))
    requests = read("requests", REQUEST)
    known = read("documents", OUTCOME).unionByName(read("rejects", OUTCOME).where("outcome != 'missing'"))
    open_requests = requests.join(known, ["partition", "offset"], "left_anti")
    return known.unionByName(_reject(open_requests, "missing"))


def late_resume_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream candidate changes and résumé uploads together, and say what became of every change."""
    root, base = work_dir(spark, "late_files"), base_dir.rstrip("/")
    records = read_change_stream(spark, fmt="parquet", path=stream_glob(f"{base}/change_log.parquet"), tables=[f"{USER_APP.db}.{USER_APP.name}"])
    files = spark.readStream.schema(STORE).parquet(stream_glob(f"{base}/resume_files.parquet"))
    run(changes_and_files(records, files), late_files_handler(root), f"{root}/checkpoint").awaitTermination()
    return final_outcomes(spark, root)


def _late_documents_sql() -> str:
    from docforge.functions.text import clean_sql
    from docforge.plans.candidates import ERROR_ISOLATION_SQL, TEXT_EXTRACT_SQL

    clean = clean_sql("t.text")
    return f"""
WITH requests AS ({ERROR_ISOLATION_SQL}),
times AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM change_log WHERE ends_with(topic, '.portal.user_app')),
judged AS (
  SELECT r.*, c."timestamp", f.last_modified, t.text,
    CASE WHEN r.reason = 'unsafe' THEN 'unsafe'
         WHEN f.path IS NULL OR f.last_modified > c."timestamp" + INTERVAL 720 HOUR THEN 'missing'
         WHEN r.reason IS NOT NULL THEN r.reason
         WHEN f.last_modified <= c."timestamp" THEN 'on_time' ELSE 'late' END AS outcome
  FROM requests r JOIN times c USING ("partition", "offset")
  LEFT JOIN resume_files f ON f.path = r.resume_path LEFT JOIN ({TEXT_EXTRACT_SQL}) t ON t.path = r.resume_path
)
SELECT "partition", "offset", user_id, resume_path, outcome,
  CASE WHEN outcome IN ('on_time', 'late') THEN greatest("timestamp", last_modified) END AS ready_at,
  CASE WHEN outcome IN ('on_time', 'late') THEN {clean['document'].replace('t.text', 'text')} END AS document,
  CASE WHEN outcome IN ('on_time', 'late') THEN {clean['tokens'].replace('t.text', 'text')} END AS tokens
FROM judged
"""


LATE_DOCUMENTS_SQL = _late_documents_sql()
