"""Fetching résumé files in daily runs that remember each other.

A run handles the requests of one or more whole days.  It fetches what no earlier run has, keeps
the text with the path, and tries again what was missing.  Any split of the days into runs gives
the same actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docforge.functions.attachments import is_unsafe_path
from docforge.functions.cdc import utc_day
from docforge.plans.candidates import attachment_requests
from docforge.runtime import path_names, persist_cut, work_dir
from docforge.sinks.documents import append_batch, read_appended
from docforge.sources.object_store import extract_page_text
from docforge.sources.tables import change_log, table

FETCHED = "path string, text string, n_pages int, error string"


def fetch_actions(requests: DataFrame, files: DataFrame, fetched: DataFrame) -> DataFrame:
    """``(day, resume_path, users, action)`` for each day and path requested on it.

    ``reuse`` what an earlier run or day could get, ``fetch`` what is there by the end of the day,
    else ``missing``.  ``files`` has ``path`` and ``last_modified``; ``fetched`` the paths of earlier
    runs.  Unsafe paths are left out.
    """
    day = utc_day(F.unix_millis("timestamp")).alias("day")
    wanted = requests.where(~is_unsafe_path("resume_path")).groupBy(day, "resume_path").agg(F.count_distinct("user_id").alias("users"))
    known = fetched.select(F.col("path").alias("resume_path")).distinct().withColumn("fetched", F.lit(True))
    there = files.select(F.col("path").alias("resume_path"), utc_day(F.unix_millis("last_modified")).alias("since"))
    wanted = persist_cut(wanted.join(there, "resume_path", "left").join(known, "resume_path", "left"))
    first = wanted.where("since <= day").groupBy("resume_path").agg(F.min("day").alias("first"))
    action = F.when(F.col("fetched") | (F.col("first") < F.col("day")), "reuse").when(F.col("first") == F.col("day"), "fetch")
    return wanted.join(first, "resume_path", "left").select("day", "resume_path", "users", F.coalesce(action, F.lit("missing")).alias("action"))


def run_fetches(requests: DataFrame, store: DataFrame, target: str, run: int) -> DataFrame:
    """Do the fetches of some days, and return the actions.

    ``target`` keeps the text of every file that was fetched, empty and corrupt ones included.  Runs
    are numbered in the order of their days; one that is repeated changes nothing.
    """
    spark = requests.sparkSession
    kept = spark.createDataFrame([], FETCHED)
    if path_names(spark, target) is not None:
        kept = spark.read.schema(f"{FETCHED}, batch_id int").parquet(target).where(F.col("batch_id") < run).drop("batch_id")
    actions = persist_cut(fetch_actions(requests, store, kept))
    new = store.join(actions.where("action = 'fetch'").select(F.col("resume_path").alias("path")), "path", "left_semi")
    append_batch(extract_page_text(new.select("path", "content")).select("path", "text", "n_pages", "error"), target, run)
    return actions


def fetched_texts(spark: SparkSession, target: str) -> DataFrame:
    return read_appended(spark, target, schema=StructType.fromDDL(FETCHED))


def resume_fetch_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fetches of every day of the log."""
    return run_fetches(attachment_requests(change_log(spark, base_dir)), table(spark, base_dir, "resume_files"), work_dir(spark, "fetched"), 0)


def _fetch_daily_sql() -> str:
    from docforge.plans.candidates import ERROR_ISOLATION_SQL

    return f"""
WITH requests AS ({ERROR_ISOLATION_SQL}),
times AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM change_log WHERE ends_with(topic, '.portal.user_app')),
days AS (
  SELECT "timestamp"::DATE AS day, resume_path, count(DISTINCT user_id) AS users
  FROM requests JOIN times USING ("partition", "offset") WHERE reason IS DISTINCT FROM 'unsafe' GROUP BY ALL
), can AS (SELECT d.*, coalesce(f.last_modified < d.day + INTERVAL 1 DAY, FALSE) AS ok FROM days d LEFT JOIN resume_files f ON f.path = d.resume_path)
SELECT day, resume_path, users,
  CASE WHEN coalesce(bool_or(ok) OVER (PARTITION BY resume_path ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) THEN 'reuse'
       WHEN ok THEN 'fetch' ELSE 'missing' END AS action
FROM can
"""


FETCH_DAILY_SQL = _fetch_daily_sql()
