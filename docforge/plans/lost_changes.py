"""Changes that went astray: recover those that came without their wrapper, and find those that never came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docforge.operators.ordered import next_in_order
from docforge.operators.records import decode, is_row_change, latest_per_key, row_key
from docforge.plans import candidates, jobs
from docforge.plans.log_reports import content_hash, quarantine, route_records
from docforge.runtime import persist_cut, stored, widen, work_dir
from docforge.schemas import JOB, RECORD_KEY, USER_APP, TableSpec
from docforge.sinks.documents import append_batch, replace_index
from docforge.sources.tables import change_log, table

IMAGE = T.MapType(T.StringType(), T.StringType())


# ---------------------------------------------------------------- bare records


def wrap_bare_records(records: DataFrame) -> DataFrame:
    """Give the values that are a bare envelope the payload wrapper that they lack."""
    text = F.col("value").cast("string")
    bare = ~F.array_contains(F.json_object_keys(text), "payload") & F.get_json_object(text, "$.source").startswith("{")
    wrapped = F.concat(F.lit(b'{"payload":'), F.col("value"), F.lit(b"}"))
    return records.withColumn("value", F.when(F.is_valid_utf8(text) & bare, wrapped).otherwise(F.col("value")))


def index_actions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``(id, action, partition, offset, document, tokens)`` for each row that differs between two indexes.

    Rows are the same if they stem from the same record.  ``remove`` rows that only ``before`` has,
    ``insert`` those that only ``after`` has, else ``replace``.
    """
    old = before.select(F.col(key).alias("id"), F.struct("partition", "offset").alias("old"))
    new = after.select(F.col(key).alias("id"), F.struct("partition", "offset").alias("new"), "document", "tokens")
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "remove").otherwise("replace")
    return old.join(new, "id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", action.alias("action"), "new.partition", "new.offset", "document", "tokens")


def apply_actions(before: DataFrame, after: DataFrame, actions: DataFrame, key: str) -> DataFrame:
    """The rows of ``before`` with the actions carried out; new rows come from ``after``."""
    touched = actions.select(F.col("id").alias(key))
    brought = actions.where("action != 'remove'").select(F.col("id").alias(key))
    return before.join(touched, key, "left_anti").unionByName(after.join(brought, key, "left_semi"))


def recover_bare_records(records: DataFrame, store: DataFrame, root: str) -> DataFrame:
    """Bring both indexes up to date with the changes that came without a wrapper.

    Returns the actions.  ``root`` gets the collections ``job`` and ``user_app`` after them, and
    ``quarantine`` with the records that stay rejected.
    """
    # Every bare record is among the rejects, so that only these are looked through for them.  Indexes don't use ``timestamp``.
    rejects = stored(quarantine(route_records(records, keep_value=True)), "rejects")
    wrapped = wrap_bare_records(rejects.withColumn("timestamp", F.lit(None).cast("timestamp")))
    append_batch(quarantine(route_records(wrapped, keep_value=True)), f"{root}/quarantine", 0)

    known, found = (stored(jobs.job_index_state(log), "job_state") for log in (records, wrapped))
    state = latest_per_key(_with_found(known, found, JOB.key), JOB.key)
    job_actions = _update_index(jobs.job_index(records, state=known), jobs.job_index(wrapped, state=state), found, JOB, root)

    known, found = (stored(candidates.candidate_changes(log, candidates.CURRENT_OPS, distinct=False), "candidate_changes")
                    for log in (records, wrapped))
    before = candidates.candidate_index(records, store, changes=known)
    after = candidates.candidate_index(wrapped, store, changes=stored(_with_found(known, found, USER_APP.key), "candidate_changes"))
    return job_actions.unionByName(_update_index(before, after, found, USER_APP, root))


def _with_found(known: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The changes found, with the known ones of the same rows."""
    return known.join(found.select(key).distinct(), key, "left_semi").unionByName(found)


def _update_index(before: DataFrame, after: DataFrame, found: DataFrame, spec: TableSpec, root: str) -> DataFrame:
    """Write the index ``before`` with the rows that ``found`` touches as they are in ``after``; returns the actions."""
    touched = before.join(found.select(spec.key).distinct(), spec.key, "left_semi")
    after = persist_cut(after)
    actions = stored(index_actions(touched, after, spec.key), "recovery_actions")
    replace_index(before.sparkSession, apply_actions(before, after, actions, spec.key), f"{root}/{spec.name}", spec.key)
    return actions.select(F.lit(spec.name).alias("collection"), "*")


def bare_record_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recover the changes that were rejected because they lacked the payload wrapper."""
    return recover_bare_records(change_log(spark, base_dir), table(spark, base_dir, "resume_files"), work_dir(spark, "recovered"))


# ---------------------------------------------------------------- lost changes


def lost_changes(records: DataFrame) -> DataFrame:
    """``(table, id, partition, offset, loss, last_offset)`` for each change that does not follow from the one before it.

    The first change of a row must bring it into being (else the ``start`` is lost), a deleted row
    must be created again (``create``), a row must be deleted before it is created (``delete``), and
    what an update or delete found must be what the change before left (``update``).
    """
    d = decode(widen(records), IMAGE, keep=("key", "value"))
    image = lambda name: F.sha2(F.to_json(F.array_sort(F.map_entries(F.map_filter(name, lambda k, v: v.isNotNull())))), 256)
    rows = d.where(
        is_row_change() & (F.col("db") == JOB.db) & F.col("table").isin(JOB.name, USER_APP.name) & F.col("op").isin("c", "u", "r", "d")
    ).select(*RECORD_KEY, *content_hash(), "table", row_key().try_cast("bigint").alias("id"), "op",
             image("before").alias("found"), image("after").alias("left")).where("id IS NOT NULL")
    facts = ["table", "id", "op", "found", "left"]
    once = rows.groupBy("topic", "partition", "_hk", "_hv").agg(F.min("offset").alias("offset"), *(F.any_value(c).alias(c) for c in facts))
    backwards = once.select("partition", "offset", *facts, (-F.col("offset")).alias("back"))
    linked = next_in_order(backwards, ["table", "id"], "back", ["offset", "op", "left"])
    late = F.col("op").isin("u", "d")
    loss = (
        F.when(~F.col("has_next"), F.when(late, "start"))
        .when((F.col("next_op") == "d") & late, "create").when((F.col("next_op") != "d") & (F.col("op") == "c"), "delete")
        .when(late & F.col("found").isNotNull() & ~F.col("found").eqNullSafe(F.col("next_left")), "update")
    )
    return linked.select("table", "id", "partition", "offset", loss.alias("loss"), F.col("next_offset").alias("last_offset")).where("loss IS NOT NULL")


def lost_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where changes of jobs and candidates were lost on the way."""
    return lost_changes(change_log(spark, base_dir))


def _lost_changes_sql() -> str:
    from docforge.plans.log_reports import ENVELOPE_CTE_SQL

    fields = sorted({*JOB.field_names, *USER_APP.field_names, "remote_policy"})
    image = lambda side: "[" + ", ".join(f"json_extract_string(j, '$.payload.{side}.{f}')" for f in fields) + "]"
    return f"""
WITH {ENVELOPE_CTE_SQL},
rows AS (
  SELECT *, CASE tbl WHEN 'job' THEN job_key ELSE user_key END AS id, json_type(j, '$.payload.before') = 'OBJECT' AS has_before,
    {image('before')} AS found, {image('after')} AS left_image,
    row_number() OVER (PARTITION BY topic, "partition", key, value ORDER BY "offset") AS copy
  FROM env WHERE db = 'portal' AND tbl IN ('job', 'user_app') AND op IN ('c', 'u', 'r', 'd')
), linked AS (
  SELECT *, lag("offset") OVER w AS last_offset, lag(op) OVER w AS last_op, lag(left_image) OVER w AS last_image
  FROM rows WHERE copy = 1 AND id IS NOT NULL WINDOW w AS (PARTITION BY tbl, id ORDER BY "offset")
), judged AS (
  SELECT tbl AS "table", id, "partition", "offset", last_offset,
    CASE WHEN last_offset IS NULL THEN CASE WHEN op IN ('u', 'd') THEN 'start' END
         WHEN last_op = 'd' AND op IN ('u', 'd') THEN 'create' WHEN last_op <> 'd' AND op = 'c' THEN 'delete'
         WHEN op IN ('u', 'd') AND has_before AND found IS DISTINCT FROM last_image THEN 'update' END AS loss
  FROM linked
)
SELECT "table", id, "partition", "offset", loss, last_offset FROM judged WHERE loss IS NOT NULL
"""


LOST_CHANGES_SQL = _lost_changes_sql()
