"""Reports that validate and profile a change log before (or beside) the flows.

Each report decodes only the envelope fields it needs and removes archive copies
(rows repeated with the same topic, partition and offset) on narrow columns, after
the parse, so the shuffle never carries raw record bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docforge.functions.cdc import (
    decode_value,
    in_int32,
    payload_extract,
    topic_db_table,
    topic_table_name,
    utc_day,
)
from docforge.operators.ordered import running_max_before
from docforge.operators.records import decode, is_envelope, is_row_change, row_key
from docforge.runtime import persist_cut, widen, work_dir
from docforge.schemas import JOB, RECORD_KEY, USER_APP, SPECS, row_wire_schema
from docforge.sinks.documents import append_batch
from docforge.sources.change_log import distinct_records
from docforge.sources.tables import change_log

KEY_ONLY = row_wire_schema(JOB, USER_APP, only=[JOB.key, USER_APP.key])
AFTER_MAP = T.MapType(T.StringType(), T.StringType())


# ---------------------------------------------------------------- value level


def value_text(records: DataFrame) -> DataFrame:
    """Each record's value as UTF-8 text, bytes unchanged."""
    return distinct_records(records.select(*RECORD_KEY, decode_value("value").alias("value_text")))


def payload_text(records: DataFrame) -> DataFrame:
    """The ``payload`` member of each value as JSON text; null when the value is null,
    not UTF-8 JSON, or has no such member."""
    d = decode(widen(records), None, source_fields=(), keep=("value",))
    payload = F.when(F.col("kind").isin("tombstone", "malformed"), F.lit(None).cast("string")).otherwise(
        payload_extract(decode_value("value"))
    )
    return distinct_records(d.select(*RECORD_KEY, payload.alias("payload")))


def topic_tables(records: DataFrame) -> DataFrame:
    """One row per topic with the table name it encodes."""
    return records.select("topic").distinct().select("topic", topic_table_name("topic").alias("table_name"))


def table_filter(records: DataFrame, include: list[str] = ("portal.job", "portal.user_app")) -> DataFrame:
    """Records of the listed ``db.table`` names, decided by the topic; tombstones kept."""
    return distinct_records(records.where(topic_db_table("topic").isin(list(include))))


def op_filter(records: DataFrame, ops: tuple[str, ...] = ("c", "u"), keep_missing: bool = True) -> DataFrame:
    """Decoded envelopes whose op is in ``ops`` (or absent, when ``keep_missing``)."""
    d = decode(widen(records), None, source_fields=())
    cond = F.col("op").isin(*ops)
    if keep_missing:
        cond = cond | F.col("op").isNull()
    return distinct_records(d.where(is_envelope() & cond).select(*RECORD_KEY, "op"))


# ---------------------------------------------------------------- validation


def content_hash() -> list:
    """Content address of a record: SHA-256 of its key and of its value bytes."""
    return [F.sha2(F.col("key"), 256).alias("_hk"), F.sha2(F.col("value"), 256).alias("_hv")]


def record_kinds(records: DataFrame) -> DataFrame:
    """Per topic and kind: records, and how many re-send an earlier record's key and value.

    Records are grouped by topic, partition and content address; every record of a
    group but the lowest offset is a re-send.  Only 64-byte digests are shuffled.
    """
    d = decode(widen(records), None, source_fields=(), keep=("key", "value"))
    d = d.select(*RECORD_KEY, "kind", *content_hash())
    groups = d.groupBy("topic", "partition", "_hk", "_hv", "kind").agg(F.count_distinct("offset").alias("_n"))
    return groups.groupBy("topic", "kind").agg(
        F.sum("_n").cast("bigint").alias("records"), F.sum(F.col("_n") - 1).cast("bigint").alias("resent")
    )


ROUTE_COLUMNS = ["topic", "partition", "offset", "route", "reason", "table", "op"]


def route_records(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Every record sorted into a flow (its table name), ``skipped`` or ``rejected``.

    Rejects carry a reason: malformed, no_payload, unknown_table or corrupt_row.  With
    ``keep_value`` they carry their raw bytes too.
    """
    keep = ("value",) if keep_value else ()
    d = decode(widen(records), KEY_ONLY, keep=keep)
    known = F.lit(False)
    for spec in SPECS.values():
        known = known | ((F.col("db") == spec.db) & (F.col("table") == spec.name))
    rid = row_key()
    def routed(route, reason):
        return F.struct(F.lit(route).alias("r"), F.lit(reason).cast("string").alias("why"))

    route = (
        F.when(F.col("kind") == "tombstone", routed("skipped", "tombstone"))
        .when(F.col("kind") == "malformed", routed("rejected", "malformed"))
        .when(F.col("kind") == "no_payload", routed("rejected", "no_payload"))
        .when(F.col("kind") == "schema_change", routed("skipped", "schema_change"))
        .when(~known, routed("rejected", "unknown_table"))
        .when(rid.isNull() | ~in_int32(rid), routed("rejected", "corrupt_row"))
        .otherwise(F.struct(F.col("table").alias("r"), F.lit(None).cast("string").alias("why")))
    )
    out = d.select(
        *RECORD_KEY,
        route.alias("_route"),
        F.when(is_envelope(), F.col("table")).alias("table"),
        F.when(is_envelope(), F.col("op")).alias("op"),
        *keep,
    )
    # Only the bytes of rejects are kept, so that no others are shuffled.
    value = [F.when(F.col("_route.r") == "rejected", F.col(name)).alias(name) for name in keep]
    out = out.select(*RECORD_KEY, F.col("_route.r").alias("route"), F.col("_route.why").alias("reason"), "table", "op", *value)
    return distinct_records(out)


def quarantine(routed: DataFrame) -> DataFrame:
    """Rejected records with their reason and raw value bytes."""
    return routed.where(F.col("route") == "rejected").select(*RECORD_KEY, "reason", "value")


def replay_dedup(records: DataFrame) -> DataFrame:
    """One row per group of re-delivered copies (same topic, partition, key and value
    bytes), at the lowest offset, with the group size."""
    recs = records.where(F.col("value").isNotNull()).select(*RECORD_KEY, *content_hash())
    grouped = recs.groupBy("topic", "partition", "_hk", "_hv").agg(
        F.min("offset").alias("offset"), F.count_distinct("offset").alias("copies")
    )
    return grouped.select(*RECORD_KEY, "copies")


def late_records(records: DataFrame) -> DataFrame:
    """Records whose commit time is earlier than that of a lower offset in their partition;
    ``behind_ms`` is the greatest earlier commit time minus the record's own."""
    d = decode(widen(records), None, source_fields=("ts_ms",))
    d = distinct_records(d.where(is_envelope() & F.col("source_ts_ms").isNotNull()).select(*RECORD_KEY, "source_ts_ms"))
    marked = running_max_before(d, ["topic", "partition"], "offset", "source_ts_ms")
    return marked.where(F.col("_prev_max") > F.col("source_ts_ms")).select(
        *RECORD_KEY, (F.col("_prev_max") - F.col("source_ts_ms")).alias("behind_ms")
    )


def corrupt_ids(records: DataFrame) -> DataFrame:
    """Job and candidate records whose id does not fit the declared 32-bit column."""
    d = decode(widen(records), KEY_ONLY)
    rid = row_key()
    rows = d.where(
        is_row_change() & F.col("table").isin(JOB.name, USER_APP.name) & rid.isNotNull() & ~in_int32(rid)
    ).select(*RECORD_KEY, rid.alias("raw_id"))
    return distinct_records(rows)


def schema_changes(records: DataFrame) -> DataFrame:
    """Schema changes published by the connector, in log order."""
    d = decode(widen(records), None, source_fields=("ts_ms",))
    rows = d.where(F.col("kind") == "schema_change").select(
        *RECORD_KEY, "ddl", F.col("database_name").alias("database"), F.col("source_ts_ms").alias("commit_ms")
    )
    return distinct_records(rows).orderBy("topic", "partition", "offset")


def unknown_fields(records: DataFrame) -> DataFrame:
    """After-image fields that the declared row schemas do not know, per table.

    Images are parsed as maps, so every field name present is seen in the one parse.
    """
    d = decode(widen(records), AFTER_MAP)
    rows = d.where(
        is_row_change() & F.col("table").isin(JOB.name, USER_APP.name) & F.col("after").isNotNull()
    ).select(*RECORD_KEY, "table", "source_ts_ms", F.map_keys("after").alias("_keys"))
    rows = distinct_records(rows)
    declared = F.when(F.col("table") == JOB.name, F.array(*[F.lit(n) for n in JOB.field_names])).otherwise(
        F.array(*[F.lit(n) for n in USER_APP.field_names])
    )
    fields = rows.select("table", "source_ts_ms", F.explode(F.array_except("_keys", declared)).alias("field"))
    return fields.groupBy("table", "field").agg(
        F.count(F.lit(1)).alias("records"), F.min("source_ts_ms").alias("first_ms"), F.max("source_ts_ms").alias("last_ms")
    )


def transactions(records: DataFrame) -> DataFrame:
    """Per source transaction: record count, tables touched and commit-time span."""
    d = decode(widen(records), None)
    rows = d.where(is_envelope() & F.col("transaction.id").isNotNull()).select(
        *RECORD_KEY, F.col("transaction.id").alias("transaction_id"), "table", "source_ts_ms"
    )
    return distinct_records(rows).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("table")).alias("tables"),
        F.min("source_ts_ms").alias("first_ms"),
        F.max("source_ts_ms").alias("last_ms"),
    )


# ---------------------------------------------------------------- volume


def change_volume(records: DataFrame) -> DataFrame:
    """Changes per table, op and UTC hour of commit; re-sent copies count."""
    d = decode(widen(records), None, source_fields=("table", "ts_ms"))
    rows = d.where(
        is_envelope() & F.col("table").isNotNull() & F.col("op").isNotNull() & F.col("source_ts_ms").isNotNull()
    ).select(*RECORD_KEY, "table", "op", "source_ts_ms")
    hour = F.timestamp_seconds(F.floor(F.col("source_ts_ms") / 3_600_000) * 3600)
    return (
        distinct_records(rows)
        .groupBy("table", "op", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def hot_keys(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequently changed keys per table, ties by key."""
    d = decode(widen(records), KEY_ONLY)
    rid = row_key()
    rows = d.where(is_row_change() & F.col("table").isin(JOB.name, USER_APP.name) & rid.isNotNull()).select(
        *RECORD_KEY, "table", rid.alias("key_id")
    )
    counts = distinct_records(rows).groupBy("table", "key_id").agg(F.count(F.lit(1)).alias("changes"))
    w = Window.partitionBy("table").orderBy(F.desc("changes"), F.asc("key_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("table", "rank", "key_id", "changes")


def capture_lag(records: DataFrame) -> DataFrame:
    """Broker receipt minus commit time, per topic partition and UTC commit day."""
    d = decode(widen(records), None, source_fields=("ts_ms",))
    rows = d.where(is_envelope() & F.col("source_ts_ms").isNotNull()).select(
        *RECORD_KEY,
        "source_ts_ms",
        F.unix_millis("timestamp").alias("_broker_ms"),
    )
    rows = distinct_records(rows)
    lag = F.col("_broker_ms") - F.col("source_ts_ms")
    day = utc_day("source_ts_ms")
    return rows.groupBy("topic", "partition", day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.avg(lag).alias("avg_lag_ms"), F.max(lag).alias("max_lag_ms")
    )


def distinct_jobs_daily(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct jobs changed per UTC commit day (HyperLogLog++)."""
    d = decode(widen(records), row_wire_schema(JOB, only=[JOB.key]), source_fields=("db", "table", "ts_ms"))
    rid = F.coalesce(F.col("after.job_id"), F.col("before.job_id"))
    rows = d.where(is_row_change() & (F.col("table") == JOB.name) & rid.isNotNull() & F.col("source_ts_ms").isNotNull())
    day = utc_day("source_ts_ms")
    return rows.groupBy(day.alias("day")).agg(F.approx_count_distinct(rid, rsd).cast("bigint").alias("jobs"))


# ---------------------------------------------------------------- entry points


def change_stream_read(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_records(change_log(spark, base_dir))


def cdc_value_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_text(change_log(spark, base_dir))


def cdc_payload_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return payload_text(change_log(spark, base_dir))


def topic_table_name_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_tables(change_log(spark, base_dir))


def cdc_table_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_filter(change_log(spark, base_dir))


def cdc_op_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return op_filter(change_log(spark, base_dir))


def cdc_record_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    return record_kinds(change_log(spark, base_dir))


def route_and_quarantine(records: DataFrame, rejects: str, batch_id: int = 0) -> DataFrame:
    """The route of every record; rejected ones are appended to ``rejects`` with their bytes and reason."""
    routed = persist_cut(route_records(records, keep_value=True))
    append_batch(quarantine(routed), rejects, batch_id)
    return routed.drop("value")


def change_log_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_and_quarantine(change_log(spark, base_dir), work_dir(spark, "quarantine"))


def cdc_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_dedup(change_log(spark, base_dir))


def cdc_late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_records(change_log(spark, base_dir))


def corrupt_id_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return corrupt_ids(change_log(spark, base_dir))


def schema_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_changes(change_log(spark, base_dir))


def unknown_field_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return unknown_fields(change_log(spark, base_dir))


def transaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions(change_log(spark, base_dir))


def change_volume_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_volume(change_log(spark, base_dir))


def hot_keys_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_keys(change_log(spark, base_dir))


def capture_lag_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return capture_lag(change_log(spark, base_dir))


def approx_distinct_jobs_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_jobs_daily(change_log(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Archived records, each once, with their decoded envelope fields.  ``j`` is the value
# text when it is valid JSON, so JSON functions only ever see valid input.
ENVELOPE_CTE_SQL = """
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
  FROM change_log
), txt AS (
  SELECT *, try(decode(value)) AS t FROM rec
), valid AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t END AS j FROM txt
), env AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'tombstone'
      WHEN j IS NULL THEN 'malformed'
      WHEN coalesce(json_type(j, '$.payload'), '') <> 'OBJECT' THEN 'no_payload'
      WHEN coalesce(json_type(j, '$.payload.ddl'), 'NULL') <> 'NULL' THEN 'schema_change'
      WHEN json_extract_string(j, '$.payload.op') = 'c' THEN 'create'
      WHEN json_extract_string(j, '$.payload.op') = 'u' THEN 'update'
      WHEN json_extract_string(j, '$.payload.op') = 'd' THEN 'delete'
      WHEN json_extract_string(j, '$.payload.op') = 'r' THEN 'snapshot'
      ELSE 'other'
    END AS kind,
    json_extract_string(j, '$.payload.source.db') AS db,
    json_extract_string(j, '$.payload.source.table') AS tbl,
    json_extract_string(j, '$.payload.op') AS op,
    try_cast(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) AS source_ts_ms,
    try_cast(coalesce(json_extract_string(j, '$.payload.after.job_id'), json_extract_string(j, '$.payload.before.job_id')) AS BIGINT) AS job_key,
    try_cast(coalesce(json_extract_string(j, '$.payload.after.user_id'), json_extract_string(j, '$.payload.before.user_id')) AS BIGINT) AS user_key
  FROM valid
)"""

RECORD_KINDS_SQL = f"""
WITH {ENVELOPE_CTE_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key, value ORDER BY "offset") AS rn FROM env
)
SELECT topic, kind, count(*) AS records, sum(CASE WHEN rn > 1 THEN 1 ELSE 0 END)::BIGINT AS resent
FROM ranked GROUP BY topic, kind
"""

ROUTING_SQL = f"""
WITH {ENVELOPE_CTE_SQL},
keyed AS (
  SELECT *, CASE WHEN tbl = 'job' THEN job_key WHEN tbl = 'user_app' THEN user_key END AS rid,
         kind IN ('create', 'update', 'delete', 'snapshot', 'other', 'schema_change') AS is_env
  FROM env
)
SELECT topic, "partition", "offset",
  CASE WHEN kind = 'tombstone' THEN 'skipped'
       WHEN kind IN ('malformed', 'no_payload') THEN 'rejected'
       WHEN kind = 'schema_change' THEN 'skipped'
       WHEN NOT (coalesce(db, '') = 'portal' AND coalesce(tbl, '') IN ('job', 'user_app')) THEN 'rejected'
       WHEN rid IS NULL OR rid NOT BETWEEN -2147483648 AND 2147483647 THEN 'rejected'
       ELSE tbl END AS route,
  CASE WHEN kind IN ('tombstone', 'malformed', 'no_payload', 'schema_change') THEN kind
       WHEN NOT (coalesce(db, '') = 'portal' AND coalesce(tbl, '') IN ('job', 'user_app')) THEN 'unknown_table'
       WHEN rid IS NULL OR rid NOT BETWEEN -2147483648 AND 2147483647 THEN 'corrupt_row' END AS reason,
  CASE WHEN is_env THEN tbl END AS "table",
  CASE WHEN is_env THEN op END AS op
FROM keyed
"""

CHANGE_VOLUME_SQL = f"""
WITH {ENVELOPE_CTE_SQL}
SELECT tbl AS "table", op, make_timestamp((source_ts_ms // 3600000) * 3600000000) AS hour, count(*) AS changes
FROM env
WHERE kind IN ('create', 'update', 'delete', 'snapshot', 'other', 'schema_change')
  AND tbl IS NOT NULL AND op IS NOT NULL AND source_ts_ms IS NOT NULL
GROUP BY ALL
"""

HOT_KEYS_SQL = f"""
WITH {ENVELOPE_CTE_SQL},
keyed AS (
  SELECT tbl, CASE WHEN tbl = 'job' THEN job_key ELSE user_key END AS key_id
  FROM env WHERE kind IN ('create', 'update', 'delete', 'snapshot', 'other') AND tbl IN ('job', 'user_app')
), counts AS (
  SELECT tbl, key_id, count(*) AS changes FROM keyed WHERE key_id IS NOT NULL GROUP BY ALL
)
SELECT "table", "rank", key_id, changes FROM (
  SELECT tbl AS "table", row_number() OVER (PARTITION BY tbl ORDER BY changes DESC, key_id ASC)::INT AS "rank", key_id, changes
  FROM counts
) WHERE "rank" <= 10
"""

CAPTURE_LAG_SQL = f"""
WITH {ENVELOPE_CTE_SQL}
SELECT topic, "partition", to_timestamp(source_ts_ms / 1000)::DATE AS day, count(*) AS records,
  avg(epoch_us("timestamp") // 1000 - source_ts_ms) AS avg_lag_ms, max(epoch_us("timestamp") // 1000 - source_ts_ms) AS max_lag_ms
FROM env
WHERE kind IN ('create', 'update', 'delete', 'snapshot', 'other', 'schema_change') AND source_ts_ms IS NOT NULL
GROUP BY ALL
"""

REPLAY_DEDUP_SQL = """
SELECT topic, "partition", min("offset") AS "offset", count(DISTINCT "offset") AS copies
FROM change_log WHERE value IS NOT NULL
GROUP BY topic, "partition", key, value
"""

SCHEMA_CHANGES_SQL = f"""
WITH {ENVELOPE_CTE_SQL}
SELECT topic, "partition", "offset", json_extract_string(j, '$.payload.ddl') AS ddl,
  json_extract_string(j, '$.payload.databaseName') AS database, source_ts_ms AS commit_ms
FROM env WHERE kind = 'schema_change'
"""

TRANSACTIONS_SQL = f"""
WITH {ENVELOPE_CTE_SQL}
SELECT json_extract_string(j, '$.payload.transaction.id') AS transaction_id, count(*) AS records,
  list_sort(list_distinct(list(tbl))) AS tables, min(source_ts_ms) AS first_ms, max(source_ts_ms) AS last_ms
FROM env
WHERE kind IN ('create', 'update', 'delete', 'snapshot', 'other', 'schema_change')
  AND json_extract_string(j, '$.payload.transaction.id') IS NOT NULL
GROUP BY 1
"""


def split_by_route(records: DataFrame) -> dict[str, DataFrame]:
    """The records of each flow (``job``, ``user_app``) and the ``rejected`` ones, routed
    by each record's own table.  Each value is a record DataFrame (rejects add reason)."""
    routed = route_records(records, keep_value=False).select(*RECORD_KEY, "route", "reason")
    recs = distinct_records(records)
    joined = recs.join(routed, RECORD_KEY)
    out = {spec.name: joined.where(F.col("route") == spec.name).drop("route", "reason") for spec in SPECS.values()}
    out["rejected"] = joined.where(F.col("route") == "rejected").drop("route")
    return out

TOPIC_TABLES_SQL = """
SELECT DISTINCT topic, CASE WHEN contains(topic, '.') THEN regexp_extract(topic, '[^.]*$') ELSE topic END AS table_name
FROM change_log
"""

TABLE_FILTER_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM change_log
WHERE regexp_extract(topic, '([^.]*[.])?[^.]*$') IN ('portal.job', 'portal.user_app')
   OR (NOT contains(topic, '.') AND topic IN ('portal.job', 'portal.user_app'))
"""

OP_FILTER_SQL = f"""
WITH {ENVELOPE_CTE_SQL}
SELECT topic, "partition", "offset", op FROM env
WHERE kind IN ('create', 'update', 'delete', 'snapshot', 'other', 'schema_change') AND (op IS NULL OR op IN ('c', 'u'))
"""

CORRUPT_IDS_SQL = f"""
WITH {ENVELOPE_CTE_SQL},
keyed AS (SELECT *, CASE WHEN tbl = 'job' THEN job_key ELSE user_key END AS raw_id FROM env
          WHERE kind IN ('create', 'update', 'delete', 'snapshot', 'other') AND tbl IN ('job', 'user_app'))
SELECT topic, "partition", "offset", raw_id FROM keyed
WHERE raw_id IS NOT NULL AND raw_id NOT BETWEEN -2147483648 AND 2147483647
"""

LATE_RECORDS_SQL = f"""
WITH {ENVELOPE_CTE_SQL},
scan AS (
  SELECT topic, "partition", "offset", source_ts_ms,
    max(source_ts_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM env WHERE kind IN ('create', 'update', 'delete', 'snapshot', 'other', 'schema_change') AND source_ts_ms IS NOT NULL
)
SELECT topic, "partition", "offset", prev_max - source_ts_ms AS behind_ms FROM scan WHERE prev_max > source_ts_ms
"""
