"""The job flow: job changes to cleaned search documents, appended or kept current.

* ``job_documents``   one document per captured create or update (append mode)
* ``job_index_state`` the last change per job, delete markers and offsets included
* ``job_index``       one current document per live job (upsert mode)

Enrichment (time conversion, text composition and cleaning) runs after the latest
change per key is chosen, so superseded versions are never cleaned.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.functions.cdc import epoch_seconds
from docforge.functions.text import empty_tokens, clean_text, compose
from docforge.operators.records import latest_per_key, table_changes
from docforge.runtime import widen
from docforge.schemas import JOB, document_columns

JOB_DOCUMENT_COLUMNS = document_columns(JOB)
WRITE_OPS = ("c", "u")
INDEX_OPS = ("c", "u", "r", "d")


def job_changes(records: DataFrame, ops: tuple[str, ...] = WRITE_OPS, **kwargs) -> DataFrame:
    """Decoded job row changes, one per record (see ``table_changes``)."""
    return table_changes(records, JOB, ops, **kwargs)


def enrich_jobs(rows: DataFrame, *, unit: str = "iso", tagger=None, text_col: str = JOB.text_col) -> DataFrame:
    """Add epoch-second ``update_date``, the cleaned document and its token lists.

    ``tagger`` turns the text, as it was before cleaning, into the names in it.
    """
    out = rows.withColumn("update_date", epoch_seconds("update_date", unit))
    out = out.withColumn(text_col, compose(*JOB.text_fields))
    out = out.withColumn("tokens_ner", tagger(F.col(text_col)) if tagger else empty_tokens())
    out = clean_text(out, text_col)
    return out.select(*[c if c != JOB.text_col else text_col for c in JOB_DOCUMENT_COLUMNS])


def job_documents(records: DataFrame, *, unit: str = "iso", tagger=None) -> DataFrame:
    """Every captured job create or update as a cleaned search document."""
    rows = job_changes(widen(records), WRITE_OPS)
    return enrich_jobs(rows, unit=unit, tagger=tagger)


def job_index_state(records: DataFrame, **kwargs) -> DataFrame:
    """Per job_id, its greatest-offset change among creates, updates, snapshot reads and
    deletes.  Copies of a record are harmless here, so no separate de-duplication runs."""
    changes = job_changes(widen(records), INDEX_OPS, distinct=False, **kwargs)
    return latest_per_key(changes, JOB.key)


def job_index(records: DataFrame, *, unit: str = "iso", tagger=None, state: DataFrame | None = None) -> DataFrame:
    """One current document per live job: the latest change governs, deletes remove.

    ``state`` is the ``job_index_state`` of the records, if the caller has it already.
    """
    live = (job_index_state(records) if state is None else state).where(F.col("op") != "d")
    return enrich_jobs(live, unit=unit, tagger=tagger)


# ---------------------------------------------------------------- job reports


def after_images(records: DataFrame, db_table: str = "portal.job") -> DataFrame:
    """Decoded job envelopes flattened to op, every after-image field and the table.

    Integer fields beyond 32-bit range are null; ``update_date`` stays text.
    """
    from docforge.functions.cdc import topic_db_table
    from docforge.operators.records import decode, image_columns, is_envelope
    from docforge.schemas import RECORD_KEY, row_wire_schema
    from docforge.sources.change_log import distinct_records

    d = decode(widen(records.where(topic_db_table("topic") == db_table)), row_wire_schema(JOB))
    rows = d.where(is_envelope()).select(
        *RECORD_KEY, "op", *image_columns(JOB, F.col("after")), "table"
    )
    return distinct_records(rows)


def update_date_seconds(records: DataFrame, unit: str = "iso", db_table: str = "portal.job") -> DataFrame:
    """The after-image's raw ``update_date`` and its epoch seconds for a declared unit."""
    from docforge.functions.cdc import topic_db_table
    from docforge.operators.records import decode, is_envelope
    from docforge.schemas import RECORD_KEY, row_wire_schema
    from docforge.sources.change_log import distinct_records

    d = decode(widen(records.where(topic_db_table("topic") == db_table)), row_wire_schema(JOB, only=["update_date"]))
    rows = d.where(is_envelope() & F.col("after").isNotNull()).select(
        *RECORD_KEY,
        F.col("after.update_date").alias("update_date_raw"),
        epoch_seconds(F.col("after.update_date"), unit).alias("update_date"),
    )
    return distinct_records(rows)


def composed_text(records: DataFrame) -> DataFrame:
    """The text of each qualifying job change: title and description."""
    rows = job_changes(widen(records), WRITE_OPS, fields=list(JOB.text_fields))
    return rows.select("partition", "offset", compose(*JOB.text_fields).alias("text"))


def latest_changes(records: DataFrame) -> DataFrame:
    """The greatest-offset change per job, deletes included."""
    state = job_index_state(records, fields=[])
    return state.select(JOB.key, "partition", "offset", "op", "ts_ms")


def deleted(records: DataFrame) -> DataFrame:
    """Jobs whose last change is a delete, with its commit time and last title."""
    state = job_index_state(records, fields=["title"])
    return state.where(F.col("op") == "d").select(JOB.key, F.col("source_ts_ms").alias("deleted_ms"), "title")


def field_changes(records: DataFrame) -> DataFrame:
    """Per declared job field: how many updates changed it (null against a value counts)."""
    from docforge.operators.records import decode, is_row_change
    from docforge.schemas import RECORD_KEY, row_wire_schema
    from docforge.sources.change_log import distinct_records

    d = decode(widen(records), row_wire_schema(JOB))
    ups = d.where(
        is_row_change()
        & (F.col("db") == JOB.db)
        & (F.col("table") == JOB.name)
        & (F.col("op") == "u")
        & F.col("before").isNotNull()
        & F.col("after").isNotNull()
    )
    flags = [
        (~F.col("before")[n].eqNullSafe(F.col("after")[n])).cast("int").alias(n) for n in JOB.field_names
    ]
    per_record = distinct_records(ups.select(*RECORD_KEY, *flags))
    totals = per_record.agg(*[F.sum(n).alias(n) for n in JOB.field_names])
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("updates")) for n in JOB.field_names])
    return totals.select(F.inline(pairs))


def lifetimes(records: DataFrame) -> DataFrame:
    """Deleted postings: first create or snapshot, the first delete after it, and days live."""
    changes = job_changes(widen(records), INDEX_OPS, fields=[], distinct=False)
    opens = (
        changes.where(F.col("op").isin("c", "r"))
        .groupBy(JOB.key)
        .agg(F.min_by("source_ts_ms", "offset").alias("opened_ms"), F.min("offset").alias("_open_offset"))
    )
    closes = changes.where(F.col("op") == "d").join(opens, JOB.key).where(F.col("offset") > F.col("_open_offset"))
    closed = closes.groupBy(JOB.key).agg(F.min_by("source_ts_ms", "offset").alias("closed_ms"), F.first("opened_ms").alias("opened_ms"))
    return closed.select(
        JOB.key, "opened_ms", "closed_ms", ((F.col("closed_ms") - F.col("opened_ms")) / 86_400_000).alias("days")
    )


def snapshot_as_of(records: DataFrame, as_of_ms: int = 1719792000000, unit: str = "iso") -> DataFrame:
    """The live job table as it stood at ``as_of_ms`` (commit time, epoch ms)."""
    changes = job_changes(widen(records), INDEX_OPS, fields=["title", "company", "category", "update_date"], distinct=False)
    kept = changes.where(F.col("source_ts_ms") <= F.lit(as_of_ms))
    live = latest_per_key(kept, JOB.key).where(F.col("op") != "d")
    return live.select(
        JOB.key,
        "title",
        "company",
        "category",
        epoch_seconds("update_date", unit).alias("update_date"),
        F.col("offset").alias("last_offset"),
    )


def version_history(records: DataFrame) -> DataFrame:
    """Each job's versions in log order with validity intervals of commit time."""
    from docforge.operators.ordered import next_in_order

    changes = job_changes(widen(records), INDEX_OPS, fields=["title"])
    linked = next_in_order(changes, [JOB.key], "offset", ["source_ts_ms"])
    return linked.where(F.col("op") != "d").select(
        JOB.key,
        "offset",
        "op",
        F.col("source_ts_ms").alias("valid_from"),
        F.col("next_source_ts_ms").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
        "title",
    )


def recruiters(records: DataFrame, live: DataFrame) -> DataFrame:
    """Per recruiter: distinct postings created, and live postings now."""
    created = (
        job_changes(widen(records), ("c",), fields=["user_id"], distinct=False)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct(JOB.key).alias("created"))
    )
    now = live.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("live"))
    both = created.join(now, "user_id", "full")
    return both.select("user_id", F.coalesce("created", F.lit(0)).alias("created"), F.coalesce("live", F.lit(0)).alias("live"))


def normalised_category(col: str = "category"):
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


# ---------------------------------------------------------------- entry points


def _log(spark, base_dir):
    from docforge.sources.tables import change_log

    return change_log(spark, base_dir)


def _tagger(spark, base_dir):
    from docforge.plans.entity_tags import learned_tagger

    return learned_tagger(spark, base_dir)


def append_job_documents(records: DataFrame, target: str, rejects: str, *, tagger=None, batch_id: int = 0) -> DataFrame:
    """Append the records' documents to ``target`` and return the whole collection.

    ``rejects`` gets the records that do not decode, are of unknown tables or have no valid id, with
    the reason.  The same batch may run again.
    """
    from docforge.plans.log_reports import quarantine, route_records
    from docforge.sinks.documents import append_batch, read_appended

    docs = job_documents(records, tagger=tagger)
    append_batch(docs, target, batch_id)
    append_batch(quarantine(route_records(records, keep_value=True)), rejects, batch_id)
    return read_appended(records.sparkSession, target, schema=docs.schema)


def job_documents_backfill(spark, base_dir: str) -> DataFrame:
    """Fill the job collection from the whole log and read it back."""
    from docforge.runtime import work_dir

    root = work_dir(spark, "job_backfill")
    return append_job_documents(_log(spark, base_dir), f"{root}/documents", f"{root}/rejects", tagger=_tagger(spark, base_dir))


def job_index_upsert(spark, base_dir: str) -> DataFrame:
    """Upsert every job change into a keyed target and read the live documents back."""
    from docforge.runtime import work_dir
    from docforge.sinks.documents import read_live, upsert

    target = work_dir(spark, "job_index")
    changes = job_changes(widen(_log(spark, base_dir)), INDEX_OPS, distinct=False)
    upsert(spark, changes, target, JOB.key, partial(enrich_jobs, tagger=_tagger(spark, base_dir)))
    return read_live(spark, target).select(*JOB_DOCUMENT_COLUMNS)


def document_append_sink(spark, base_dir: str) -> DataFrame:
    """Append the backfill's documents as one batch and read the collection back."""
    from docforge.runtime import work_dir
    from docforge.sinks.documents import append_batch, read_appended

    target = work_dir(spark, "job_documents")
    docs = job_documents(_log(spark, base_dir), tagger=_tagger(spark, base_dir))
    append_batch(docs, target, batch_id=0)
    return read_appended(spark, target, schema=docs.schema)


def cdc_after_image(spark, base_dir: str) -> DataFrame:
    return after_images(_log(spark, base_dir))


def epoch_seconds_report(spark, base_dir: str) -> DataFrame:
    return update_date_seconds(_log(spark, base_dir))


def document_compose(spark, base_dir: str) -> DataFrame:
    return composed_text(_log(spark, base_dir))


def cdc_latest_per_key(spark, base_dir: str) -> DataFrame:
    return latest_changes(_log(spark, base_dir))


def deleted_jobs(spark, base_dir: str) -> DataFrame:
    return deleted(_log(spark, base_dir))


def job_field_changes(spark, base_dir: str) -> DataFrame:
    return field_changes(_log(spark, base_dir))


def job_lifetime(spark, base_dir: str) -> DataFrame:
    return lifetimes(_log(spark, base_dir))


def job_snapshot_as_of(spark, base_dir: str) -> DataFrame:
    return snapshot_as_of(_log(spark, base_dir))


def job_version_history(spark, base_dir: str) -> DataFrame:
    return version_history(_log(spark, base_dir))


def recruiter_activity(spark, base_dir: str) -> DataFrame:
    records = _log(spark, base_dir)
    return recruiters(records, job_index(records))


def live_jobs_by_company_level(spark, base_dir: str) -> DataFrame:
    live = job_index_state(_log(spark, base_dir), fields=["company", "level", "contract_type"])
    return live.where(F.col("op") != "d").groupBy("company", "level", "contract_type").agg(F.count(F.lit(1)).alias("jobs"))


def job_category_profile(spark, base_dir: str) -> DataFrame:
    live = job_index_state(_log(spark, base_dir), fields=["category"]).where(F.col("op") != "d")
    return live.groupBy(normalised_category().alias("category")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_distinct("category").alias("variants")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _job_image_sql(image: str) -> str:
    from docforge.functions.text import clean_sql

    def field(name: str, declared: str) -> str:
        raw = f"json_extract_string(j, '$.payload.{image}.{name}')"
        if declared == "int":
            return (f"CASE WHEN try_cast({raw} AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
                    f"THEN try_cast({raw} AS BIGINT)::INTEGER END AS {name}")
        return f"{raw} AS {name}"

    cols = ",\n    ".join(field(n, t) for n, t in JOB.fields if n != "update_date")
    ud = f"json_extract_string(j, '$.payload.{image}.update_date')"
    clean = clean_sql("concat_ws(' ', title, description)")
    return f"""
  SELECT op, {cols},
    floor(epoch(try_cast({ud} AS TIMESTAMPTZ)))::BIGINT AS update_date,
    tbl AS "table", "partition", "offset"
  FROM pick""", clean


def _job_documents_sql() -> str:
    from docforge.plans.log_reports import ENVELOPE_CTE_SQL

    body, clean = _job_image_sql("after")
    return f"""
WITH {ENVELOPE_CTE_SQL},
pick AS (
  SELECT * FROM env
  WHERE op IN ('c', 'u') AND kind IN ('create', 'update') AND db = 'portal' AND tbl = 'job'
    AND json_type(j, '$.payload.after') = 'OBJECT'
    AND try_cast(json_extract_string(j, '$.payload.after.job_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
), rows AS ({body})
SELECT op, job_id, user_id, title, description, position, category, create_date, responsibilities, requirements,
  level, contract_type, schedule, salary_range, company, update_date, "table",
  {clean['document']} AS document, {clean['tokens']} AS tokens, {clean['tokens_clean']} AS tokens_clean,
  []::VARCHAR[] AS tokens_ner, "partition", "offset"
FROM rows
"""


def _job_index_sql() -> str:
    from docforge.plans.log_reports import ENVELOPE_CTE_SQL

    body, clean = _job_image_sql("after")
    return f"""
WITH {ENVELOPE_CTE_SQL},
changes AS (
  SELECT *, CASE WHEN op = 'd' THEN json_type(j, '$.payload.before') ELSE json_type(j, '$.payload.after') END AS img,
    try_cast(CASE WHEN op = 'd' THEN json_extract_string(j, '$.payload.before.job_id')
                  ELSE json_extract_string(j, '$.payload.after.job_id') END AS BIGINT) AS img_id
  FROM env
  WHERE op IN ('c', 'u', 'r', 'd') AND kind IN ('create', 'update', 'delete', 'snapshot') AND db = 'portal' AND tbl = 'job'
), governing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY img_id ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM changes WHERE img = 'OBJECT' AND img_id BETWEEN -2147483648 AND 2147483647
  ) WHERE rn = 1
), pick AS (SELECT * FROM governing WHERE op <> 'd'),
rows AS ({body})
SELECT op, job_id, user_id, title, description, position, category, create_date, responsibilities, requirements,
  level, contract_type, schedule, salary_range, company, update_date, "table",
  {clean['document']} AS document, {clean['tokens']} AS tokens, {clean['tokens_clean']} AS tokens_clean,
  []::VARCHAR[] AS tokens_ner, "partition", "offset"
FROM rows
"""


JOB_DOCUMENTS_SQL = _job_documents_sql()
JOB_INDEX_SQL = _job_index_sql()


def _job_changes_cte() -> str:
    from docforge.plans.log_reports import ENVELOPE_CTE_SQL

    return f"""{ENVELOPE_CTE_SQL},
changes AS (
  SELECT *,
    CASE WHEN op = 'd' THEN json_type(j, '$.payload.before') ELSE json_type(j, '$.payload.after') END AS img,
    try_cast(CASE WHEN op = 'd' THEN json_extract_string(j, '$.payload.before.job_id')
                  ELSE json_extract_string(j, '$.payload.after.job_id') END AS BIGINT) AS img_id
  FROM env
  WHERE op IN ('c', 'u', 'r', 'd') AND kind IN ('create', 'update', 'delete', 'snapshot') AND db = 'portal' AND tbl = 'job'
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY img_id ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM changes WHERE img = 'OBJECT' AND img_id BETWEEN -2147483648 AND 2147483647
  ) WHERE rn = 1
)"""


LATEST_CHANGES_SQL = f"""
WITH {_job_changes_cte()}
SELECT img_id::INTEGER AS job_id, "partition", "offset", op,
  try_cast(json_extract_string(j, '$.payload.ts_ms') AS BIGINT) AS ts_ms
FROM latest
"""

DELETED_JOBS_SQL = f"""
WITH {_job_changes_cte()}
SELECT img_id::INTEGER AS job_id, source_ts_ms AS deleted_ms, json_extract_string(j, '$.payload.before.title') AS title
FROM latest WHERE op = 'd'
"""


def _live_jobs_sql(select: str) -> str:
    """A query over the live job index (``idx``); ``select`` may start with more CTEs."""
    return f"WITH idx AS ({JOB_INDEX_SQL}) {select}"


TERM_DOCUMENT_FREQUENCY_SQL = _live_jobs_sql("""
SELECT token, count(DISTINCT job_id) AS jobs, count(*) AS occurrences
FROM (SELECT job_id, unnest(tokens) AS token FROM idx) GROUP BY token
""")

TFIDF_SQL = _live_jobs_sql("""
, tf AS (SELECT job_id, token, count(*) AS tf FROM (SELECT job_id, unnest(tokens) AS token FROM idx) GROUP BY ALL),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
n AS (SELECT count(*) AS n FROM idx),
w AS (SELECT job_id, token, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN df USING (token), n)
SELECT job_id, "rank", token, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY weight DESC, token ASC)::INTEGER AS "rank" FROM w
) WHERE "rank" <= 5
""")

CATEGORY_PROFILE_SQL = _live_jobs_sql(r"""
SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, count(*) AS jobs, count(DISTINCT category) AS variants
FROM idx GROUP BY 1
""")

COMPANY_LEVEL_SQL = _live_jobs_sql("""
SELECT company, level, contract_type, count(*) AS jobs FROM idx GROUP BY ALL
""")


def _changes_with_fields_sql(select: str, where: str = "TRUE") -> str:
    return f"""
WITH {_job_changes_cte()},
kept AS (SELECT * FROM changes WHERE img = 'OBJECT' AND img_id BETWEEN -2147483648 AND 2147483647 AND {where})
{select}"""


COMPOSE_SQL = f"""
WITH {_job_changes_cte()}
SELECT "partition", "offset",
  concat_ws(' ', json_extract_string(j, '$.payload.after.title'), json_extract_string(j, '$.payload.after.description')) AS text
FROM changes WHERE op IN ('c', 'u') AND img = 'OBJECT' AND img_id BETWEEN -2147483648 AND 2147483647
"""

SNAPSHOT_AS_OF_SQL = _changes_with_fields_sql("""
, gov AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY img_id ORDER BY "offset" DESC, "partition" DESC) AS r2
                        FROM kept) WHERE r2 = 1 AND op <> 'd')
SELECT img_id::INTEGER AS job_id, json_extract_string(j, '$.payload.after.title') AS title,
  json_extract_string(j, '$.payload.after.company') AS company, json_extract_string(j, '$.payload.after.category') AS category,
  floor(epoch(try_cast(json_extract_string(j, '$.payload.after.update_date') AS TIMESTAMPTZ)))::BIGINT AS update_date,
  "offset" AS last_offset
FROM gov
""", "source_ts_ms <= 1719792000000")

VERSION_HISTORY_SQL = _changes_with_fields_sql("""
, seq AS (SELECT *, lead(source_ts_ms) OVER (PARTITION BY img_id ORDER BY "offset") AS nxt,
                 lead("offset") OVER (PARTITION BY img_id ORDER BY "offset") AS nxt_off FROM kept)
SELECT img_id::INTEGER AS job_id, "offset", op, source_ts_ms AS valid_from, nxt AS valid_to, nxt_off IS NULL AS is_current,
  CASE WHEN op = 'd' THEN json_extract_string(j, '$.payload.before.title') ELSE json_extract_string(j, '$.payload.after.title') END AS title
FROM seq WHERE op <> 'd'
""")

LIFETIME_SQL = _changes_with_fields_sql("""
, opens AS (SELECT img_id, arg_min(source_ts_ms, "offset") AS opened_ms, min("offset") AS open_off
            FROM kept WHERE op IN ('c', 'r') GROUP BY img_id),
closes AS (SELECT v.img_id, arg_min(v.source_ts_ms, v."offset") AS closed_ms FROM kept v JOIN opens o USING (img_id)
           WHERE v.op = 'd' AND v."offset" > o.open_off GROUP BY v.img_id)
SELECT img_id::INTEGER AS job_id, opened_ms, closed_ms, (closed_ms - opened_ms) / 86400000.0 AS days
FROM opens JOIN closes USING (img_id)
""")

RECRUITERS_SQL = f"""
WITH created AS (
  {_changes_with_fields_sql('''SELECT try_cast(json_extract_string(j, '$.payload.after.user_id') AS BIGINT) AS rid, count(DISTINCT img_id) AS created
  FROM kept WHERE op = 'c' GROUP BY 1''')}
), live AS (
  {_live_jobs_sql('SELECT user_id AS rid, count(*) AS live FROM idx WHERE user_id IS NOT NULL GROUP BY 1')}
)
SELECT coalesce(c.rid, l.rid)::INTEGER AS user_id, coalesce(created, 0) AS created, coalesce(live, 0) AS live
FROM (SELECT * FROM created WHERE rid BETWEEN -2147483648 AND 2147483647) c FULL JOIN live l ON c.rid = l.rid
"""

TOP_TERMS_BY_CATEGORY_SQL = _live_jobs_sql(r"""
, t AS (SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, unnest(tokens) AS token FROM idx),
c AS (SELECT category, token, count(*) AS occurrences FROM t GROUP BY ALL)
SELECT category, "rank", token, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY occurrences DESC, token ASC)::INTEGER AS "rank" FROM c
) WHERE "rank" <= 20
""")


def refresh_only_updates(records: DataFrame, ignore: tuple[str, ...] = ("update_date",)) -> DataFrame:
    """Per job: updates, and how many of them change nothing but ``ignore`` fields.

    Such updates (a refresh job re-saving a posting) leave the search document unchanged,
    so an indexer can skip re-cleaning them.  Both images must be present.
    """
    from docforge.operators.records import decode, is_row_change
    from docforge.schemas import RECORD_KEY, row_wire_schema
    from docforge.sources.change_log import distinct_records

    d = decode(widen(records), row_wire_schema(JOB))
    ups = d.where(
        is_row_change()
        & (F.col("db") == JOB.db)
        & (F.col("table") == JOB.name)
        & (F.col("op") == "u")
        & F.col("before").isNotNull()
        & F.col("after").isNotNull()
        & F.col("after.job_id").between(-(2**31), 2**31 - 1)
    )
    same = F.lit(True)
    for name in JOB.field_names:
        if name not in ignore:
            same = same & F.col("before")[name].eqNullSafe(F.col("after")[name])
    rows = distinct_records(ups.select(*RECORD_KEY, F.col("after.job_id").cast("int").alias("job_id"), same.alias("_same")))
    return rows.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("updates"), F.sum(F.col("_same").cast("int")).cast("bigint").alias("refresh_only")
    ).withColumn("refresh_share", F.col("refresh_only") / F.col("updates"))


def noop_job_updates(spark, base_dir: str) -> DataFrame:
    return refresh_only_updates(_log(spark, base_dir))
