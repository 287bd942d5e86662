"""The candidate flow: candidate changes plus their résumé objects to cleaned documents.

Each distinct résumé path is fetched and cleaned once, on the executors, and the
cleaned text is joined back to every change that names it: k candidates sharing a
template file give k rows, never k².  Failed fetches are kept as rejects with a reason
(``unsafe``, ``missing``, ``corrupt`` or ``empty``) instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.text import empty_tokens, clean_text
from docforge.operators.components import component_table, star_edges
from docforge.operators.records import latest_per_key, table_changes
from docforge.plans.entity_tags import learned_tagger
from docforge.runtime import persist_cut, stored, widen, work_dir
from docforge.schemas import RECORD_KEY, USER_APP, document_columns
from docforge.sinks.documents import append_batch, read_appended, read_live, read_state, replace_index
from docforge.sources.object_store import extract_page_text, fetch_from_table
from docforge.sources.tables import change_log, table

CANDIDATE_DOCUMENT_COLUMNS = document_columns(USER_APP)
WRITE_OPS = ("c", "u")
CURRENT_OPS = ("c", "u", "r", "d")


def candidate_changes(records: DataFrame, ops: tuple[str, ...] = WRITE_OPS, **kwargs) -> DataFrame:
    """Decoded candidate row changes, one per record (see ``table_changes``)."""
    return table_changes(widen(records), USER_APP, ops, **kwargs)


def attachment_requests(records: DataFrame) -> DataFrame:
    """Candidate creates and updates that carry a résumé path (the empty string too)."""
    return candidate_changes(records).where(F.col("resume_path").isNotNull())


def worklist(requests: DataFrame) -> DataFrame:
    """Distinct paths to fetch, with the number of distinct candidates naming each."""
    return requests.groupBy("resume_path").agg(F.count_distinct("user_id").alias("users"))


def fetch_texts(paths: DataFrame, store: DataFrame, path_col: str = "resume_path") -> DataFrame:
    """Per distinct path: its text and page count, and a ``reason`` when it yields none.

    ``reason`` is ``unsafe``, ``missing``, ``corrupt``, or ``empty`` for text of length 0;
    white space counts as text.
    """
    texts = extract_page_text(fetch_from_table(paths, store, path_col))
    reason = F.coalesce(F.col("error"), F.when(F.length("text") == 0, F.lit("empty")))
    return texts.select("resume_path", "text", "n_pages", reason.alias("reason"))


def clean_documents(texts: DataFrame, tagger=None) -> DataFrame:
    """Cleaned document and token lists per path that yields text."""
    good = texts.where(F.col("reason").isNull()).select("resume_path", F.col("text").alias("document"))
    names = tagger(F.col("document")) if tagger else empty_tokens()
    return clean_text(good.withColumn("tokens_ner", names), "document")


def split_by_attachment(requests: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(statuses, texts)``: every request with its path's ``reason`` (null when good),
    and the per-path texts behind them."""
    texts = fetch_texts(requests, store)
    statuses = requests.join(texts.select("resume_path", "reason"), "resume_path", "left")
    return statuses, texts


def candidate_documents(records: DataFrame, store: DataFrame, tagger=None) -> tuple[DataFrame, DataFrame]:
    """``(documents, rejects)`` for candidate creates and updates with a résumé path.

    ``documents`` has one row per change whose résumé yields text; ``rejects`` holds the
    other changes with the reason.
    """
    requests = persist_cut(attachment_requests(records))
    texts = stored(fetch_texts(requests, store), "resume_texts")
    docs = requests.join(clean_documents(texts, tagger), "resume_path")
    failed = texts.where(F.col("reason").isNotNull()).select("resume_path", "reason")
    rejects = requests.join(failed, "resume_path").select(
        *RECORD_KEY, "user_id", "resume_path", "reason"
    )
    return docs.select(*CANDIDATE_DOCUMENT_COLUMNS), rejects


def current_candidates(records: DataFrame) -> DataFrame:
    """Per user_id its greatest-offset change (creates, updates, snapshots, deletes)."""
    return latest_per_key(candidate_changes(records, CURRENT_OPS, distinct=False), USER_APP.key)


def live_candidates(records: DataFrame) -> DataFrame:
    """Current candidates that are not deleted."""
    return current_candidates(records).where(F.col("op") != "d")


def candidate_index(records: DataFrame, store: DataFrame, tagger=None, changes: DataFrame | None = None) -> DataFrame:
    """One current résumé document per candidate.

    Walking each candidate's changes from the newest: a delete or a change without a
    path (null or empty) means no document; a change whose résumé yields no text is
    passed over; the first change whose résumé yields text gives the document.  This is
    the greatest-offset change among those that decide, chosen by one aggregate.

    ``changes`` are the records' decoded changes, if the caller has stored them already.
    """
    if changes is None:
        changes = persist_cut(candidate_changes(records, CURRENT_OPS, distinct=False))
    stops = (F.col("op") == "d") | F.col("resume_path").isNull() | (F.col("resume_path") == "")
    fetchable = changes.where(~stops)
    texts = stored(fetch_texts(fetchable, store), "resume_texts")
    good = fetchable.join(texts.where(F.col("reason").isNull()).select("resume_path"), "resume_path", "left_semi")
    deciding = good.unionByName(changes.where(stops))
    governing = latest_per_key(deciding, USER_APP.key).where(~stops)
    return governing.join(clean_documents(texts, tagger), "resume_path").select(*CANDIDATE_DOCUMENT_COLUMNS)


def path_failures(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """Candidates (with a non-null path) whose résumé cannot be served, with the reason."""
    with_path = candidates.where(F.col("resume_path").isNotNull())
    texts = fetch_texts(with_path, store)
    joined = with_path.join(texts.select("resume_path", "reason"), "resume_path")
    return joined.where(F.col("reason").isNotNull()).select("user_id", "resume_path", "reason")


def normalised_email() -> F.Column:
    return F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))


def email_duplicates(records: DataFrame) -> DataFrame:
    """Normalised e-mails held by two or more live candidates, with their user ids."""
    live = live_candidates(records).select("user_id", normalised_email().alias("email")).where(F.col("email").isNotNull())
    groups = live.groupBy("email").agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
    return groups.where(F.col("_n") >= 2).select("email", "user_ids")


def identity_clusters(records: DataFrame, max_path_share: int = 5) -> DataFrame:
    """Live candidate accounts linked by an equal normalised e-mail, or by an equal
    résumé path that at most ``max_path_share`` candidates use (template files excluded).
    """
    live = live_candidates(records).select("user_id", normalised_email().alias("email"), "resume_path")
    by_email = star_edges(live.where(F.col("email").isNotNull()), "email", "user_id")
    with_path = live.where(F.col("resume_path").isNotNull())
    share = with_path.groupBy("resume_path").agg(F.count(F.lit(1)).alias("_n"))
    narrow_paths = with_path.join(share.where(F.col("_n") <= max_path_share), "resume_path", "left_semi")
    by_path = star_edges(narrow_paths, "resume_path", "user_id")
    comps = component_table(by_email.unionByName(by_path))
    return comps.select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), F.col("size").cast("bigint")
    )


def resume_versions(records: DataFrame) -> DataFrame:
    """Per candidate: distinct non-null résumé paths used, and distinct changes."""
    rows = candidate_changes(records, ("c", "u", "r"), distinct=False)
    return rows.groupBy("user_id").agg(
        F.count_distinct("resume_path").alias("paths"),
        F.count_distinct(*RECORD_KEY).alias("changes"),
    )


# ---------------------------------------------------------------- entry points


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "resume_files")


def has_attachment_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return attachment_requests(change_log(spark, base_dir)).select("partition", "offset", "user_id", "resume_path")


def attachment_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    return worklist(attachment_requests(change_log(spark, base_dir)))


def attachment_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = attachment_requests(change_log(spark, base_dir))
    return fetch_from_table(requests, _store(spark, base_dir))


def attachment_text_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _store(spark, base_dir)
    return extract_page_text(store.select("path", "content")).select("path", "text", "n_pages", "error")


def nonempty_text_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = attachment_text_extract(spark, base_dir)
    return texts.where(F.col("text").isNotNull() & (F.length("text") > 0)).select("path", "text")


def isolate_errors(requests: DataFrame, store: DataFrame, rejects: str, batch_id: int = 0) -> DataFrame:
    """Every request with its ``reason`` (null when its résumé yields text); the others are appended to ``rejects``."""
    statuses = persist_cut(split_by_attachment(requests, store)[0].select("partition", "offset", "user_id", "resume_path", "reason"))
    append_batch(statuses.where("reason IS NOT NULL"), rejects, batch_id)
    return statuses


def attachment_error_isolation(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = attachment_requests(change_log(spark, base_dir))
    return isolate_errors(requests, _store(spark, base_dir), work_dir(spark, "resume_rejects"))


def attachment_join(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = attachment_requests(change_log(spark, base_dir))
    texts = fetch_texts(requests, _store(spark, base_dir)).where(F.col("reason").isNull())
    return requests.join(texts.select("resume_path", "text"), "resume_path").select(
        "partition", "offset", "user_id", "resume_path", "text"
    )


def append_candidate_documents(records: DataFrame, store: DataFrame, target: str, rejects: str, *, tagger=None,
                               batch_id: int = 0) -> DataFrame:
    """Append the records' résumé documents to ``target`` and return the whole collection.

    ``rejects`` gets the changes whose résumé gives no text, with the reason.  The same batch may
    run again.
    """
    docs, bad = candidate_documents(records, store, tagger)
    append_batch(docs, target, batch_id)
    append_batch(bad, rejects, batch_id)
    return read_appended(records.sparkSession, target, schema=docs.schema)


def candidate_documents_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill the candidate collection from the whole log and read it back."""
    root = work_dir(spark, "candidate_backfill")
    return append_candidate_documents(change_log(spark, base_dir), _store(spark, base_dir), f"{root}/documents", f"{root}/rejects",
                                      tagger=learned_tagger(spark, base_dir))


def candidate_index_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the keyed candidate collection up to date with the whole log and read it back.

    Candidates who were deleted or took their résumé back are no longer in it.
    """
    target = work_dir(spark, "candidate_index")
    current = candidate_index(change_log(spark, base_dir), _store(spark, base_dir), learned_tagger(spark, base_dir))
    replace_index(spark, current, target, USER_APP.key)
    return read_live(spark, target)


def write_cleaned_store(store: DataFrame, target: str) -> None:
    """Write the cleaned text of every object that has any, one row per path, as the content of ``target``."""
    texts = extract_page_text(store.select("path", "content")).where(F.length("text") > 0)
    cleaned = clean_text(texts.select("path", F.col("text").alias("document")), "document")
    replace_index(store.sparkSession, cleaned.select("path", "document", "tokens", "tokens_clean"), target, "path")


def resume_store_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    target = work_dir(spark, "resume_texts")
    write_cleaned_store(_store(spark, base_dir), target)
    return read_state(spark, target)


def orphan_resume_files(spark: SparkSession, base_dir: str) -> DataFrame:
    live = live_candidates(change_log(spark, base_dir)).where(F.col("resume_path").isNotNull())
    store = _store(spark, base_dir)
    orphans = store.join(live.select(F.col("resume_path").alias("path")), "path", "left_anti")
    return orphans.select("path", F.length("content").cast("bigint").alias("bytes"))


def missing_resume_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return path_failures(live_candidates(change_log(spark, base_dir)), _store(spark, base_dir))


def shared_resume_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    live = live_candidates(change_log(spark, base_dir)).where(F.col("resume_path").isNotNull())
    counts = live.groupBy("resume_path").agg(F.count(F.lit(1)).alias("users"))
    return counts.where(F.col("users") >= 2)


def candidate_email_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return email_duplicates(change_log(spark, base_dir))


def candidate_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity_clusters(change_log(spark, base_dir))


def candidate_resume_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return resume_versions(change_log(spark, base_dir))




# ---------------------------------------------------------------- reference SQL (DuckDB)

TEXT_EXTRACT_SQL = """
SELECT path,
  CASE WHEN try(decode(content)) IS NOT NULL THEN replace(try(decode(content)), chr(12), '') END AS text,
  CASE WHEN try(decode(content)) IS NOT NULL
       THEN (length(try(decode(content))) - length(replace(try(decode(content)), chr(12), '')) + 1)::INTEGER END AS n_pages,
  CASE WHEN try(decode(content)) IS NULL THEN 'corrupt' END AS error
FROM resume_files
"""


def _candidate_requests_cte() -> str:
    from docforge.plans.log_reports import ENVELOPE_CTE_SQL

    return f"""{ENVELOPE_CTE_SQL},
requests AS (
  SELECT "partition", "offset", op, tbl AS "table",
    try_cast(json_extract_string(j, '$.payload.after.user_id') AS BIGINT)::INTEGER AS user_id,
    json_extract_string(j, '$.payload.after.first_name') AS first_name,
    json_extract_string(j, '$.payload.after.last_name') AS last_name,
    json_extract_string(j, '$.payload.after.email') AS email,
    json_extract_string(j, '$.payload.after.resume_path') AS resume_path
  FROM env
  WHERE op IN ('c', 'u') AND kind IN ('create', 'update') AND db = 'portal' AND tbl = 'user_app'
    AND json_type(j, '$.payload.after') = 'OBJECT'
    AND try_cast(json_extract_string(j, '$.payload.after.user_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
    AND json_extract_string(j, '$.payload.after.resume_path') IS NOT NULL
)"""


WORKLIST_SQL = f"""
WITH {_candidate_requests_cte()}
SELECT resume_path, count(DISTINCT user_id) AS users FROM requests GROUP BY resume_path
"""

ERROR_ISOLATION_SQL = f"""
WITH {_candidate_requests_cte()},
texts AS ({TEXT_EXTRACT_SQL})
SELECT r."partition", r."offset", r.user_id, r.resume_path,
  CASE WHEN r.resume_path = '' OR starts_with(r.resume_path, '/') OR contains(r.resume_path, '://')
            OR list_contains(string_split(r.resume_path, '/'), '..') THEN 'unsafe'
       WHEN t.path IS NULL THEN 'missing'
       WHEN t.error IS NOT NULL THEN 'corrupt'
       WHEN length(t.text) = 0 THEN 'empty' END AS reason
FROM requests r LEFT JOIN texts t ON t.path = r.resume_path
"""


def _unsafe(col: str) -> str:
    """The unsafe-path test of ``is_unsafe_path`` in DuckDB SQL."""
    return f"({col} = '' OR starts_with({col}, '/') OR contains({col}, '://') OR list_contains(string_split({col}, '/'), '..'))"


def _documents_select(source: str) -> str:
    from docforge.functions.text import clean_sql

    clean = clean_sql("text")
    return f"""
SELECT resume_path, op, user_id, first_name, last_name, email, "table",
  {clean['document']} AS document, {clean['tokens']} AS tokens, {clean['tokens_clean']} AS tokens_clean,
  []::VARCHAR[] AS tokens_ner, "partition", "offset"
FROM {source}"""


CANDIDATE_DOCUMENTS_SQL = f"""
WITH {_candidate_requests_cte()},
texts AS ({TEXT_EXTRACT_SQL}),
good AS (SELECT path, text FROM texts WHERE error IS NULL AND length(text) > 0),
joined AS (
  SELECT r.*, g.text FROM requests r JOIN good g ON g.path = r.resume_path WHERE NOT {_unsafe('r.resume_path')}
)
{_documents_select('joined')}
"""


def _current_cte() -> str:
    from docforge.plans.log_reports import ENVELOPE_CTE_SQL

    def img(field: str) -> str:
        return (f"CASE WHEN op = 'd' THEN json_extract_string(j, '$.payload.before.{field}') "
                f"ELSE json_extract_string(j, '$.payload.after.{field}') END")

    return f"""{ENVELOPE_CTE_SQL},
changes AS (
  SELECT "partition", "offset", op, tbl AS "table",
    CASE WHEN op = 'd' THEN json_type(j, '$.payload.before') ELSE json_type(j, '$.payload.after') END AS img,
    try_cast({img('user_id')} AS BIGINT) AS uid,
    {img('first_name')} AS first_name, {img('last_name')} AS last_name, {img('email')} AS email,
    {img('resume_path')} AS resume_path
  FROM env
  WHERE op IN ('c', 'u', 'r', 'd') AND kind IN ('create', 'update', 'delete', 'snapshot') AND db = 'portal' AND tbl = 'user_app'
), valid_changes AS (
  SELECT *, uid::INTEGER AS user_id FROM changes WHERE img = 'OBJECT' AND uid BETWEEN -2147483648 AND 2147483647
), current_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "offset" DESC, "partition" DESC) AS rn FROM valid_changes
  ) WHERE rn = 1
), live AS (SELECT * FROM current_rows WHERE op <> 'd')"""


def _reasons_cte() -> str:
    return f"""texts AS ({TEXT_EXTRACT_SQL}),
reasons AS (
  SELECT l.*, CASE WHEN {_unsafe('l.resume_path')} THEN 'unsafe' WHEN t.path IS NULL THEN 'missing'
                   WHEN t.error IS NOT NULL THEN 'corrupt' WHEN length(t.text) = 0 THEN 'empty' END AS reason,
         t.text
  FROM valid_changes l LEFT JOIN texts t ON t.path = l.resume_path
)"""


CANDIDATE_INDEX_SQL = f"""
WITH {_current_cte()},
{_reasons_cte()},
deciding AS (
  SELECT * FROM reasons
  WHERE op = 'd' OR resume_path IS NULL OR resume_path = '' OR reason IS NULL
), governing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "offset" DESC, "partition" DESC) AS rk FROM deciding
  ) WHERE rk = 1 AND NOT (op = 'd' OR resume_path IS NULL OR resume_path = '')
)
{_documents_select('governing')}
"""

ORPHAN_FILES_SQL = f"""
WITH {_current_cte()}
SELECT path, octet_length(content)::BIGINT AS bytes FROM resume_files
WHERE path NOT IN (SELECT resume_path FROM live WHERE resume_path IS NOT NULL)
"""

MISSING_RESUMES_SQL = f"""
WITH {_current_cte()},
texts AS ({TEXT_EXTRACT_SQL})
SELECT l.user_id, l.resume_path,
  CASE WHEN {_unsafe('l.resume_path')} THEN 'unsafe' WHEN t.path IS NULL THEN 'missing'
       WHEN t.error IS NOT NULL THEN 'corrupt' WHEN length(t.text) = 0 THEN 'empty' END AS reason
FROM live l LEFT JOIN texts t ON t.path = l.resume_path
WHERE l.resume_path IS NOT NULL AND reason IS NOT NULL
"""

SHARED_PATHS_SQL = f"""
WITH {_current_cte()}
SELECT resume_path, count(*) AS users FROM live WHERE resume_path IS NOT NULL GROUP BY resume_path HAVING count(*) >= 2
"""

EMAIL_DUPLICATES_SQL = rf"""
WITH {_current_cte()},
norm AS (SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM live WHERE email IS NOT NULL)
SELECT email, list_sort(list(user_id)) AS user_ids FROM norm GROUP BY email HAVING count(*) >= 2
"""

RESUME_VERSIONS_SQL = f"""
WITH {_current_cte()}
SELECT user_id, count(DISTINCT resume_path) AS paths, count(*) AS changes
FROM valid_changes WHERE op IN ('c', 'u', 'r') GROUP BY user_id
"""

HAS_ATTACHMENT_SQL = f"""
WITH {_candidate_requests_cte()}
SELECT "partition", "offset", user_id, resume_path FROM requests
"""

NONEMPTY_TEXT_SQL = f"""
SELECT path, text FROM ({TEXT_EXTRACT_SQL}) WHERE text IS NOT NULL AND length(text) > 0
"""

ATTACHMENT_JOIN_SQL = f"""
WITH {_candidate_requests_cte()},
good AS ({NONEMPTY_TEXT_SQL})
SELECT r."partition", r."offset", r.user_id, r.resume_path, g.text
FROM requests r JOIN good g ON g.path = r.resume_path WHERE NOT {_unsafe('r.resume_path')}
"""


def _store_backfill_sql() -> str:
    from docforge.functions.text import clean_sql

    clean = clean_sql("text")
    return f"""
SELECT path, {clean['document']} AS document, {clean['tokens']} AS tokens, {clean['tokens_clean']} AS tokens_clean
FROM ({NONEMPTY_TEXT_SQL})
"""


STORE_BACKFILL_SQL = _store_backfill_sql()
