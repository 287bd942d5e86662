"""Fields that the source table gained after the row schema was declared.

After-images are parsed as maps, so a field unknown today is carried along without a change of
code.  Its type follows from the values that live jobs have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docforge.functions.cdc import in_int32, narrow_int
from docforge.operators.records import decode, is_row_change, latest_per_key
from docforge.plans.jobs import INDEX_OPS, job_index
from docforge.runtime import persist_cut, widen, work_dir
from docforge.schemas import JOB, RECORD_KEY
from docforge.sinks.documents import replace_index
from docforge.sources.tables import change_log


def unknown_members(image: Column, declared: list[str]) -> Column:
    """``(field, kind, value)`` for each member of a JSON object that is not declared.

    ``kind`` is the JSON type as Spark names it, ``value`` the text of a string or the JSON text
    of anything else.
    """
    names = F.array_except(F.json_object_keys(image), F.array(*map(F.lit, declared)))
    kinds = F.from_json(image, T.MapType(T.StringType(), T.VariantType()))
    texts = F.from_json(image, T.MapType(T.StringType(), T.StringType()))
    found = F.transform(names, lambda n: F.struct(n.alias("field"), F.schema_of_variant(kinds[n]).alias("kind"), texts[n].alias("value")))
    return F.when(F.size(names) > 0, found)


def live_new_fields(records: DataFrame) -> DataFrame:
    """``(job_id, field, type, value)`` for every undeclared field of each live job."""
    d = decode(widen(records), T.StringType())
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    job_id = F.get_json_object(image, "$.job_id").try_cast("bigint")
    changes = d.where(
        is_row_change() & (F.col("db") == JOB.db) & (F.col("table") == JOB.name) & F.col("op").isin(*INDEX_OPS) & in_int32(job_id)
    ).select(*RECORD_KEY, "op", narrow_int(job_id).alias("job_id"), unknown_members(F.col("after"), JOB.field_names).alias("new"))
    live = latest_per_key(changes, "job_id").where("op != 'd'")
    rows = persist_cut(live.select("job_id", F.inline("new")))
    known = F.col("kind") != "VOID"
    every = lambda kind: F.coalesce(F.every(F.when(known, kind)), F.lit(False))
    whole = (F.col("kind") == "BIGINT") & F.col("value").rlike(r"^-?\d+$")
    types = rows.groupBy("field").agg(
        F.when(every(F.col("kind") == "BOOLEAN"), "boolean").when(every(whole), "bigint")
        .when(every(F.col("kind").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")), "double").otherwise("string").alias("type"))
    return rows.join(types, "field").select("job_id", "field", "type", F.when(known, F.col("value")).alias("value"))


def index_with_new_fields(index: DataFrame, fields: DataFrame) -> DataFrame:
    """The job index with one typed column per new field.

    The columns are as many as the source table has gained.  A name that an earlier column has,
    but for its case, gets a number.
    """
    types = sorted((r.field, r.type) for r in fields.select("field", "type").distinct().collect())
    taken, columns = {c.lower() for c in index.columns}, []
    for field, kind in types:
        name = next(n for n in (field, *(f"{field}_{i}" for i in range(2, len(types) + 3))) if n.lower() not in taken)
        taken.add(name.lower())
        columns.append(F.max(F.when(F.col("field") == field, F.col("value").try_cast(kind))).alias(name))
    if not columns:
        return index
    return index.join(fields.groupBy("job_id").agg(*columns), "job_id", "left")


def job_index_new_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the new fields of live jobs, and write the job index with a column for each."""
    records = change_log(spark, base_dir)
    fields = persist_cut(live_new_fields(records))
    replace_index(spark, index_with_new_fields(job_index(records), fields), work_dir(spark, "wide_job_index"), JOB.key)
    return fields


def _new_fields_sql() -> str:
    from docforge.plans.jobs import _job_changes_cte

    declared = ", ".join(f"'{name}'" for name in JOB.field_names)
    return f"""
WITH {_job_changes_cte()},
images AS (SELECT img_id::INTEGER AS job_id, json_extract(j, '$.payload.after') AS a FROM latest WHERE op <> 'd'),
fields AS (SELECT job_id, a, unnest(json_keys(a)) AS field FROM images),
vals AS (
  SELECT job_id, field, json_extract(a, '$."' || field || '"') AS v, json_extract_string(a, '$."' || field || '"') AS s
  FROM fields WHERE field NOT IN ({declared})
), kinds AS (SELECT *, CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN NULL ELSE json_type(v) END AS k FROM vals),
types AS (
  SELECT field, CASE WHEN count(k) = 0 THEN 'string' WHEN bool_and(k = 'BOOLEAN') THEN 'boolean'
    WHEN bool_and(k IN ('UBIGINT', 'BIGINT') AND try_cast(s AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(k IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')) THEN 'double' ELSE 'string' END AS type
  FROM kinds GROUP BY field
)
SELECT job_id, field, type, CASE WHEN k IS NOT NULL THEN s END AS value FROM kinds JOIN types USING (field)
"""


NEW_FIELDS_SQL = _new_fields_sql()
