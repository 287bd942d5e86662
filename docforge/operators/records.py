"""Decode change records into typed rows, classify them and pick the rows of one table.

``decode`` runs ``from_json`` once per record.  The parse sits inside a generator so
that filters on its fields cannot be pushed below it and re-run the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docforge.functions.cdc import (
    CORRUPT_COL,
    DECODED_KINDS,
    decode_value,
    envelope_schema,
    in_int32,
    narrow_int,
    parse_envelope,
    record_kind,
)
from docforge.schemas import JOB, RECORD_KEY, USER_APP, TableSpec, row_wire_schema
from docforge.sources.change_log import distinct_records

DECODED_COLUMNS = [
    "kind",
    "db",
    "table",
    "op",
    "ts_ms",
    "source_ts_ms",
    "before",
    "after",
    "transaction",
    "ddl",
    "database_name",
]


def decode(
    records: DataFrame,
    row_schema: T.DataType | None | bool = True,
    *,
    source_fields: tuple[str, ...] | None = ("db", "table", "ts_ms"),
    wrapped: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Record key columns, ``keep`` columns, the record kind and the envelope fields.

    ``row_schema`` is the type of the before/after images: by default all declared
    fields of both tables, with integers widened to 64 bits; ``None`` skips the images.
    ``source_fields`` names the ``source`` members to parse (``()`` skips the block).
    """
    if row_schema is True:
        row_schema = row_wire_schema(JOB, USER_APP)
    schema = envelope_schema(row_schema, source_fields=source_fields, wrapped=wrapped)
    base_cols = list(dict.fromkeys([*RECORD_KEY, "timestamp", *keep]))
    text = decode_value("value")
    staged = records.select(*base_cols, F.col("value").alias("_value"), text.alias("_text"))
    parsed = staged.select("*", F.explode(F.array(parse_envelope("_text", schema))).alias("_env"))
    payload = parsed["_env"]["payload"] if wrapped else parsed["_env"]
    has_source = source_fields != ()

    def src(name: str, kind: str) -> Column:
        if has_source and _has(source_fields, name):
            return payload["source"][name]
        return F.lit(None).cast(kind)

    def img(name: str) -> Column:
        return payload[name] if row_schema is not None else F.lit(None)

    return parsed.select(
        *base_cols,
        record_kind(F.col("_value"), F.col("_text"), F.col("_env"), wrapped).alias("kind"),
        src("db", "string").alias("db"),
        src("table", "string").alias("table"),
        payload["op"].alias("op"),
        payload["ts_ms"].alias("ts_ms"),
        src("ts_ms", "bigint").alias("source_ts_ms"),
        img("before").alias("before"),
        img("after").alias("after"),
        payload["transaction"].alias("transaction"),
        payload["ddl"].alias("ddl"),
        payload["databaseName"].alias("database_name"),
    )


def _has(fields: tuple[str, ...] | None, name: str) -> bool:
    return fields is None or name in fields


def is_envelope(kind: Column | None = None) -> Column:
    """True for records whose value is UTF-8 JSON with an object ``payload``."""
    k = kind if kind is not None else F.col("kind")
    return k.isin(*DECODED_KINDS, "schema_change")


def is_row_change(kind: Column | None = None) -> Column:
    """True for decoded row changes (not schema changes)."""
    k = kind if kind is not None else F.col("kind")
    return k.isin(*DECODED_KINDS)


def row_key(spec_key: dict[str, str] | None = None) -> Column:
    """The row's id, from the after-image, else the before-image, as a 64-bit value."""
    keys = spec_key or {JOB.name: JOB.key, USER_APP.name: USER_APP.key}
    expr = None
    for table, key in keys.items():
        val = F.coalesce(F.col("after")[key], F.col("before")[key])
        expr = F.when(F.col("table") == table, val) if expr is None else expr.when(F.col("table") == table, val)
    return expr


def image_columns(spec: TableSpec, image: Column, fields: list[str] | None = None) -> list[Column]:
    """Row fields of an image with their declared types; out-of-range integers are null."""
    cols = []
    for name, declared in spec.fields:
        if fields is not None and name not in fields:
            continue
        value = image[name]
        if declared == "int":
            value = narrow_int(value)
        cols.append(value.alias(name))
    return cols


def table_changes(
    records: DataFrame,
    spec: TableSpec,
    ops: tuple[str, ...] = ("c", "u"),
    *,
    fields: list[str] | None = None,
    source_fields: tuple[str, ...] = ("db", "table", "ts_ms"),
    distinct: bool = True,
    wrapped: bool = True,
) -> DataFrame:
    """Decoded row changes of one table, one per record.

    Qualifying: a decoded envelope of ``spec``'s database and table, an op in ``ops``, an
    image (the before-image for deletes, else the after-image) and an id within 32-bit
    range.  Output: record key, ``op``, ``ts_ms``, ``source_ts_ms``, ``table`` and the
    image's fields with their declared types.
    """
    wanted = None if fields is None else list(dict.fromkeys([spec.key, *fields]))
    decoded = decode(records, row_wire_schema(spec, only=wanted), source_fields=source_fields, wrapped=wrapped)
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    rows = decoded.where(
        is_row_change()
        & (F.col("db") == spec.db)
        & (F.col("table") == spec.name)
        & F.col("op").isin(*ops)
        & image.isNotNull()
        & in_int32(image[spec.key])
    ).select(
        *RECORD_KEY,
        "timestamp",
        "op",
        "ts_ms",
        "source_ts_ms",
        "table",
        *image_columns(spec, image, wanted),
    )
    return distinct_records(rows) if distinct else rows


def latest_per_key(df: DataFrame, keys: list[str] | str, order: tuple[str, ...] = ("offset", "partition")) -> DataFrame:
    """The row with the greatest ``order`` per key.

    An aggregate rather than a window: each map task keeps one row per key before the
    shuffle, so a key with a large share of all changes costs one row per task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = df.columns
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_latest"))
    return latest.select("_latest.*")


def corrupt_column() -> str:
    return CORRUPT_COL
