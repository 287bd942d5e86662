"""Column expressions for change-capture records.

A record's ``value`` is UTF-8 JSON ``{"schema": ..., "payload": <envelope>}``; the
envelope holds ``before``, ``after``, ``source``, ``op``, ``ts_ms`` and ``transaction``
(schema-change records hold ``ddl`` and ``databaseName`` instead).  Decoding is one
``from_json`` pass with a schema that names only the fields a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docforge.schemas import INT32_MAX, INT32_MIN, SOURCE_SCHEMA, TRANSACTION_SCHEMA

CORRUPT_COL = "_corrupt_record"

# Kinds of a record, in the order they are tested.
KINDS = (
    "tombstone",
    "malformed",
    "no_payload",
    "schema_change",
    "create",
    "update",
    "delete",
    "snapshot",
    "other",
)
OP_KINDS = {"c": "create", "u": "update", "d": "delete", "r": "snapshot"}
DECODED_KINDS = ("create", "update", "delete", "snapshot", "other")


def decode_value(value: str | Column = "value") -> Column:
    """Record bytes as UTF-8 text, unchanged; null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def payload_extract(text: str | Column) -> Column:
    """JSON text of the top-level ``payload`` member; null when absent or not JSON."""
    c = F.col(text) if isinstance(text, str) else text
    payload = F.get_json_object(c, "$.payload")
    # A string loses its quotes there; the costlier parse runs only where one may be.
    member = F.try_variant_get(F.try_parse_json(c), "$.payload", "variant")
    text = F.when(F.schema_of_variant(member) == "STRING", F.to_json(member)).otherwise(payload)
    return F.when(c.rlike(r'"payload"\s*:\s*"'), text).otherwise(payload)


def topic_table_name(topic: str | Column = "topic") -> Column:
    """Text after the last dot of a topic name, or the whole name."""
    c = F.col(topic) if isinstance(topic, str) else topic
    return F.substring_index(c, ".", -1)


def topic_db_table(topic: str | Column = "topic") -> Column:
    """The last two dot-separated parts of a topic name, such as ``portal.job``."""
    c = F.col(topic) if isinstance(topic, str) else topic
    return F.substring_index(c, ".", -2)


def source_subset(fields: tuple[str, ...] | None) -> T.StructType:
    if fields is None:
        return SOURCE_SCHEMA
    return T.StructType([f for f in SOURCE_SCHEMA.fields if f.name in fields])


def envelope_schema(
    row_schema: T.DataType | None,
    *,
    source_fields: tuple[str, ...] | None = ("db", "table", "ts_ms"),
    wrapped: bool = True,
) -> T.StructType:
    """Parse schema for a record value, with a corrupt-record column.

    ``wrapped=False`` reads bare envelopes that lack the ``{"schema", "payload"}`` wrapper.
    """
    images = [] if row_schema is None else [T.StructField("before", row_schema), T.StructField("after", row_schema)]
    source = [T.StructField("source", source_subset(source_fields))] if source_fields != () else []
    envelope = T.StructType(
        images
        + source
        + [
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("transaction", TRANSACTION_SCHEMA),
            T.StructField("ddl", T.StringType()),
            T.StructField("databaseName", T.StringType()),
        ]
    )
    if wrapped:
        return T.StructType([T.StructField("payload", envelope), T.StructField(CORRUPT_COL, T.StringType())])
    return T.StructType(envelope.fields + [T.StructField(CORRUPT_COL, T.StringType())])


def parse_envelope(text: str | Column, schema: T.StructType) -> Column:
    """Typed parse of a record value; malformed input sets the corrupt-record field."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COL})


def record_kind(value: Column, text: Column, parsed: Column, wrapped: bool = True) -> Column:
    """One kind per record, first match wins (see ``KINDS``)."""
    payload = parsed["payload"] if wrapped else parsed
    not_json = parsed[CORRUPT_COL].isNotNull() & F.get_json_object(text, "$").isNull()
    kind = F.when(value.isNull(), "tombstone").when(~F.is_valid_utf8(text) | not_json, "malformed")
    if wrapped:
        kind = kind.when(payload.isNull(), "no_payload")
    else:
        kind = kind.when(payload["op"].isNull() & payload["ddl"].isNull(), "no_payload")
    kind = kind.when(payload["ddl"].isNotNull(), "schema_change")
    for op, name in OP_KINDS.items():
        kind = kind.when(payload["op"] == op, name)
    return kind.otherwise("other")


def in_int32(c: Column) -> Column:
    return c.between(INT32_MIN, INT32_MAX)


def narrow_int(c: Column) -> Column:
    """A 64-bit wire integer as the declared 32-bit column; out of range gives null."""
    return F.when(in_int32(c), c.cast("int"))


BARE_DATE = r"^\d{4}(-\d{1,2}){0,2}$"
ISO_ZONE = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"
MIN_EPOCH_S = -62135596800  # 0001-01-01T00:00:00Z
MAX_EPOCH_S = 253402300799  # 9999-12-31T23:59:59Z


def epoch_seconds(raw: str | Column, unit: str = "iso") -> Column:
    """Whole epoch seconds (rounded down) of a wire timestamp of a declared unit.

    ``iso`` reads ISO-8601 text; text without a zone is UTC, whatever the session time
    zone.  ``s``, ``ms`` and ``us`` read a number of that unit.  Null, unparsable or
    out-of-range input gives null.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    if unit == "iso":
        text = F.trim(c)
        zoned = F.when(text.rlike(ISO_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
        day = F.unix_date(text.try_cast("date")).cast("bigint") * 86_400
        secs = F.when(text.rlike(BARE_DATE), day).otherwise(F.unix_seconds(F.try_to_timestamp(zoned)))
    else:
        scale = {"s": 1, "ms": 1_000, "us": 1_000_000}[unit]
        number = c.cast("string").try_cast(T.DecimalType(38, 6))
        secs = F.floor(number / F.lit(scale)).cast("bigint")
    return F.when(secs.between(MIN_EPOCH_S, MAX_EPOCH_S), secs)


def utc_day(ms: str | Column) -> Column:
    """The UTC date of epoch milliseconds, whatever the session time zone."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(c / 86_400_000).cast("int"))
