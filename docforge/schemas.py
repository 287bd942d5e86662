"""Record and row schemas, and the per-table specs that drive both flows.

The change records follow Spark's Kafka source schema.  Row images are declared per
table; integer columns are read off the wire as 64-bit values and narrowed to the
declared 32-bit type with an explicit range check, so an overflowing id is visible
instead of silently becoming a struct of nulls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Identity of one delivered record.  Archive dumps can repeat whole rows; rows equal
# on these columns are copies of one record.
RECORD_KEY = ["topic", "partition", "offset"]

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("total_order", T.LongType()),
        T.StructField("data_collection_order", T.LongType()),
    ]
)

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("server_id", T.LongType()),
        T.StructField("gtid", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.LongType()),
        T.StructField("thread", T.LongType()),
        T.StructField("query", T.StringType()),
    ]
)

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


@dataclass(frozen=True)
class TableSpec:
    """Everything a flow needs to know about one captured table."""

    db: str
    name: str
    key: str
    fields: tuple[tuple[str, str], ...]
    text_fields: tuple[str, ...] = ()
    text_col: str = "document"
    extra: dict = field(default_factory=dict)

    @property
    def field_names(self) -> list[str]:
        return [n for n, _ in self.fields]

    def declared_type(self, name: str) -> T.DataType:
        return _TYPE_NAMES[dict(self.fields)[name]]


_TYPE_NAMES = {"int": T.IntegerType(), "string": T.StringType(), "bigint": T.LongType()}

# The job posting row as the source database declares it.  update_date travels as
# ISO-8601 text and is converted by the flow.
JOB = TableSpec(
    db="portal",
    name="job",
    key="job_id",
    fields=(
        ("job_id", "int"),
        ("user_id", "int"),
        ("title", "string"),
        ("description", "string"),
        ("position", "string"),
        ("category", "string"),
        ("create_date", "int"),
        ("responsibilities", "string"),
        ("requirements", "string"),
        ("level", "string"),
        ("contract_type", "string"),
        ("schedule", "string"),
        ("salary_range", "string"),
        ("company", "string"),
        ("update_date", "string"),
    ),
    text_fields=("title", "description"),
)

# The candidate row; resume_path names an object in the attachment store.
USER_APP = TableSpec(
    db="portal",
    name="user_app",
    key="user_id",
    fields=(
        ("user_id", "int"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("resume_path", "string"),
    ),
)

SPECS = {JOB.name: JOB, USER_APP.name: USER_APP}


def wire_type(declared: str) -> T.DataType:
    """Type used when parsing JSON: integers are widened so overflow can be detected."""
    if declared in ("int", "bigint"):
        return T.LongType()
    return _TYPE_NAMES[declared]


def row_wire_schema(*specs: TableSpec, only: list[str] | None = None) -> T.StructType:
    """Union of the row fields of the given tables, with wire types."""
    seen: dict[str, T.DataType] = {}
    for spec in specs:
        for name, declared in spec.fields:
            if only is not None and name not in only:
                continue
            seen.setdefault(name, wire_type(declared))
    return T.StructType([T.StructField(n, t) for n, t in seen.items()])


def document_columns(spec: TableSpec) -> list[str]:
    """Column order of the documents a flow emits."""
    if spec.name == JOB.name:
        return (
            ["op"]
            + spec.field_names
            + ["table", spec.text_col, "tokens", "tokens_clean", "tokens_ner", "partition", "offset"]
        )
    return [
        "resume_path",
        "op",
        "user_id",
        "first_name",
        "last_name",
        "email",
        "table",
        spec.text_col,
        "tokens",
        "tokens_clean",
        "tokens_ner",
        "partition",
        "offset",
    ]
