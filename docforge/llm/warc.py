"""Deterministic, sharded WARC archives of web pages.

Pages are cut into shards of consecutive ids by the bytes that they hold, so the same pages
always give the same files.  A task writes a shard in order of id and starts a new file when
the compressed size reaches its limit.  Files are written under a temporary name and renamed
when complete; the manifest, a Parquet table that Spark commits after all tasks have ended,
names the files that count.  An attempt that is lost leaves nothing that a reader would see,
and the next one writes the same bytes again.

Which record a repeated payload refers to is decided on digests alone.  The decision travels
as a row of its own that sorts right before its page, so the pages are shuffled only once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docforge.runtime import persist_cut, work_dir
from docforge.sources.tables import table

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000

#: Uncompressed bytes of a shard and compressed bytes of a file, about.  A shard is one task's work;
#: archives of many terabytes want both larger.
SHARD_BYTES, FILE_BYTES = 32_000_000, 32_000_000

#: The first half of record ids; the second half is the page's id.
RECORD_SPACE, NO_ID_SPACE = 0x6D1F5C0E3A5B4C7D, 0x6D1F5C0E3A5B4C7E

HTTP_TYPE = "application/http; msgtype=response"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    space, low = (NO_ID_SPACE, 0) if page_id is None else (RECORD_SPACE, page_id % (1 << 64))
    return f"<urn:uuid:{uuid.UUID(int=space << 64 | low)}>"


def page_id_of(name: str) -> int | None:
    value = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int
    low = value % (1 << 64)
    return None if value >> 64 == NO_ID_SPACE else low - (1 << 64) if low >> 63 else low


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    target = quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else "about:blank"
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date),
        ("WARC-Target-URI", target), ("Content-Type", HTTP_TYPE), ("WARC-Payload-Digest", _digest(payload)),
        ("WARC-Block-Digest", _digest(block)), *([("WARC-Refers-To", refers_to), ("WARC-Profile", PROFILE)] if refers_to else []),
        ("Content-Length", str(len(block))),
    ]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


class RollingFile:
    """The files of one shard; a file appears under its name only when it is complete."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.number, self.out = shard, limit, 0, None

    def write(self, record: bytes) -> Iterator[dict]:
        if self.out is None:
            self.name = f"shard-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.part = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.records, self.bytes = self.store.open_output_stream(self.part, compression=None), 0, 0
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.out.write(data)
        self.records += 1
        self.bytes += len(data)
        if self.bytes >= self.limit:
            yield from self.close()

    def close(self) -> Iterator[dict]:
        if self.out is not None:
            self.out.close()
            self.store.move(self.part, f"{self.folder}/{self.name}")
            yield {"file": self.name, "records": self.records, "bytes": self.bytes}
            self.out, self.number = None, self.number + 1


def _borders(sizes: DataFrame, shard_bytes: int) -> list[float]:
    """The first id of every shard but the first; shards hold about ``shard_bytes`` each.

    Sums over the ids in order make them, so they depend on the pages alone.
    """
    by_id = sizes.where("page_id IS NOT NULL").groupBy("page_id").agg(F.sum("payload_bytes").alias("bytes"))
    parts = persist_cut(by_id.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()))
    # The parts are in order of id, so each continues from the sum of those before it.
    sums = parts.groupBy("part").agg(F.sum("bytes").alias("sum"))
    before = sums.select("part", (F.sum("sum").over(Window.orderBy("part")) - F.col("sum")).alias("before"))
    within = F.sum("bytes").over(Window.partitionBy("part").orderBy("page_id")) - F.col("bytes")
    shard = F.floor((F.col("before") + within) / shard_bytes).alias("shard")
    firsts = parts.join(F.broadcast(before), "part").select("page_id", shard).groupBy("shard").agg(F.min("page_id").alias("start"))
    return sorted({float(r.start) for r in firsts.where("shard > 0").collect()})


def _sharded(rows: DataFrame, borders: list[float]) -> DataFrame:
    """Add the ``shard`` of each row's ``page_id``; null ids are in the first."""
    splits = [-math.inf, *borders, math.inf] if borders else [-math.inf, 0.0, math.inf]
    numbered = Bucketizer(splits=splits, inputCol="id", outputCol="shard").transform(
        rows.withColumn("id", F.coalesce(F.col("page_id").cast("double"), F.lit(-1.7e308))))
    return numbered.drop("id").withColumn("shard", F.col("shard").cast("int") if borders else F.lit(0))


def write_archive(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", revisit_bytes: int = REVISIT_BYTES,
                  shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` into a new shared folder; returns the manifest.

    The payload is ``html`` in UTF-8, empty if null.  Of equal payloads of at least
    ``revisit_bytes``, the record with the largest ``page_id`` is the response, and the others
    revisit it; of rows that repeat with their id, the first is.  The manifest has a row per
    file: ``(file, records, bytes)``.  Columns other than ``page_id``, ``url`` and ``html`` are
    not stored.  Without pages, the manifest is empty.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    sizes = persist_cut(pages.select("page_id", F.octet_length("payload").alias("payload_bytes"), F.sha1("payload").alias("digest")))
    borders = _borders(sizes, shard_bytes)
    large = sizes.where(F.col("payload_bytes") >= revisit_bytes)
    kept = large.groupBy("digest", "payload_bytes").agg(F.max("page_id").alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1")
    decisions = large.join(kept, ["digest", "payload_bytes"]).select("page_id", F.lit(0).alias("kind"), "digest", "keep")
    rows = pages.select("page_id", F.lit(1).alias("kind"), "url", "payload").unionByName(decisions.distinct(), allowMissingColumns=True)
    order = ["shard", F.col("page_id").asc_nulls_first(), "kind"]
    ordered = _sharded(rows, borders).repartitionByRange(len(borders) + 1, "shard").sortWithinPartitions(*order)
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
        out, page, keeps = None, (), {}
        for batch in batches:
            done = []
            for shard, page_id, kind, url, data, digest, keep in zip(*(batch.column(c).to_pylist() for c in (
                    "shard", "page_id", "kind", "url", "payload", "digest", "keep"))):
                if out is None or out.shard != shard:
                    done.extend(out.close() if out else ())
                    out = RollingFile(folder, shard, file_bytes)
                if page != (page_id,):
                    page, keeps = (page_id,), {}
                if kind == 0:
                    keeps[digest] = (keep, False)
                    continue
                refers_to = None
                if keeps and (found := keeps.get(digest := hashlib.sha1(data).hexdigest())):
                    keep, stored = found
                    refers_to = None if keep == page_id and not stored else record_id(keep)
                    keeps[digest] = (keep, True)
                done.extend(out.write(make_record(page_id, url, data, refers_to, date)))
            yield pa.RecordBatch.from_pylist(done, schema)
        if out:
            yield pa.RecordBatch.from_pylist(list(out.close()), schema)

    manifest = f"{folder}/manifest"
    ordered.mapInArrow(write, "file string, records bigint, bytes bigint").write.parquet(manifest)
    return spark.read.parquet(manifest)


def _records(data: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields = {}
        while (line := data.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(": ")
            fields[name] = value
        block = data.read(int(fields["Content-Length"]))
        if _digest(block) != fields["WARC-Block-Digest"] or data.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield fields, block


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to)`` of every record.

    Only files that the manifest names are read, one a task; every block is checked against its
    digest.  A revisit has a null payload, and the size and digest of the payload that it had.
    """
    columns = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                         ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as data:
                    for fields, block in _records(data):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        refers_to, length = fields.get("WARC-Refers-To"), int(http.rpartition(b"Content-Length: ")[2])
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        if not refers_to and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
                            raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
                        rows.append({
                            "page_id": page_id_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                            "payload": None if refers_to else payload, "payload_bytes": length, "payload_digest": digest,
                            "record_type": fields["WARC-Type"], "refers_to": page_id_of(refers_to) if refers_to else None})
                        size += len(block)
                        if size >= 16_000_000:
                            yield pa.RecordBatch.from_pylist(rows, columns)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, columns)

    schema = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    count = files.count()
    return (files.repartition(count) if count > 1 else files).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archive back and say how each page is stored."""
    folder = work_dir(spark, "warc")
    write_archive(table(spark, base_dir, "pages"), folder)
    return read_archive(spark, folder).drop("url", "payload")
