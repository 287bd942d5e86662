"""The attachment store and fetching objects on the executors.

Two stores are supported:

* a table ``(path, content)`` (an object listing loaded with ``binaryFile``, or an
  archive): fetching is an equi-join on the exact path, planned by Catalyst;
* a filesystem URI (``s3a://``, ``gs://``, ``file://``...): fetching runs in
  ``mapInArrow`` with one ``pyarrow.fs`` client per task.

Either way each requested path is looked up once, and a failure becomes an ``error``
value on that path's row instead of an exception.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docforge.functions.attachments import is_unsafe_path, text_from_pages

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("resume_path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)


def store_from_folder(spark: SparkSession, base_uri: str) -> DataFrame:
    """A store table from a folder of objects, with paths relative to ``base_uri``.

    ``binaryFile`` skips empty objects and names starting with ``_``; prefer
    ``fetch_from_filesystem`` when those must be seen.
    """
    base = base_uri.rstrip("/") + "/"
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base_uri)
    return df.select(
        F.expr(f"substring(path, {len(base) + 1})").alias("path"),
        "content",
        F.col("modificationTime").alias("last_modified"),
    )


def fetch_from_table(paths: DataFrame, store: DataFrame, path_col: str = "resume_path") -> DataFrame:
    """Bytes of each distinct requested path, with ``error`` ``unsafe`` or ``missing``.

    Unsafe paths are answered without a lookup; an empty object is a success.
    """
    wanted = paths.select(F.col(path_col).alias("resume_path")).where(F.col("resume_path").isNotNull()).distinct()
    unsafe = is_unsafe_path("resume_path")
    objects = store.select(F.col("path").alias("_path"), F.col("content"))
    safe = wanted.where(~unsafe)
    found = safe.join(objects, safe["resume_path"] == objects["_path"], "left").select(
        "resume_path",
        "content",
        F.when(F.col("_path").isNull(), F.lit("missing")).alias("error"),
    )
    refused = wanted.where(unsafe).select(
        "resume_path", F.lit(None).cast("binary").alias("content"), F.lit("unsafe").alias("error")
    )
    return found.unionByName(refused)


def fetch_from_filesystem(
    paths: DataFrame,
    base_uri: str,
    path_col: str = "resume_path",
    max_bytes: int | None = None,
) -> DataFrame:
    """Bytes of each distinct requested path read from ``base_uri`` on the executors.

    One filesystem client per task; unreadable objects get the error ``missing``.  With
    ``max_bytes``, larger objects are refused with the error ``too_large``.
    """
    wanted = paths.select(F.col(path_col).alias("resume_path")).where(F.col("resume_path").isNotNull()).distinct()
    wanted = wanted.withColumn("_unsafe", is_unsafe_path("resume_path"))

    def read_batches(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(base_uri)
        root = root.rstrip("/")
        for batch in batches:
            names = batch.column("resume_path").to_pylist()
            unsafe = batch.column("_unsafe").to_pylist()
            contents, errors = [], []
            for name, bad in zip(names, unsafe):
                if bad:
                    contents.append(None)
                    errors.append("unsafe")
                    continue
                try:
                    info = filesystem.get_file_info(f"{root}/{name}")
                    if info.type != pafs.FileType.File:
                        raise FileNotFoundError(name)
                    if max_bytes is not None and (info.size or 0) > max_bytes:
                        contents.append(None)
                        errors.append("too_large")
                        continue
                    with filesystem.open_input_stream(f"{root}/{name}") as stream:
                        contents.append(stream.read())
                    errors.append(None)
                except (OSError, FileNotFoundError):
                    contents.append(None)
                    errors.append("missing")
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(contents, pa.binary()), pa.array(errors, pa.string())],
                names=["resume_path", "content", "error"],
            )

    return wanted.mapInArrow(read_batches, FETCH_SCHEMA)


def extract_page_text(fetched: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``text`` and ``n_pages`` from UTF-8 page text; keeps an earlier ``error``."""
    parts = text_from_pages(content_col)
    prior = F.col("error") if "error" in fetched.columns else F.lit(None).cast("string")
    return fetched.withColumns(
        {"text": parts["text"], "n_pages": parts["n_pages"], "error": F.coalesce(prior, parts["error"])}
    )


def pymupdf_pages(data: bytes) -> list[str]:
    """Page texts of a PDF, with PyMuPDF imported on the executor."""
    import fitz

    with fitz.open(stream=data, filetype="pdf") as doc:
        return [page.get_text() for page in doc]


def extract_with(
    fetched: DataFrame,
    extractor: Callable[[bytes], list[str]] = pymupdf_pages,
    content_col: str = "content",
) -> DataFrame:
    """Add ``text`` (pages joined with no separator) and ``n_pages`` with a page extractor
    such as a PDF parser.  Runs in Arrow batches; a failing object gets ``corrupt``."""
    import pandas as pd

    out_schema = T.StructType(
        [f for f in fetched.schema.fields if f.name not in ("text", "n_pages", "error")]
        + [
            T.StructField("text", T.StringType()),
            T.StructField("n_pages", T.IntegerType()),
            T.StructField("error", T.StringType()),
        ]
    )
    has_error = "error" in fetched.columns

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            texts, pages, errors = [], [], []
            prior = pdf["error"] if has_error else [None] * len(pdf)
            for data, err in zip(pdf[content_col], prior):
                if err is not None or data is None:
                    texts.append(None)
                    pages.append(None)
                    errors.append(err)
                    continue
                try:
                    got = extractor(bytes(data))
                    texts.append("".join(got))
                    pages.append(len(got))
                    errors.append(None)
                except Exception:
                    texts.append(None)
                    pages.append(None)
                    errors.append("corrupt")
            pdf = pdf.assign(text=texts, n_pages=pd.array(pages, dtype="Int32"), error=errors)
            yield pdf[[f.name for f in out_schema.fields]]

    return fetched.mapInPandas(run, out_schema)
