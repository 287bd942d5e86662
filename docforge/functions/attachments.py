"""Column expressions for attachment paths and extracted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unsafe_path(path: str | Column) -> Column:
    """Paths that must never be looked up: empty, absolute, with a scheme, or with a
    ``..`` segment.  Paths are data, so nothing may escape the store's base."""
    p = _col(path)
    return (
        (p == "")
        | p.startswith("/")
        | p.contains("://")
        | F.array_contains(F.split(p, "/"), "..")
    )


def text_from_pages(content: str | Column) -> dict[str, Column]:
    """Text and page count of content stored as UTF-8 pages separated by form feeds.

    Pages are joined with no separator; empty content is one empty page.  Invalid
    UTF-8 gives null text and page count and the error ``corrupt``.
    """
    raw = _col(content).cast("string")
    valid = F.is_valid_utf8(raw)
    pages = (F.length(raw) - F.length(F.replace(raw, F.lit("\f"), F.lit(""))) + 1).cast("int")
    return {
        "text": F.when(valid, F.replace(raw, F.lit("\f"), F.lit(""))),
        "n_pages": F.when(valid, pages),
        "error": F.when(raw.isNotNull() & ~valid, F.lit("corrupt")),
    }
