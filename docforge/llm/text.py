"""Text expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_ascii(text: Column) -> Column:
    """Lower-case the letters A-Z only; null counts as empty.

    ``lower`` also folds accented letters, so it serves only texts that are all ASCII
    (as many bytes as characters), where it is much faster than ``translate``.
    """
    value = F.coalesce(text, F.lit(""))
    folded = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(value) == F.octet_length(value), F.lower(value)).otherwise(folded)
