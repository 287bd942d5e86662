"""Row handling shared by the operators that drop documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.runtime import persist_cut


def one_row_each(rows: DataFrame, key: str) -> DataFrame:
    """Leave one row for each value of ``key``.

    Meant for rows whose keys are nearly all distinct already: the keys alone are counted,
    and only the rows of a repeated key are grouped.
    """
    repeated = persist_cut(rows.groupBy(key).count().where("count > 1").select(key))
    if repeated.isEmpty():
        return rows
    again = rows.join(repeated, key, "left_semi").dropDuplicates([key])
    return rows.join(repeated, key, "left_anti").unionByName(again)
