"""Rows without missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, columns) -> DataFrame:
    """The rows where no column is null or NaN.

    Each column gets a condition of its own.  ``dropna`` makes one condition over all columns,
    and for every later alias of one of them Spark's planner keeps that whole condition twice:
    thirty renamed features then exhaust its memory.
    """
    kinds = dict(df.dtypes)
    for c in columns:
        df = df.where(F.col(c).isNotNull())
        if kinds[c] in ("double", "float"):
            df = df.where(~F.isnan(c))
    return df
