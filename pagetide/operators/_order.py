"""Ordering helpers for ranked outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(*names: str) -> list[Column]:
    """Ascending, NULL last, for each column."""
    return [F.asc_nulls_last(n) for n in names]


def desc(*names: str) -> list[Column]:
    """Descending, NULL last, for each column."""
    return [F.desc_nulls_last(n) for n in names]


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1 to k in column ``name``.

    The limit runs first (a per-partition top-k and one small merge), so the
    numbering window sees at most ``k`` rows.
    """
    return df.orderBy(*order).limit(k).withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(
    df: DataFrame, groups: list[str], order: list[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1.

    Spark turns ``row_number() <= k`` into a partial group limit before the
    shuffle, so a large group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= k)


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order``; for small, bounded results only."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
