"""Which rows a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the ids that no model learns from; rows without an id are held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def spread_sample(labelled: DataFrame, label: str, id_col: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows ``(id, label)`` of each label, by the hash of their id."""
    from pyspark.sql import Window

    order = Window.partitionBy(label).orderBy(F.xxhash64(F.lit("sample"), id_col), id_col)
    rows = labelled.select(id_col, label).where(F.col(label).isNotNull() & ~held_out(id_col))
    return rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label).drop("_n")
