"""Removal of passages that earlier documents already hold, by windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm._tables import written

KEY = ["_null", "_id", "_hash"]


def remove_repeated_lines(docs: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that lie in a repeat of a window of ``window`` successive lines.

    The first occurrence of a window, by id, text and line number, stays; every line that a later
    one covers goes, in the same document too. A text of fewer lines is one window. Windows of blank
    lines do not count. Lines compare exactly and end at ``\\n``. Two columns are added (or replaced):
    ``n_lines`` of the input text and ``n_removed_lines``.

    Null texts stay null with no lines. Rows without an id come last in the order. Repeated rows
    are one document and keep the same lines. Documents left without lines stay as empty texts.
    """
    docs = docs.drop("n_lines", "n_removed_lines")
    # The caller's other columns travel as one, so that they may have any names.
    others = F.struct(*(c for c in docs.columns if c != text_col)).alias("row")
    keyed = docs.select(others, F.col(text_col).alias("text"), *(c.alias(name) for name, c in _key(id_col, text_col).items()))
    keyed = keyed.withColumn("_lines", F.split("text", "\n", -1))
    windows = (
        keyed.where("text IS NOT NULL")
        .select(*KEY, F.posexplode(_windows(F.col("_lines"), window)).alias("_at", "_w"))
        .where("_w is not null")
        .select(*KEY, "_at", "_w.*")
    )
    repeated = (
        windows.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*KEY, "_at")).alias("first"))
        .where("n > 1")
        .drop("n")
    )
    later = (
        windows.join(written(repeated, "repeated-lines"), ["h1", "h2"])
        .where(F.struct(*KEY, "_at") != F.col("first"))
        .groupBy(*KEY)
        .agg(F.array_sort(F.collect_set("_at")).alias("_hits"))
    )
    hits = later.select(*KEY, _runs(F.col("_hits"), window).alias("_runs"))
    joined = keyed.drop("_lines").join(hits, KEY, "left").withColumn("_lines", F.split("text", "\n", -1))
    kept = F.when(F.col("_runs").isNull(), F.col("_lines")).otherwise(_outside(F.col("_lines"), F.col("_runs")))
    joined = joined.withColumn("_kept", kept)
    count = lambda lines: F.coalesce(F.array_size(lines), F.lit(0))
    columns = [(F.array_join("_kept", "\n") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    return joined.select(*columns, count("_lines").alias("n_lines"), (count("_lines") - count("_kept")).alias("n_removed_lines"))


def _key(id_col: str, text_col: str) -> dict[str, Column]:
    """Columns that name a document and order documents: rows without an id last."""
    return {"_null": F.col(id_col).isNull(), "_id": F.coalesce(id_col, F.lit(0)), "_hash": F.xxhash64(text_col)}


def _windows(lines: Column, size: int) -> Column:
    """Two hashes of each window of lines, null for a window of blank lines."""

    def hashes(at: Column) -> Column:
        part = F.slice(lines, at + 1, size)
        found = F.struct(F.xxhash64(part).alias("h1"), F.xxhash64(F.lit(size), part).alias("h2"))
        return F.when(F.exists(part, lambda line: F.trim(line) != ""), found)

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(lines) - size, F.lit(0))), hashes)


def _runs(hits: Column, size: int) -> Column:
    """Maximal runs ``(start, end)`` of the lines that windows at the sorted positions ``hits`` cover."""
    starts = F.filter(hits, lambda at, i: (i == 0) | (at > F.get(hits, i - 1) + size))
    ends = F.filter(hits, lambda at, i: (i == F.size(hits) - 1) | (F.get(hits, i + 1) > at + size))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b + size).alias("end")))


def _outside(lines: Column, runs: Column) -> Column:
    """The lines before, between and after the runs."""

    def gap(i: Column) -> Column:
        start = F.coalesce(F.get(runs, i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(runs, i)["start"], F.size(lines))
        return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), gap))
