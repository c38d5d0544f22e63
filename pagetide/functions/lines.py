"""Permissive parsing of dump lines: ``project page views bytes``, single spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional sign, ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    text = _col(line)
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def strict_long(field: Column) -> Column:
    """The field as a 64-bit integer, NULL unless it is sign and digits within range."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def _fields(line: Column) -> Column:
    return F.split(line, " ", -1)


def dump_fields(line: Column | str) -> list[Column]:
    """project_name, page_name, n_views, n_bytes of a line (carriage return already removed).

    The line is split at every single space with no quoting or trimming; a
    missing or empty field is NULL, fields after the fourth are ignored and a
    count that is not a 64-bit integer is NULL.
    """
    parts = _fields(_col(line))
    found = [F.try_element_at(parts, F.lit(i)) for i in range(1, 5)]
    # Unlike with nullif, Spark splits a line once for all fields.
    raw = [F.when(field != "", field) for field in found]
    return [
        raw[0].alias("project_name"),
        raw[1].alias("page_name"),
        strict_long(raw[2]).alias("n_views"),
        strict_long(raw[3]).alias("n_bytes"),
    ]


def line_problem(line: Column | str) -> Column:
    """The first failing check of a non-empty line, or NULL when it is well formed.

    Checks, in order: exactly four fields (``field_count``), a project
    (``empty_project``), a page (``empty_page``), an integer view count
    (``bad_views``) and an integer byte count (``bad_bytes``).
    """
    parts = _fields(_col(line))
    f = [F.try_element_at(parts, F.lit(i)) for i in range(1, 5)]
    return (
        F.when(F.size(parts) != 4, F.lit("field_count"))
        .when(f[0] == "", F.lit("empty_project"))
        .when(f[1] == "", F.lit("empty_page"))
        .when(strict_long(f[2]).isNull(), F.lit("bad_views"))
        .when(strict_long(f[3]).isNull(), F.lit("bad_bytes"))
    )


def split_title_fields(line: Column | str) -> Column:
    """The four fields of a line whose title was torn at its spaces, with the title joined by ``_``; NULL for other lines.

    Such a line has more than four fields, none of them empty, and ends in two integers.
    """
    parts = _fields(_col(line))
    n = F.size(parts)
    views, size = (strict_long(F.try_element_at(parts, F.lit(-i))) for i in (2, 1))
    torn = (n > 4) & ~F.array_contains(parts, "") & views.isNotNull() & size.isNotNull()
    title = F.array_join(F.slice(parts, 2, F.greatest(n - 3, F.lit(0))), "_")
    return F.when(torn, F.struct(parts[0].alias("project_name"), title.alias("page_name"), views.alias("n_views"), size.alias("n_bytes")))
