"""File names of hourly dumps: base name, stem, time parts and hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions.time import hour_timestamp

# Where year, month, day and hour stand in every name of a dump: (start from 1, length).
_PLACES = ((11, 4), (15, 2), (17, 2), (20, 2))
# An hourly dump name: year, month, day and hour, four more digits, optional ".gz".
DUMP_NAME_PATTERN = r"^pageviews-(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}(\.gz)?$"
# The stem of a name that is exactly an hour: minutes and seconds must be zero.
HOUR_STEM_PATTERN = r"^pageviews-(\d{4})(\d{2})(\d{2})-(\d{2})0000$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Everything after the last ``/``; the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def stem(name: Column | str) -> Column:
    """The name with one trailing ``.gz`` removed (case-sensitive)."""
    return F.regexp_replace(_col(name), r"\.gz\z", "")


def file_time_parts(name: Column | str, pattern: str = DUMP_NAME_PATTERN) -> list[Column]:
    """Year, month, day and hour strings of a dump name, leading zeros kept.

    Nothing checks that the date exists. All four are NULL when the name does
    not match. Every line of a file asks for them, so the pattern tests the name once and the parts are cut out by place.
    """
    n = _col(name)
    dump = F.when(n.rlike(pattern), n)
    return [F.substring(dump, start, length) for start, length in _PLACES]


def file_timestamp(name: Column | str) -> Column:
    """Hour of a name whose stem is exactly ``pageviews-YYYYMMDD-HH0000``.

    NULL for other minutes or seconds, impossible dates, hour 24 or any other name.
    """
    return hour_timestamp(*file_time_parts(stem(name), HOUR_STEM_PATTERN))
