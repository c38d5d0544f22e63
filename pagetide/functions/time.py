"""The hour of a fact row, built from its four time strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.schema import TIME_PARTS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_timestamp(year, month, day, hour) -> Column:
    """Hour timestamp (no time zone) from four decimal strings.

    NULL when a part is NULL, empty or not all ASCII digits, or when the parts
    are not a real calendar date with an hour from 0 to 23 (February 30,
    month 13 and hour 24 all give NULL). Leading zeros are optional.
    """
    parts = [_col(c) for c in (year, month, day, hour)]
    # One pattern over the joined parts; concat_ws skips a NULL part, which then fails it.
    all_digits = F.concat_ws("-", *parts).rlike(r"^[0-9]+-[0-9]+-[0-9]+-[0-9]+\z")
    ints = [p.try_cast("int") for p in parts]
    ts = F.try_make_timestamp_ntz(*ints, F.lit(0), F.lit(0))
    return F.when(all_digits, ts)


def row_timestamp() -> Column:
    """``hour_timestamp`` of the fact table's own year, month, day and hour columns."""
    return hour_timestamp(*TIME_PARTS)
