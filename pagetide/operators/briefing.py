"""The daily report: every wiki's most viewed pages against their own history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators._order import asc, desc, top_k_per_group
from pagetide.operators.surges import PAGE, above_fence, counted_rows


def daily_briefing(pv: DataFrame, day: dt.date, k: int = 10, fence: float = 1.5) -> DataFrame:
    """The ``k`` most viewed pages of each project on ``day``, with the day before and the hours in which they surged.

    An hour surges if the page's views lie more than ``fence`` interquartile ranges above the third quartile of all its
    hours. The ranking reads the day alone; history is read for ranked pages only. Repeated rows count once.
    """
    on_day = counted_rows(pv.where(_time_part("year", day.year) & _time_part("month", day.month) & _time_part("day", day.day)))
    totals = on_day.groupBy(*PAGE).agg(F.sum("n_views").alias("views"))
    top = top_k_per_group(totals, ["project_name"], desc("views") + asc("page_name"), k, "rank")
    hourly = counted_rows(pv.join(top.select(*PAGE), PAGE, "left_semi")).groupBy(*PAGE, "ts").agg(F.sum("n_views").alias("views"))
    date = F.to_date("ts")
    history = hourly.groupBy(*PAGE).agg(
        F.coalesce(F.sum(F.when(date == F.lit(day - dt.timedelta(days=1)), F.col("views"))), F.lit(0)).alias("views_before"),
        F.percentile("views", [0.25, 0.75]).alias("q"),
        F.collect_list(F.when(date == F.lit(day), F.struct("views"))).alias("hours"),
    )
    surges = F.size(above_fence(F.col("hours"), F.col("q"), fence)).cast("long").alias("surge_hours")
    return top.join(history, PAGE).select("project_name", F.col("rank").cast("long").alias("rank"), "page_name", "views", "views_before", surges)


def _time_part(name: str, value: int):
    """True where a time string stands for ``value``, with or without leading zeros; Spark prunes partitions by it."""
    return F.col(name).try_cast("int") == value
