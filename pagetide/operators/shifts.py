"""Lasting changes in a page's readership, found by cutting its series into levels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.time import row_timestamp
from pagetide.schema import FACT_COLUMNS

#: Costs that differ by less are equal: sums of squares carry rounding errors.
SAME = 1e-9


def level_cuts(values: np.ndarray, min_hours: int, penalty: float) -> list[int]:
    """Where each segment but the first starts in the cheapest division of ``values`` into levels.

    A division costs the squared deviations from each segment's mean, plus ``penalty`` for each segment, and its
    segments have ``min_hours`` values or more. Of equal costs the one with fewer segments wins, then the one with earlier cuts.

    Prefix sums give the cost of any segment at once. The cheapest division of every tail follows from those of shorter
    tails. A next cut that is already dearer than starting anew here can't win further left, so it is dropped.
    """
    n = len(values)
    centred = values - values.mean() if n else values
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    cost, segments, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    ends, until = np.array([n]), np.array([-1])
    for start in range(n - min_hours, -1, -1):
        new = start + min_hours
        if new <= n - min_hours:
            ends, until = np.append(ends, new), np.append(until, -1)
        live = until < start
        ends, until = ends[live], until[live]
        within = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = within + penalty + cost[ends]
        best = np.flatnonzero(total <= total.min() + SAME)
        best = min(best, key=lambda i: (segments[ends[i]], ends[i]))
        cost[start], segments[start], following[start] = total[best], segments[ends[best]] + 1, ends[best]
        if start <= n - min_hours:
            until[(within + cost[ends] > cost[start] + SAME) & (until < 0)] = start - min_hours
    cuts, at = [], 0
    while n >= min_hours and (at := following[at]) < n:
        cuts.append(int(at))
    return cuts


def page_level_shifts(pv: DataFrame, min_hours: int = 24, penalty: float = 4.0) -> DataFrame:
    """One row per lasting change of a page's hourly views: its first hour and the levels before and after.

    Each (project, page) is a series of ``ln(1 + views)`` over its observed hours, so a level is a typical count and one
    spike moves it little. Repeated rows count once; rows without a valid hour or with a negative count don't count.

    Series that are too short, or that vary too little for a cut to pay, never leave the JVM. A series has one
    value for each hour, so its array is bounded by the loaded span. All steps work on rows that are dealt out by
    page, so the table is shuffled once.
    """
    keys = ["project_name", "page_name"]
    dealt = pv.where("n_views >= 0").select(*FACT_COLUMNS).repartition(*keys)
    rows = dealt.distinct().withColumn("ts", row_timestamp()).where("ts IS NOT NULL")
    hourly = rows.groupBy(*keys, "ts").agg(F.log1p(F.sum("n_views").cast("double")).alias("y"))
    series = hourly.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ts", "y"))).alias("points"), (F.var_pop("y") * F.count("y")).alias("spread")
    )
    uneven = series.where((F.size("points") >= 2 * min_hours) & (F.col("spread") > penalty - 1e-6))

    @F.pandas_udf("array<struct<place: int, before: double, after: double>>")
    def shifts(columns: pd.Series) -> pd.Series:
        def of(values):
            cuts = level_cuts(values, min_hours, penalty)
            means = [part.mean() for part in np.split(values, cuts)]
            return [{"place": c, "before": np.expm1(a), "after": np.expm1(b)} for c, a, b in zip(cuts, means, means[1:])]

        return columns.map(of)

    found = uneven.select(*keys, "points", F.explode(shifts("points.y")).alias("cut"))
    ts = F.get("points.ts", F.col("cut.place"))
    return found.select(*keys, ts.alias("ts"), F.col("cut.before").alias("level_before"), F.col("cut.after").alias("level_after"))
