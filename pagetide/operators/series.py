"""Per-page time series and Tukey's outlier rule.

A point is ``(page_name, ts, n_views)``: one fact row with its hour. Series
are keyed by page name alone by default, across projects, so a title used by
many wikis is one series; ``keys`` changes that. NULL keys are one series.

Quartiles are exact and linearly interpolated (NumPy's default). They are
computed from a histogram of (key, value, weight): repeated values of a page are
merged before the shuffle, so a page's state grows with its number of distinct
counts, not its number of rows. Outliers are found on that histogram too and
joined back to the points on (key, value), which spreads a hot page over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.time import row_timestamp
from pagetide.operators._order import asc, desc, top_k

PAGE = ("page_name",)


def keyed_points(pv: DataFrame, keys: Sequence[str] = PAGE) -> DataFrame:
    """Every fact row as a point: keys, hour ``ts`` (NULL when invalid) and n_views."""
    return pv.select(*keys, row_timestamp().alias("ts"), "n_views")


def valid_points(pv: DataFrame, keys: Sequence[str] = PAGE) -> DataFrame:
    """Points with both a valid hour and a view count; empty and NULL names stay."""
    return keyed_points(pv, keys).where(F.col("ts").isNotNull() & F.col("n_views").isNotNull())


def page_series(points: DataFrame, keys: Sequence[str] = PAGE) -> DataFrame:
    """One series per key: all its points as (ts, n_views), sorted by ts then n_views.

    Points of the same hour are all kept, not summed; missing hours are not filled.
    """
    return points.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ts", "n_views"))).alias("series")
    )


def filter_outside_range(points: DataFrame, lo: float, hi: float, value: str = "n_views") -> DataFrame:
    """Points strictly below ``lo`` or strictly above ``hi``; values on a bound stay out."""
    return points.where((F.col(value) < lo) | (F.col(value) > hi))


def value_histogram(points: DataFrame, keys: Sequence[str] = PAGE, value: str = "n_views") -> DataFrame:
    """(keys, value, weight): how often each value occurs per key."""
    return points.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("weight"))


def quartiles(hist: DataFrame, keys: Sequence[str] = PAGE, value: str = "n_views") -> DataFrame:
    """Exact interpolated first and third quartiles per key from a value histogram."""
    q = F.percentile(value, [0.25, 0.75], F.col("weight"))
    return hist.groupBy(*keys).agg(q.alias("q")).select(
        *keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
    )


def fences_from_quartiles(q: DataFrame, k: float) -> DataFrame:
    """Add ``iqr = q3 - q1``, ``lo = q1 - k*iqr`` and ``hi = q3 + k*iqr``."""
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"iqr": iqr}).withColumns(
        {"lo": F.col("q1") - k * F.col("iqr"), "hi": F.col("q3") + k * F.col("iqr")}
    )


def page_quartiles(points: DataFrame, keys: Sequence[str] = PAGE) -> DataFrame:
    """Exact first and third quartiles of each key's counts."""
    return quartiles(value_histogram(points, keys), keys)


def tukey_fences(points: DataFrame, k: float = 1.5, keys: Sequence[str] = PAGE) -> DataFrame:
    """Quartiles, interquartile range and Tukey's low and high cut-offs per key."""
    return fences_from_quartiles(page_quartiles(points, keys), k)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the result keeps the left key columns."""
    renamed = right.withColumnsRenamed({c: f"__r_{c}" for c in keys})
    cond: Column | None = None
    for c in keys:
        part = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{c}" for c in keys])


def flag_histogram(
    hist: DataFrame, fences: DataFrame, keys: Sequence[str] = PAGE, value: str = "n_views"
) -> DataFrame:
    """Histogram rows with their key's fences and an ``outside`` flag (strictly past a fence)."""
    joined = null_safe_join(hist, fences, keys)
    v = F.col(value)
    return joined.withColumn("outside", (v < F.col("lo")) | (v > F.col("hi")))


def outlying_values(
    points: DataFrame, k: float = 1.5, keys: Sequence[str] = PAGE, value: str = "n_views",
    fences: DataFrame | None = None,
) -> DataFrame:
    """(keys, value, lo, hi) of every value lying outside its key's fences."""
    hist = value_histogram(points, keys, value)
    if fences is None:
        fences = fences_from_quartiles(quartiles(hist, keys, value), k)
    flagged = flag_histogram(hist, fences, keys, value)
    # Reading the weight keeps this histogram identical to the one behind the
    # quartiles, so Spark computes it once and reuses its shuffle output.
    return flagged.where(F.col("outside") & (F.col("weight") > 0)).select(*keys, value, "lo", "hi")


def tukey_outliers(
    points: DataFrame, k: float = 1.5, keys: Sequence[str] = PAGE, value: str = "n_views",
    fences: DataFrame | None = None,
) -> DataFrame:
    """Every point strictly outside its own key's Tukey fences, on either side.

    With an interquartile range of 0, every count other than the quartile is an
    outlier; three points or fewer never give one at ``k = 1.5``.
    """
    bad = outlying_values(points, k, keys, value, fences).select(*keys, value)
    return null_safe_join(points, bad, [*keys, value], "left_semi")


def outlier_series(points: DataFrame, k: float = 1.5, keys: Sequence[str] = PAGE) -> DataFrame:
    """Per key with a valid point: its outlying points as a time-sorted array, empty when none."""
    hist = value_histogram(points, keys)
    fences = fences_from_quartiles(quartiles(hist, keys), k)
    outliers = tukey_outliers(points, k, keys, fences=fences)
    per_key = outliers.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ts", "n_views"))).alias("outliers")
    )
    empty = F.array().cast("array<struct<ts:timestamp_ntz,n_views:bigint>>")
    return null_safe_join(fences.select(*keys), per_key, keys, "left").select(
        *keys, F.coalesce("outliers", empty).alias("outliers")
    )


def project_page_outliers(points: DataFrame, k: float = 1.5) -> DataFrame:
    """Tukey outliers with each (project, page) its own series.

    Such a series has about one point for each hour, so its points are brought together and
    compared with their own quartiles there, in one shuffle.
    """
    keys = ("project_name", "page_name")
    q = F.percentile("n_views", [0.25, 0.75]).over(Window.partitionBy(*keys))
    known = points.select(*keys, "ts", "n_views", q.alias("q"))
    fenced = fences_from_quartiles(known.select("*", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")), k)
    return fenced.where((F.col("n_views") < F.col("lo")) | (F.col("n_views") > F.col("hi"))).select(*keys, "ts", "n_views")


def daily_outliers(points: DataFrame, k: float = 1.5) -> DataFrame:
    """(page, day) whose daily total lies outside the fences of the page's own daily totals."""
    days = points.groupBy("page_name", F.to_date("ts").alias("date")).agg(
        F.sum("n_views").alias("daily_views")
    )
    return tukey_outliers(days, k, PAGE, "daily_views").select("page_name", "date", "daily_views")


def outlier_counts_by_hour(points: DataFrame, k: float = 1.5) -> DataFrame:
    """Per hour with an outlier: outliers above and below their page's fences, and distinct pages."""
    bad = outlying_values(points, k).withColumn("high", F.col("n_views") > F.col("hi"))
    hits = null_safe_join(points, bad.select("page_name", "n_views", "high"), ["page_name", "n_views"])
    per_page = hits.groupBy("ts", "page_name").agg(
        F.count(F.when(F.col("high"), 1)).alias("high"),
        F.count(F.when(~F.col("high"), 1)).alias("low"),
    )
    return per_page.groupBy("ts").agg(
        F.sum("high").alias("high"), F.sum("low").alias("low"), F.count(F.lit(1)).alias("pages")
    )


def outlier_pages_ranked(points: DataFrame, k: float = 1.5, top: int = 50) -> DataFrame:
    """Pages with the most outlying hours; counted on the histogram, without revisiting points."""
    hist = value_histogram(points)
    flagged = flag_histogram(hist, fences_from_quartiles(quartiles(hist), k))
    per_page = flagged.groupBy("page_name").agg(
        F.sum(F.when(F.col("outside"), F.col("weight")).otherwise(0)).alias("outliers"),
        F.sum("weight").alias("points"),
    )
    order = desc("outliers") + asc("points", "page_name")
    ranked = top_k(per_page.where(F.col("outliers") > 0), order, top, "rank")
    return ranked.select("rank", "page_name", "outliers", "points")


def outlier_bursts(points: DataFrame, k: float = 1.5) -> DataFrame:
    """Runs of consecutive outlying hours of each page: start, end, length and peak count.

    Outlying points are first reduced to one row per (page, hour); hours of a
    run share ``ts - n hours`` where n numbers the page's outlying hours, so a
    window over one page's outlying hours (bounded by the span) finds the runs.
    """
    hours = tukey_outliers(points, k).groupBy("page_name", "ts").agg(F.max("n_views").alias("peak"))
    n = F.row_number().over(Window.partitionBy("page_name").orderBy("ts"))
    runs = hours.withColumn("run", F.col("ts") - F.make_interval(hours=n))
    return runs.groupBy("page_name", "run").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("hours"),
        F.max("peak").alias("peak_views"),
    ).drop("run")
