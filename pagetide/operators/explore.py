"""Exploring the fact table: filters, profiles, lookups and rankings.

Inputs have the fact schema: project_name, page_name, n_views, n_bytes, year,
month, day, hour. Project codes and page names compare as exact strings unless
an operator says otherwise, and NULL is a value of its own in every grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.projects import family, language
from pagetide.functions.time import row_timestamp
from pagetide.operators._order import asc, desc, number_rows, top_k, top_k_per_group
from pagetide.schema import TIME_PARTS


def _views_or_zero() -> Column:
    return F.coalesce(F.sum("n_views"), F.lit(0)).cast("bigint")


def _unnamed() -> Column:
    return F.col("page_name").isNull() | (F.col("page_name") == "")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# ---------------------------------------------------------------- filters


def filter_project(pv: DataFrame, project: str = "en") -> DataFrame:
    """Rows of one project by exact code, with the now constant project column dropped."""
    return pv.where(F.col("project_name") == project).drop("project_name")


def null_views(pv: DataFrame, project: str = "en") -> DataFrame:
    """One project's rows with no view count: the damaged lines."""
    return filter_project(pv, project).where(F.col("n_views").isNull())


def non_null_views(pv: DataFrame, project: str = "en") -> DataFrame:
    """One project's rows that have a view count: the base of all rankings."""
    return filter_project(pv, project).where(F.col("n_views").isNotNull())


def page_lookup(pv: DataFrame, name: str, project: str = "en") -> DataFrame:
    """Counted rows of one page of a project, matching the whole title without regard to case."""
    return non_null_views(pv, project).where(F.lower("page_name") == F.lower(F.lit(name)))


def drop_unnamed_pages(pv: DataFrame) -> DataFrame:
    """Rows whose page_name is neither NULL nor empty; white space is a name."""
    return pv.where(F.col("page_name") != "")


def preview_rows(pv: DataFrame, project: str = "en", n: int = 10) -> DataFrame:
    """Any ``n`` rows of one project, in no defined order."""
    return filter_project(pv, project).limit(n)


# ---------------------------------------------------------------- projects


def distinct_projects(pv: DataFrame) -> DataFrame:
    """Distinct project codes, NULL included."""
    return pv.select("project_name").distinct()


def search_projects(pv: DataFrame, needle: str = "en") -> DataFrame:
    """Distinct non-NULL project codes containing ``needle`` anywhere (case-sensitive)."""
    return pv.select("project_name").where(F.col("project_name").contains(needle)).distinct()


def project_row_counts(pv: DataFrame) -> DataFrame:
    """Rows per project, every row counted: these are page-hour rows, not distinct pages."""
    return pv.groupBy("project_name").agg(F.count(F.lit(1)).alias("count"))


def rank_projects(pv: DataFrame) -> DataFrame:
    """All projects by row count, largest first; ties by code, NULL last.

    The number of projects is small and fixed, so one task numbers them.
    """
    return number_rows(project_row_counts(pv), desc("count") + asc("project_name"))


def decode_project(pv: DataFrame) -> DataFrame:
    """Language and wiki family of each distinct non-NULL project code."""
    codes = pv.select("project_name").where(F.col("project_name").isNotNull()).distinct()
    return codes.select(
        "project_name", language().alias("language"), family().alias("family")
    )


def project_profile(pv: DataFrame) -> DataFrame:
    """Per project: rows, rows without counts, unnamed rows, distinct named pages, total views.

    Aggregates per (project, page) first so that a large project's distinct
    pages are counted by many tasks, then folds those rows per project.
    """
    per_page = pv.groupBy("project_name", "page_name").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("n_views").isNull()).alias("null_views"),
        F.sum("n_views").alias("views"),
    )
    return per_page.groupBy("project_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_views").alias("null_views"),
        F.coalesce(F.sum(F.when(_unnamed(), F.col("rows"))), F.lit(0)).alias("unnamed"),
        _count_if(F.col("page_name") != "").alias("distinct_pages"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
    )


def family_views(pv: DataFrame) -> DataFrame:
    """Per wiki family (NULL for unknown suffixes): distinct codes, rows and views."""
    per_project = (
        pv.where(F.col("project_name").isNotNull())
        .groupBy("project_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("n_views").alias("views"))
    )
    return (
        per_project.withColumn("family", family())
        .groupBy("family")
        .agg(
            F.count(F.lit(1)).alias("projects"),
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
        )
    )


def language_views(pv: DataFrame) -> DataFrame:
    """Views per language over all its families, and its share of all views."""
    counted = pv.where(F.col("project_name").isNotNull() & F.col("n_views").isNotNull())
    per_language = counted.groupBy(language().alias("language")).agg(F.sum("n_views").alias("total_views"))
    # The grand total is a scalar subquery: one more partial aggregation, no single-task step.
    grand = counted.select(F.sum("n_views")).scalar()
    return per_language.withColumn("share", F.try_divide("total_views", grand))


# ---------------------------------------------------------------- sums and rankings


def daily_views(pv: DataFrame, project: str = "en") -> DataFrame:
    """Views per page, month and day; the year is not in the key."""
    return (
        non_null_views(pv, project)
        .groupBy("page_name", "month", "day")
        .agg(F.sum("n_views").alias("daily_views"))
    )


def total_views(pv: DataFrame, project: str = "en") -> DataFrame:
    """Views per page over the whole table."""
    return non_null_views(pv, project).groupBy("page_name").agg(F.sum("n_views").alias("all_views"))


def top_daily_pages(pv: DataFrame, project: str = "en", k: int = 10) -> DataFrame:
    """The ``k`` page-days with the most views overall, numbered by position."""
    order = desc("daily_views") + asc("page_name", "month", "day")
    return top_k(daily_views(pv, project), order, k)


def top_total_pages(pv: DataFrame, project: str = "en", k: int = 30) -> DataFrame:
    """The ``k`` pages with the most views in total."""
    return top_k(total_views(pv, project), desc("all_views") + asc("page_name"), k)


_ROW_TIE_BREAK = ["page_name", "n_bytes", *TIME_PARTS]


def top_hourly_raw(pv: DataFrame, project: str = "en", k: int = 10) -> DataFrame:
    """The ``k`` page-hours with the most views before NULL counts are removed (NULL last)."""
    return top_k(filter_project(pv, project), desc("n_views") + asc(*_ROW_TIE_BREAK), k)


def top_hourly(pv: DataFrame, project: str = "en", k: int = 10) -> DataFrame:
    """The ``k`` page-hours with the most views among rows that have a count."""
    return top_k(non_null_views(pv, project), desc("n_views") + asc(*_ROW_TIE_BREAK), k)


def sort_day_hour(pv: DataFrame, name: str = "main_page", project: str = "en") -> DataFrame:
    """One page's counted rows by day, then hour (year and month not in the order)."""
    order = asc("day", "hour", "page_name", "n_views", "n_bytes", "year", "month")
    return number_rows(page_lookup(pv, name, project), order)


def page_timeline(pv: DataFrame, name: str = "main_page", project: str = "en") -> DataFrame:
    """(time, n_views) of one page, one point per counted row, in time order (NULL time last)."""
    points = page_lookup(pv, name, project).select(
        row_timestamp().alias("time"), "n_views"
    )
    return number_rows(points, asc("time", "n_views"))


def case_variant_pages(pv: DataFrame) -> DataFrame:
    """Titles written in several spellings that differ only by case, with their combined views.

    Rows are first summed per exact title, so the spellings are gathered from
    distinct titles rather than from every row.
    """
    per_title = (
        pv.where(F.col("page_name").isNotNull())
        .groupBy("page_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("n_views").alias("views"))
    )
    return (
        per_title.groupBy(F.lower("page_name").alias("lower_name"))
        .agg(
            F.sort_array(F.collect_list("page_name")).alias("spellings"),
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
        )
        .where(F.size("spellings") >= 2)
    )


def shared_titles(pv: DataFrame, top: int = 50) -> DataFrame:
    """Titles used by the most projects, ranked by projects, then views, then title."""
    per_pair = (
        pv.where(F.col("page_name").isNotNull())
        .groupBy("page_name", "project_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("n_views").alias("views"))
    )
    per_title = per_pair.groupBy("page_name").agg(
        F.count("project_name").alias("projects"),
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
    )
    ranked = top_k(per_title, desc("projects", "total_views") + asc("page_name"), top, "rank")
    return ranked.select("rank", "page_name", "projects", "rows", "total_views")


# ---------------------------------------------------------------- hours and days


def valid_hour_rows(pv: DataFrame) -> DataFrame:
    """Rows with a real hour, plus that hour as ``ts``."""
    return pv.withColumn("ts", row_timestamp()).where(F.col("ts").isNotNull())


def hourly_project_views(pv: DataFrame) -> DataFrame:
    """Views and rows per project and valid hour: each project's hourly traffic series."""
    return (
        valid_hour_rows(pv)
        .groupBy("project_name", "ts")
        .agg(F.count(F.lit(1)).alias("rows"), _views_or_zero().alias("total_views"))
    )


def top_pages_each_day(pv: DataFrame, project: str = "en", k: int = 10) -> DataFrame:
    """For every calendar day, one project's ``k`` pages with the most views that day."""
    days = (
        valid_hour_rows(non_null_views(pv, project))
        .groupBy(F.to_date("ts").alias("date"), "page_name")
        .agg(F.sum("n_views").alias("daily_views"))
    )
    ranked = top_k_per_group(days, ["date"], desc("daily_views") + asc("page_name"), k)
    return ranked.select("date", "rank", "page_name", "daily_views")


def top_pages_per_project(pv: DataFrame, k: int = 5) -> DataFrame:
    """For every project, its ``k`` pages with the most views in total."""
    totals = (
        pv.where(F.col("n_views").isNotNull())
        .groupBy("project_name", "page_name")
        .agg(F.sum("n_views").alias("all_views"))
    )
    ranked = top_k_per_group(totals, ["project_name"], desc("all_views") + asc("page_name"), k)
    return ranked.select("project_name", "rank", "page_name", "all_views")


def trending_pages(
    pv: DataFrame, day: str = "2020-01-01", project: str = "en", k: int = 20, min_views: int = 100
) -> DataFrame:
    """Pages whose views grew most from the day before ``day`` to ``day``."""
    d = F.to_date(F.lit(day))
    rows = valid_hour_rows(non_null_views(pv, project)).withColumn("date", F.to_date("ts"))
    both = rows.where(F.col("date").between(F.date_sub(d, 1), d))
    per_page = both.groupBy("page_name").agg(
        F.sum(F.when(F.col("date") < d, F.col("n_views"))).alias("views_prev"),
        F.sum(F.when(F.col("date") == d, F.col("n_views"))).alias("views_day"),
    )
    candidates = per_page.where(
        (F.col("views_prev") > 0) & (F.col("views_day") >= min_views)
    ).withColumn("growth", F.col("views_day") / F.col("views_prev"))
    ranked = top_k(candidates, desc("growth", "views_day") + asc("page_name"), k, "rank")
    return ranked.select("rank", "page_name", "views_prev", "views_day", "growth")


def peak_hour_per_page(pv: DataFrame) -> DataFrame:
    """For every (project, page), its highest hourly count and the earliest hour it occurs.

    First the earliest hour of each distinct count per page, then per page the
    largest count with ``max_by``: both steps keep fixed-width buffers, so Spark
    aggregates them in hash tables, and a busy page is spread over its counts.
    """
    per_count = (
        valid_hour_rows(pv.where(F.col("n_views").isNotNull()))
        .groupBy("project_name", "page_name", "n_views")
        .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("rows"))
    )
    return per_count.groupBy("project_name", "page_name").agg(
        F.max_by("first_ts", "n_views").alias("peak_ts"),
        F.max("n_views").alias("peak_views"),
        F.sum("rows").alias("points"),
    )


def hour_of_day_profile(pv: DataFrame) -> DataFrame:
    """Each project's daily cycle: views by hour of day, averaged over the days observed."""
    per_day = (
        valid_hour_rows(pv.where(F.col("n_views").isNotNull()))
        .groupBy("project_name", F.hour("ts").alias("hour_of_day"), F.to_date("ts").alias("date"))
        .agg(F.sum("n_views").alias("views"))
    )
    return (
        per_day.groupBy("project_name", "hour_of_day")
        .agg(F.sum("views").alias("total_views"), F.count(F.lit(1)).alias("days"))
        .withColumn("avg_views", F.col("total_views") / F.col("days"))
    )


def sample_pages(pv: DataFrame, fraction: float = 0.1) -> DataFrame:
    """All rows of a random-looking subset of page names, decided by a hash of the name alone.

    Each kept page keeps its whole series, and the same input always gives
    the same sample.
    """
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64("page_name"), F.lit(buckets)) < int(round(fraction * buckets))
    return pv.where(keep)


def project_day_completeness(pv: DataFrame) -> DataFrame:
    """Per project and calendar day: loaded hours with rows, hours missing of 24, and rows."""
    per_hour = valid_hour_rows(pv).groupBy("project_name", "ts").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_hour.groupBy("project_name", F.to_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("rows").alias("rows"))
        .withColumn("missing", F.lit(24) - F.col("hours"))
        .select("project_name", "date", "hours", "missing", "rows")
    )


def hourly_share_shift(pv: DataFrame, project: str = "en", top: int = 50) -> DataFrame:
    """Pages whose share of their project's hourly views moved most from one hour to the next.

    Shares compare pages of very different sizes on one scale. A page's
    hours form one window group, bounded by the hours of the span.
    """
    rows = valid_hour_rows(non_null_views(pv, project))
    per_page = rows.groupBy("page_name", "ts").agg(F.sum("n_views").alias("views"))
    per_hour = rows.groupBy("ts").agg(F.sum("n_views").alias("project_views"))
    shares = per_page.join(per_hour, "ts").withColumn(
        "share", F.try_divide("views", "project_views")
    )
    w = Window.partitionBy("page_name").orderBy("ts")
    steps = shares.select(
        "page_name",
        "ts",
        F.lag("ts").over(w).alias("prev_ts"),
        F.lag("share").over(w).alias("share_prev"),
        "share",
    ).where(F.col("prev_ts") == F.col("ts") - F.expr("INTERVAL 1 HOUR"))
    shifted = steps.withColumn("shift", F.col("share") - F.col("share_prev")).withColumn(
        "size", F.abs("shift")
    )
    ranked = top_k(shifted, desc("size") + asc("page_name", "ts"), top, "rank")
    return ranked.select("rank", "page_name", "ts", "share_prev", "share", "shift")


def project_rank_changes(pv: DataFrame, top: int = 50) -> DataFrame:
    """Projects whose rank by daily views moved most from one day to the next.

    Each day ranks its projects (few and fixed, so one day's ranking is small),
    then each project's ranks are compared across consecutive days.
    """
    daily = (
        valid_hour_rows(pv.where(F.col("n_views").isNotNull() & F.col("project_name").isNotNull()))
        .groupBy(F.to_date("ts").alias("date"), "project_name")
        .agg(F.sum("n_views").alias("views"))
    )
    by_day = Window.partitionBy("date").orderBy(*desc("views"), *asc("project_name"))
    ranked = daily.withColumn("day_rank", F.row_number().over(by_day).cast("bigint"))
    by_project = Window.partitionBy("project_name").orderBy("date")
    moves = (
        ranked.select(
            "project_name",
            "date",
            F.lag("date").over(by_project).alias("prev_date"),
            F.lag("day_rank").over(by_project).alias("prev_rank"),
            "day_rank",
        )
        .where(F.col("prev_date") == F.date_sub("date", 1))
        .withColumn("change", F.col("prev_rank") - F.col("day_rank"))
        .withColumn("size", F.abs("change"))
    )
    ranked_moves = top_k(moves, desc("size") + asc("project_name", "date"), top, "rank")
    return ranked_moves.select("rank", "project_name", "date", "prev_rank", "day_rank", "change")


def weekday_profile(pv: DataFrame) -> DataFrame:
    """Each project's weekly cycle: views by ISO day of week (1 Monday to 7 Sunday), averaged over the days observed."""
    per_day = (
        valid_hour_rows(pv.where(F.col("n_views").isNotNull()))
        .groupBy("project_name", F.to_date("ts").alias("date"))
        .agg(F.sum("n_views").alias("views"))
    )
    return (
        per_day.groupBy("project_name", (F.weekday("date") + 1).alias("weekday"))
        .agg(F.sum("views").alias("total_views"), F.count(F.lit(1)).alias("days"))
        .withColumn("avg_views", F.col("total_views") / F.col("days"))
    )
