"""Traffic questions over clean hours: usable rows, pages that move together, shares and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.projects import language
from pagetide.functions.time import row_timestamp
from pagetide.operators._order import asc, desc, top_k
from pagetide.schema import FACT_COLUMNS, TIME_PARTS
from pagetide.sources.by_page import look_up_pages
from pagetide.sources.dumps import dump_rows


def audited_rows(pv: DataFrame) -> DataFrame:
    """Each distinct fact row once, with its hour ``ts`` and a ``reason`` if it can't be analysed.

    Rows equal in all columns come from loading a file twice. The reason is
    the first that holds of ``unnamed_page``, ``no_count`` and
    ``invalid_hour``; it is NULL for usable rows.

    Few rows repeat, so they are dealt out by page and hour before repeats are sought: a task then
    holds the rows of its share of the pages, however much of the table one task scans.
    """
    dealt = pv.select(*FACT_COLUMNS).repartition("project_name", "page_name", *TIME_PARTS)
    rows = dealt.distinct().withColumn("ts", row_timestamp())
    unnamed = F.col("page_name").isNull() | (F.col("page_name") == "")
    reason = (
        F.when(unnamed, "unnamed_page").when(F.col("n_views").isNull(), "no_count").when(F.col("ts").isNull(), "invalid_hour")
    )
    return rows.withColumn("reason", reason)


def hourly_page_views(rows: DataFrame) -> DataFrame:
    """Views per (project, page, hour) over the usable rows of ``audited_rows``."""
    keys = ["project_name", "page_name", "ts"]
    usable = rows.where("reason IS NULL").select(*keys, "n_views")
    # Most hours of a page have one row, so sums before the shuffle would only fill memory.
    return usable.repartition(*keys).groupBy(*keys).agg(F.sum("n_views").alias("n_views"))


def co_moving_pages(pv: DataFrame, page: str, project: str = "en", min_hours: int = 24) -> DataFrame:
    """Pearson's correlation of each page's hourly views with those of ``page``.

    The series run over all loaded hours of the project, with 0 where a page
    has no count. Only hours with a count are shuffled: the zeros enter through
    the number of hours. Pages with counts in fewer than ``min_hours`` hours are
    left out; the correlation is NULL if either series is constant.
    """
    rows = (
        pv.where(F.col("project_name") == project)
        .select(*FACT_COLUMNS)
        .distinct()
        .withColumn("ts", row_timestamp())
        .where(F.col("ts").isNotNull())
    )
    own = F.coalesce(F.sum(F.when(F.col("page_name") == page, F.col("n_views"))), F.lit(0))
    hours = rows.groupBy("ts").agg(own.cast("double").alias("own"))
    total = hours.select(F.struct(F.count(F.lit(1)).alias("n"), F.avg("own").alias("mean"), F.var_pop("own").alias("var"))).scalar()
    pages = (
        rows.where((F.col("page_name") != "") & (F.col("page_name") != page) & F.col("n_views").isNotNull())
        .groupBy("page_name", "ts")
        .agg(F.sum("n_views").cast("double").alias("views"))
    )
    moments = (
        pages.join(hours.withColumn("shift", F.col("own") - total["mean"]), "ts")
        .groupBy("page_name")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg("views").alias("mean"),
            F.var_pop("views").alias("var"),
            F.sum(F.col("views") * F.col("shift")).alias("joint"),
        )
        .where(F.col("hours") >= min_hours)
    )
    # Squared deviations over all hours: those among the counted hours, and those between them and the zeros.
    share = F.col("hours") / total["n"]
    spread = share * F.col("var") + share * (1 - share) * F.col("mean") * F.col("mean")
    correlation = F.try_divide(F.col("joint") / total["n"], F.sqrt(spread) * F.sqrt(total["var"]))
    return moments.select("page_name", "hours", correlation.alias("correlation"))


def project_share_of_language(pv: DataFrame) -> DataFrame:
    """Per project and day, its views, those of all projects of its language, and its share of them."""
    daily = (
        pv.where(F.col("project_name").isNotNull() & F.col("n_views").isNotNull())
        .withColumn("date", F.to_date(row_timestamp()))
        .where(F.col("date").isNotNull())
        .groupBy(language().alias("language"), "project_name", "date")
        .agg(F.sum("n_views").alias("daily_views"))
    )
    # A language has a few projects, one for each wiki family and site, so its day is a small window.
    total = F.sum("daily_views").over(Window.partitionBy("language", "date"))
    return daily.withColumn("language_views", total).withColumn("share", F.try_divide("daily_views", "language_views"))


def forecast_project_views(pv: DataFrame, day: dt.date, days: int = 7) -> DataFrame:
    """Expected views of each project in each hour of ``day``, from the rows before it.

    The forecast is the mean of ``ln(1 + views)`` over the same hour of the last
    ``days`` days, turned back into views; on this scale one spike counts little. An hour that
    was loaded without the project counts as 0 views, and an hour that was not loaded at
    all does not count. Hours of the day that none of these days has take the mean
    over all their hours. Every project with a usable row before ``day`` has 24 rows.
    """
    start, first = F.lit(day).cast("timestamp_ntz"), F.lit(day - dt.timedelta(days=days)).cast("timestamp_ntz")
    rows = (
        pv.select(*FACT_COLUMNS)
        .where(F.col("project_name").isNotNull() & F.col("n_views").isNotNull())
        .withColumn("ts", row_timestamp())
        .where(F.col("ts") < start)
        .distinct()
    )
    hourly = rows.groupBy("project_name", "ts").agg(F.sum("n_views").alias("views"))
    recent = hourly.withColumn("level", F.when(F.col("ts") >= first, F.log1p(F.greatest("views", F.lit(0)))))
    at = lambda hour, value: F.when(F.hour("ts") == hour, value)
    loaded = recent.where("level IS NOT NULL").select("ts").distinct()
    # One row: how many of the last days have each hour.
    hours = loaded.agg(F.array(*(F.count(at(h, F.lit(1))) for h in range(24))).alias("n"), F.count("ts").alias("all"))
    n = hours.select(F.struct("n", "all")).scalar()
    levels = recent.groupBy("project_name").agg(
        F.array(*(F.coalesce(F.sum(at(h, F.col("level"))), F.lit(0.0)) for h in range(24))).alias("sums"),
        F.coalesce(F.sum("level"), F.lit(0.0)).alias("sum"),
    )
    usual = F.coalesce(F.try_divide("sum", n["all"]), F.lit(0.0))
    mean = F.coalesce(F.try_divide("level", F.get(n["n"], F.col("hour"))), usual)
    return levels.select("project_name", "sum", F.posexplode("sums").alias("hour", "level")).select(
        "project_name", (start + F.make_dt_interval(hours=F.col("hour"))).alias("ts"), F.expm1(mean).alias("forecast")
    )


def first_seen_pages(lines: DataFrame, pv: DataFrame) -> DataFrame:
    """Pages of delivered dump files that the fact table has never had, with their first hour and views.

    Names are exact strings. A line delivered again for the same hour counts
    once. The delivery is small next to the fact table, so the fact rows
    are first reduced to delivered pages; only those are compared.
    """
    keys = ["project_name", "page_name"]
    counted = (
        dump_rows(lines)
        .withColumn("ts", row_timestamp())
        .dropna(subset=[*keys, "n_views", "ts"])
        .select(*keys, "ts", "n_views")
        .distinct()
    )
    pages = counted.groupBy(*keys).agg(F.min("ts").alias("first_ts"), F.sum("n_views").alias("total_views"))
    known = pv.select(*keys).join(pages.select(*keys), keys, "left_semi").distinct()
    return pages.join(known, keys, "left_anti")


def watchlist_views(by_page: DataFrame, names: list[str]) -> DataFrame:
    """Hourly views of the pages ``names`` in each project, whatever their case, from a table made by ``write_by_page``.

    Rows equal in all columns count once; those without a count or a valid hour don't count.
    """
    rows = look_up_pages(by_page, names).select("watched", *FACT_COLUMNS).distinct().withColumn("ts", row_timestamp())
    counted = rows.where(F.col("ts").isNotNull() & F.col("n_views").isNotNull())
    return counted.groupBy("watched", "project_name", "ts").agg(F.sum("n_views").alias("views"))


def traffic_totals(pv: DataFrame) -> DataFrame:
    """Rows, views and different pages of each project, language and of all, by hour, day, month and over the whole span.

    The fact table is scanned once. Each row counts in twelve totals, but rows are never multiplied: where those of a
    page lie in order, the row before tells which totals a row is the page's first in. So each project and hour gets its
    rows, its views and twelve counts of first rows, and only these few sums are added up to totals.
    A page has at most one row there for each project and hour.
    """
    rows = pv.withColumn("ts", row_timestamp()).where(F.col("ts").isNotNull())
    hourly = rows.groupBy("page_name", "project_name", "ts").agg(F.count(F.lit(1)).alias("rows"), F.sum("n_views").alias("views"))
    none = F.lit(None)
    scopes = {"project": F.col("project_name"), "language": language(), "all": none.cast("string")}
    day, month = (lambda ts: F.to_date(ts)), (lambda ts: F.trunc(F.to_date(ts), "month"))
    now, last = F.col("ts"), F.col("last.ts")
    periods = {"hour": now, "day": day(now).cast("timestamp_ntz"), "month": month(now).cast("timestamp_ntz"), "all": none.cast("timestamp_ntz")}
    firsts, totals = [], []
    for scope, name in scopes.items():
        before = F.lag(F.struct(name.alias("name"), "ts")).over(Window.partitionBy("page_name").orderBy(name, "ts"))
        # A page's first row in a month is also its first in that day and hour, so a number says it all.
        begun = (
            F.when(F.col("page_name").isNull(), 0)
            .when(F.col("last").isNull() | ~F.col("last.name").eqNullSafe(name), 4)
            .when(month(last) != month(now), 3)
            .when(day(last) != day(now), 2)
            .when(last != now, 1)
            .otherwise(0)
        )
        hourly = hourly.withColumn("last", before).withColumn(scope, begun).drop("last")
        for place, (period, start) in enumerate(periods.items(), 1):
            firsts.append(F.count_if(F.col(scope) >= place).alias(f"{scope}_{period}"))
            key = (F.lit(scope).alias("scope"), name.alias("name"), F.lit(period).alias("period"), start.alias("start"))
            totals.append(F.struct(*key, F.col(f"{scope}_{period}").alias("pages")))
    sums = hourly.groupBy("project_name", "ts").agg(F.sum("rows").alias("rows"), F.sum("views").alias("views"), *firsts)
    return sums.select("rows", "views", F.inline(F.array(*totals))).groupBy("scope", "name", "period", "start").agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"), F.sum("pages").alias("pages")
    )


def weighted_page_sample(pv: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """``size`` pages, much-read ones first of all, from which the views of any group of pages can be estimated.

    Priority sampling: a page with total ``w`` has the priority ``w / u``, with ``u`` uniform over (0, 1] and fixed by
    seed and page, and the highest priorities are kept. ``est_views`` is the greater of the page's total and the highest
    priority that is left out; its sum over a group's sampled pages estimates the group's views without bias.
    """
    keys = ["project_name", "page_name"]
    totals = pv.groupBy(*keys).agg(F.sum("n_views").alias("total_views")).where("total_views > 0")
    # The flag keeps a page without a project apart from a project without a page, since hashes skip nulls.
    drawn = F.xxhash64(F.lit(seed), F.col("project_name").isNull(), *keys)
    u = (F.shiftrightunsigned(drawn, 11) + 1) / F.lit(float(1 << 53))
    best = top_k(totals.withColumn("priority", F.col("total_views") / u), desc("priority") + asc(*keys), size + 1)
    # One more row than the sample has, so the window is small.
    left_out = F.coalesce(F.max(F.when(F.col("position") > size, F.col("priority"))).over(Window.partitionBy()), F.lit(0.0))
    estimated = best.withColumn("est_views", F.greatest(F.col("total_views").cast("double"), left_out))
    return estimated.where(F.col("position") <= size).select(*keys, "total_views", "est_views")
