"""Traffic questions over the fact table in a folder, and the clean table behind such questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import traffic as ops
from pagetide.plans import _sql
from pagetide.session import fresh_dir, fresh_name
from pagetide.sources.by_page import write_by_page
from pagetide.sources.tables import create_table_as, ensure_database, read_dump_lines, read_pageviews


def write_clean_hours(pv: DataFrame, clean: str, rejected: str) -> None:
    """Write views per (project, page, hour) to table ``clean``, and unusable rows with their reason to ``rejected``.

    The fact rows are read and stripped of repeats once; both tables are made from that copy.
    """
    spark = pv.sparkSession
    staged = fresh_dir(spark, "audited")
    ops.audited_rows(pv).write.parquet(staged)
    rows = spark.read.parquet(staged)
    create_table_as(ops.hourly_page_views(rows), clean)
    create_table_as(rows.where("reason IS NOT NULL").drop("ts"), rejected)


def clean_hourly_views(spark: SparkSession, folder: str) -> DataFrame:
    """The table to analyse: one row per project, page and hour, written to a new database beside the rejected rows."""
    db = fresh_name("pagetide_clean")
    ensure_database(spark, db, fresh_dir(spark, "clean"))
    write_clean_hours(read_pageviews(spark, folder), f"{db}.hourly_views", f"{db}.rejected_rows")
    return spark.table(f"{db}.hourly_views")


def co_moving_pages(spark: SparkSession, folder: str) -> DataFrame:
    """English pages whose hourly views rise and fall with those of the main page."""
    return ops.co_moving_pages(read_pageviews(spark, folder), "Main_Page")


def project_share_of_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's share of its language's daily views."""
    return ops.project_share_of_language(read_pageviews(spark, folder))


def forecast_project_views(spark: SparkSession, folder: str) -> DataFrame:
    """Expected views of each project in each hour of 2020-01-07, from its history before that day."""
    return ops.forecast_project_views(read_pageviews(spark, folder), dt.date(2020, 1, 7))


def first_seen_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered pages that the fact table has never had."""
    return ops.first_seen_pages(read_dump_lines(spark, folder), read_pageviews(spark, folder))


WATCHED = ["Fireworks", "Sparkling_wine", "Midnight_toast", "Calendar"]


def watchlist_views(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly views of four watched pages in all wikis, from a copy of the fact table made for lookups."""
    db = fresh_name("pagetide_by_page")
    ensure_database(spark, db, fresh_dir(spark, "by_page"))
    return ops.watchlist_views(write_by_page(read_pageviews(spark, folder), f"{db}.pageviews"), WATCHED)


def traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All totals behind a traffic dashboard."""
    return ops.traffic_totals(read_pageviews(spark, folder))


def weighted_page_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A thousand pages that stand for all, written as a table of their own."""
    db = fresh_name("pagetide_sample")
    ensure_database(spark, db, fresh_dir(spark, "sample"))
    create_table_as(ops.weighted_page_sample(read_pageviews(spark, folder), 1000), f"{db}.pages")
    return spark.table(f"{db}.pages")


# ---------------------------------------------------------------- the same results in DuckDB SQL

_HOURS = f"SELECT DISTINCT * FROM ({_sql.POINTS}) WHERE ts IS NOT NULL"

CLEAN_HOURLY_VIEWS_SQL = f"""
SELECT project_name, page_name, ts, CAST(SUM(n_views) AS BIGINT) AS n_views
FROM ({_HOURS}) WHERE page_name <> '' AND n_views IS NOT NULL GROUP BY 1, 2, 3"""
CO_MOVING_PAGES_SQL = f"""
WITH s AS (SELECT * FROM ({_HOURS}) WHERE project_name = 'en'),
h AS (SELECT ts, COALESCE(SUM(n_views) FILTER (WHERE page_name = 'Main_Page'), 0) AS own FROM s GROUP BY ts),
v AS (SELECT page_name, ts, SUM(n_views) AS views FROM s
      WHERE page_name NOT IN ('', 'Main_Page') AND n_views IS NOT NULL GROUP BY 1, 2),
p AS (SELECT page_name, COUNT(*) AS hours FROM v GROUP BY 1 HAVING COUNT(*) >= 24)
SELECT p.page_name, p.hours, corr(COALESCE(v.views, 0), h.own) AS correlation
FROM p CROSS JOIN h LEFT JOIN v ON v.page_name = p.page_name AND v.ts = h.ts GROUP BY 1, 2"""
PROJECT_SHARE_OF_LANGUAGE_SQL = f"""
SELECT *, daily_views / NULLIF(language_views, 0) AS share
FROM (SELECT *, CAST(SUM(daily_views) OVER (PARTITION BY language, date) AS BIGINT) AS language_views
      FROM (SELECT {_sql.LANGUAGE} AS language, project_name, CAST(ts AS DATE) AS date,
              CAST(SUM(n_views) AS BIGINT) AS daily_views
            FROM ({_sql.VALID_POINTS}) WHERE project_name IS NOT NULL GROUP BY 1, 2, 3))"""
FIRST_SEEN_PAGES_SQL = f"""
SELECT project_name, page_name, min(ts) AS first_ts, CAST(SUM(n_views) AS BIGINT) AS total_views
FROM (SELECT DISTINCT project_name, page_name, {_sql.hour_ts()} AS ts, n_views FROM ({_sql.DUMP_ROWS}))
ANTI JOIN pageviews USING (project_name, page_name)
WHERE ts IS NOT NULL AND n_views IS NOT NULL AND project_name IS NOT NULL AND page_name IS NOT NULL
GROUP BY 1, 2"""
WATCHLIST_VIEWS_SQL = f"""
SELECT watched, project_name, ts, CAST(SUM(n_views) AS BIGINT) AS views
FROM ({_HOURS}) JOIN (SELECT unnest({WATCHED}) AS watched) ON lower(page_name) = lower(watched)
WHERE n_views IS NOT NULL GROUP BY 1, 2, 3"""
TRAFFIC_TOTALS_SQL = f"""
SELECT scope, CASE scope WHEN 'project' THEN project_name WHEN 'language' THEN {_sql.LANGUAGE} END AS name, period,
  CASE period WHEN 'hour' THEN ts WHEN 'day' THEN date_trunc('day', ts) WHEN 'month' THEN date_trunc('month', ts) END AS start,
  COUNT(*) AS rows, CAST(COALESCE(SUM(n_views), 0) AS BIGINT) AS total_views, COUNT(DISTINCT page_name) AS pages
FROM ({_sql.POINTS}), unnest(['project', 'language', 'all']) s(scope), unnest(['hour', 'day', 'month', 'all']) p(period)
WHERE ts IS NOT NULL GROUP BY 1, 2, 3, 4"""
