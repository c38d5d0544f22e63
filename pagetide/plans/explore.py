"""Exploration jobs over ``<folder>/pageviews.parquet``, with the standard parameters.

The English project (``en``) is the default subject; the page lookups use
``main_page``, a title present in every project.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import audit, sketches, titles
from pagetide.operators import explore as ops
from pagetide.operators._order import asc, desc, number_rows, top_k
from pagetide.plans import _sql
from pagetide.sources.tables import read_pageviews

PROJECT = "en"
PAGE = "main_page"


def distinct_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct project codes present in the fact table."""
    return ops.distinct_projects(read_pageviews(spark, folder))


def project_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per project, rows with no count included."""
    return ops.project_row_counts(read_pageviews(spark, folder))


def rank_projects(spark: SparkSession, folder: str) -> DataFrame:
    """All projects by row count, largest first."""
    return ops.rank_projects(read_pageviews(spark, folder))


def search_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Project codes containing ``en`` anywhere."""
    return ops.search_projects(read_pageviews(spark, folder), "en")


def filter_project(spark: SparkSession, folder: str) -> DataFrame:
    """The English project's rows, project column dropped."""
    return ops.filter_project(read_pageviews(spark, folder), PROJECT)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rows of the English project."""
    return ops.preview_rows(read_pageviews(spark, folder), PROJECT, 10)


def top_hourly_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten English page-hours before NULL counts are removed."""
    return ops.top_hourly_raw(read_pageviews(spark, folder), PROJECT, 10)


def null_views(spark: SparkSession, folder: str) -> DataFrame:
    """English rows with no view count."""
    return ops.null_views(read_pageviews(spark, folder), PROJECT)


def non_null_views(spark: SparkSession, folder: str) -> DataFrame:
    """English rows with a view count."""
    return ops.non_null_views(read_pageviews(spark, folder), PROJECT)


def top_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten English page-hours among counted rows."""
    return ops.top_hourly(read_pageviews(spark, folder), PROJECT, 10)


def page_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Counted English rows of ``main_page``, any case."""
    return ops.page_lookup(read_pageviews(spark, folder), PAGE, PROJECT)


def sort_day_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The English ``main_page`` rows by day and hour."""
    return ops.sort_day_hour(read_pageviews(spark, folder), PAGE, PROJECT)


def page_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The English ``main_page`` views over time."""
    return ops.page_timeline(read_pageviews(spark, folder), PAGE, PROJECT)


def daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """English views per page, month and day."""
    return ops.daily_views(read_pageviews(spark, folder), PROJECT)


def top_daily_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten English page-days with the most views: the flagship question."""
    return ops.top_daily_pages(read_pageviews(spark, folder), PROJECT, 10)


def total_views(spark: SparkSession, folder: str) -> DataFrame:
    """English views per page over the whole table."""
    return ops.total_views(read_pageviews(spark, folder), PROJECT)


def top_total_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The thirty English pages with the most views."""
    return ops.top_total_pages(read_pageviews(spark, folder), PROJECT, 30)


def decode_project(spark: SparkSession, folder: str) -> DataFrame:
    """Language and wiki family of each project code."""
    return ops.decode_project(read_pageviews(spark, folder))


def drop_unnamed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that name a page."""
    return ops.drop_unnamed_pages(read_pageviews(spark, folder))


def case_variant_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Titles split over several case spellings."""
    return ops.case_variant_pages(read_pageviews(spark, folder))


def project_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per project."""
    return ops.project_profile(read_pageviews(spark, folder))


def family_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per wiki family."""
    return ops.family_views(read_pageviews(spark, folder))


def language_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per language and share of all views."""
    return ops.language_views(read_pageviews(spark, folder))


def hourly_project_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views and rows per project and hour."""
    return ops.hourly_project_views(read_pageviews(spark, folder))


def top_pages_each_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten most viewed English pages."""
    return ops.top_pages_each_day(read_pageviews(spark, folder), PROJECT, 10)


def top_pages_per_project(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's five most viewed pages."""
    return ops.top_pages_per_project(read_pageviews(spark, folder), 5)


def trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """English pages that grew most from 2019-12-31 to 2020-01-01."""
    return ops.trending_pages(read_pageviews(spark, folder), "2020-01-01", PROJECT, 20, 100)


def peak_hour_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's busiest hour."""
    return ops.peak_hour_per_page(read_pageviews(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's average views by hour of day."""
    return ops.hour_of_day_profile(read_pageviews(spark, folder))


def shared_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty titles used by the most projects."""
    return ops.shared_titles(read_pageviews(spark, folder), 50)


def null_audit_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Damaged rows per loaded hour."""
    return audit.null_audit_by_hour(read_pageviews(spark, folder))


def duplicate_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Hours loaded more than once."""
    return audit.duplicate_load_audit(read_pageviews(spark, folder))


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the table's span with no rows."""
    return audit.missing_hours(read_pageviews(spark, folder))


def approx_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct pages per project."""
    return sketches.approx_distinct_pages(read_pageviews(spark, folder))


def approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with at least 0.1% of all views."""
    return sketches.approx_top_pages(read_pageviews(spark, folder), 0.001)


def project_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded and missing hours per project and day."""
    return ops.project_day_completeness(read_pageviews(spark, folder))


def hourly_share_shift(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty largest hour-to-hour moves of an English page's share of its project's views."""
    return ops.hourly_share_shift(read_pageviews(spark, folder), PROJECT, 50)


def title_form_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Titles split over encodings, Unicode forms or case."""
    return titles.title_form_variants(read_pageviews(spark, folder))


def page_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: observed hours against the hours loaded within its span."""
    return audit.page_series_gaps(read_pageviews(spark, folder))


def project_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty largest day-to-day moves in the projects' ranking by views."""
    return ops.project_rank_changes(read_pageviews(spark, folder), 50)


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's average views by day of week."""
    return ops.weekday_profile(read_pageviews(spark, folder))


def _section(ranking: DataFrame, section: str, label: Column, value: str) -> DataFrame:
    return ranking.select(F.lit(section).alias("section"), "position", label.alias("label"), F.col(value).alias("value"))


def explore_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration session as one long table: section, position, label, value.

    Sections: every project by rows, the English row count, its rows without
    counts, the rows of the looked-up page, and the hourly, daily and total
    rankings. The table is read three times: for all counts per project,
    for the hourly ranking, and for the views per page and day, from which both
    other rankings follow. Counts of a project without rows are absent.
    """
    pv = read_pageviews(spark, folder)
    counted = F.col("n_views").isNotNull()
    sizes = pv.groupBy("project_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(~counted).alias("uncounted"),
        F.count_if(counted & (F.lower("page_name") == PAGE)).alias("page_rows"),
    )
    ranked = number_rows(sizes, desc("count") + asc("project_name"))
    one = F.lit(1).cast("bigint")
    entry = lambda section, position, label, value: F.struct(
        F.lit(section).alias("section"), position.alias("position"), label.alias("label"), value.alias("value")
    )
    of_all = F.array(entry("projects", F.col("position"), F.col("project_name"), F.col("count")))
    of_one = F.array(
        entry("english_rows", one, F.lit(PROJECT), F.col("count")),
        entry("null_views", one, F.lit(PROJECT), F.col("uncounted")),
        entry("page_lookup", one, F.lit(PAGE), F.col("page_rows")),
    )
    counts = ranked.select(F.inline(F.when(F.col("project_name") == PROJECT, F.concat(of_all, of_one)).otherwise(of_all)))

    daily = ops.daily_views(pv, PROJECT)
    top_daily = top_k(daily, desc("daily_views") + asc("page_name", "month", "day"), 10)
    total = daily.groupBy("page_name").agg(F.sum("daily_views").alias("all_views"))
    top_total = top_k(total, desc("all_views") + asc("page_name"), 30)
    hour_label = F.concat_ws(" ", "page_name", "year", "month", "day", "hour")
    day_label = F.concat_ws(" ", "page_name", "month", "day")
    return (
        counts.unionByName(_section(ops.top_hourly(pv, PROJECT, 10), "top_hourly", hour_label, "n_views"))
        .unionByName(_section(top_daily, "top_daily", day_label, "daily_views"))
        .unionByName(_section(top_total, "top_total", F.col("page_name"), "all_views"))
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL


_EN = "project_name = 'en'"
_NN = f"{_EN} AND n_views IS NOT NULL"
_ROW_COLS = "page_name, n_views, n_bytes, year, month, day, hour"
_ROW_ORDER = "page_name ASC NULLS LAST, n_bytes ASC NULLS LAST, year ASC NULLS LAST, month ASC NULLS LAST, day ASC NULLS LAST, hour ASC NULLS LAST"

DISTINCT_PROJECTS_SQL = "SELECT DISTINCT project_name FROM pageviews"
PROJECT_ROW_COUNTS_SQL = "SELECT project_name, COUNT(*) AS count FROM pageviews GROUP BY project_name"
RANK_PROJECTS_SQL = """
SELECT project_name, COUNT(*) AS count,
       ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, project_name ASC NULLS LAST) AS position
FROM pageviews GROUP BY project_name"""
SEARCH_PROJECTS_SQL = "SELECT DISTINCT project_name FROM pageviews WHERE contains(project_name, 'en')"
FILTER_PROJECT_SQL = f"SELECT {_ROW_COLS} FROM pageviews WHERE {_EN}"
NULL_VIEWS_SQL = f"SELECT {_ROW_COLS} FROM pageviews WHERE {_EN} AND n_views IS NULL"
NON_NULL_VIEWS_SQL = f"SELECT {_ROW_COLS} FROM pageviews WHERE {_NN}"
TOP_HOURLY_RAW_SQL = f"""
SELECT {_ROW_COLS}, ROW_NUMBER() OVER (ORDER BY n_views DESC NULLS LAST, {_ROW_ORDER}) AS position
FROM pageviews WHERE {_EN} QUALIFY position <= 10"""
TOP_HOURLY_SQL = f"""
SELECT {_ROW_COLS}, ROW_NUMBER() OVER (ORDER BY n_views DESC NULLS LAST, {_ROW_ORDER}) AS position
FROM pageviews WHERE {_NN} QUALIFY position <= 10"""
PAGE_LOOKUP_SQL = f"SELECT {_ROW_COLS} FROM pageviews WHERE {_NN} AND lower(page_name) = 'main_page'"
SORT_DAY_HOUR_SQL = f"""
SELECT {_ROW_COLS}, ROW_NUMBER() OVER (ORDER BY day ASC NULLS LAST, hour ASC NULLS LAST,
  page_name ASC NULLS LAST, n_views ASC NULLS LAST, n_bytes ASC NULLS LAST, year ASC NULLS LAST,
  month ASC NULLS LAST) AS position
FROM pageviews WHERE {_NN} AND lower(page_name) = 'main_page'"""
PAGE_TIMELINE_SQL = f"""
SELECT time, n_views, ROW_NUMBER() OVER (ORDER BY time ASC NULLS LAST, n_views ASC NULLS LAST) AS position
FROM (SELECT {_sql.hour_ts()} AS time, n_views FROM pageviews
      WHERE {_NN} AND lower(page_name) = 'main_page')"""
DAILY_VIEWS_SQL = f"""
SELECT page_name, month, day, CAST(SUM(n_views) AS BIGINT) AS daily_views
FROM pageviews WHERE {_NN} GROUP BY page_name, month, day"""
TOP_DAILY_PAGES_SQL = f"""
SELECT page_name, month, day, daily_views,
  ROW_NUMBER() OVER (ORDER BY daily_views DESC, page_name ASC NULLS LAST, month ASC NULLS LAST,
                     day ASC NULLS LAST) AS position
FROM ({DAILY_VIEWS_SQL}) QUALIFY position <= 10"""
TOTAL_VIEWS_SQL = f"""
SELECT page_name, CAST(SUM(n_views) AS BIGINT) AS all_views FROM pageviews WHERE {_NN} GROUP BY page_name"""
TOP_TOTAL_PAGES_SQL = f"""
SELECT page_name, all_views,
  ROW_NUMBER() OVER (ORDER BY all_views DESC, page_name ASC NULLS LAST) AS position
FROM ({TOTAL_VIEWS_SQL}) QUALIFY position <= 30"""
DECODE_PROJECT_SQL = f"""
SELECT project_name, {_sql.LANGUAGE} AS language, {_sql.FAMILY} AS family
FROM (SELECT DISTINCT project_name FROM pageviews WHERE project_name IS NOT NULL)"""
DROP_UNNAMED_PAGES_SQL = "SELECT * FROM pageviews WHERE page_name <> ''"
CASE_VARIANT_PAGES_SQL = """
SELECT lower(page_name) AS lower_name, list_sort(list_distinct(list(page_name))) AS spellings,
  COUNT(*) AS rows, CAST(COALESCE(SUM(n_views), 0) AS BIGINT) AS total_views
FROM pageviews WHERE page_name IS NOT NULL GROUP BY lower(page_name)
HAVING COUNT(DISTINCT page_name) >= 2"""
PROJECT_PROFILE_SQL = """
SELECT project_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE n_views IS NULL) AS null_views,
  COUNT(*) FILTER (WHERE page_name IS NULL OR page_name = '') AS unnamed,
  COUNT(DISTINCT NULLIF(page_name, '')) AS distinct_pages,
  CAST(COALESCE(SUM(n_views), 0) AS BIGINT) AS total_views
FROM pageviews GROUP BY project_name"""
FAMILY_VIEWS_SQL = f"""
SELECT {_sql.FAMILY} AS family, COUNT(DISTINCT project_name) AS projects, COUNT(*) AS rows,
  CAST(COALESCE(SUM(n_views), 0) AS BIGINT) AS total_views
FROM pageviews WHERE project_name IS NOT NULL GROUP BY 1"""
LANGUAGE_VIEWS_SQL = f"""
SELECT language, total_views, total_views / SUM(total_views) OVER () AS share
FROM (SELECT {_sql.LANGUAGE} AS language, CAST(SUM(n_views) AS BIGINT) AS total_views
      FROM pageviews WHERE project_name IS NOT NULL AND n_views IS NOT NULL GROUP BY 1)"""
HOURLY_PROJECT_VIEWS_SQL = f"""
SELECT project_name, ts, COUNT(*) AS rows, CAST(COALESCE(SUM(n_views), 0) AS BIGINT) AS total_views
FROM ({_sql.POINTS}) WHERE ts IS NOT NULL GROUP BY project_name, ts"""
TOP_PAGES_EACH_DAY_SQL = f"""
SELECT date, ROW_NUMBER() OVER (PARTITION BY date ORDER BY daily_views DESC, page_name ASC NULLS LAST) AS rank,
  page_name, daily_views
FROM (SELECT CAST(ts AS DATE) AS date, page_name, CAST(SUM(n_views) AS BIGINT) AS daily_views
      FROM ({_sql.VALID_POINTS}) WHERE {_EN} GROUP BY 1, 2)
QUALIFY rank <= 10"""
TOP_PAGES_PER_PROJECT_SQL = """
SELECT project_name, ROW_NUMBER() OVER (PARTITION BY project_name ORDER BY all_views DESC,
  page_name ASC NULLS LAST) AS rank, page_name, all_views
FROM (SELECT project_name, page_name, CAST(SUM(n_views) AS BIGINT) AS all_views
      FROM pageviews WHERE n_views IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 5"""
TRENDING_PAGES_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY growth DESC, views_day DESC, page_name ASC NULLS LAST) AS rank,
  page_name, views_prev, views_day, growth
FROM (SELECT page_name, views_prev, views_day, views_day / views_prev AS growth
      FROM (SELECT page_name,
              CAST(SUM(n_views) FILTER (WHERE CAST(ts AS DATE) = DATE '2019-12-31') AS BIGINT) AS views_prev,
              CAST(SUM(n_views) FILTER (WHERE CAST(ts AS DATE) = DATE '2020-01-01') AS BIGINT) AS views_day
            FROM ({_sql.VALID_POINTS}) WHERE {_EN} GROUP BY page_name)
      WHERE views_prev > 0 AND views_day >= 100)
QUALIFY rank <= 20"""
PEAK_HOUR_PER_PAGE_SQL = f"""
SELECT project_name, page_name, min(ts) FILTER (WHERE n_views = peak) AS peak_ts, peak AS peak_views,
  COUNT(*) AS points
FROM (SELECT *, max(n_views) OVER (PARTITION BY project_name, page_name) AS peak FROM ({_sql.VALID_POINTS}))
GROUP BY project_name, page_name, peak"""
HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT project_name, CAST(hour(ts) AS INTEGER) AS hour_of_day, CAST(SUM(n_views) AS BIGINT) AS total_views,
  COUNT(DISTINCT CAST(ts AS DATE)) AS days, SUM(n_views) / COUNT(DISTINCT CAST(ts AS DATE)) AS avg_views
FROM ({_sql.VALID_POINTS}) GROUP BY 1, 2"""
SHARED_TITLES_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY projects DESC, total_views DESC, page_name ASC) AS rank,
  page_name, projects, rows, total_views
FROM (SELECT page_name, COUNT(DISTINCT project_name) AS projects, COUNT(*) AS rows,
        CAST(COALESCE(SUM(n_views), 0) AS BIGINT) AS total_views
      FROM pageviews WHERE page_name IS NOT NULL GROUP BY page_name)
QUALIFY rank <= 50"""
NULL_AUDIT_BY_HOUR_SQL = """
SELECT year, month, day, hour, COUNT(*) AS rows, COUNT(*) FILTER (WHERE n_views IS NULL) AS null_views,
  COUNT(*) FILTER (WHERE n_bytes IS NULL) AS null_bytes,
  COUNT(*) FILTER (WHERE page_name IS NULL OR page_name = '') AS unnamed
FROM pageviews GROUP BY year, month, day, hour"""
DUPLICATE_LOAD_AUDIT_SQL = """
SELECT year, month, day, hour, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
  CAST(SUM(c) - COUNT(*) AS BIGINT) AS repeated_rows
FROM (SELECT project_name, page_name, n_views, n_bytes, year, month, day, hour, COUNT(*) AS c
      FROM pageviews GROUP BY ALL)
GROUP BY year, month, day, hour HAVING SUM(c) > COUNT(*)"""
MISSING_HOURS_SQL = f"""
WITH h AS (SELECT DISTINCT ts FROM ({_sql.POINTS}) WHERE ts IS NOT NULL)
SELECT CAST(s.ts AS TIMESTAMP) AS ts
FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM h) s
WHERE s.ts NOT IN (SELECT ts FROM h)"""
APPROX_TOP_PAGES_SQL = """
SELECT page_name, CAST(SUM(n_views) AS BIGINT) AS est_views FROM pageviews WHERE n_views IS NOT NULL
GROUP BY page_name
HAVING SUM(n_views) >= 0.001 * (SELECT SUM(n_views) FROM pageviews WHERE n_views IS NOT NULL)"""
PROJECT_DAY_COMPLETENESS_SQL = f"""
SELECT project_name, CAST(ts AS DATE) AS date, COUNT(*) AS hours, 24 - COUNT(*) AS missing,
  CAST(SUM(rows) AS BIGINT) AS rows
FROM (SELECT project_name, ts, COUNT(*) AS rows FROM ({_sql.POINTS}) WHERE ts IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2"""
HOURLY_SHARE_SHIFT_SQL = f"""
WITH r AS (SELECT * FROM ({_sql.VALID_POINTS}) WHERE {_EN}),
p AS (SELECT page_name, ts, SUM(n_views) AS views FROM r GROUP BY 1, 2),
h AS (SELECT ts, SUM(n_views) AS project_views FROM r GROUP BY 1),
s AS (SELECT p.page_name, p.ts, p.views / h.project_views AS share FROM p JOIN h USING (ts)),
l AS (SELECT page_name, ts, lag(ts) OVER w AS prev_ts, lag(share) OVER w AS share_prev, share
      FROM s WINDOW w AS (PARTITION BY page_name ORDER BY ts))
SELECT ROW_NUMBER() OVER (ORDER BY abs(share - share_prev) DESC, page_name ASC NULLS LAST, ts ASC) AS rank,
  page_name, ts, share_prev, share, share - share_prev AS shift
FROM l WHERE prev_ts = ts - INTERVAL 1 HOUR
QUALIFY rank <= 50"""
PAGE_SERIES_GAPS_SQL = f"""
WITH p AS (SELECT DISTINCT page_name, ts FROM ({_sql.VALID_POINTS})),
s AS (SELECT page_name, min(ts) AS first_ts, max(ts) AS last_ts, COUNT(*) AS observed_hours FROM p GROUP BY 1),
h AS (SELECT DISTINCT ts FROM ({_sql.POINTS}) WHERE ts IS NOT NULL)
SELECT page_name, first_ts, last_ts, observed_hours,
  (SELECT COUNT(*) FROM h WHERE h.ts BETWEEN s.first_ts AND s.last_ts) AS loaded_hours,
  (SELECT COUNT(*) FROM h WHERE h.ts BETWEEN s.first_ts AND s.last_ts) - observed_hours AS dip_hours
FROM s"""
PROJECT_RANK_CHANGES_SQL = f"""
WITH d AS (SELECT CAST(ts AS DATE) AS date, project_name, SUM(n_views) AS views
           FROM ({_sql.VALID_POINTS}) WHERE project_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY views DESC, project_name ASC) AS day_rank FROM d),
l AS (SELECT project_name, date, lag(date) OVER w AS prev_date, lag(day_rank) OVER w AS prev_rank, day_rank
      FROM r WINDOW w AS (PARTITION BY project_name ORDER BY date))
SELECT ROW_NUMBER() OVER (ORDER BY abs(prev_rank - day_rank) DESC, project_name ASC, date ASC) AS rank,
  project_name, date, prev_rank, day_rank, prev_rank - day_rank AS change
FROM l WHERE prev_date = date - INTERVAL 1 DAY
QUALIFY rank <= 50"""
WEEKDAY_PROFILE_SQL = f"""
SELECT project_name, CAST(isodow(date) AS INTEGER) AS weekday, CAST(SUM(views) AS BIGINT) AS total_views,
  COUNT(*) AS days, SUM(views) / COUNT(*) AS avg_views
FROM (SELECT project_name, CAST(ts AS DATE) AS date, SUM(n_views) AS views FROM ({_sql.VALID_POINTS}) GROUP BY 1, 2)
GROUP BY 1, 2"""
