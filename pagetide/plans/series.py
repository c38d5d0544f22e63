"""Time-series and outlier jobs over ``<folder>/pageviews.parquet``, Tukey's ``k = 1.5``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.time import row_timestamp
from pagetide.operators import series as ops
from pagetide.operators import shifts, sketches, surges
from pagetide.operators.fences import PageFences
from pagetide.plans import _sql
from pagetide.schema import TIME_PARTS
from pagetide.session import fresh_dir, fresh_name
from pagetide.sources.tables import ensure_database, read_dump_lines, read_pageviews

K = 1.5


def _points(spark: SparkSession, folder: str, keys=ops.PAGE) -> DataFrame:
    return ops.valid_points(read_pageviews(spark, folder), keys)


def keyed_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row as (page_name, ts, n_views)."""
    return ops.keyed_points(read_pageviews(spark, folder))


def valid_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points with a valid hour and a count."""
    return _points(spark, folder)


def page_series(spark: SparkSession, folder: str) -> DataFrame:
    """One time-sorted series per page name."""
    return ops.page_series(_points(spark, folder))


def page_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of each page's hourly counts."""
    return ops.page_quartiles(_points(spark, folder))


def tukey_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey's fences per page."""
    return ops.tukey_fences(_points(spark, folder), K)


def filter_outside_range(spark: SparkSession, folder: str) -> DataFrame:
    """Points with a count below 2 or above 100,000."""
    return ops.filter_outside_range(_points(spark, folder), 2, 100_000)


def tukey_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Points outside their page's fences."""
    return ops.tukey_outliers(_points(spark, folder), K)


def outlier_series(spark: SparkSession, folder: str) -> DataFrame:
    """The outlier job: each page's outlying hours, written as a table and read back."""
    result = ops.outlier_series(_points(spark, folder), K)
    db = fresh_name("pagetide_outliers")
    ensure_database(spark, db, fresh_dir(spark, "outliers"))
    result.write.format("parquet").saveAsTable(f"{db}.outlier_series")
    return spark.table(f"{db}.outlier_series")


def project_page_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers with each (project, page) its own series."""
    return ops.project_page_outliers(_points(spark, folder, ("project_name", "page_name")), K)


def daily_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Days outside the fences of the page's daily totals."""
    return ops.daily_outliers(_points(spark, folder), K)


def outlier_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pages spiking or dipping per hour."""
    return ops.outlier_counts_by_hour(_points(spark, folder), K)


def outlier_pages_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty pages with the most outlying hours."""
    return ops.outlier_pages_ranked(_points(spark, folder), K, 50)


def outlier_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive outlying hours per page."""
    return ops.outlier_bursts(_points(spark, folder), K)


def approx_page_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles per page."""
    return sketches.approx_page_quartiles(_points(spark, folder))


def approx_tukey_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers against approximate fences."""
    return sketches.approx_tukey_outliers(_points(spark, folder), K)


def refresh_page_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Fences of each page from sketches of the loaded hours, refreshed with the delivered dump files."""
    fences = PageFences(spark, f"{fresh_name('pagetide_fences')}.pages")
    loaded = read_pageviews(spark, folder)
    fences.replace_hours(ops.valid_points(loaded), loaded.select(*TIME_PARTS).distinct().select(row_timestamp().alias("ts")))
    fences.refresh(read_dump_lines(spark, folder))
    return fences.read(K)


def page_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each page's usual readership changed for a day or longer, from what level to what."""
    return shifts.page_level_shifts(read_pageviews(spark, folder))


def surge_events(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of all wikis that surge in the same hours, by event."""
    return surges.surge_events(read_pageviews(spark, folder))


# ---------------------------------------------------------------- the same results in DuckDB SQL

_VALID = f"SELECT page_name, ts, n_views FROM ({_sql.VALID_POINTS})"

KEYED_POINTS_SQL = f"SELECT page_name, {_sql.hour_ts()} AS ts, n_views FROM pageviews"
VALID_POINTS_SQL = _VALID
PAGE_QUARTILES_SQL = f"SELECT page_name, q1, q3 FROM ({_sql.fences(_VALID)})"
TUKEY_FENCES_SQL = _sql.fences(_VALID)
FILTER_OUTSIDE_RANGE_SQL = f"SELECT * FROM ({_VALID}) WHERE n_views < 2 OR n_views > 100000"
TUKEY_OUTLIERS_SQL = f"SELECT page_name, ts, n_views FROM ({_sql.outliers(_VALID, ['page_name'])})"
PROJECT_PAGE_OUTLIERS_SQL = f"""
SELECT project_name, page_name, ts, n_views FROM ({_sql.outliers(
    f"SELECT project_name, page_name, ts, n_views FROM ({_sql.VALID_POINTS})", ['project_name', 'page_name'])})"""
_DAYS = f"""SELECT page_name, CAST(ts AS DATE) AS date, CAST(SUM(n_views) AS BIGINT) AS daily_views
  FROM ({_VALID}) GROUP BY 1, 2"""
DAILY_OUTLIERS_SQL = f"SELECT page_name, date, daily_views FROM ({_sql.outliers(_DAYS, ['page_name'], 'daily_views')})"
OUTLIER_COUNTS_BY_HOUR_SQL = f"""
SELECT ts, COUNT(*) FILTER (WHERE n_views > hi) AS high, COUNT(*) FILTER (WHERE n_views < lo) AS low,
  COUNT(DISTINCT COALESCE(page_name, chr(0) || 'null')) AS pages
FROM ({_sql.outliers(_VALID, ['page_name'])}) GROUP BY ts"""
OUTLIER_PAGES_RANKED_SQL = f"""
WITH f AS ({_sql.fences(_VALID)}),
c AS (SELECT p.page_name, COUNT(*) FILTER (WHERE p.n_views < f.lo OR p.n_views > f.hi) AS outliers,
        COUNT(*) AS points
      FROM ({_VALID}) p JOIN f ON p.page_name IS NOT DISTINCT FROM f.page_name GROUP BY p.page_name)
SELECT ROW_NUMBER() OVER (ORDER BY outliers DESC, points ASC, page_name ASC NULLS LAST) AS rank,
  page_name, outliers, points
FROM c WHERE outliers > 0 QUALIFY rank <= 50"""
OUTLIER_BURSTS_SQL = f"""
WITH o AS (SELECT page_name, ts, max(n_views) AS peak FROM ({_sql.outliers(_VALID, ['page_name'])}) GROUP BY 1, 2),
r AS (SELECT *, ts - to_hours(ROW_NUMBER() OVER (PARTITION BY page_name ORDER BY ts)) AS run FROM o)
SELECT page_name, min(ts) AS start_ts, max(ts) AS end_ts, COUNT(*) AS hours, max(peak) AS peak_views
FROM r GROUP BY page_name, run"""
