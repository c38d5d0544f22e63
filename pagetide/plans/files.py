"""Jobs over delivered dump lines (``dump_lines``) and fetched index pages (``dump_index``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import files as ops
from pagetide.plans import _sql
from pagetide.sources import dumps, index
from pagetide.sources.tables import read_dump_index, read_dump_lines, read_pageviews

DAY = "20200108"
INDEX_TOKEN = "pageviews-20200101"


def parse_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty line parsed into the four dump fields."""
    return dumps.parse_dump_lines(read_dump_lines(spark, folder))


def file_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's name sliced into time strings."""
    return ops.file_time_parts_of(read_dump_lines(spark, folder))


def file_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's hour, when its name is a valid hourly dump name."""
    return ops.file_timestamp_of(read_dump_lines(spark, folder))


def source_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's base name and stem."""
    return ops.source_file_names(read_dump_lines(spark, folder))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per delivered file."""
    return ops.file_inventory(read_dump_lines(spark, folder))


def late_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Files that arrived more than two hours after their hour ended."""
    return ops.late_file_audit(read_dump_lines(spark, folder), 120)


def scan_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the 2020-01-08 hourly files."""
    return dumps.scan_day(read_dump_lines(spark, folder), DAY)


def reissue_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Page counts that re-delivered hours change, add or remove."""
    return ops.reissue_diff(read_dump_lines(spark, folder), read_pageviews(spark, folder))


def redelivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Files and arrival spread per delivered dump hour."""
    return ops.redelivery_lag(read_dump_lines(spark, folder))


def late_hour_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Per re-delivered hour and project, how the delivery changes rows and views."""
    return ops.late_hour_corrections(read_dump_lines(spark, folder), read_pageviews(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links to the 2020-01-01 hourly dumps on the index pages."""
    return index.extract_links(read_dump_index(spark, folder), INDEX_TOKEN)


def index_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly dumps listed and missing per day of the index pages."""
    return ops.index_day_coverage(read_dump_index(spark, folder))


def unloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed 2020-01-08 dump files whose hour is not loaded yet."""
    return ops.unloaded_files(read_dump_index(spark, folder), read_pageviews(spark, folder), DAY)


# ---------------------------------------------------------------- the same results in DuckDB SQL

_PATHS = f"SELECT DISTINCT path FROM dump_lines"

PARSE_DUMP_LINES_SQL = f"SELECT path, line_no, {_sql.FIELDS} FROM ({_sql.SPLIT_LINES})"
FILE_TIME_PARTS_SQL = f"""
SELECT path, file_name, {", ".join(f"{_sql.name_part('file_name', i)} AS {p}" for i, p in enumerate(["year", "month", "day", "hour"], 1))}
FROM (SELECT path, {_sql.BASE_NAME} AS file_name FROM ({_PATHS}))"""
FILE_TIMESTAMP_SQL = f"SELECT path, {_sql.FILE_TS} AS ts FROM ({_PATHS})"
SOURCE_FILE_NAMES_SQL = f"SELECT path, {_sql.BASE_NAME} AS file_name, {_sql.STEM} AS stem FROM ({_PATHS})"
FILE_INVENTORY_SQL = f"""
WITH files AS (SELECT path, max(modified) AS modified FROM dump_lines GROUP BY path),
l AS (SELECT path, {_sql.LINE_PROBLEM} AS problem, {_sql.strict_long('f[3]')} AS views FROM ({_sql.SPLIT_LINES}))
SELECT files.path, {_sql.BASE_NAME.replace("path", "files.path")} AS file_name,
  {_sql.FILE_TS.replace("(path", "(files.path")} AS hour_ts, files.modified,
  COUNT(l.path) AS lines, COUNT(l.problem) AS bad_lines,
  CAST(SUM(l.views) FILTER (WHERE l.problem IS NULL) AS BIGINT) AS total_views
FROM files LEFT JOIN l ON files.path = l.path GROUP BY files.path, files.modified"""
LATE_FILE_AUDIT_SQL = f"""
SELECT path, ts, modified,
  CAST(floor((epoch_us(modified) - epoch_us(ts) - 3600000000) / 60000000) AS BIGINT) AS late_minutes
FROM (SELECT path, max(modified) AS modified, {_sql.FILE_TS} AS ts FROM dump_lines GROUP BY path)
WHERE ts IS NOT NULL AND epoch_us(modified) - epoch_us(ts) - 3600000000 > CAST(120 AS BIGINT) * 60000000"""
SCAN_DAY_SQL = f"""
SELECT {_sql.FIELDS}, {_sql.TIME_FROM_NAME}
FROM ({_sql.SPLIT_LINES}) WHERE file_name LIKE 'pageviews-20200108-%.gz'"""
REISSUE_DIFF_SQL = f"""
WITH b AS (SELECT * FROM ({_sql.DUMP_ROWS}) WHERE year IS NOT NULL),
h AS (SELECT DISTINCT year, month, day, hour FROM b
      INTERSECT SELECT DISTINCT year, month, day, hour FROM pageviews),
n AS (SELECT year, month, day, hour, project_name, page_name, CAST(COALESCE(SUM(n_views), 0) AS BIGINT) AS v
      FROM b SEMI JOIN h USING (year, month, day, hour) GROUP BY ALL),
o AS (SELECT year, month, day, hour, project_name, page_name, CAST(COALESCE(SUM(n_views), 0) AS BIGINT) AS v
      FROM pageviews SEMI JOIN h USING (year, month, day, hour) GROUP BY ALL)
SELECT COALESCE(o.year, n.year) AS year, COALESCE(o.month, n.month) AS month,
  COALESCE(o.day, n.day) AS day, COALESCE(o.hour, n.hour) AS hour,
  CASE WHEN o.year IS NOT NULL THEN o.project_name ELSE n.project_name END AS project_name,
  CASE WHEN o.year IS NOT NULL THEN o.page_name ELSE n.page_name END AS page_name,
  o.v AS old_views, n.v AS new_views
FROM o FULL JOIN n ON o.year = n.year AND o.month = n.month AND o.day = n.day AND o.hour = n.hour
  AND o.project_name IS NOT DISTINCT FROM n.project_name AND o.page_name IS NOT DISTINCT FROM n.page_name
WHERE o.v IS DISTINCT FROM n.v"""
EXTRACT_LINKS_SQL = f"SELECT url, url || href AS link FROM ({_sql.LINKS}) WHERE contains(href, 'pageviews-20200101')"
INDEX_DAY_COVERAGE_SQL = f"""
SELECT CAST(ts AS DATE) AS date, COUNT(*) AS links, COUNT(DISTINCT ts) AS hours, 24 - COUNT(DISTINCT ts) AS missing
FROM (SELECT {_sql.hour_ts(*(_sql.name_part("regexp_extract(href, '[^/]*$')", i, r"^pageviews-(\d{4})(\d{2})(\d{2})-(\d{2})0000\.gz$") for i in range(1, 5)))} AS ts
      FROM ({_sql.LINKS}))
WHERE ts IS NOT NULL GROUP BY 1"""
UNLOADED_FILES_SQL = f"""
SELECT DISTINCT link, file_name, year, month, day, hour
FROM (SELECT * FROM (SELECT url || href AS link, file_name,
        {", ".join(f"{_sql.name_part('file_name', i)} AS {p}" for i, p in enumerate(["year", "month", "day", "hour"], 1))}
      FROM (SELECT url, href, regexp_extract(href, '[^/]*$') AS file_name FROM ({_sql.LINKS})
            WHERE contains(href, 'pageviews-20200108')))
      WHERE year IS NOT NULL)
ANTI JOIN (SELECT DISTINCT year, month, day, hour FROM pageviews) USING (year, month, day, hour)"""
LATE_HOUR_CORRECTIONS_SQL = f"""
WITH b AS (SELECT * FROM ({_sql.DUMP_ROWS}) WHERE year IS NOT NULL),
h AS (SELECT DISTINCT year, month, day, hour FROM b
      INTERSECT SELECT DISTINCT year, month, day, hour FROM pageviews),
n AS (SELECT year, month, day, hour, project_name, COUNT(*) AS r, CAST(COALESCE(SUM(n_views), 0) AS BIGINT) AS v
      FROM b SEMI JOIN h USING (year, month, day, hour) GROUP BY ALL),
o AS (SELECT year, month, day, hour, project_name, COUNT(*) AS r, CAST(COALESCE(SUM(n_views), 0) AS BIGINT) AS v
      FROM pageviews SEMI JOIN h USING (year, month, day, hour) GROUP BY ALL)
SELECT COALESCE(o.year, n.year) AS year, COALESCE(o.month, n.month) AS month,
  COALESCE(o.day, n.day) AS day, COALESCE(o.hour, n.hour) AS hour,
  CASE WHEN o.year IS NOT NULL THEN o.project_name ELSE n.project_name END AS project_name,
  COALESCE(o.r, 0) AS old_rows, COALESCE(n.r, 0) AS new_rows,
  COALESCE(o.v, 0) AS old_views, COALESCE(n.v, 0) AS new_views,
  COALESCE(n.v, 0) - COALESCE(o.v, 0) AS change
FROM o FULL JOIN n ON o.year = n.year AND o.month = n.month AND o.day = n.day AND o.hour = n.hour
  AND o.project_name IS NOT DISTINCT FROM n.project_name"""
REDELIVERY_LAG_SQL = f"""
SELECT ts, COUNT(*) AS files, min(modified) AS first_arrival, max(modified) AS last_arrival,
  CAST(floor((epoch_us(max(modified)) - epoch_us(min(modified))) / 60000000) AS BIGINT) AS spread_minutes
FROM (SELECT path, max(modified) AS modified, {_sql.FILE_TS} AS ts FROM dump_lines
      WHERE path LIKE '%.gz' GROUP BY path)
WHERE ts IS NOT NULL GROUP BY ts"""
