"""Loads into the fact table and its daily summary, and jobs that write tables of their own.

Loads change the table they are given. Batches are written once to a staging
folder below the cluster's shared folder (see ``pagetide.session``) before they
are published: the staged copy cuts the lineage back to the raw lines, and a
retried task rereads it instead of reparsing. Jobs that write new tables do so
in a new database, so reruns never collide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.lines import split_title_fields, strip_cr
from pagetide.functions.names import DUMP_NAME_PATTERN, base_name, file_time_parts
from pagetide.functions.time import hour_timestamp, row_timestamp
from pagetide.operators import audit, files
from pagetide.operators import explore as explore_ops
from pagetide.operators.briefing import daily_briefing
from pagetide.plans import _sql
from pagetide.schema import FACT_COLUMNS, TIME_PARTS
from pagetide.session import fresh_dir, fresh_name
from pagetide.sources.dumps import (
    add_file_time,
    dump_rows,
    landed_paths,
    read_landing_lines,
    require_valid_names,
    scan_day_files,
    scan_delimited,
)
from pagetide.sources.export import write_hourly_dumps
from pagetide.sources.index import index_links
from pagetide.sources.tables import (
    FactTable,
    create_or_append,
    dynamic_partition_overwrite,
    ensure_database,
    read_dump_lines,
    read_pageviews,
    scan_table,
)


def _stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back."""
    spark = df.sparkSession
    where = fresh_dir(spark, purpose)
    df.write.parquet(where)
    return spark.read.parquet(where)


def _work_database(spark: SparkSession, purpose: str) -> str:
    db = fresh_name(f"pagetide_{purpose}")
    ensure_database(spark, db, fresh_dir(spark, purpose))
    return db


# ---------------------------------------------------------------- library operations


def load_dumps(lines: DataFrame, fact: FactTable) -> DataFrame:
    """Append the rows of delivered ``.gz`` dump files to the fact table, no de-duplication.

    A ``.gz`` file with an invalid name refuses the whole load before anything
    is written. Returns the appended rows.
    """
    require_valid_names(lines)
    staged = _stage(dump_rows(lines), "load")
    fact.append(staged)
    return staged


def replace_delivered_hours(lines: DataFrame, fact: FactTable) -> DataFrame:
    """Make each delivered hour's rows the batch's rows of that hour, each distinct row once.

    Only the delivered hours' partitions are rewritten; rerunning the same
    load gives the same table. Returns the staged batch.
    """
    require_valid_names(lines)
    staged = _stage(dump_rows(lines).distinct(), "replace")
    fact.replace_hours(staged)
    return staged


def load_listed_day(index: DataFrame, root: str, day: str, fact: FactTable) -> DataFrame:
    """Append the day's dump files that index pages announce and that have landed below ``root``.

    ``day`` is YYYYMMDD. Every landed copy of an announced name is loaded once, however often it is announced. Only these
    files are opened, and read with the declared schema; their paths, bounded by one day's deliveries, pass
    through the driver. A name that is no dump name refuses the whole load. Returns the appended rows with ``damaged``: the
    line as delivered where it does not fit the schema.
    """
    spark = fact.spark
    announced = index_links(index).where(F.col("href").contains(f"pageviews-{day}")).select(base_name("href").alias("name"))
    landed = landed_paths(spark, root, f"*pageviews-{day}*").withColumn("name", base_name("path"))
    files = landed.join(announced, "name", "left_semi").select("path", F.col("name").rlike(DUMP_NAME_PATTERN).alias("valid")).collect()
    if bad := [f.path for f in files if not f.valid]:
        raise ValueError(f"not hourly dump names, load refused: {bad[:5]}")
    rows = add_file_time(scan_delimited(spark, [f.path for f in files]))
    staged = _stage(rows.select(*FACT_COLUMNS, "damaged"), "day")
    fact.append(staged)
    return staged


def brief_day(root: str, day: dt.date, fact: FactTable, k: int = 10) -> DataFrame:
    """The daily run: append the day's dump files below ``root`` to the fact table, then report each project's top pages from it.

    The database and the table are created on the first day. Files are loaded under the day's name, so a run that is
    started again replaces what it loaded before instead of doubling it.
    """
    stamp = day.strftime("%Y%m%d")
    fact.append_once(_stage(scan_day_files(fact.spark, root, stamp), "day"), f"day-{stamp}")
    return daily_briefing(scan_table(fact.spark, fact.name), day, k)


def keep_rows_once(fact: FactTable) -> None:
    """Rewrite the fact table with rows that repeated loads left, equal in all columns, kept once."""
    fact.replace_hours(_stage(audit.dedupe_rows(fact.read()), "dedupe"))


def load_split_titles(lines: DataFrame, fact: FactTable, quarantine: str) -> DataFrame:
    """Rejoin titles that lines of ``.gz`` files hold in pieces, and append these rows to the fact table under their file's hour.

    Malformed lines that can't be repaired go to the new table ``quarantine`` with a reason. Returns the repaired rows with
    ``path`` and ``line_no``.
    """
    dumps = lines.where(F.col("path").endswith(".gz")).withColumn("repaired", split_title_fields(strip_cr("line")))
    staged = _stage(dumps.where("repaired IS NOT NULL").select("path", "line_no", "repaired.*"), "titles")
    hours = dict(zip(TIME_PARTS, file_time_parts(base_name("path"))))
    fact.append(staged.withColumns(hours))
    files.quarantine_lines(dumps.where("repaired IS NULL")).write.format("parquet").saveAsTable(quarantine)
    return staged


def daily_summary(pv: DataFrame) -> DataFrame:
    """Views per (project, page, calendar day) over rows with a count and a valid hour."""
    return (
        pv.where(F.col("n_views").isNotNull())
        .withColumn("date", F.to_date(row_timestamp()))
        .where(F.col("date").isNotNull())
        .groupBy("project_name", "page_name", "date")
        .agg(F.sum("n_views").alias("daily_views"))
    )


def create_summary(fact: FactTable, table: str) -> None:
    """Build the daily summary table from scratch, partitioned by date."""
    daily_summary(fact.read()).hint("rebalance", "date").write.format("parquet").partitionBy("date").saveAsTable(table)


def merge_into_summary(staged_batch: DataFrame, fact: FactTable, table: str) -> None:
    """Recompute the summary rows of the days the batch touched; other days stay as they are."""
    spark = fact.spark
    days = (
        staged_batch.select(F.to_date(hour_timestamp(*TIME_PARTS)).alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    # The touched days are bounded by the number of delivered files.
    touched = [r.date for r in days.collect()]
    if not touched:
        return
    rows = fact.read().where(F.to_date(row_timestamp()).isin(touched))
    fresh = _stage(daily_summary(rows), "summary")
    present = {r.date for r in fresh.select("date").distinct().collect()}
    for d in touched:
        if d not in present:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (date = DATE'{d.isoformat()}')")
    with dynamic_partition_overwrite(spark):
        fresh.select(*spark.table(table).columns).hint("rebalance", "date").write.insertInto(table, overwrite=True)


# ---------------------------------------------------------------- jobs


def create_or_append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table twice to a new named table: create, then append."""
    db = fresh_name("pagetide_tables")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{fresh_dir(spark, 'tables')}'")
    table = f"{db}.pageviews"
    pv = read_pageviews(spark, folder)
    create_or_append(pv, table)
    create_or_append(pv, table)
    return spark.table(table)


def sample_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all rows of about a tenth of the page names as a table of its own."""
    db = _work_database(spark, "sample")
    explore_ops.sample_pages(read_pageviews(spark, folder), 0.1).write.format("parquet").saveAsTable(
        f"{db}.sample"
    )
    return spark.table(f"{db}.sample")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed lines with a reason and load the well-formed ones; returns the quarantine."""
    db = _work_database(spark, "quarantine")
    lines = read_dump_lines(spark, folder)
    files.quarantine_lines(lines).write.format("parquet").saveAsTable(f"{db}.quarantine")
    fact = FactTable(spark, f"{db}.pageviews").create()
    fact.append(files.well_formed_rows(lines))
    return spark.table(f"{db}.quarantine")


def repair_split_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines whose titles hold spaces, repaired and loaded into a new fact table."""
    db = _work_database(spark, "titles")
    return load_split_titles(read_dump_lines(spark, folder), FactTable(spark, f"{db}.pageviews"), f"{db}.quarantine")


def export_hourly_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table as clean hourly dump files in a new folder; returns the lines written."""
    root = fresh_dir(spark, "export")
    write_hourly_dumps(read_pageviews(spark, folder), root)
    return read_landing_lines(spark, root).select(base_name("path").alias("file"), "line_no", "line")


# ---------------------------------------------------------------- the same results in DuckDB SQL

CREATE_OR_APPEND_TABLE_SQL = "SELECT * FROM pageviews UNION ALL SELECT * FROM pageviews"
QUARANTINE_BAD_LINES_SQL = f"""
SELECT path, line_no, line, {_sql.LINE_PROBLEM} AS reason
FROM ({_sql.SPLIT_LINES}) WHERE path LIKE '%.gz' AND {_sql.LINE_PROBLEM} IS NOT NULL"""
REPAIR_SPLIT_TITLES_SQL = f"""
SELECT path, line_no, f[1] AS project_name, array_to_string(f[2:-3], '_') AS page_name,
  {_sql.strict_long('f[-2]')} AS n_views, {_sql.strict_long('f[-1]')} AS n_bytes
FROM ({_sql.SPLIT_LINES}) WHERE path LIKE '%.gz' AND len(f) > 4 AND NOT list_contains(f, '')
  AND {_sql.strict_long('f[-2]')} IS NOT NULL AND {_sql.strict_long('f[-1]')} IS NOT NULL"""
EXPORT_HOURLY_DUMPS_SQL = f"""
WITH h AS (SELECT project_name, page_name, ts, SUM(n_views) AS views FROM (SELECT DISTINCT * FROM ({_sql.VALID_POINTS}))
  WHERE project_name <> '' AND page_name <> '' AND NOT regexp_matches(project_name || page_name, '[ \\r\\n]')
  GROUP BY ALL)
SELECT strftime(ts, 'pageviews-%Y%m%d-%H0000.gz') AS file,
  ROW_NUMBER() OVER (PARTITION BY ts ORDER BY project_name, page_name) AS line_no,
  concat_ws(' ', project_name, page_name, CAST(views AS BIGINT), '0') AS line
FROM h"""
