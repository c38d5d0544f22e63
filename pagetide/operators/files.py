"""Delivered dump files and dump-site index pages: names, inventories and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.lines import dump_fields, line_problem, strip_cr
from pagetide.functions.names import (
    DUMP_NAME_PATTERN,
    base_name,
    file_time_parts,
    file_timestamp,
    stem,
)
from pagetide.functions.time import hour_timestamp
from pagetide.schema import TIME_PARTS
from pagetide.sources.dumps import dump_rows
from pagetide.sources.index import index_links

# The base name of an hourly page-view dump as listed on the index pages.
LISTED_DUMP_PATTERN = r"^pageviews-(\d{4})(\d{2})(\d{2})-(\d{2})0000\.gz$"


def delivered_paths(lines: DataFrame) -> DataFrame:
    """Distinct paths of the delivered files."""
    return lines.select("path").distinct()


def source_file_names(lines: DataFrame) -> DataFrame:
    """Per file: base name and stem without one trailing ``.gz``."""
    return delivered_paths(lines).select(
        "path", base_name("path").alias("file_name"), stem(base_name("path")).alias("stem")
    )


def file_time_parts_of(lines: DataFrame) -> DataFrame:
    """Per file: its base name sliced into year, month, day and hour strings (NULL if no match)."""
    name = base_name("path")
    parts = file_time_parts(name)
    return delivered_paths(lines).select(
        "path", name.alias("file_name"), *[c.alias(p) for c, p in zip(parts, TIME_PARTS)]
    )


def file_timestamp_of(lines: DataFrame) -> DataFrame:
    """Per file: the hour its name gives when it is exactly a valid hourly dump name."""
    return delivered_paths(lines).select("path", file_timestamp(base_name("path")).alias("ts"))


def file_inventory(lines: DataFrame) -> DataFrame:
    """One audit row per delivered file: hour, arrival, line counts, malformed lines, views."""
    text = strip_cr("line")
    per_line = lines.select(
        "path",
        "modified",
        text.alias("text"),
    ).withColumns(
        {
            "filled": F.col("text") != "",
            "problem": line_problem("text"),
            "views": dump_fields("text")[2],
        }
    )
    good = F.col("filled") & F.col("problem").isNull()
    return per_line.groupBy("path").agg(
        F.max("modified").alias("modified"),
        F.count(F.when(F.col("filled"), 1)).alias("lines"),
        F.count(F.when(F.col("filled") & F.col("problem").isNotNull(), 1)).alias("bad_lines"),
        F.sum(F.when(good, F.col("views"))).alias("total_views"),
    ).select(
        "path",
        base_name("path").alias("file_name"),
        file_timestamp(base_name("path")).alias("hour_ts"),
        "modified",
        "lines",
        "bad_lines",
        "total_views",
    )


def late_file_audit(lines: DataFrame, delay_minutes: int = 120) -> DataFrame:
    """Hourly dump files that arrived more than ``delay_minutes`` after their hour ended.

    The hour in the name is read as UTC; ``late_minutes`` counts whole minutes
    from the end of the hour to the arrival.
    """
    files = lines.groupBy("path").agg(F.max("modified").alias("modified"))
    name = base_name("path")
    ts = file_timestamp(name)
    start_utc = F.try_make_timestamp(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0), F.lit("UTC"))
    late_us = F.unix_micros("modified") - F.unix_micros(start_utc) - F.lit(3600 * 1_000_000)
    return (
        files.select("path", ts.alias("ts"), "modified", late_us.alias("late_us"))
        .where(F.col("ts").isNotNull() & (F.col("late_us") > delay_minutes * 60 * 1_000_000))
        .select("path", "ts", "modified", F.floor(F.col("late_us") / 60_000_000).cast("bigint").alias("late_minutes"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Malformed non-empty lines of ``.gz`` files, with the first check they fail."""
    text = strip_cr("line")
    return (
        lines.where(F.col("path").endswith(".gz"))
        .select("path", "line_no", "line", text.alias("text"))
        .where(F.col("text") != "")
        .withColumn("reason", line_problem("text"))
        .where(F.col("reason").isNotNull())
        .select("path", "line_no", "line", "reason")
    )


def well_formed_rows(lines: DataFrame) -> DataFrame:
    """Fact rows of the ``.gz`` lines that pass every check of ``quarantine_lines``."""
    ok = lines.where(line_problem(strip_cr("line")).isNull())
    return dump_rows(ok)


def _both_sides(old: DataFrame, new: DataFrame, keys: list[str], old_marker: str) -> DataFrame:
    """Full outer join on ``keys`` with NULL equal to NULL; each key comes from the side that has it.

    ``old_marker`` is a column of ``old`` that is never NULL on its rows.
    """
    renamed = new.withColumnsRenamed({c: f"__r_{c}" for c in keys})
    cond = None
    for c in keys:
        part = old[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = part if cond is None else cond & part
    joined = old.join(renamed, cond, "full")
    from_old = F.col(old_marker).isNotNull()
    picked = [F.when(from_old, F.col(c)).otherwise(F.col(f"__r_{c}")).alias(c) for c in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*picked, *rest)


def reissue_diff(lines: DataFrame, pv: DataFrame) -> DataFrame:
    """For delivered hours already loaded: page counts that the new delivery changes, adds or removes.

    Per (hour, project, page), ``old_views`` sums the loaded counts and
    ``new_views`` the delivered ones: 0 when no count of that side is readable, NULL
    when that side has no row. Pairs whose two sums differ are returned, NULL
    counting as a value, so added and removed pages always appear.
    """
    keys = [*TIME_PARTS, "project_name", "page_name"]
    batch = dump_rows(lines).where(F.col("year").isNotNull())
    batch_hours = batch.select(*TIME_PARTS).distinct()
    # Only the loaded rows of delivered hours are read: the semi-join lets Spark prune the
    # fact table to those hours instead of listing every loaded hour.
    old_rows = pv.join(batch_hours, TIME_PARTS, "left_semi")
    reissued = old_rows.select(*TIME_PARTS).distinct()
    new = (
        batch.join(reissued, TIME_PARTS, "left_semi")
        .groupBy(*keys)
        .agg(F.coalesce(F.sum("n_views"), F.lit(0)).alias("new_views"))
    )
    old = old_rows.groupBy(*keys).agg(F.coalesce(F.sum("n_views"), F.lit(0)).alias("old_views"))
    out = _both_sides(old, new, keys, "old_views").select(*keys, "old_views", "new_views")
    return out.where(~F.col("old_views").eqNullSafe(F.col("new_views")))


def redelivery_lag(lines: DataFrame) -> DataFrame:
    """Per dump hour: how many files delivered it and how long its deliveries kept arriving.

    Files are the ``.gz`` paths whose name is an hourly dump name with a real
    hour; ``spread_minutes`` is the whole minutes from the first to the last
    arrival of a file of that hour, across all landing folders.
    """
    files = lines.where(F.col("path").endswith(".gz")).groupBy("path").agg(F.max("modified").alias("modified"))
    per_file = files.select("path", "modified", file_timestamp(base_name("path")).alias("ts")).where(
        F.col("ts").isNotNull()
    )
    return (
        per_file.groupBy("ts")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("modified").alias("first_arrival"),
            F.max("modified").alias("last_arrival"),
        )
        .withColumn(
            "spread_minutes",
            F.floor((F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / 60_000_000).cast("bigint"),
        )
    )


def late_hour_corrections(lines: DataFrame, pv: DataFrame) -> DataFrame:
    """Per re-delivered hour and project: loaded and delivered rows and views, and the change.

    Hours count as re-delivered when the batch and the fact table both hold
    them; only those hours of the fact table are read.
    """
    parts_and_project = [*TIME_PARTS, "project_name"]
    batch = dump_rows(lines).where(F.col("year").isNotNull())
    old_rows = pv.join(batch.select(*TIME_PARTS).distinct(), TIME_PARTS, "left_semi")
    reissued = old_rows.select(*TIME_PARTS).distinct()
    new = (
        batch.join(reissued, TIME_PARTS, "left_semi")
        .groupBy(*parts_and_project)
        .agg(F.count(F.lit(1)).alias("new_rows"), F.coalesce(F.sum("n_views"), F.lit(0)).alias("new_views"))
    )
    old = old_rows.groupBy(*parts_and_project).agg(
        F.count(F.lit(1)).alias("old_rows"), F.coalesce(F.sum("n_views"), F.lit(0)).alias("old_views")
    )
    both = _both_sides(old, new, parts_and_project, "old_rows")
    zero = F.lit(0).cast("bigint")
    return both.select(
        *parts_and_project,
        *[F.coalesce(c, zero).alias(c) for c in ("old_rows", "new_rows", "old_views", "new_views")],
    ).withColumn("change", F.col("new_views") - F.col("old_views"))


def _listed_dumps(index: DataFrame, pattern: str) -> DataFrame:
    links = index_links(index)
    name = base_name("href")
    return links.where(name.rlike(pattern)).select(
        "url", "href", name.alias("file_name"), *[c.alias(p) for c, p in zip(file_time_parts(name, pattern), TIME_PARTS)]
    )


def index_day_coverage(index: DataFrame) -> DataFrame:
    """Per day listed on the index pages: hourly page-view dumps listed, distinct hours, hours missing."""
    listed = _listed_dumps(index, LISTED_DUMP_PATTERN)
    ts = hour_timestamp(*TIME_PARTS)
    return (
        listed.select(ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("ts").alias("hours"))
        .withColumn("missing", F.lit(24) - F.col("hours"))
    )


def unloaded_files(index: DataFrame, pv: DataFrame, day: str) -> DataFrame:
    """One day's dump files listed on the index pages whose hour has no rows in the fact table."""
    listed = (
        index_links(index)
        .where(F.col("href").contains(f"pageviews-{day}"))
        .withColumn("file_name", base_name("href"))
        .where(F.col("file_name").rlike(DUMP_NAME_PATTERN))
    )
    parts = file_time_parts("file_name")
    links = listed.select(
        F.concat("url", "href").alias("link"),
        "file_name",
        *[c.alias(p) for c, p in zip(parts, TIME_PARTS)],
    ).distinct()
    # Only the fact rows of the listed hours are looked at, so Spark can prune the rest.
    listed_hours = links.select(*TIME_PARTS).distinct()
    loaded = pv.join(listed_hours, TIME_PARTS, "left_semi").select(*TIME_PARTS).distinct()
    return links.join(loaded, TIME_PARTS, "left_anti").select("link", "file_name", *TIME_PARTS)
