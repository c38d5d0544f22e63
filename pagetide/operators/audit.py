"""Load audits of the fact table: damaged hours, double loads and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.time import row_timestamp
from pagetide.schema import FACT_COLUMNS, TIME_PARTS


def null_audit_by_hour(pv: DataFrame) -> DataFrame:
    """Per loaded hour (the four stored strings): rows, NULL counts, NULL byte counts, unnamed pages."""
    unnamed = F.col("page_name").isNull() | (F.col("page_name") == "")
    return pv.groupBy(*TIME_PARTS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("n_views").isNull(), 1)).alias("null_views"),
        F.count(F.when(F.col("n_bytes").isNull(), 1)).alias("null_bytes"),
        F.count(F.when(unnamed, 1)).alias("unnamed"),
    )


def duplicate_load_audit(pv: DataFrame) -> DataFrame:
    """Hours holding repeated identical rows (NULLs equal), the trace of a double load."""
    copies = pv.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy(*TIME_PARTS)
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("repeated_rows") > 0)
    )


def dedupe_rows(pv: DataFrame) -> DataFrame:
    """Each distinct row once (all eight columns, NULLs equal); no other cleaning."""
    return pv.select(*FACT_COLUMNS).distinct()


def missing_hours(pv: DataFrame) -> DataFrame:
    """Hours between the first and last valid hour of the table that no row has.

    Only the distinct hours are gathered, and the span is generated from its
    two ends, so the work beyond the scan grows with the span, not the rows.
    """
    hours = pv.select(row_timestamp().alias("ts")).where(F.col("ts").isNotNull()).distinct()
    span = hours.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).select(
        "first", "last", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day")
    ).withColumn("day", F.col("day").cast("timestamp_ntz"))
    # Days first: one array of all hours would be large if a stray row lies centuries ahead.
    span = span.select(
        "first", "last", F.explode(F.sequence("day", F.col("day") + F.expr("INTERVAL 23 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("ts")
    ).where("ts between first and last").select("ts")
    return span.join(hours, "ts", "left_anti")


def page_series_gaps(pv: DataFrame) -> DataFrame:
    """Per page: hours it has a count in, against the hours loaded between its first and last.

    ``loaded_hours - observed_hours`` are real dips of the page (hours the
    table has but the page lacks), while hours that were never loaded do not
    count against it. Loaded hours are numbered once, so a page's span is two
    equality lookups rather than a range join; their number is bounded by the
    hours of the span.
    """
    points = pv.select("page_name", row_timestamp().alias("ts"), "n_views").where(
        F.col("ts").isNotNull() & F.col("n_views").isNotNull()
    )
    spans = (
        points.select("page_name", "ts")
        .distinct()
        .groupBy("page_name")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("observed_hours"))
    )
    loaded = pv.select(row_timestamp().alias("ts")).where(F.col("ts").isNotNull()).distinct()
    numbered = loaded.withColumn("n", F.row_number().over(Window.orderBy("ts")))
    first = numbered.select(F.col("ts").alias("first_ts"), F.col("n").alias("first_n"))
    last = numbered.select(F.col("ts").alias("last_ts"), F.col("n").alias("last_n"))
    return (
        spans.join(first, "first_ts")
        .join(last, "last_ts")
        .select(
            "page_name",
            "first_ts",
            "last_ts",
            "observed_hours",
            (F.col("last_n") - F.col("first_n") + 1).cast("bigint").alias("loaded_hours"),
        )
        .withColumn("dip_hours", F.col("loaded_hours") - F.col("observed_hours"))
    )
