"""Dump files that arrive very late, are split, or hold stray control characters; the rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pagetide.functions import strict_long
from pagetide.functions.time import hour_timestamp
from pagetide.operators.explore import language_views
from pagetide.operators.files import late_file_audit
from pagetide.sources import read_landing_lines
from pagetide.streaming import landing_stream


def test_stream_reads_files_of_any_age_after_a_restart(spark, tmp_path):
    root, out = tmp_path / "in", tmp_path / "out"
    root.mkdir()

    def load():
        query = landing_stream(spark, str(root)).select("line").writeStream.format("parquet")
        query = query.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(out))
        query.awaitTermination()

    (root / "new.txt").write_text("new\n")
    load()
    (root / "old.txt").write_text("old\rstill old\n")
    os.utime(root / "old.txt", (8e8, 8e8))
    load()
    assert sorted(r.line for r in spark.read.parquet(str(out)).collect()) == ["new", "old\rstill old"]


def test_lines_of_split_files_are_numbered_in_order(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"line {i}\n" for i in range(1, 2001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = read_landing_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 2000 and all(r.line == f"line {r.line_no}" for r in rows)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_lateness_does_not_depend_on_the_session_time_zone(spark, zone):
    utc = lambda *x: dt.datetime(*x, tzinfo=dt.timezone.utc)
    rows = [("/in/pageviews-20200308-020000.gz", utc(2020, 3, 8, 6, 1)), ("/in/pageviews-20200308-030000.gz", utc(2020, 3, 8, 5))]
    lines = spark.createDataFrame(rows, "path string, modified timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [(r.path, r.late_minutes) for r in late_file_audit(lines).collect()] == [(rows[0][0], 181)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_digits_before_a_line_break_are_not_numbers(spark):
    row = spark.range(1).select(
        strict_long(F.lit("5\r")).alias("a"), strict_long(F.lit("5\n")).alias("b"), strict_long(F.lit("-5")).alias("c"),
        hour_timestamp(F.lit("2020"), F.lit("01"), F.lit("02"), F.lit("05\n")).alias("d"),
    ).first()
    assert tuple(row) == (None, None, -5, None)


def test_shares_of_no_views_are_null(spark):
    rows = spark.createDataFrame([("en", 0)], "project_name string, n_views long")
    assert language_views(rows).first().share is None
