"""Alerts for overdue hours, over files made up for the test that arrive before and after a restart."""

from __future__ import annotations

import datetime as dt
import os

from pagetide.streaming import arrival_stream, stream_overdue_hours

START = dt.datetime(2020, 1, 8)


def land(root, name, minutes):
    """A file that arrives some minutes after the first hour's start."""
    os.makedirs(root, exist_ok=True)
    path = f"{root}/{name}"
    with open(path, "wb") as file:
        file.write(b"made up")
    arrival = START.replace(tzinfo=dt.timezone.utc).timestamp() + 60 * minutes
    os.utime(path, (arrival, arrival))


def test_each_overdue_hour_alerts_once_across_a_restart(spark, tmp_path):
    root, work, checkpoint = (str(tmp_path / name) for name in ("landing", "work", "checkpoint"))
    run = lambda: stream_overdue_hours(arrival_stream(spark, root, 1), START, 120, work, checkpoint).awaitTermination()
    alerts = lambda: sorted((r.ts - START).total_seconds() / 3600 for r in spark.read.parquet(f"{work}/alerts").collect())

    land(f"{root}/a", "pageviews-20200108-000000.gz", 180)  # on its deadline
    land(f"{root}/a", "pageviews-20200108-030000.gz", 200)
    land(f"{root}/a", "notes.txt", 240)  # on the deadline of hour 1, which it doesn't pass
    run()
    assert alerts() == []
    land(f"{root}/b", "pageviews-20200108-010000.gz", 241)  # a minute late
    run()
    assert alerts() == [1]
    land(f"{root}/b", "pageviews-20200108-020000", 250)  # no dump file
    land(f"{root}/b", "pageviews-20200108-050001.gz", 251)  # no full hour
    land(f"{root}/b", "pageviews-20200230-040000.gz", 252)  # no real date
    land(f"{root}/b", "other.gz", 545)
    run()
    run()
    assert alerts() == [1, 2, 4, 5, 6]


def test_few_arrivals_take_few_tasks(spark, tmp_path):
    root, work, checkpoint = (str(tmp_path / name) for name in ("landing", "work", "checkpoint"))
    land(root, "pageviews-20200108-000000.gz", 60)
    query = stream_overdue_hours(arrival_stream(spark, root, 1), START, 120, work, checkpoint)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    tasks = [stage.numTasks for stage in stages if stage]
    assert tasks and max(tasks) < int(spark.conf.get("spark.sql.shuffle.partitions"))
