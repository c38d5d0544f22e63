"""Streaming jobs over a small landing folder built by the test, with a restart in between."""

from __future__ import annotations

import glob
import gzip
import os
import random
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pagetide.session import shared_dir
from pagetide.sources import FactTable
from pagetide.streaming import (
    landing_stream,
    stream_dump_rows,
    stream_hourly_project_views,
    stream_outlier_alerts,
    stream_top_pages_hourly,
)
from pagetide.streaming.jobs import start_batches

# Made-up hourly dump files: (folder, name, arrival in seconds after the epoch base, lines).
BASE = 1_578_441_600  # 2020-01-08 00:00 UTC
EARLY = [
    ("b00", "pageviews-20200108-000000.gz", BASE + 3000, ["en A 10 0", "en B 5 0", "de A 1 0"]),
    ("b01", "pageviews-20200108-000000.gz", BASE + 3100, ["en C 7 0", "en A 2 0", ""]),
    ("b00", "pageviews-20200108-010000.gz", BASE + 6600, ["en A 3 0", "en B x 0", "en  4 0\r"]),
    ("b00", "notes.txt", BASE + 6700, ["not a dump"]),
]
LATE = [
    # Arrives after later hours but belongs to hour 00.
    ("b02", "pageviews-20200108-000000.gz", BASE + 20000, ["en A 100 0", "fr D 9 0"]),
    ("b00", "pageviews-20200108-020000.gz", BASE + 10200, ["en A 50 0", "en B 1 0"]),
    ("b00", "pageviews-20200230-000000.gz", BASE + 10300, ["en Z 1 0"]),
]


def _land(root: str, files) -> None:
    for folder, name, arrival, lines in files:
        target = os.path.join(root, folder, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        opener = gzip.open if name.endswith(".gz") else open
        with opener(target, "wt", newline="") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(target, (arrival, arrival))


def _run_twice(spark, start):
    work = tempfile.mkdtemp(prefix="stream-")
    root, checkpoint = f"{work}/landing", f"{work}/checkpoint"
    _land(root, EARLY)
    start(landing_stream(spark, root, 1, strip_prefix=f"file:{root}"), checkpoint, work).awaitTermination()
    _land(root, LATE)
    start(landing_stream(spark, root, 1, strip_prefix=f"file:{root}"), checkpoint, work).awaitTermination()
    return work


def _expected_rows():
    rows = Counter()
    for _, name, _, lines in EARLY + LATE:
        if not name.endswith(".gz"):
            continue
        parts = (name[10:14], name[14:16], name[16:18], name[19:21])
        for line in lines:
            line = line.rstrip("\r")
            if not line:
                continue
            f = line.split(" ")
            views = int(f[2]) if f[2].lstrip("+-").isdigit() else None
            rows[(f[0] or None, f[1] or None, views, int(f[3]), *parts)] += 1
    return rows


def test_continuous_load_is_exactly_once_across_restart(spark):
    fact = FactTable(spark, "stream_db.pageviews").create()
    work = _run_twice(spark, lambda s, ck, w: stream_dump_rows(s, fact, f"{w}/rejects", ck))
    assert Counter(map(tuple, fact.read().collect())) == _expected_rows()
    rejects = {r.path: r.reason for r in spark.read.parquet(f"{work}/rejects").collect()}
    assert rejects == {"/b00/notes.txt": "not_a_dump"}


def test_hourly_totals_include_late_files(spark):
    work = _run_twice(spark, lambda s, ck, w: stream_hourly_project_views(s, f"{w}/hourly", ck))
    totals = spark.read.parquet(f"{work}/hourly/totals")
    got = {(r.project_name, r.ts.hour): (r.rows, r.total_views) for r in totals.collect()}
    assert got == {
        ("en", 0): (5, 124),
        ("de", 0): (1, 1),
        ("fr", 0): (1, 9),
        ("en", 1): (3, 7),
        ("en", 2): (2, 51),
    }


def test_top_pages_per_hour(spark):
    work = _run_twice(spark, lambda s, ck, w: stream_top_pages_hourly(s, w, ck, 2))
    top = spark.read.parquet(f"{work}/top").orderBy("ts", "rank").collect()
    got = [(r.ts.hour, r.rank, r.project_name, r.page_name, r.views) for r in top]
    assert got == [
        (0, 1, "en", "A", 112),
        (0, 2, "fr", "D", 9),
        (1, 1, "en", None, 4),
        (1, 2, "en", "A", 3),
        (2, 1, "en", "A", 50),
        (2, 2, "en", "B", 1),
    ]


def _files(folder: str) -> list[str]:
    return [name for _, _, names in os.walk(folder) for name in names if name.startswith("part-")]


def _many_pages(spark, start) -> str:
    """Run ``start`` on one arriving file with many made-up pages; returns the work folder."""
    work = tempfile.mkdtemp(prefix="stream-")
    _land(f"{work}/landing", [("b00", "pageviews-20200108-000000.gz", BASE, [f"p{i % 90} Page_{i} {i} 0" for i in range(500)])])
    start(landing_stream(spark, f"{work}/landing"), f"{work}/checkpoint", work).awaitTermination()
    return work


def test_a_small_arrival_leaves_one_file_of_partial_sums_of_its_pages(spark):
    work = _many_pages(spark, lambda s, ck, w: stream_top_pages_hourly(s, w, ck, 2))
    assert len(_files(f"{work}/partials")) == 1


def test_a_small_arrival_leaves_one_file_of_partial_sums_of_its_projects(spark):
    work = _many_pages(spark, lambda s, ck, w: stream_hourly_project_views(s, w, ck))
    assert len(_files(f"{work}/partials")) == 1


def test_tasks_can_share_the_lines_of_one_file(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    # Made-up titles that hardly repeat, so that the file is large.
    draw = random.Random(3)
    _land(work, [("b00", "pageviews-20200108-000000.gz", BASE, [f"en {draw.getrandbits(2000):x} 1 0" for _ in range(20_000)])])
    groups = []

    def handle(batch, batch_id):
        groups.extend(pq.ParquetFile(f.removeprefix("file://")).num_row_groups for f in batch.inputFiles())

    start_batches(landing_stream(spark, f"{work}/b00"), handle, f"{work}/checkpoint", None).awaitTermination()
    assert sum(groups) > 1


def test_alerts_against_history(spark):
    history = spark.createDataFrame(
        [("A", 1.0, 20.0), ("B", 4.0, 6.0)], "page_name string, lo double, hi double"
    )
    work = _run_twice(spark, lambda s, ck, w: stream_outlier_alerts(s, history, f"{w}/alerts", ck))
    alerts = spark.read.parquet(f"{work}/alerts").select("path", "line_no", "page_name", "n_views")
    got = sorted(map(tuple, alerts.collect()))
    assert got == [
        ("/b00/pageviews-20200108-020000.gz", 1, "A", 50),
        ("/b00/pageviews-20200108-020000.gz", 2, "B", 1),
        ("/b02/pageviews-20200108-000000.gz", 1, "A", 100),
    ]
    assert alerts.where(F.col("page_name") == "C").count() == 0


def test_alerts_read_arriving_lines_once_and_number_them_all(spark):
    history = spark.createDataFrame([("A", 1.0, 20.0), (None, 5.0, 9.0)], "page_name string, lo double, hi double")
    work = tempfile.mkdtemp(prefix="stream-")
    # Made-up lines: a repeated one, an empty one, a page without a name, a count that is no number.
    lines = ["en A 50 0", "en A 50 0", "", "en  4 0\r", "en A x 0", "en A 0 0"]
    _land(f"{work}/landing", [(folder, "pageviews-20200108-000000.gz", BASE, lines) for folder in ("b00", "b01")])
    copies = lambda: glob.glob(f"{shared_dir(spark).removeprefix('file:')}/arrived-*")
    before = copies()
    stream = landing_stream(spark, f"{work}/landing", strip_prefix=f"file:{work}/landing")
    stream_outlier_alerts(stream, history, f"{work}/alerts", f"{work}/checkpoint").awaitTermination()
    alerts = spark.read.parquet(f"{work}/alerts").select("path", "line_no", "page_name", "n_views").collect()
    expected = [(1, "A", 50), (2, "A", 50), (4, None, 4), (6, "A", 0)]
    assert sorted(map(tuple, alerts)) == [(f"/{folder}/pageviews-20200108-000000.gz", *row) for folder in ("b00", "b01") for row in expected]
    assert copies() == before
