"""The copy of the fact table by page: what lookups read, and work per page without a shuffle."""

from __future__ import annotations

import contextlib
import glob
import io
import re

import pyarrow.parquet as pq
import pytest

from pagetide.operators import series
from pagetide.operators.traffic import watchlist_views
from pagetide.schema import FACT_COLUMNS
from pagetide.sources import read_pageviews
from pagetide.sources.by_page import KEY, PAGE_KEYS, look_up_pages, write_by_page
from tests.compare import rows

BUCKETS = 16


@pytest.fixture(scope="module")
def copy(spark, data_dir):
    pv = read_pageviews(spark, f"{data_dir}/sf0.01")
    return pv, write_by_page(pv, "by_page_db.pageviews", BUCKETS, row_group_bytes=32 << 10)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_the_copy_holds_every_row(copy):
    pv, by_page = copy
    assert rows(by_page.select(*FACT_COLUMNS).collect()) == rows(pv.select(*FACT_COLUMNS).collect())


def test_a_lookup_reads_few_buckets_and_row_groups(spark, copy):
    pv, by_page = copy
    found = look_up_pages(by_page, ["MAIN_page", "no such page"])
    assert found.count() == pv.where("lower(page_name) = 'main_page'").count() > 0
    # Plans name the buckets only where the scan keeps them apart; they are selected in either case.
    auto = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(auto, "false")
    shown = plan(look_up_pages(by_page, ["MAIN_page", "no such page"]))
    spark.conf.unset(auto)
    opened, of = map(int, re.search(r"SelectedBucketsCount: (\d+) out of (\d+)", shown).groups())
    assert of == BUCKETS and opened <= 2
    # Of the files that are opened, only row groups with the name between their least and greatest are read.
    folder = next(iter(by_page.inputFiles())).rsplit("/", 1)[0].removeprefix("file:").replace("///", "/")
    ranges = []
    for file in glob.glob(f"{folder}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index(KEY)
        groups = [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
        ranges += [(s.min, s.max) for s in groups if s and s.has_min_max]
    assert len(ranges) > 2 * BUCKETS
    assert sum(low <= "main_page" <= high for low, high in ranges) < len(ranges) / 4


def test_series_and_quartiles_need_no_shuffle(copy):
    pv, by_page = copy
    points = series.valid_points(by_page, PAGE_KEYS)
    quartiles, lists = series.page_quartiles(points, PAGE_KEYS), series.page_series(points, PAGE_KEYS)
    assert "Exchange" not in plan(quartiles) and "Exchange" not in plan(lists)
    assert "Exchange" in plan(series.page_quartiles(series.valid_points(pv)))
    want = series.page_quartiles(series.valid_points(pv))
    assert rows(quartiles.drop(KEY).collect()) == rows(want.collect())


def test_names_watched_in_other_cases(spark, copy):
    made = "project_name string, page_name string, n_views long, n_bytes long, year string, month string, day string, hour string"
    at = ("2020", "01", "01", "05")
    views = [("en", "Tea", 5, 0, *at), ("en", "TEA", 2, 0, *at), ("en", "TEA", 2, 0, *at), (None, "tea", 1, 0, *at), ("en", "Teapot", 9, 0, *at), ("en", "tea", None, 0, *at), ("en", None, 3, 0, *at), ("en", "tea", 4, 0, "2020", "13", "01", "05")]
    by_page = write_by_page(spark.createDataFrame(views, made), "by_page_db.made", 4)
    got = sorted((r.watched, r.project_name or "", r.views) for r in watchlist_views(by_page, ["tEa", "Tea", "tEa", "coffee"]).collect())
    assert got == [("Tea", "", 1), ("Tea", "en", 7), ("tEa", "", 1), ("tEa", "en", 7)]
    assert watchlist_views(by_page, []).collect() == []
