"""Exploration semantics on small built rows, and laws over the test tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagetide.operators import explore
from pagetide.schema import FACT_SCHEMA
from pagetide.sources import read_pageviews


def _pv(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_daily_key_has_no_year(spark):
    pv = _pv(
        spark,
        [
            ("en", "Fireworks", 10, 0, "2018", "12", "31", "23"),
            ("en", "Fireworks", 5, 0, "2019", "12", "31", "22"),
            ("en", "fireworks", 1, 0, "2019", "12", "31", "22"),
        ],
    )
    got = {(r.page_name, r.month, r.day): r.daily_views for r in explore.daily_views(pv).collect()}
    assert got == {("Fireworks", "12", "31"): 15, ("fireworks", "12", "31"): 1}
    per_date = {(r.date.isoformat(), r.page_name): r.daily_views for r in explore.top_pages_each_day(pv).collect()}
    assert per_date[("2018-12-31", "Fireworks")] == 10 and per_date[("2019-12-31", "Fireworks")] == 5


def test_lookup_ignores_case_but_grouping_does_not(spark):
    pv = _pv(
        spark,
        [
            ("en", "Champagne", 7, 0, "2016", "01", "01", "00"),
            ("en", "champagne", 2, 0, "2016", "01", "01", "00"),
            ("en", "Champagne_(wine)", 3, 0, "2016", "01", "01", "00"),
            ("de", "Champagne", 3, 0, "2016", "01", "01", "00"),
            ("en", "Champagne", None, 0, "2016", "01", "01", "01"),
        ],
    )
    assert sorted(r.page_name for r in explore.page_lookup(pv, "CHAMPAGNE").collect()) == ["Champagne", "champagne"]
    totals = {r.page_name: r.all_views for r in explore.total_views(pv).collect()}
    assert totals == {"Champagne": 7, "champagne": 2, "Champagne_(wine)": 3}


def test_ties_at_the_cut_off_are_broken_on_the_other_columns(spark):
    rows = [("en", name, 5, 0, "2016", "01", "01", "00") for name in ["b", "a", None, "c"]]
    rows.append(("en", "z", 9, 0, "2016", "01", "01", "00"))
    pv = _pv(spark, rows)
    got = [(r.position, r.page_name) for r in explore.top_total_pages(pv, k=3).collect()]
    assert sorted(got) == [(1, "z"), (2, "a"), (3, "b")]
    raw = [(r.position, r.page_name, r.n_views) for r in explore.top_hourly_raw(pv.union(_pv(spark, [("en", "n", None, 0, "2016", "01", "01", "00")])), k=10).collect()]
    assert sorted(raw, key=lambda r: r[0]) == [
        (1, "z", 9),
        (2, "a", 5),
        (3, "b", 5),
        (4, "c", 5),
        (5, None, 5),
        (6, "n", None),
    ]


def test_search_is_case_sensitive_substring(spark):
    pv = _pv(spark, [(p, "X", 1, 0, "2016", "01", "01", "00") for p in ["en", "en.m", "ten", "EN", "de", None]])
    assert sorted(r.project_name for r in explore.search_projects(pv, "en").collect()) == ["en", "en.m", "ten"]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_daily_sums_add_up_to_totals(spark, data_dir, folder_name):
    pv = read_pageviews(spark, f"{data_dir}/{folder_name}")
    daily = explore.daily_views(pv).groupBy("page_name").agg(F.sum("daily_views").alias("s"))
    totals = explore.total_views(pv)
    joined = daily.join(totals, daily.page_name.eqNullSafe(totals.page_name), "full")
    assert joined.where(~F.col("s").eqNullSafe(F.col("all_views"))).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_row_order_does_not_matter(spark, data_dir, folder_name):
    pv = read_pageviews(spark, f"{data_dir}/{folder_name}")
    shuffled = pv.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for op in (explore.top_daily_pages, explore.top_hourly_raw, explore.top_pages_per_project, explore.rank_projects):
        assert Counter(map(tuple, op(pv).collect())) == Counter(map(tuple, op(shuffled).collect())), op.__name__
