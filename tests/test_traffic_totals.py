"""Traffic totals over rows made up for the test."""

from __future__ import annotations

from pagetide.operators.traffic import traffic_totals
from pagetide.schema import FACT_COLUMNS

ROWS = [
    ("en", "A", 5, 0, "2020", "01", "31", "23"),
    ("en", "A", 5, 0, "2020", "01", "31", "23"),
    ("en.m", "A", 2, 0, "2020", "01", "31", "23"),
    ("en", "A", None, 0, "2020", "02", "01", "00"),
    ("en", "B", 1, 0, "2020", "02", "01", "00"),
    ("de", "A", 7, 0, "2020", "02", "01", "01"),
    ("en", None, 3, 0, "2020", "02", "01", "01"),
    (None, "C", 4, 0, "2020", "01", "31", "23"),
]


def fact(spark):
    return spark.createDataFrame(ROWS, "project_name string, page_name string, n_views bigint, n_bytes bigint, year string, month string, day string, hour string").select(*FACT_COLUMNS)


def test_a_page_counts_once_in_each_total(spark):
    got = {(r.scope, r.name, r.period, r.start and r.start.strftime("%m-%d %H")): (r.rows, r.total_views, r.pages) for r in traffic_totals(fact(spark)).collect()}
    assert got["all", None, "all", None] == (8, 27, 3)
    assert got["all", None, "month", "01-01 00"] == (4, 16, 2)
    assert got["all", None, "day", "02-01 00"] == (4, 11, 2)
    assert got["all", None, "hour", "02-01 01"] == (2, 10, 1)
    assert got["language", "en", "all", None] == (6, 16, 2)
    assert got["language", "en", "hour", "01-31 23"] == (3, 12, 1)
    assert got["project", "en", "month", "02-01 00"] == (3, 4, 2)
    assert got["project", None, "all", None] == (1, 4, 1)


def test_only_sums_without_pages_are_multiplied(spark):
    plan = traffic_totals(fact(spark))._jdf.queryExecution().optimizedPlan().toString()
    multiplied = plan[plan.index("Generate"):].splitlines()[:2]
    assert not any("page_name" in line for line in multiplied)
