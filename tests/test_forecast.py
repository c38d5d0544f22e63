"""Forecasts of hourly project views: a worked case, and the error against repeating the day before."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pagetide.operators.traffic import forecast_project_views
from pagetide.sources import read_pageviews

DAY = dt.date(2020, 1, 7)
COLUMNS = "project_name string, page_name string, n_views bigint, n_bytes bigint, year string, month string, day string, hour string"


def test_worked_case(spark):
    rows = [
        ("en", "A", 8, 0, "2020", "01", "05", "03"),
        ("en", "A", 8, 0, "2020", "01", "05", "03"),  # a repeat counts once
        ("en", "A", 1, 0, "2020", "01", "06", "03"),
        ("de", "A", 3, 0, "2020", "01", "06", "03"),
        ("old", "A", 9, 0, "2019", "01", "01", "03"),
        ("new", "A", 9, 0, "2020", "01", "07", "03"),
        ("en", "A", 999, 0, "2020", "01", "07", "03"),
        (None, "A", 9, 0, "2020", "01", "06", "03"),
        ("bad", "A", None, 0, "2020", "01", "06", "03"),
    ]
    got = {(r.project_name, r.ts.hour): r.forecast for r in forecast_project_views(spark.createDataFrame(rows, COLUMNS), DAY).collect()}
    assert len(got) == 3 * 24
    assert got["en", 3] == pytest.approx(math.sqrt(9 * 2) - 1)
    assert got["de", 3] == pytest.approx(1.0)  # the project was absent in one of two loaded hours
    assert got["en", 4] == got["en", 3]  # no day has hour 4
    assert got["old", 3] == 0
    assert forecast_project_views(spark.createDataFrame([], COLUMNS), DAY).count() == 0


def test_better_than_the_day_before(spark, data_dir):
    pv = read_pageviews(spark, f"{data_dir}/sf0.01")
    forecast = {(r.project_name, r.ts.hour): r.forecast for r in forecast_project_views(pv, DAY).collect()}
    usable = pv.distinct().where("project_name IS NOT NULL AND n_views IS NOT NULL AND year = '2020' AND month = '01'")
    sums = usable.where("day IN ('06', '07')").groupBy("project_name", "day", "hour").sum("n_views").collect()
    views = {(r[0], int(r[2]), r[1]): r[3] for r in sums if r[2].isdigit() and int(r[2]) < 24}
    known = [(p, h, v) for (p, h, d), v in views.items() if d == "07" and v > 0 and (p, h) in forecast]
    error = lambda guess: sum(abs(math.log1p(guess(p, h)) - math.log1p(v)) for p, h, v in known)
    assert known and min(forecast.values()) >= 0
    assert error(lambda p, h: forecast[p, h]) < error(lambda p, h: views.get((p, h, "06"), 0))
