"""Level shifts and surge events against plain Python versions, on rows made up for the tests and on the smallest tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from pagetide.operators.shifts import level_cuts, page_level_shifts
from pagetide.operators.surges import surge_events
from pagetide.schema import FACT_COLUMNS
from pagetide.sources import read_pageviews

START = dt.datetime(2020, 1, 1)


def fact_rows(spark, series):
    """Fact rows of made-up series ``{(project, page): {hour: views}}``."""
    rows = []
    for (project, page), views in series.items():
        for hour, n in views.items():
            ts = START + dt.timedelta(hours=hour)
            rows.append((project, page, n, 0, *ts.strftime("%Y-%m-%d-%H").split("-")))
    return spark.createDataFrame(rows, "project_name string, page_name string, n_views bigint, n_bytes bigint, year string, month string, day string, hour string")


def cheapest_cuts(values, shortest, penalty):
    """Every division tried, in the order in which equal costs are settled."""
    n = len(values)
    best = None
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            ends = [0, *cuts, n]
            if any(b - a < shortest for a, b in zip(ends, ends[1:])) and cuts:
                continue
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(ends, ends[1:]))
            if best is None or cost < best[0] - 1e-9:
                best = cost, list(cuts)
    return best[1] if best else []


def test_cuts_equal_those_of_all_divisions_tried():
    draw = random.Random(1)
    for _ in range(400):
        n = draw.randint(0, 13)
        values = np.array([float(draw.choice([0, 0, 1, 3])) for _ in range(n)])
        shortest, penalty = draw.choice([1, 2, 3]), draw.choice([0.5, 1.0, 4.0])
        assert level_cuts(values, shortest, penalty) == cheapest_cuts(values, shortest, penalty), (values, shortest, penalty)


def test_a_lasting_change_is_found_and_a_spike_is_not(spark):
    series = {
        ("en", "Risen"): {h: 10 if h < 40 else 200 for h in range(90)},
        ("en", "Flat"): {h: 50 for h in range(90)},
        (None, None): {h: 5 if h < 30 else 500 for h in range(60)},
        ("en", "Spike"): {h: 5000 if h == 50 else 10 for h in range(90)},
        ("en", "Short"): {h: 1 if h < 20 else 900 for h in range(47)},
    }
    pv = fact_rows(spark, series)
    bad = spark.createDataFrame([("en", "Flat", -5, 0, "2020", "01", "01", "03"), ("en", "Flat", 9999, 0, "2020", "13", "01", "03"), ("en", "Flat", None, 0, "2020", "01", "01", "03")], pv.schema)
    found = {(r.project_name, r.page_name): r for r in page_level_shifts(pv.union(pv).union(bad)).collect()}
    assert set(found) == {("en", "Risen"), (None, None)}
    risen = found["en", "Risen"]
    assert risen.ts == START + dt.timedelta(hours=40)
    assert math.isclose(risen.level_before, 10) and math.isclose(risen.level_after, 200)
    assert page_level_shifts(pv.limit(0)).count() == 0


def events_by_hand(pv):
    """Surge events with every two pages compared."""
    hourly = defaultdict(lambda: defaultdict(int))
    for r in pv.select(*FACT_COLUMNS).distinct().collect():
        try:
            assert r.project_name and r.page_name and r.n_views is not None
            parts = [r.year, r.month, r.day, r.hour]
            assert all(p and p.isascii() and p.isdigit() for p in parts)
            hourly[r.project_name, r.page_name][dt.datetime(*map(int, parts))] += r.n_views
        except (AssertionError, ValueError):
            continue
    hours = {}
    for page, views in hourly.items():
        q1, q3 = np.percentile(list(views.values()), [25, 75])
        if len(high := {h for h, n in views.items() if n > q3 + 3 * (q3 - q1)}) > 1:
            hours[page] = high
    root = {page: page for page in hours}

    def find(page):
        while root[page] != page:
            page = root[page]
        return page

    linked = set()
    for a, b in itertools.combinations(hours, 2):
        both = len(hours[a] & hours[b])
        if both >= 2 and 2 * both >= len(hours[a] | hours[b]):
            linked |= {a, b}
            low, high = sorted([find(a), find(b)], key=lambda p: [s.encode() for s in p])
            root[high] = low
    members = defaultdict(list)
    for page in linked:
        members[find(page)].append(page)
    return {(*page, *lead, len(pages), len(hours[page])) for lead, pages in members.items() for page in pages}


def test_events_of_planted_surges(spark):
    draw = random.Random(2)
    series = {}
    for i in range(60):
        high = draw.choice([{5, 6}, {5, 6, 7}, {5, 6, 7, 8}, {20, 21, 22}, {21, 22, 30, 31}, {40}, {50, 51, 52, 53, 54, 55}, {53, 54, 55, 56, 57}])
        high = {h for h in high if draw.random() > 0.1}
        series[draw.choice(["en", "de"]), f"Page_{i}"] = {h: 900 if h in high else 10 + h % 3 for h in range(70)}
    pv = fact_rows(spark, series)
    want = events_by_hand(pv)
    assert len({row[2:4] for row in want}) > 1
    assert sorted(map(tuple, surge_events(pv.union(pv)).collect())) == sorted(want)
    assert surge_events(pv.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_of_the_test_tables(spark, data_dir, folder):
    pv = read_pageviews(spark, f"{data_dir}/{folder}")
    assert sorted(map(tuple, surge_events(pv).collect())) == sorted(events_by_hand(pv))
