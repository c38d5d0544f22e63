"""Tukey's rule per page: fixed cases, agreement with NumPy, and the per-page series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.operators import series

T0 = dt.datetime(2020, 1, 1)

# (counts, q1, q3, lo, hi, outliers) with k = 1.5.
TUKEY_CASES = [
    ([1, 2, 3, 4, 100], 2, 4, -1, 7, [100]),
    ([1, 50, 51, 52, 53], 50, 52, 47, 55, [1]),
    ([1, 2, 3, 4, 7], 2, 4, -1, 7, []),
    ([1, 2, 3, 4, 8], 2, 4, -1, 7, [8]),
    ([5, 5, 5, 5, 6], 5, 5, 5, 5, [6]),
    ([5, 5, 5, 5], 5, 5, 5, 5, []),
    ([42], 42, 42, 42, 42, []),
    ([1, 1, 1000], 1, 500.5, -748.25, 1249.75, []),
    ([1, 2, 3, 100], 1.75, 27.25, -36.5, 65.5, [100]),
    ([1, 2, 3, 4, 5, 9], 2.25, 4.75, -1.5, 8.5, [9]),
]


def _points(spark, by_page: dict):
    rows = [
        (page, T0 + dt.timedelta(hours=i), int(v))
        for page, counts in by_page.items()
        for i, v in enumerate(counts)
    ]
    return spark.createDataFrame(rows, "page_name string, ts timestamp_ntz, n_views bigint")


def test_fixed_tukey_cases(spark):
    pages = {f"p{i}": case[0] for i, case in enumerate(TUKEY_CASES)}
    pages[None] = [1, 2, 3, 4, 100]  # the unnamed page is a series of its own
    pts = _points(spark, pages)
    fences = {r.page_name: r for r in series.tukey_fences(pts).collect()}
    found = {}
    for r in series.tukey_outliers(pts).collect():
        found.setdefault(r.page_name, []).append(r.n_views)
    for i, (counts, q1, q3, lo, hi, outs) in enumerate(TUKEY_CASES):
        f = fences[f"p{i}"]
        assert (f.q1, f.q3, f.lo, f.hi) == pytest.approx((q1, q3, lo, hi)), counts
        assert sorted(found.get(f"p{i}", [])) == outs, counts
    assert found[None] == [100]


def test_outlier_series_keeps_pages_without_outliers(spark):
    pts = _points(spark, {"spiky": [1, 2, 3, 4, 100], "flat": [5, 5, 5, 5], "one": [42]})
    got = {r.page_name: [(p.ts, p.n_views) for p in r.outliers] for r in series.outlier_series(pts).collect()}
    assert got == {"spiky": [(T0 + dt.timedelta(hours=4), 100)], "flat": [], "one": []}


def test_page_series_sorted_and_keeps_same_hour_points(spark):
    rows = [("a", T0, 5), ("a", T0, 3), ("a", T0 - dt.timedelta(hours=1), 9), ("b", T0, 1)]
    pts = spark.createDataFrame(rows, "page_name string, ts timestamp_ntz, n_views bigint")
    got = {r.page_name: [(p.ts, p.n_views) for p in r.series] for r in series.page_series(pts).collect()}
    assert got["a"] == [(T0 - dt.timedelta(hours=1), 9), (T0, 3), (T0, 5)]
    assert got["b"] == [(T0, 1)]


counts = st.lists(st.integers(min_value=0, max_value=500), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(st.lists(counts, min_size=1, max_size=4), st.sampled_from([0.5, 1.5, 3.0]))
def test_matches_numpy_and_larger_k_never_adds(spark, pages, k):
    by_page = {f"p{i}": c for i, c in enumerate(pages)}
    pts = _points(spark, by_page)
    got = {}
    for r in series.tukey_outliers(pts, k).collect():
        got.setdefault(r.page_name, []).append(r.n_views)
    wider = series.tukey_outliers(pts, k * 2).count()
    want = {}
    for page, c in by_page.items():
        a = np.array(c, dtype=float)
        q1, q3 = np.percentile(a, 25), np.percentile(a, 75)
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        flagged = sorted(int(v) for v in a if v < lo or v > hi)
        if flagged:
            want[page] = flagged
    assert {p: sorted(v) for p, v in got.items()} == want
    assert wider <= sum(len(v) for v in want.values())


def test_outlier_bursts_group_consecutive_hours(spark):
    # Hours 0-19 hold 5; hours 20, 21 and 23 spike (23 twice, from two projects): two runs.
    counts = [5] * 20 + [500, 600, 5, 700]
    rows = [("p", T0 + dt.timedelta(hours=i), v) for i, v in enumerate(counts)]
    rows.append(("p", T0 + dt.timedelta(hours=23), 650))
    pts = spark.createDataFrame(rows, "page_name string, ts timestamp_ntz, n_views bigint")
    got = sorted(
        (r.start_ts, r.end_ts, r.hours, r.peak_views) for r in series.outlier_bursts(pts).collect()
    )
    assert got == [
        (T0 + dt.timedelta(hours=20), T0 + dt.timedelta(hours=21), 2, 600),
        (T0 + dt.timedelta(hours=23), T0 + dt.timedelta(hours=23), 1, 700),
    ]


@pytest.mark.parametrize("buckets", [1, 7, 1 << 20])
def test_heavy_pages_are_found_whatever_their_group(spark, buckets):
    from pagetide.operators.sketches import approx_top_pages

    # Made-up counts; one below zero must not hide the page that shares its group.
    counts = [(f"p{i % 500}", i % 7) for i in range(5000)] + [("hot", 300), ("hot", 200), (None, 400), ("odd", -450), ("gone", None)]
    pv = spark.createDataFrame(counts, "page_name string, n_views long")
    got = {r.page_name: r.est_views for r in approx_top_pages(pv, 0.02, buckets).collect()}
    assert got == {"hot": 500, None: 400}
