"""The weighted sample of pages: its size, its threshold and estimates over many seeds, on made-up totals."""

from __future__ import annotations

import pytest

from pagetide.operators.traffic import weighted_page_sample

PAGES = [(f"w{i % 3}" if i % 10 else None, f"p{i}", int(100_000 / (i + 1)) + 1) for i in range(400)]


@pytest.fixture(scope="module")
def views(spark):
    halves = [(w, p, n // 2) for w, p, n in PAGES] + [(w, p, n - n // 2) for w, p, n in PAGES]
    odd = [("w0", "none", None), ("w0", "zero", 0), (None, "w1", 7), ("w1", None, 7)]
    return spark.createDataFrame(halves + odd, "project_name string, page_name string, n_views long").repartition(3).cache()


def test_size_threshold_and_order(views):
    sample = weighted_page_sample(views, 50, seed=1).collect()
    assert len(sample) == 50
    lifted = {r.est_views for r in sample if r.est_views > r.total_views}
    assert len(lifted) == 1
    totals = {(w, p): n for w, p, n in PAGES} | {(None, "w1"): 7, ("w1", None): 7}
    found = {(r.project_name, r.page_name): r.total_views for r in sample}
    assert all(totals[page] == n for page, n in found.items())
    assert {page for page, n in totals.items() if n > max(lifted)} <= found.keys()
    again = weighted_page_sample(views.repartition(7), 50, seed=1).collect()
    assert sorted(map(str, sample)) == sorted(map(str, again))
    whole = weighted_page_sample(views, 1000).collect()
    assert len(whole) == len(totals) and all(r.est_views == r.total_views for r in whole)


def test_estimates_have_no_bias(views):
    seeds = range(60)
    estimates = {"w1": 0.0, "w2": 0.0}
    for seed in seeds:
        for r in weighted_page_sample(views, 60, seed).where("project_name IN ('w1', 'w2')").collect():
            estimates[r.project_name] += r.est_views / len(seeds)
    for project, estimate in estimates.items():
        true = sum(n for w, _, n in PAGES if w == project) + 7 * (project == "w1")
        assert estimate == pytest.approx(true, rel=0.03)


def test_no_pages(views):
    assert weighted_page_sample(views.where("n_views IS NULL"), 5).collect() == []
