"""Jobs whose answer is not one fixed table: checked by laws and error bounds."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from pagetide.operators import explore, sketches
from pagetide.operators.series import valid_points
from pagetide.plans import explore as explore_jobs
from pagetide.plans import loads
from pagetide.plans import series as series_jobs
from pagetide.sources import read_pageviews
from tests.compare import duck, rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_preview_rows_come_from_the_project(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    _, got = spark_rows(explore_jobs.preview_rows(spark, folder))
    cols, src = duck("SELECT page_name, n_views, n_bytes, year, month, day, hour FROM pageviews WHERE project_name = 'en'", folder)
    source = rows(src)
    assert sum(got.values()) == min(10, sum(source.values()))
    assert not (got - source)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_sample_keeps_whole_pages_deterministically(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    pv = read_pageviews(spark, folder)
    sample = explore.sample_pages(pv, 0.1)
    kept = sample.select("page_name").distinct()
    whole = pv.join(kept, pv.page_name.eqNullSafe(kept.page_name), "left_semi")
    assert whole.count() == sample.count()
    share = kept.count() / pv.select("page_name").distinct().count()
    assert abs(share - 0.1) <= 0.03
    again = explore.sample_pages(pv, 0.1)
    assert Counter(map(tuple, sample.collect())) == Counter(map(tuple, again.collect()))
    assert loads.sample_pages(spark, folder).count() == sample.count()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_distinct_pages_within_bound(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    est = {r.project_name: r.est_pages for r in explore_jobs.approx_distinct_pages(spark, folder).collect()}
    _, exact = duck(
        "SELECT project_name, COUNT(DISTINCT page_name) FROM pageviews WHERE project_name IS NOT NULL GROUP BY 1", folder
    )
    assert set(est) == {p for p, _ in exact}
    for p, n in exact:
        assert abs(est[p] - n) <= 0.1 * n + 1, p


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_quartiles_are_own_counts_within_rank_error(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    pts = valid_points(read_pageviews(spark, folder))
    approx = sketches.approx_page_quartiles(pts)
    per_page = pts.groupBy("page_name").agg(F.sort_array(F.collect_list("n_views")).alias("v"))
    joined = approx.join(per_page, approx.page_name.eqNullSafe(per_page.page_name))
    for r in joined.collect():
        n = len(r.v)
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            positions = [i + 1 for i, x in enumerate(r.v) if x == q]
            assert positions, (r.v, q)
            assert min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_outliers_close_to_exact(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    exact = series_jobs.tukey_outliers(spark, folder).count()
    approx = series_jobs.approx_tukey_outliers(spark, folder).count()
    assert abs(approx - exact) <= 0.2 * exact + 5


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_page_and_outlier_series_match_brute_force(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    series_rows = {r.page_name: [(p.ts, p.n_views) for p in r.series] for r in series_jobs.page_series(spark, folder).collect()}
    outlier_rows = {r.page_name: [(p.ts, p.n_views) for p in r.outliers] for r in series_jobs.outlier_series(spark, folder).collect()}
    assert set(series_rows) == set(outlier_rows)
    for page, pts in series_rows.items():
        assert pts == sorted(pts)
    outs = {}
    for r in series_jobs.tukey_outliers(spark, folder).collect():
        outs.setdefault(r.page_name, []).append((r.ts, r.n_views))
    for page, pts in outlier_rows.items():
        assert pts == sorted(outs.get(page, []))
    con = duckdb.connect()
    n_pages = con.execute(
        f"SELECT COUNT(DISTINCT COALESCE(page_name, chr(0))) FROM read_parquet('{folder}/pageviews.parquet') "
        "WHERE n_views IS NOT NULL"
    ).fetchone()[0]
    assert len(series_rows) <= n_pages


def test_explore_report_sections(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    report = explore_jobs.explore_report(spark, folder)
    sections = {r.section: r["count"] for r in report.groupBy("section").count().collect()}
    assert sections["top_hourly"] == 10 and sections["top_daily"] == 10 and sections["top_total"] == 30
    assert sections["english_rows"] == 1
    en = report.where("section = 'english_rows'").first().value
    assert en == read_pageviews(spark, folder).where("project_name = 'en'").count()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_title_form_variants_match_brute_force(spark, data_dir, folder_name):
    from pagetide.operators.titles import canonical_form

    folder = f"{data_dir}/{folder_name}"
    _, records = duck("SELECT page_name, n_views FROM pageviews WHERE page_name IS NOT NULL", folder)
    groups: dict = {}
    for page, views in records:
        g = groups.setdefault(canonical_form(page), [set(), 0, 0])
        g[0].add(page)
        g[1] += 1
        g[2] += views or 0
    want = {k: (sorted(v[0], key=lambda t: t.encode()), v[1], v[2]) for k, v in groups.items() if len(v[0]) >= 2}
    got = {
        r.canonical: (list(r.forms), r.rows, r.total_views)
        for r in explore_jobs.title_form_variants(spark, folder).collect()
    }
    assert got == want
