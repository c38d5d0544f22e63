"""Plan shapes: work stays in the JVM, filters reach the scan, top-k never sorts everything."""

from __future__ import annotations

import contextlib
import io

import pytest

from pagetide.plans import explore, files, series
from pagetide.sources import FactTable, read_pageviews

PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df, run: bool = False) -> str:
    if run:
        df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _batch_jobs():
    for module in (explore, series, files):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                yield pytest.param(fn, id=name)


# Unicode normalization and the cheapest division of a series have no built-in function; these
# jobs run them on distinct titles, and on series that vary enough to have a cut.
PYTHON_HELPERS = {"title_form_variants", "page_level_shifts"}


@pytest.mark.parametrize("job", list(_batch_jobs()))
def test_no_python_evaluation(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    uses_python = any(node in plan for node in PYTHON_NODES)
    assert uses_python == (job.__name__ in PYTHON_HELPERS)
    assert not any(node in plan for node in PAIRING_NODES)


def test_flagship_pushes_filters_and_prunes_columns(spark, data_dir):
    plan = plan_of(explore.top_daily_pages(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(project_name,en)" in plan and "IsNotNull(n_views)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "n_bytes" not in read_schema and "hour" not in read_schema and "year" not in read_schema


def test_top_k_per_group_limits_before_the_shuffle(spark, data_dir):
    plan = plan_of(explore.top_pages_per_project(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_outliers_reuse_the_histogram_shuffle(spark, data_dir):
    plan = plan_of(series.tukey_outliers(spark, f"{data_dir}/sf0.001"), run=True)
    assert "percentile" in plan
    assert "ReusedExchange" in plan


def test_fact_table_prunes_hours(spark, data_dir):
    fact = FactTable(spark, "plan_db.pageviews").create()
    fact.append(read_pageviews(spark, f"{data_dir}/sf0.001"))
    one_day = fact.read().where("year = '2020' AND month = '01' AND day = '01'")
    plan = plan_of(one_day)
    assert "PartitionFilters: [" in plan and "year_v" in plan.split("PartitionFilters: [")[1].split("]")[0]
    all_files = len(fact.read().inputFiles())
    assert 0 < len(one_day.inputFiles()) <= 24 < all_files


def test_fact_table_prunes_on_derived_dates(spark, data_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from pagetide.functions.time import row_timestamp

    fact = FactTable(spark, "plan_days_db.pageviews").create()
    fact.append(read_pageviews(spark, f"{data_dir}/sf0.001"))
    days = fact.read().where(F.to_date(row_timestamp()).isin([dt.date(2020, 1, 1), dt.date(2019, 12, 31)]))
    assert 0 < len(days.inputFiles()) <= 48 < len(fact.read().inputFiles())


def test_reissue_diff_prunes_the_fact_table_to_delivered_hours(spark, data_dir):
    from pagetide.operators.files import reissue_diff
    from pagetide.sources import read_dump_lines

    fact = FactTable(spark, "plan_dpp_db.pageviews").create()
    fact.append(read_pageviews(spark, f"{data_dir}/sf0.001"))
    plan = plan_of(reissue_diff(read_dump_lines(spark, f"{data_dir}/sf0.001"), fact.read()), run=True)
    assert "dynamicpruning" in plan.lower()
