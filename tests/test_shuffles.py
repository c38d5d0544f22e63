"""How often, and in what form, questions about single pages shuffle the fact table."""

from __future__ import annotations

import pytest

from pagetide.operators.series import project_page_outliers, valid_points
from pagetide.operators.shifts import page_level_shifts
from pagetide.operators.surges import surging_hours
from pagetide.operators.traffic import audited_rows, hourly_page_views
from pagetide.schema import FACT_SCHEMA
from pagetide.sources.dumps import read_landing_lines
from pagetide.sources.export import exportable_views


@pytest.fixture
def pv(spark):
    return spark.createDataFrame([("en", "A", 5, 0, "2020", "01", "08", f"{h:02d}") for h in range(24)], FACT_SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_outliers_of_project_pages_need_one_shuffle(pv):
    plan = _plan(project_page_outliers(valid_points(pv, ("project_name", "page_name"))))
    assert plan.count("Exchange") == 1


def test_level_shifts_need_one_shuffle(pv):
    assert _plan(page_level_shifts(pv)).count("Exchange") == 1


def test_surging_hours_need_one_shuffle(pv):
    assert _plan(surging_hours(pv)).count("Exchange") == 1


def test_clean_hours_hold_no_sums_before_the_first_shuffle(pv):
    scanned = _plan(hourly_page_views(audited_rows(pv))).rsplit("Exchange", 1)[1]
    assert "Aggregate" not in scanned


def test_export_needs_one_shuffle_to_drop_copies_and_one_to_gather_an_hour(pv):
    plan = _plan(exportable_views(pv).sortWithinPartitions("hour", "project_name", "page_name"))
    assert plan.count("Exchange") == 2 and plan.count("Sort ") == 1


def test_numbering_lines_shuffles_their_path_once(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("a\nb\n")
    lines = read_landing_lines(spark, str(tmp_path), strip_prefix=f"file:{tmp_path}")
    shuffled = _plan(lines.drop("modified")).rsplit("Exchange", 1)[1].split("Project [", 1)[1].split("]", 1)[0]
    columns = [column.split(" AS ")[-1].split("#")[0] for column in shuffled.split(", ")]
    assert sorted(columns) == ["block", "line", "path", "row_id"]
    assert [tuple(r) for r in lines.select("path", "line_no", "line").orderBy("line_no").collect()] == [("/notes.txt", 1, "a"), ("/notes.txt", 2, "b")]
