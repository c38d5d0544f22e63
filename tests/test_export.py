"""Hourly dump files written from the fact table, on rows made up for the test and on the smallest tables."""

from __future__ import annotations

import gzip
import os

import pytest

from pagetide.sources import FactTable, read_pageviews
from pagetide.sources.dumps import dump_rows, read_landing_lines
from pagetide.sources.export import write_hourly_dumps

SCHEMA = "project_name string, page_name string, n_views bigint, n_bytes bigint, year string, month string, day string, hour string"


def contents(root):
    return {name: gzip.open(f"{root}/{name}", "rb").read() for name in os.listdir(root) if name.endswith(".gz") and not name.startswith(".")}


def test_each_hour_is_one_sorted_gzip_file(spark, tmp_path):
    hour = ("2020", "01", "01", "02")
    rows = [
        ("en", "b", 1, 5, *hour),
        ("en", "b", 1, 5, *hour),
        ("en", "b", 2, 6, *hour),
        ("en", "a\tz", 3, 0, *hour),
        ("en", "a", 3, 0, *hour),
        ("de", "\U0001f600", 4, 0, *hour),
        ("de", "￮", 4, 0, *hour),
        ("en", "a b", 9, 0, *hour),
        ("en", "a\rb", 9, 0, *hour),
        ("en", "", 9, 0, *hour),
        (None, "a", 9, 0, *hour),
        ("en", "a", None, 0, *hour),
        ("en", "a", 9, 0, "2020", "02", "30", "01"),
        ("en", "later", 0, 0, "2020", "3", "8", "2"),
    ]
    root = str(tmp_path / "dumps")
    written = write_hourly_dumps(spark.createDataFrame(rows, SCHEMA), root)
    assert [os.path.basename(p) for p in written] == ["pageviews-20200101-020000.gz", "pageviews-20200308-020000.gz"]
    assert contents(root) == {
        "pageviews-20200101-020000.gz": "de ￮ 4 0\nde \U0001f600 4 0\nen a 3 0\nen a\tz 3 0\nen b 3 0\n".encode(),
        "pageviews-20200308-020000.gz": b"en later 0 0\n",
    }
    assert not [name for name in os.listdir(root) if name.startswith("_")]
    with pytest.raises(FileExistsError):
        write_hourly_dumps(spark.createDataFrame(rows, SCHEMA), root)
    assert write_hourly_dumps(spark.createDataFrame([], SCHEMA), str(tmp_path / "none")) == []


def test_counts_of_an_hour_add_up_whatever_their_number_and_the_form_of_their_time(spark, tmp_path):
    forms = [("2020", "01", "01", "02"), ("2020", "1", "1", "2"), ("2020", "01", "01", "02")]
    rows = [("en", page, n, None, *form) for page in ("a", "b") for n in (0, 3, 3, -1) for form in forms]
    root = str(tmp_path / "dumps")
    write_hourly_dumps(spark.createDataFrame(rows, SCHEMA), root)
    assert contents(root) == {"pageviews-20200101-020000.gz": b"en a 4 0\nen b 4 0\n"}


def test_loading_the_files_and_exporting_again_gives_the_same_files(spark, data_dir, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    write_hourly_dumps(read_pageviews(spark, f"{data_dir}/odd"), first)
    fact = FactTable(spark, "export_db.pageviews").create()
    fact.append(dump_rows(read_landing_lines(spark, first, numbered=False)))
    write_hourly_dumps(fact.read(), second)
    assert contents(first) == contents(second) and contents(first)
