"""Column functions: hours from strings, dump names, dump lines, project codes."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.functions import (
    base_name,
    dump_fields,
    family,
    file_time_parts,
    file_timestamp,
    hour_timestamp,
    language,
    line_problem,
    stem,
    strip_cr,
)


def test_hour_timestamp_rejects_impossible_parts(spark):
    rows = [
        ("2020", "01", "08", "05", dt.datetime(2020, 1, 8, 5)),
        ("2020", "1", "8", "5", dt.datetime(2020, 1, 8, 5)),
        ("2020", "02", "30", "00", None),
        ("2020", "13", "01", "00", None),
        ("2020", "01", "01", "24", None),
        ("", "01", "01", "00", None),
        (None, "01", "01", "00", None),
        ("+2020", "01", "01", "00", None),
        ("99999999999", "01", "01", "00", None),
    ]
    df = spark.createDataFrame(rows, "y string, m string, d string, h string, want timestamp_ntz")
    for r in df.select(hour_timestamp("y", "m", "d", "h").alias("got"), "want").collect():
        assert r.got == r.want


def test_dump_names(spark):
    names = [
        ("pageviews-20160101-050000", ("2016", "01", "01", "05"), dt.datetime(2016, 1, 1, 5)),
        ("pageviews-20160101-050000.gz", ("2016", "01", "01", "05"), dt.datetime(2016, 1, 1, 5)),
        ("pageviews-20160101-050001.gz", ("2016", "01", "01", "05"), None),
        ("pageviews-20160230-000000.gz", ("2016", "02", "30", "00"), None),
        ("pageviews-20200109-240000.gz", ("2020", "01", "09", "24"), None),
        ("notes.txt", (None, None, None, None), None),
        ("pageviews-20160101-050000.GZ", (None, None, None, None), None),
    ]
    df = spark.createDataFrame([(n,) for n, _, _ in names], "name string")
    got = df.select("name", *file_time_parts("name"), file_timestamp("name").alias("ts")).collect()
    for r, (_, parts, ts) in zip(got, names):
        assert tuple(r[1:5]) == parts
        assert r.ts == ts
    assert df.select(stem("name")).first()[0] == "pageviews-20160101-050000"


DIRTY_LINES = [
    ("en Main_Page 120 0", ("en", "Main_Page", 120, 0), None),
    ('en "Unclosed_quote 4 0', ("en", '"Unclosed_quote', 4, 0), None),
    ('en "Heroes" 6 0', ("en", '"Heroes"', 6, 0), None),
    ("en  5 0", ("en", None, 5, 0), "empty_page"),
    ("en Two words 9 0", ("en", "Two", None, 9), "field_count"),
    ("en Short", ("en", "Short", None, None), "field_count"),
    ("en Bad_count x 0", ("en", "Bad_count", None, 0), "bad_views"),
    ("en Extra 8 0 tail", ("en", "Extra", 8, 0), "field_count"),
    ("fr Caf%C3%A9 2 0", ("fr", "Caf%C3%A9", 2, 0), None),
    ("en Huge 99999999999999999999 0", ("en", "Huge", None, 0), "bad_views"),
    (" Lead 3 0", (None, "Lead", 3, 0), "empty_project"),
    ("en Neg -3 +4", ("en", "Neg", -3, 4), None),
    ("en Bytes 3 z", ("en", "Bytes", 3, None), "bad_bytes"),
]


def test_dump_lines_parse_permissively(spark):
    df = spark.createDataFrame([(line,) for line, _, _ in DIRTY_LINES], "line string")
    got = df.select(*dump_fields("line"), line_problem("line").alias("problem")).collect()
    for r, (line, fields, problem) in zip(got, DIRTY_LINES):
        assert tuple(r[:4]) == fields, line
        assert r.problem == problem, line


def test_project_codes(spark):
    codes = [
        ("en", "en", "wikipedia"),
        ("en.m", "en", "wikimedia"),
        ("de.d", "de", "wiktionary"),
        ("en.mw", "en", "wikipedia mobile"),
        ("en.m.b", "en", None),
        ("xx.zz", "xx", None),
        ("EN", "EN", "wikipedia"),
        ("En.M", "En", None),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in codes], "project_name string")
    got = df.select("project_name", language().alias("l"), family().alias("f")).collect()
    assert [(r.project_name, r.l, r.f) for r in got] == codes
    assert spark.range(1).select(family(F.lit(None).cast("string"))).first()[0] is None


def _python_parse(line: str):
    """The dump-line rules written plainly in Python, to check the column expressions against."""
    import re

    fields = line.split(" ")

    def field(i):
        return fields[i] if i < len(fields) and fields[i] != "" else None

    def count(v):
        if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
            return None
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None

    problem = None
    if len(fields) != 4:
        problem = "field_count"
    elif fields[0] == "":
        problem = "empty_project"
    elif fields[1] == "":
        problem = "empty_page"
    elif count(fields[2]) is None:
        problem = "bad_views"
    elif count(fields[3]) is None:
        problem = "bad_bytes"
    return (field(0), field(1), count(field(2)), count(field(3))), problem


TOKENS = ["en", "de.m", "Main_Page", '"Quoted', "Caf%C3%A9", "12", "-3", "+7", "0", "x", "1e5",
          "99999999999999999999", "9223372036854775807", "9223372036854775808", "", "é"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TOKENS), min_size=0, max_size=6), min_size=1, max_size=20))
def test_line_parsing_matches_plain_rules(spark, token_lists):
    lines = [" ".join(t) for t in token_lists]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select(*dump_fields("line"), line_problem("line").alias("problem")).collect()
    for r, line in zip(got, lines):
        fields, problem = _python_parse(line)
        assert tuple(r[:4]) == fields, line
        assert r.problem == problem, line


def test_lines_are_read_without_rewriting_patterns(spark):
    df = spark.createDataFrame([("/in/pageviews-20200108-050000.gz", "en A 1 0\r")], "path string, line string")
    read = df.select(*file_time_parts(base_name("path")), strip_cr("line"))
    assert tuple(read.first()) == ("2020", "01", "08", "05", "en A 1 0")
    assert "regexp_" not in read._jdf.queryExecution().optimizedPlan().toString()
