"""Reading dump files from landing folders, index links, and loading the fact table."""

from __future__ import annotations

import gzip
import os
import tempfile
from collections import Counter

import pytest

from pagetide.operators import audit
from pagetide.plans.loads import load_dumps, replace_delivered_hours
from pagetide.schema import FACT_COLUMNS
from pagetide.sources import FactTable, extract_links, read_landing_lines, scan_day
from pagetide.sources.dumps import dump_rows

# Made-up dump lines, including deliberately damaged ones.
FIRST = [
    "en Main_Page 120 0",
    "en Champagne 7 0",
    "en champagne 2 0",
    "de Champagne 3 0",
    "en.b Cookbook:Toast 1 0",
    'en "Unclosed_quote 4 0',
    'en "Heroes" 6 0',
    "en  5 0",
    "en Two words 9 0",
    "en Short",
    "en Bad_count x 0",
    "en Extra 8 0 tail",
    "fr Caf%C3%A9 2 0",
    "en Huge 99999999999999999999 0",
    "",
]
FILES = {
    "pageviews-20160101-000000.gz": FIRST,
    "pageviews-20160101-010000.gz": ["en Main_Page 100 0", "en Champagne 30 0\r"],
    "pageviews-20160102-000000.gz": ["en Main_Page 90 0", "en Champagne 4 0"],
}


def _write(folder: str, files: dict, one_dir_per_file: bool) -> str:
    for name, lines in files.items():
        where = os.path.join(folder, name[:-3]) if one_dir_per_file else folder
        os.makedirs(where, exist_ok=True)
        with gzip.open(os.path.join(where, name), "wt", newline="") as f:
            f.write("\n".join(lines) + "\n")
    return folder


@pytest.mark.parametrize("one_dir_per_file", [False, True])
def test_landing_files_round_trip(spark, one_dir_per_file):
    root = _write(tempfile.mkdtemp(prefix="landing-"), FILES, one_dir_per_file)
    lines = read_landing_lines(spark, root)
    assert lines.count() == 19
    numbered = {(os.path.basename(r.path), r.line_no): r.line for r in lines.collect()}
    assert numbered[("pageviews-20160101-000000.gz", 8)] == "en  5 0"
    assert numbered[("pageviews-20160101-010000.gz", 2)] == "en Champagne 30 0\r"
    rows = dump_rows(lines)
    assert rows.count() == 18
    per_project = {r.project_name: r["count"] for r in rows.groupBy("project_name").count().collect()}
    assert per_project == {"en": 15, "de": 1, "en.b": 1, "fr": 1}
    assert scan_day(lines, "20160101").count() == 16
    assert read_landing_lines(spark, root, glob="pageviews-20160102-*.gz").count() == 2


def test_invalid_name_refuses_whole_load(spark):
    root = _write(tempfile.mkdtemp(prefix="landing-"), {**FILES, "pageviews-2016-bad.gz": ["en X 1 0"]}, False)
    fact = FactTable(spark, "bad_load_db.pageviews").create()
    with pytest.raises(ValueError, match="not hourly dump names"):
        load_dumps(read_landing_lines(spark, root), fact)
    assert fact.read().count() == 0


def test_append_then_replace_hours(spark):
    root = _write(tempfile.mkdtemp(prefix="landing-"), FILES, False)
    lines = read_landing_lines(spark, root)
    fact = FactTable(spark, "replace_db.pageviews").create()
    load_dumps(lines, fact)
    load_dumps(lines, fact)
    assert fact.read().count() == 36
    replace_delivered_hours(lines, fact)
    once = Counter(tuple(r) for r in fact.read().collect())
    assert sum(once.values()) == 18
    replace_delivered_hours(lines, fact)
    assert Counter(tuple(r) for r in fact.read().collect()) == once
    assert fact.read().columns == FACT_COLUMNS
    padded = fact.read().where("hour = '01'").count()
    assert padded == 2


def test_fact_table_keeps_null_and_empty_parts_apart(spark):
    rows = [
        ("en", "A", 1, 0, "", "01", "01", "00"),
        ("en", "B", 2, 0, None, "01", "01", "00"),
        ("en", "C", 3, 0, "2020", "01", "01", "00"),
    ]
    df = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(FACT_COLUMNS, ["string", "string", "bigint", "bigint"] + ["string"] * 4)))
    fact = FactTable(spark, "parts_db.pageviews").create()
    fact.append(df)
    got = {r.page_name: r.year for r in fact.read().collect()}
    assert got == {"A": "", "B": None, "C": "2020"}
    fact.replace_hours(df.where("page_name = 'C'"))
    assert fact.read().count() == 3
    assert audit.dedupe_rows(fact.read()).count() == 3


def test_extract_links(spark):
    html = "\n".join(
        [
            '<a href="pageviews-20160101-000000.gz">hour 0</a>',
            '<a class="f" href="pageviews-20160101-010000.gz">hour 1</a>',
            '<a href="pageviews-20160102-000000.gz">next day</a>',
            '<a href="projectviews-20160101-000000">other data</a>',
            '<a href="../">up</a>',
            '<a name="top">no href</a>',
        ]
    )
    url = "https://dumps.example.org/2016/2016-01/"
    df = spark.createDataFrame([(url, html)], "url string, html string")
    got = [r.link for r in extract_links(df, "pageviews-20160101").collect()]
    assert got == [url + "pageviews-20160101-000000.gz", url + "pageviews-20160101-010000.gz"]


def test_delimited_scan_agrees_with_line_parser(spark):
    root = _write(tempfile.mkdtemp(prefix="landing-"), FILES, True)
    from pagetide.sources import add_file_time, scan_delimited

    by_csv = add_file_time(scan_delimited(spark, root)).select(*FACT_COLUMNS)
    by_lines = dump_rows(read_landing_lines(spark, root))
    assert Counter(map(tuple, by_csv.collect())) == Counter(map(tuple, by_lines.collect()))
    damaged = {r.damaged for r in scan_delimited(spark, root).where("damaged IS NOT NULL").collect()}
    assert damaged == {"en Two words 9 0", "en Short", "en Bad_count x 0", "en Extra 8 0 tail", "en Huge 99999999999999999999 0", "en Champagne 30 0"}


def test_catalog_helpers(spark, data_dir):
    from pagetide.sources import (
        add_time_columns,
        create_or_append,
        create_table_as,
        insert_append,
        read_pageviews,
        scan_sql_cached,
        scan_table,
    )

    pv = read_pageviews(spark, f"{data_dir}/sf0.001")
    create_table_as(pv, "helpers_db.pv")
    insert_append(pv, "helpers_db.pv")
    create_or_append(pv, "helpers_db.pv")
    assert scan_table(spark, "pv", "helpers_db").count() == 3 * pv.count()
    cached = scan_sql_cached(spark, "SELECT project_name FROM helpers_db.pv WHERE project_name = 'en'")
    assert cached.is_cached and cached.count() == 3 * pv.where("project_name = 'en'").count()
    stamped = add_time_columns(pv.select("project_name"), "2016", "01", "01", "05").first()
    assert (stamped.year, stamped.month, stamped.day, stamped.hour) == ("2016", "01", "01", "05")


def test_daily_summary_merge_equals_recomputation_and_reruns(spark):
    from pagetide.plans.loads import create_summary, daily_summary, merge_into_summary

    root = _write(tempfile.mkdtemp(prefix="landing-"), FILES, False)
    lines = read_landing_lines(spark, root)
    fact = FactTable(spark, "rollup_db.pageviews").create()
    load_dumps(lines.where(~lines.path.endswith("pageviews-20160102-000000.gz")), fact)
    create_summary(fact, "rollup_db.daily")
    staged = replace_delivered_hours(lines, fact)
    merge_into_summary(staged, fact, "rollup_db.daily")
    merged = Counter(map(tuple, spark.table("rollup_db.daily").select("project_name", "page_name", "date", "daily_views").collect()))
    fresh = Counter(map(tuple, daily_summary(fact.read()).select("project_name", "page_name", "date", "daily_views").collect()))
    assert merged == fresh
    merge_into_summary(staged, fact, "rollup_db.daily")
    again = Counter(map(tuple, spark.table("rollup_db.daily").select("project_name", "page_name", "date", "daily_views").collect()))
    assert again == merged


def test_fact_rows_round_trip_through_hourly_dump_files(spark, data_dir):
    """One day of the fact table, written as hourly gzip dumps and loaded back, is unchanged."""
    import duckdb

    con = duckdb.connect()
    rows = con.execute(
        f"SELECT * FROM read_parquet('{data_dir}/sf0.001/pageviews.parquet') "
        "WHERE year = '2020' AND month = '01' AND day = '01' AND length(hour) = 2 "
        "AND (page_name IS NULL OR strpos(page_name, ' ') = 0)"
    ).fetchall()
    assert rows
    root = tempfile.mkdtemp(prefix="round-trip-")
    by_hour: dict = {}
    for project, page, views, size, year, month, day, hour in rows:
        fields = ["" if v is None else str(v) for v in (project, page, views, size)]
        by_hour.setdefault(f"pageviews-{year}{month}{day}-{hour}0000.gz", []).append(" ".join(fields))
    _write(root, by_hour, True)
    loaded = dump_rows(read_landing_lines(spark, root))

    def blank_is_null(v):
        return None if v == "" else v

    want = Counter((blank_is_null(p), blank_is_null(n), v, b, y, m, d, h) for p, n, v, b, y, m, d, h in rows)
    assert Counter(map(tuple, loaded.collect())) == want


def test_day_scan_of_files_matches_day_scan_of_lines(spark):
    from pagetide.sources import scan_day_files

    root = _write(tempfile.mkdtemp(prefix="landing-"), FILES, True)
    from_files = scan_day_files(spark, root, "20160101")
    from_lines = scan_day(read_landing_lines(spark, root), "20160101")
    assert from_files.count() == 16
    assert Counter(map(tuple, from_files.collect())) == Counter(map(tuple, from_lines.collect()))


def test_unnumbered_lines_load_the_same_rows_without_a_shuffle(spark):
    import contextlib
    import io

    root = _write(tempfile.mkdtemp(prefix="landing-"), FILES, False)
    plain = read_landing_lines(spark, root, numbered=False)
    assert Counter(map(tuple, dump_rows(plain).collect())) == Counter(map(tuple, dump_rows(read_landing_lines(spark, root)).collect()))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        dump_rows(plain).explain()
    assert "Exchange" not in out.getvalue()


def test_a_named_load_run_again_replaces_itself(spark):
    columns = ",".join(f"{c} {t}" for c, t in zip(FACT_COLUMNS, ["string", "string", "bigint", "bigint"] + ["string"] * 4))
    hour = ("2020", "01", "01", "00")
    row = lambda page: spark.createDataFrame([("en", page, 1, 0, *hour)], columns)
    fact = FactTable(spark, "named_db.pageviews").create()
    pages = lambda: sorted(r.page_name for r in fact.read().collect())
    fact.append(row("A"))
    for _ in range(2):
        fact.append_once(row("B"), "stream-0")
    fact.append_once(row("C"), "stream-1")
    assert pages() == ["A", "B", "C"]
    fact.replace_hours(row("D"))
    assert pages() == ["D"]


def test_replacing_hours_reads_the_rows_once_if_no_load_has_a_name(spark):
    columns = ",".join(f"{c} {t}" for c, t in zip(FACT_COLUMNS, ["string", "string", "bigint", "bigint"] + ["string"] * 4))
    rows = [("en", "A", 1, 0, "2020", "01", "01", "00"), ("en", "A", 1, 0, "2020", "01", "01", "00"), (None, None, None, None, None, "", "01", "00")]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    fact = FactTable(spark, "read_once_db.pageviews").create()
    fact.replace_hours(spark.createDataFrame(rows, columns).mapInPandas(counted, columns))
    assert read.value == len(rows)
    assert Counter(map(tuple, fact.read().collect())) == Counter(rows)


def test_replaced_hours_lose_their_named_loads_and_other_hours_keep_them(spark):
    columns = ",".join(f"{c} {t}" for c, t in zip(FACT_COLUMNS, ["string", "string", "bigint", "bigint"] + ["string"] * 4))
    row = lambda page, hour, year="2020": ("en", page, 1, 0, year, "01", "01", hour)
    fact = FactTable(spark, "named_hours_db.pageviews").create()
    fact.append_once(spark.createDataFrame([row("A", "00"), row("B", "01")], columns), "stream-0")
    fact.replace_hours(spark.createDataFrame([row("C", "00"), row("C", "00"), row("D", "00", None)], columns))
    assert sorted(r.page_name for r in fact.read().collect()) == ["B", "C", "C", "D"]


def test_the_announced_files_of_a_day_are_loaded_once_each(spark):
    from pagetide.plans.loads import load_listed_day

    # Made-up files: the day's second hour is not announced, and its first one landed twice.
    files = {
        "a/pageviews-20160101-000000.gz": ["en A 1 0", "en B 5\r"],
        "b/pageviews-20160101-000000.gz": ["en A 2 0"],
        "a/pageviews-20160101-010000.gz": ["en A 3 0"],
        "a/pageviews-20160102-000000.gz": ["en A 4 0"],
    }
    root = tempfile.mkdtemp(prefix="landing-")
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with gzip.open(f"{root}/{name}", "wt", newline="") as f:
            f.write("\n".join(lines) + "\n")
    links = "".join(f'<a href="2016/{name}">x</a>' for name in ["pageviews-20160101-000000.gz"] * 2 + ["pageviews-20160102-000000.gz"])
    index = spark.createDataFrame([("https://dumps.example.org/", links)], "url string, html string")
    fact = FactTable(spark, "listed_db.pageviews").create()
    load_listed_day(index, root, "20160101", fact)
    assert sorted((r.page_name, r.n_views, r.hour) for r in fact.read().collect()) == [("A", 1, "00"), ("A", 2, "00"), ("B", 5, "00")]
    load_listed_day(index, root, "20170101", fact)
    assert fact.read().count() == 3


def test_listed_day_loads_announced_files_by_schema(spark):
    from pagetide.plans.loads import load_listed_day

    root = _write(tempfile.mkdtemp(prefix="landing-"), FILES, False)
    _write(f"{root}/again", {"pageviews-20160101-010000.gz": FILES["pageviews-20160101-010000.gz"]}, True)
    page = lambda *names: spark.createDataFrame([("https://dumps.example.org/", "".join(f'<a href="{n}">{n}</a>\n' for n in names))], "url string, html string")
    fact = FactTable(spark, "listed_schema_db.pageviews")
    index = page("pageviews-20160101-010000.gz", "pageviews-20160101-010000.gz", "pageviews-20160101-020000.gz", "pageviews-20160102-000000.gz")
    staged = load_listed_day(index, root, "20160101", fact)
    # Two landed copies of the one announced file; other hours and days stay out.
    want = [("en", "Champagne", 30, 0, "2016", "01", "01", "01"), ("en", "Main_Page", 100, 0, "2016", "01", "01", "01")]
    assert sorted(map(tuple, fact.read().collect())) == sorted(2 * want)
    assert [r.damaged for r in staged.where("damaged IS NOT NULL").collect()] == 2 * ["en Champagne 30 0"]
    assert load_listed_day(index, root, "20160103", fact).count() == 0 and fact.read().count() == 4
    _write(root, {"old-pageviews-20160101-010000.gz": ["en A 1 0"]}, False)
    with pytest.raises(ValueError, match="old-pageviews"):
        load_listed_day(page("old-pageviews-20160101-010000.gz"), root, "20160101", fact)


def test_split_titles_are_rejoined_and_the_rest_is_kept_apart(spark):
    from pagetide.plans.loads import load_split_titles

    lines = ["en A b_c 5 0", "en A_b c 6 0\r", "en A b c 7 0", "en Plain 8 0", "en A  b 9 0", "en A b x 0", "en Short", ""]
    root = _write(tempfile.mkdtemp(prefix="landing-"), {"pageviews-20160101-050000.gz": lines}, False)
    fact = FactTable(spark, "titles_db.pageviews")
    got = load_split_titles(read_landing_lines(spark, root), fact, "titles_db.quarantine").orderBy("line_no").collect()
    assert [(r.line_no, r.page_name, r.n_views) for r in got] == [(1, "A_b_c", 5), (2, "A_b_c", 6), (3, "A_b_c", 7)]
    assert {(r.page_name, r.n_views, r.hour) for r in fact.read().collect()} == {("A_b_c", n, "05") for n in (5, 6, 7)}
    assert {r.line for r in spark.table("titles_db.quarantine").collect()} == {"en A  b 9 0", "en A b x 0", "en Short"}
