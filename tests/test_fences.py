"""Fences from stored sketches, against exact ranks of small made-up page counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import duckdb
import pytest
from pagetide.plans import _sql
from pagetide.plans.series import refresh_page_fences

POINT = "page_name string, ts timestamp_ntz, n_views long"
START = dt.datetime(2020, 1, 1)


def assert_near_exact(found, counts):
    """Every quartile is a count of its page, at most 1% of the page's points and one from its rank."""
    assert {r.page_name: r.n for r in found} == {page: len(values) for page, values in counts.items()}
    for r in found:
        values = sorted(counts[r.page_name])
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            ranks = [i for i, v in enumerate(values, 1) if v == q]
            assert ranks and min(abs(i - p * r.n) for i in (ranks[0], ranks[-1], *ranks)) <= 0.01 * r.n + 1, (r, p)
        assert r.lo == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1)) and r.hi == pytest.approx(r.q3 + 1.5 * (r.q3 - r.q1))


def by_page(rows):
    counts = defaultdict(list)
    for page, _, n in rows:
        counts[page].append(n)
    return counts


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delivered_files_replace_their_hours(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    con = duckdb.connect()
    for table in ("pageviews", "dump_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    batch = f"SELECT * FROM ({_sql.DUMP_ROWS})"
    rows = con.execute(f"""
        SELECT page_name, ts, n_views FROM (SELECT *, {_sql.hour_ts()} AS ts FROM (
          SELECT * FROM pageviews WHERE (year, month, day, hour) NOT IN (SELECT year, month, day, hour FROM ({batch}) WHERE year IS NOT NULL)
            OR year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL
          UNION ALL SELECT DISTINCT * FROM ({batch}))) WHERE ts IS NOT NULL AND n_views IS NOT NULL""").fetchall()
    assert_near_exact(refresh_page_fences(spark, folder).collect(), by_page(rows))
