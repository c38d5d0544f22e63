"""Operators that return the caller's rows keep all other columns, whatever their names; and overlaps of spans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pagetide.llm.decontamination import remove_contaminated
from pagetide.llm.lines import remove_repeated_lines
from pagetide.llm.secrets import _without
from pagetide.llm.simhash import keep_one_per_group

NAMES = ["_id", "_key", "_hash", "_text", "_lines", "_null", "row", "key", "id", "text_hash", "own_id", "n"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["a made up line\nthen another one\nand a third", "something else entirely is written in here", None, ""]
    rows = [(i, text, *(f"{name} {i}" for name in NAMES)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in NAMES))


@pytest.mark.parametrize("operator", ["lines", "near", "benchmark"])
def test_columns_come_back_as_they_were(spark, docs, operator):
    benchmark = spark.createDataFrame([("one", "something else entirely")], "item_id string, text string")
    run = {"lines": remove_repeated_lines, "near": keep_one_per_group, "benchmark": lambda d: remove_contaminated(d, benchmark)}[operator]
    got = run(docs).select(docs.columns).collect()
    # Near-duplicates: the empty text goes with the missing one, since neither has words.
    assert sorted(r.doc_id for r in got) == {"lines": [0, 1, 2, 3], "near": [0, 1, 2], "benchmark": [0, 2, 3]}[operator]
    want = {r.doc_id: r for r in docs.collect()}
    assert all(r == want[r.doc_id] for r in got)


def test_spans_are_compared_with_all_that_overlap_them(spark):
    draw = random.Random(4)
    made = lambda n, most: [(s, s + draw.randint(1, most)) for s in (draw.randrange(90_000) for _ in range(n))]
    spans, others = made(800, 30) + made(5, 20_000), made(300, 40) + made(2, 9000)
    array = "array<struct<start:int,end:int>>"
    df = spark.createDataFrame([(spans, others, 120_000), ([], others, 10), (spans, [], 120_000)], f"spans {array}, others {array}, length int")
    overlap = lambda s, o: (o["start"] < s["end"]) & (s["start"] < o["end"])
    got = [[tuple(s) for s in r[0]] for r in df.select(_without(F.col("spans"), F.col("others"), F.col("length"), overlap)).collect()]
    assert got == [[s for s in spans if not any(a < s[1] and s[0] < b for a, b in others)], [], spans]
