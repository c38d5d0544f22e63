"""Mixing of small made-up documents: quotas are met, sizes are kept to, and overlaps are used."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pagetide.llm.mixing import mix, mix_to_weights, route, weighted_targets, word_count


def test_targets_are_shared_by_weight_up_to_the_limit():
    sizes = {"b": 100, None: 1000, "a": 10, "c": 0}
    targets = weighted_targets(sizes, [5, 2, 1], 1.5, 2.0)
    # a and b can't take their share; c is empty; what is left goes to the documents without a source.
    assert targets == {"a": 20, "b": 200, "c": 0, None: 1445}
    even = weighted_targets({"a": 100, "b": 100, "c": 100, "d": 100}, [5, 2, 1], 1.0, 2.0)
    assert {s: round(t, 6) for s, t in even.items()} == {"a": 153.846154, "b": 61.538462, "c": 30.769231, "d": 153.846154}
    assert weighted_targets({}, [1], 1.5, 2.0) == {}


def test_flow_uses_overlaps_before_repeats():
    capacity = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert route(capacity, {"a": 100, "b": 110}, 2) == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert sum(route(capacity, {"a": 150, "b": 150}, 2).values()) == 300
    assert route(capacity, {"a": 1000}, 2) == {("a",): 200, ("a", "b"): 200, ("b",): 0}


def test_overlapping_sources_meet_their_quotas(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([["a"], ["a", "b"], ["b", "a"], ["b"], [None], [], None]), draw.randint(0, 300), 7, "theirs") for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, sources array<string>, size long, part int, taken string")
    got = mix(docs, {"a": 90_000, "b": 200_000, None: 10_000}).collect()
    assert len(got) == len(rows) and all(r.taken in (0, r.size, 2 * r.size) and r.part == 7 for r in got)
    assert sum(r.taken for r in got) == pytest.approx(300_000, abs=300)
    assert not any(r.taken for r in got if not r.sources)
    again = mix(docs.repartition(5), {"a": 90_000, "b": 200_000, None: 10_000}).collect()
    assert sorted((r.id, r.taken) for r in got) == sorted((r.id, r.taken) for r in again)


def test_whole_texts_are_counted_and_targets_met(spark):
    texts = [None, "", " ", "a", " a\tb\x0bc\r\n", "é ü x", "word " * 30_000] + ["some few words"] * 500
    docs = spark.createDataFrame([(i, t, "abc"[i % 3] if i % 7 else None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert [r.n for r in docs.coalesce(1).select(word_count(F.col("text")).alias("n")).collect()] == [words(t) for t in texts]
    rows = mix_to_weights(docs, [5, 2, 1], 1.5).collect()
    assert [r["size"] for r in sorted(rows)] == [words(t) for t in texts]
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        # Documents are taken whole; the long one is alone in its source's size class.
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=15_000 if own[0].source_size > 30_000 else 5)


def test_empty_table(spark):
    assert mix_to_weights(spark.createDataFrame([], "doc_id long, text string, source string"), [1], 1.5).collect() == []
