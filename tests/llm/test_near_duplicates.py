"""SimHash near duplicates and connected components against brute force over small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pagetide.operators.components import connected_components
from pagetide.llm.simhash import keep_one_per_group, near_duplicates, near_links, simhash

SCHEMA = "doc_id long, text string, fp string, key int"


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(7)
    base = [" ".join(draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(60)) for _ in range(8)]
    texts = [None, "", " \n\t", "one", "One", "one two", "é É\x1fx\x0b y", "x" * 300_000 + " end", "w " * 50_000]
    for text in base:
        words = text.split()
        texts += [text, text, text.upper(), " ".join(words[:-1]), " ".join(words[:30] + ["zz"] + words[30:])]
    out = [(i, t, "theirs", 1) for i, t in enumerate(texts)]
    return [*out, out[10], (None, base[0], None, None), (None, None, None, None)]


def groups_of(fps, bits=3):
    left, found = set(fps), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            a = todo.pop()
            group.add(a)
            near = {b for b in left if (a ^ b).bit_count() <= bits}
            left -= near
            todo += near
        found.append(group)
    return found


def test_matches_brute_force(spark, rows):
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).select("id", "fingerprint", "component_id").collect()
    fps = [plain_simhash(r[1]) for r in rows]
    smallest = {fp: min((r[0] for r, x in zip(rows, fps) if x in g and r[0] is not None), default=None) for g in groups_of(fps) for fp in g}
    want = [(r[0], f"{fp:016x}", smallest[fp]) for r, fp in zip(rows, fps)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_links_connect_what_lies_within_the_distance(spark):
    draw = random.Random(3)
    fps = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(300):  # chains of small changes
        fps.append(draw.choice(fps) ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(1, 5))) % (1 << 64))
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in fps]
    links = near_links(spark.createDataFrame(signed, "fp long")).collect()
    roots = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    joined = {}
    for node, root in roots:
        joined.setdefault(root, set()).add(node % (1 << 64))
    assert sorted(map(sorted, joined.values())) == sorted(sorted(g) for g in groups_of(fps) if len(g) > 1)


def test_components_of_a_long_path_and_odd_links(spark):
    path = [(i, i + 1) for i in range(300)] + [(5, 5), (7, 6), (None, 3), (900, 901), (900, 901)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(path, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_one_row_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    found = kept.select("doc_id", "text").collect()
    fps = [plain_simhash(r.text) for r in found]
    groups = groups_of([plain_simhash(r[1]) for r in rows])
    assert len(found) == len(groups) and all(sum(fp in g for fp in fps) == 1 for g in groups)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == 0 and keep_one_per_group(none).count() == 0


def test_fingerprint_of_null_text_is_zero(spark):
    assert spark.sql("select cast(null as string) as t").select(simhash(F.col("t"))).first()[0] == 0
