"""Benchmark passages in documents, against a word by word search over small made-up rows."""

import random
import re

from pyspark.sql import functions as F

from pagetide.llm._tables import text_key
from pagetide.llm.decontamination import contamination, remove_contaminated

SCHEMA = "doc_id long, text string, key string, items int"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items, size=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    found = {}
    for text in texts:
        words, hit, of = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if items_here := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    of |= items_here
        if hit:
            found[text] = (len(hit), sorted(str(x) for x in of if x is not None))
    return found


def check(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = contamination(docs, benchmark).withColumnRenamed("key", "k")
    got = {r.text: (r.n_hit, r["found"]) for r in docs.select("text", text_key(F.col("text")).alias("k")).join(hits.withColumnRenamed("items", "found"), "k").collect()}
    want = plain(texts, items)
    assert got == want
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in enumerate(texts) if t not in want]
    return want


def texts_with(draw, passages):
    filler = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    out = [None, "", "...", "é" * 5, " ".join(filler(60_000))]
    for words in passages:
        for cut in range(0, len(words), 3):
            out.append(" ".join(filler(15) + words[cut : cut + 10] + filler(4)))
        out.append("-".join(w.upper() if w.isascii() else w for w in filler(3) + words + words[:12]))
    return [*out, out[-1], out[-1]]


def test_long_items(spark):
    draw = random.Random(1)
    passages = [[f"p{draw.randrange(90)}é" if i % 4 else f"q{i}" for i in range(draw.randint(10, 30))] for _ in range(6)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(0, " ".join(passages[0])), (None, " ".join(passages[1])), (9, None), (10, "")]
    assert len(check(spark, texts_with(draw, passages), items)) > 10


def test_items_of_a_few_words(spark):
    draw = random.Random(2)
    passages = [["alpha", "beta"], [f"z{i}" for i in range(7)], [f"y{i}" for i in range(14)]]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)]
    assert check(spark, texts_with(draw, passages) + ["alpha beta alpha beta", "solo", "beta alpha"], items)
    assert check(spark, ["solo", "so lo", "not solo, SOLO"], [(1, "Solo")])


def test_empty_tables(spark):
    assert check(spark, ["some words"], [(1, None)]) == {}
    docs = spark.createDataFrame([], SCHEMA)
    assert contamination(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
