"""Repeated strings and lines, secrets, shards, packing and classifiers over small rows made up for the tests."""

import itertools
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagetide.llm import fingerprints, language, lines, packing, quality, repeats, secrets, sharding

SCHEMA = "doc_id long, text string, spans string, shard int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "theirs", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = lambda n: " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 8))) for _ in range(n))
    shared = words(60)
    return [None, "", "a", "a" * 700, "ab" * 300, shared, shared, words(40) + shared + words(9), shared[:230] + words(50), words(30_000), words(50)]


@pytest.mark.parametrize("most_in_task", [500_000, 1])
def test_repeated_strings(spark, texts, most_in_task):
    data = {t.encode() for t in texts if t}
    counts = Counter(b[i : i + 200] for t in texts if t for b in [t.encode()] for i in range(len(b) - 199))
    want = set()
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if counts[b[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        if any(gone):
            want.add((sum(gone), sum(k for k, _ in itertools.groupby(gone)), bytes(x for x, g in zip(b, gone) if not g)))
    got = repeats.remove_repeats(frame(spark, texts), most_in_task=most_in_task).collect()
    assert {(r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_repeated_lines(spark):
    rows = ["a\nb\nc\nd", "x\na\nb\nc\ny", "a\nb\nc\nd", "short", "short", "\n\n\n\n", "\n\n\n", None, "p\nq\nr\np\nq\nr"]
    got = [r.text for r in lines.remove_repeated_lines(frame(spark, rows)).orderBy("doc_id").collect()]
    assert got == ["a\nb\nc\nd", "x\ny", "", "short", "", "\n\n\n\n", "\n\n\n", None, "p\nq\nr"]


def test_secrets_of_known_forms_and_random_strings(spark):
    draw = random.Random(1)
    letters = secrets.ENCODINGS[3][2]
    made = ["é key: " + "".join(draw.choices(letters, k=40)) + " end" for _ in range(200)]
    words = ["see " + "_".join(draw.choices(["report", "final", "version", "data2", "of"], k=8)) + " end" for _ in range(200)]
    known = ["é Secret = 'abcdefghijklmnop'", "AKIA" + "Q" * 16, "x " + "0a" * 8 + "g", "token=short", None, ""]
    got = [r.spans for r in secrets.find_secrets(frame(spark, made + words + known)).orderBy("doc_id").collect()]
    assert sum(any(s.kind == "random" for s in spans) for spans in got[:200]) > 150
    assert sum(map(bool, got[200:400])) < 10
    assert [[(s.kind, s.start, s.end) for s in spans] for spans in got[400:]] == [[("assign", 2, 28)], [("access", 0, 20)], [("hex", 2, 18)], [], [], []]


def test_copies_of_a_string_do_not_hide_random_ones(spark):
    draw = random.Random(1)  # the strings are made up for this test
    made = ["".join(draw.choices(secrets.ENCODINGS[3][2], k=40)) for _ in range(200)]
    span = F.struct(F.lit(0).alias("start"), F.length("text").alias("end"), F.col("text").alias("part"))
    bins = [r.bin for r in frame(spark, made).select("doc_id", secrets._tested(span).alias("t")).orderBy("doc_id").select("t.bin").collect()]
    copied = next(t for t, at in zip(made, bins) if 30 <= at < 45)
    found = lambda texts: secrets.find_secrets(frame(spark, texts)).where("doc_id < 200 and size(spans) > 0").count()
    assert found(made + [copied] * 2000) == found(made) > 150


def test_random_tokens_in_urls_are_found(spark):
    draw = random.Random(6)  # the addresses and tokens are made up for this test
    letters = secrets.ENCODINGS[4][2]
    urls = ["https://example.com/my-team/hooks/" + "".join(draw.choices(signs, k=40)) for signs in (letters, letters[:62]) for _ in range(200)]
    got = [r.spans for r in secrets.find_secrets(frame(spark, urls)).orderBy("doc_id").collect()]
    found = [any(s.kind == "random" and s.end > 60 for s in spans) for spans in got]
    assert sum(found[:200]) > 150 and sum(found[200:]) > 150


def test_shards_are_exact_and_repeatable(spark):
    rows = spark.createDataFrame([(i % 90 if i % 7 else None, "x") for i in range(1003)], "doc_id long, shard string")
    first, again = (sharding.uniform_shards(r, 7, rows_per_task=50).collect() for r in (rows, rows.repartition(5)))
    assert sorted(map(str, first)) == sorted(map(str, again))
    slots = {k: sorted(r.slot for r in first if r.shard == k) for k in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {143, 144}
    assert sharding.uniform_shards(rows.limit(0), 7).count() == 0


def test_ordinary_tables_are_shuffled_by_many_tasks(spark, monkeypatch):
    sources, draw = [], sharding.communication_matrix
    monkeypatch.setattr(sharding, "communication_matrix", lambda counts, *rest: sources.extend(counts) or draw(counts, *rest))
    assert sharding.uniform_shards(spark.range(200_000), 40).count() == 200_000
    assert len(sources) > 10 and max(sources) < 20_000


def test_packing_plan_places_every_piece_once():
    draw = random.Random(2)
    counts = Counter(draw.choice([draw.randint(1, 100), 7, 100]) for _ in range(5000))
    taken = Counter()
    for length, _, first, places, offset in packing.plan_sequences(counts, 100):
        for i in range(places):
            taken.update((first + i, offset + k) for k in range(length))
    assert set(taken.values()) == {1} and len(taken) == sum(k * n for k, n in counts.items())
    assert len({s for s, _ in taken}) <= 1.02 * len(taken) / 100 + 1


def test_packed_documents_are_gapless(spark):
    docs = frame(spark, [None, "", "a  b \n c", "word " * 300, "word " * 300, "é x <|endoftext|>"])
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 64).collect()
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert end <= 64


def assert_tokens_equal(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    want = [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for t in texts]
    got = frame(spark, texts).select("doc_id", F.explode(packing.token_pieces(F.col("text"), file, 1 << 24)).alias("p")).orderBy("doc_id").collect()
    assert [(r.p.length, r.p.ids_crc32) for r in got] == [(len(ids), crc32(ids)) for ids in want]


def test_very_long_runs_of_blanks_are_encoded(spark):
    assert_tokens_equal(spark, ["a b", " " * 1_500_000 + "a", "\n" * 1_500_000 + "a", "c d"])


def test_added_tokens_count_as_one(spark):
    end = "<|endoftext|>"
    assert_tokens_equal(spark, [end, f"a {end} b", f"  {end}  \n x{end}{end}", f"it{end}'s", end[:-1], " " * 1_500_000 + f"a{end}"])


def test_classifiers_learn_and_take_odd_rows(spark):
    draw = random.Random(3)
    kinds = [("aa", "the and of ing ion"), ("bb", "der und sch ung ein")]
    rows = [(i, "".join(draw.choices([w + e for w in kinds[i % 2][1].split() for e in ("", " ")], k=40)), kinds[i % 2][0], i % 2) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (900, "", "aa", None), (901, "123", "bb", None)], "doc_id long, text string, lang string, quality int")
    best = docs.select("*", language.train_language(docs).predict(F.col("text")).alias("b"), quality.train_quality(docs, docs).score(F.col("text")).alias("s")).collect()
    assert sum(r.b.lang == r.lang for r in best[:300]) > 290 and [r.b.lang for r in best[300:]] == ["und"] * 3
    assert sum((r.s >= 0.5) == r.quality for r in best[:300]) > 290 and all(0 <= r.s <= 1 for r in best)


@pytest.mark.parametrize("letters, size, blank", [("abcdefghij", 7, " "), ("天地玄黃宇宙洪荒日月盈昃辰宿列張寒來暑往", 3, "。"), ("abcdefghij", 7, "")])
def test_fingerprints_of_edited_texts_stay_alike(spark, letters, size, blank):
    draw = random.Random(4)
    rows = [blank.join("".join(draw.choices(letters, k=size)) for _ in range(400)) for _ in range(6)]
    got = fingerprints.edited_fingerprints(frame(spark, rows)).select(fingerprints.likeness(F.col("signature"), F.col("edited_signature"))).collect()
    assert all(0.3 < near < 0.95 for (near,) in got)


def test_fingerprints_follow_weighted_similarity(spark):
    phrases = [f"phrase number{i}" for i in range(200)]
    rows = [". ".join(phrases[:100]), ". ".join(phrases[50:150]), ". ".join(phrases[:100]), None, ""]
    got = fingerprints.edited_fingerprints(frame(spark, rows)).orderBy("id").collect()
    assert got[0].signature == got[2].signature and got[3].signature is None
    assert [r.n_chars for r in got] == [len(t or "") for t in rows]
    same = sum(a == b for a, b in zip(got[0].signature, got[1].signature)) / len(got[0].signature)
    assert abs(same - 1 / 3) < 0.3
