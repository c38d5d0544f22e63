"""Removal of long byte strings that occur more than once in a corpus.

The collection's suffixes are sorted column by column: every string adds one byte a round, in front,
and the order of the suffixes and the common prefixes of neighbours are updated from those of the
round before. Equal strings must meet in one task for that, so each window of ``length`` bytes is
anchored at the smallest hash of the short runs in it. Equal windows have equal anchors at equal
places. A task sorts the surroundings of whole anchors, aligned at the anchor, and keeps one column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm._bytes import SpanHash, buffers, fixed_grams, runs
from pagetide.llm._tables import written

ANCHOR = 32
PLACE_BITS = 28
BLOCK_STRINGS = 20_000


def _segments(texts, length: int) -> list[dict]:
    """For each text its segments: successive windows of ``length`` bytes with one anchor.

    A segment has the anchor's hash, its own, and its place: first byte, number of windows, and bytes
    before the anchor.
    """
    none = np.zeros(0, np.int64)
    out = [{"anchor": none, "content": none, "start": none, "windows": none, "before": none}] * len(texts)
    low = np.uint64((1 << PLACE_BITS) - 1)
    for rows, data, starts, ends in buffers(texts):
        hashes = SpanHash(data)
        grams = fixed_grams(hashes, ANCHOR)
        n = len(data) - length + 1
        if n <= 0:
            continue
        least, size, wanted = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, length - ANCHOR + 1
        while size * 2 <= wanted:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        at = (np.minimum(least[:n], least[wanted - size :][:n]) & low).astype(np.int64)
        doc = np.searchsorted(starts, np.arange(n), "right") - 1
        first = np.flatnonzero(np.arange(n) + length <= ends[doc])
        if not len(first):
            continue
        new = np.flatnonzero(np.concatenate(([True], (at[first[1:]] != at[first[:-1]]) | (doc[first[1:]] != doc[first[:-1]]))))
        windows = np.diff(np.append(new, len(first)))
        first = first[new]
        found = {
            "anchor": grams[at[first]].view(np.int64),
            "content": hashes(first, first + windows + length - 1).view(np.int64),
            "start": first - starts[doc[first]],
            "windows": windows,
            "before": at[first] - first,
        }
        cuts = np.searchsorted(doc[first], np.arange(len(rows) + 1))
        for i, row in enumerate(rows):
            out[row] = {k: v[cuts[i] : cuts[i + 1]] for k, v in found.items()}
    return out


def repeated_starts(strings: list[bytes], groups: np.ndarray, before: np.ndarray, length: int) -> np.ndarray:
    """``[column, string]``: whether the ``length`` bytes from there also start in another string of the group.

    Strings are aligned at their anchors: column ``length - ANCHOR`` is the first byte of the anchor.
    """
    m, lead = len(strings), length - ANCHOR
    width = lead + length + 1
    columns = np.zeros((width, m), np.uint16)
    for i, string in enumerate(strings):
        at = lead - before[i]
        columns[at : at + len(string), i] = np.frombuffer(string, np.uint8)
        columns[at : at + len(string), i] += 1
    order = np.argsort(groups, kind="stable")
    sorted_groups = np.unique(groups[order], return_inverse=True)[1].astype(np.int64) * 257
    common = np.zeros(m, np.uint8)
    found = np.zeros((width, m), bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        keys = sorted_groups + symbols
        moved = np.argsort(keys, kind="stable")
        same = np.zeros(m, bool)
        same[1:] = (keys[moved[1:]] == keys[moved[:-1]]) & (symbols[moved[1:]] > 0)
        pairs = np.flatnonzero(same)
        updated = np.zeros(m, np.uint8)
        if len(pairs):
            shared = _range_min(common, moved[pairs - 1] + 1, moved[pairs] + 1)
            updated[pairs] = np.minimum(shared, length - 1) + 1
        order, common = order[moved], updated
        long = common >= length
        long[:-1] |= long[1:]
        found[column, order] = long
    return found


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The smallest of ``values[start:end]`` for each pair."""
    levels = np.frexp((ends - starts).astype(np.float64))[1] - 1
    out, table, size = np.empty(len(starts), values.dtype), values, 1
    for level in range(levels.max() + 1):
        here = levels == level
        out[here] = np.minimum(table[starts[here]], table[ends[here] - size])
        if level < levels.max():
            table = np.minimum(table[:-size], table[size:])
            size *= 2
    return out


def repeated_spans(docs: DataFrame, length: int = 200, text_col: str = "text", most_in_task: int = 500_000) -> DataFrame:
    """``(text_hash, spans)``: for each distinct text the spans of bytes ``(start, end)`` that repeats cover.

    A byte is covered if a string of ``length`` bytes around it also starts anywhere else, in the same
    text or any other. Texts shorter than ``length`` have none. Spans may overlap. Copies of a whole segment
    are counted; only different segments around one anchor are sorted. An anchor with over
    ``most_in_task`` of them has its windows hashed and counted instead, which spreads it over all tasks.
    """
    if not ANCHOR < length < 256:
        raise ValueError(f"length must lie between {ANCHOR + 1} and 255")
    names = ["anchor", "content", "start", "windows", "before"]

    def segments(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_segments(texts, length), columns=names)

    kind = ", ".join(f"{name} array<{'long' if name in names[:2] else 'int'}>" for name in names)
    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    found = texts.select("text_hash", F.pandas_udf(segments, kind)("text").alias("s")).select(
        "text_hash", F.explode(F.arrays_zip(*(F.col(f"s.{name}").alias(name) for name in names))).alias("s")
    )
    place = F.shiftleft(F.col("s.start").cast("long"), 16).bitwiseOR(F.shiftleft("s.windows", 8).bitwiseOR(F.col("s.before")).cast("long"))
    found = found.select("text_hash", F.col("s.anchor").alias("anchor"), F.col("s.content").alias("content"), place.alias("place"))
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
    anchors = written(anchors.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("varied")), "anchors")
    repeated = written(found.join(anchors, "anchor"), "segments")

    counts = repeated.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.first("varied").alias("varied"), F.min(F.struct("text_hash", "place")).alias("one"))
    counts = written(counts, "variants")
    copied = repeated.join(counts.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    spans = copied.select("text_hash", *_place(), F.lit(0).alias("skip"))

    varied = counts.where("varied").select("anchor", "content", "n", "one.*")
    hot = varied.groupBy("anchor").count().where(F.col("count") > most_in_task).select("anchor")
    wanted = varied.groupBy("text_hash").agg(F.collect_list(F.struct("anchor", "content", "n", "place")).alias("wanted"))
    once = texts.groupBy("text_hash").agg(F.first("text").alias("text"))
    strings = once.join(wanted, "text_hash").select("text_hash", F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w"))
    strings = strings.select("text_hash", "text", "w.*").select("text_hash", "text", "anchor", "n", *_place())
    strings = strings.withColumn("string", F.substring("text", F.col("start") + 1, F.col("windows") + length - 1)).drop("text")
    strings = written(strings, "strings")

    blocks = max(1, varied.count() // BLOCK_STRINGS)
    schema = "text_hash long, start int, windows int, before int, skip int"

    def sort_block(block: pd.DataFrame) -> pd.DataFrame:
        before = block["before"].to_numpy()
        hits = repeated_starts(list(block["string"]), block["anchor"].to_numpy(), before, length)
        rows = []
        for i in np.flatnonzero((block["n"].to_numpy() == 1) & hits.any(axis=0)):
            a, b = runs(hits[:, i])
            rows += [(block["text_hash"].iat[i], block["start"].iat[i], y - x, 0, x - (length - ANCHOR - before[i])) for x, y in zip(a, b)]
        return pd.DataFrame(rows, columns=["text_hash", "start", "windows", "before", "skip"])

    usual = strings.join(hot, "anchor", "left_anti").withColumn("block", F.pmod("anchor", F.lit(blocks)))
    sorted_ = usual.groupBy("block").applyInPandas(sort_block, schema)

    part = F.substring("string", F.col("skip") + 1, F.lit(length))
    windows = strings.join(hot, "anchor", "left_semi").select("*", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("skip"))
    windows = windows.withColumns({"h1": F.xxhash64(part), "h2": F.xxhash64(F.lit(1), part)}).drop("string")
    twice = windows.groupBy("h1", "h2").count().where("count > 1").select("h1", "h2")
    counted = windows.join(twice, ["h1", "h2"], "left_semi").select("text_hash", "start", F.lit(1).alias("windows"), "before", "skip")

    first = F.col("start") + F.col("skip")
    span = F.struct(first.alias("start"), (first + F.col("windows") + length - 1).alias("end"))
    return spans.union(sorted_).union(counted).groupBy("text_hash").agg(F.collect_set(span).alias("spans"))


def _place() -> list:
    """The parts of a packed place."""
    place = F.col("place")
    return [
        F.shiftright(place, 16).cast("int").alias("start"),
        F.shiftright(place, 8).bitwiseAND(F.lit(255)).cast("int").alias("windows"),
        place.bitwiseAND(F.lit(255)).cast("int").alias("before"),
    ]


def remove_repeats(docs: DataFrame, length: int = 200, text_col: str = "text", **options) -> DataFrame:
    """``(text_hash, n_removed, n_spans, kept)`` for each distinct text that loses bytes.

    ``text_hash`` is Spark's ``xxhash64`` of the text and ``kept`` its remaining bytes, which need not be
    valid UTF-8. Every occurrence of a repeat goes, the first one too.
    """
    spans = repeated_spans(docs, length, text_col, **options)

    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, [s["start"] for s in found], 1)
            np.add.at(change, [s["end"] for s in found], -1)
            gone = np.cumsum(change[:-1]) > 0
            out.append((int(gone.sum()), len(runs(gone)[0]), data[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    once = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    once = once.groupBy("text_hash").agg(F.first("text").alias("text"))
    removed = F.pandas_udf(cut, "n_removed long, n_spans long, kept binary")("text", "spans")
    return once.join(spans, "text_hash").select("text_hash", removed.alias("r")).select("text_hash", "r.*")
