"""Benchmark passages in documents, found by winnowed fingerprints and confirmed word by word window."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm._bytes import SpanHash, buffers, mixed, runs
from pagetide.llm._tables import text_key, written

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
WINDOW = "struct<start:int,size:int,h1:long,h2:long>"


def _word_hashes(texts):
    """Yield (row numbers, document of each word in the buffer, hash of each word): A-Z count as a-z."""
    is_word = np.zeros(256, bool)
    for first, last in (("0", "9"), ("a", "z")):
        is_word[ord(first) : ord(last) + 1] = True
    is_word[128:] = True
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for rows, data, starts, _ in buffers(texts):
        data = lower[data]
        a, b = runs(is_word[data])
        yield rows, np.searchsorted(starts, a, "right") - 1, SpanHash(data)(a, b)


def _grams(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """Hashes of all ``size`` consecutive words, also across documents."""
    n = max(0, len(words) - size + 1)
    sums = np.zeros(n, np.uint64)
    for i in range(size):
        sums = sums * np.uint64(base) + words[i : i + n]
    return mixed(sums)


def _fingerprints(texts, gram: int, window: int) -> list:
    """For each text the distinct smallest hashes of ``gram`` words in each ``window`` successive ones."""
    out = [np.zeros(0, np.int64)] * len(texts)
    for rows, doc, words in _word_hashes(texts):
        hashes = _grams(words, gram, 0x100000001B3)
        n = len(hashes) - window + 1
        if n <= 0:
            continue
        least = hashes[:n].copy()
        for i in range(1, window):
            np.minimum(least, hashes[i : i + n], out=least)
        whole = doc[:n] == doc[gram + window - 2 :]
        least, of = least[whole], doc[:n][whole]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (of[1:] != of[:-1])
        least, of = least[new].view(np.int64), of[new]
        cuts = np.searchsorted(of, np.arange(len(rows) + 1))
        for i, row in enumerate(rows):
            out[row] = least[cuts[i] : cuts[i + 1]]
    return out


def _windows(texts, marks, sizes: list[int], gram: int) -> list:
    """For each text its windows of ``sizes`` words that hold a marked fingerprint (``marks`` None: all)."""
    out = [[] for _ in range(len(texts))]
    for rows, doc, words in _word_hashes(texts):
        first = np.searchsorted(doc, np.arange(len(rows) + 1))
        if marks is not None:
            wanted = np.unique(np.concatenate([np.asarray(marks[r], np.int64) for r in rows]))
            hit = np.isin(_grams(words, gram, 0x100000001B3).view(np.int64), wanted)
            hits = np.concatenate(([0], np.cumsum(hit)))
        for size in sizes:
            n = len(words) - size + 1
            if n <= 0:
                continue
            found = doc[:n] == doc[size - 1 :]
            if marks is not None:
                found &= hits[size - gram + 1 :][:n] > hits[:n]
            h1, h2 = (_grams(words, size, base).view(np.int64) for base in (0x100000001B3, 0x9E3779B97F4A7C15))
            for i in np.flatnonzero(found).tolist():
                out[rows[doc[i]]].append((i - int(first[doc[i]]), size, int(h1[i]), int(h2[i])))
    return out


def _tuples(rows) -> pd.Series:
    names = ("start", "size", "h1", "h2")
    return pd.Series([[dict(zip(names, x)) for x in row] for row in rows], dtype=object)


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """``(item, size, h1, h2)`` for each distinct window of an item; fewer words than ``size`` are one window."""

    def windows(texts: pd.Series) -> pd.Series:
        out = []
        for text, n in zip(texts, (sum(len(w) for _, _, w in _word_hashes([t])) for t in texts)):
            out += _windows([text], None, [min(size, n)], 0) if n else [[]]
        return _tuples(out)

    found = benchmark.select(F.col(id_col).cast("string").alias("item"), F.explode(F.pandas_udf(windows, f"array<{WINDOW}>")(text_col)).alias("w"))
    return found.select("item", "w.size", "w.h1", "w.h2").distinct()


def contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """``(key, n_hit, items)`` for each distinct text of ``docs`` that holds a window of a benchmark item.

    ``key`` is ``text_key`` of the text, ``n_hit`` its words inside any occurrence of a window, and
    ``items`` the sorted ids (as strings) of the items with a window in it; items without an id
    count for ``n_hit`` alone. Texts without words and null texts match nothing.

    Winnowing keeps the smallest hash of each ``t`` successive words, where ``t`` is the size of the
    smallest window, so every shared window has a shared fingerprint. The join on fingerprints
    names the texts to look at; there, hits are extended to whole windows and joined again.
    """
    items = written(benchmark_windows(benchmark, item_id_col, item_text_col, size), "windows")
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    least = sizes[0] if sizes else size
    gram = (least + 1) // 2

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(_fingerprints(texts, gram, least - gram + 1), dtype=object)

    def windows(texts: pd.Series, marks: pd.Series) -> pd.Series:
        return _tuples(_windows(texts, marks, sizes, gram))

    prints = F.pandas_udf(fingerprints, "array<long>")
    wanted = benchmark.select(F.explode(prints(item_text_col)).alias("fp")).distinct()
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null").withColumn("key", text_key(F.col("text")))
    marked = (
        texts.select("key", F.explode(prints("text")).alias("fp"))
        .join(wanted, "fp", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("fp").alias("marks"))
    )
    found = (
        texts.join(marked, "key")
        .select("key", F.explode(F.pandas_udf(windows, f"array<{WINDOW}>")("text", "marks")).alias("w"))
        .select("key", "w.*")
        .join(items, ["size", "h1", "h2"])
    )
    spans = F.array_sort(F.collect_set(F.struct("start", "size")))
    return found.groupBy("key").agg(_covered(spans).alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))


def _covered(spans: Column) -> Column:
    """Positions that sorted ``(start, size)`` spans cover."""

    def add(done: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        new = F.greatest(F.lit(0), end - F.greatest(span["start"], done["end"]))
        return F.struct((done["n"] + new).alias("n"), F.greatest(done["end"], end).alias("end"))

    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, zero, add, lambda done: done["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text holds a window of a benchmark item."""
    hit = contamination(docs, benchmark, text_col=text_col, **options).select("key")
    # The caller's columns travel as one, so that they may have any names.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), text_key(F.col(text_col)).alias("key"))
    return keyed.join(hit, "key", "left_anti").select("row.*")
