"""Near-duplicate documents by SimHash fingerprints within a bit distance."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm._tables import written
from pagetide.operators.components import connected_components

BLOCK = 1 << 22


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text as a long.

    A-Z count as a-z, and words are what ASCII white space separates. A bit is set if it is set in
    over half of the XXH64 hashes (seed 42) of all shingles, repeats included. Fewer words than a
    shingle has are one shingle; null texts and texts without words have fingerprint 0.
    """

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(fingerprints, "long")(text)


def _fingerprint(text: str | None, shingle_words: int) -> int:
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    set_in = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<i8")[0])


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits.

    The inverted index lists fingerprints by the values of their bytes at given positions. Two
    fingerprints that differ in ``max_bits`` bits share at least ``8 - max_bits`` positional bytes,
    so they meet in a posting of that many bytes: being listed there is the tally that reaches the
    guaranteed minimum. The bit distance is then verified. A posting gives links that connect what
    it connects, not all of its pairs. It fixes all but ``max_bits`` bytes, which bounds its length
    whatever the number of documents.
    """
    shared = 8 - max_bits
    if not 1 <= shared <= 8:
        raise ValueError("max_bits must lie between 0 and 7")
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = F.array(*(F.struct(F.lit(i).alias("positions"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)))

    def links(lists: pd.Series) -> pd.Series:
        return pd.Series([_links(np.asarray(x, np.int64).view(np.uint64), max_bits) for x in lists], dtype=object)

    return (
        fingerprints.select("fp")
        .distinct()
        .select("fp", F.explode(postings).alias("posting"))
        .groupBy("posting.positions", "posting.bytes")
        .agg(F.collect_list("fp").alias("listed"))
        .where(F.size("listed") > 1)
        .select(F.explode(F.pandas_udf(links, "array<array<long>>")("listed")).alias("link"))
        .select(F.col("link")[0].alias("a"), F.col("link")[1].alias("b"))
        .distinct()
    )


def _links(listed: np.ndarray, max_bits: int) -> list[list[int]]:
    """A star of links for each component of a posting, found breadth first in bounded blocks."""
    left, found = np.unique(listed), []
    while len(left):
        root, reached, left = left[0], left[:1], left[1:]
        while len(reached) and len(left):
            near = np.zeros(len(left), bool)
            step = max(1, BLOCK // len(left))
            for i in range(0, len(reached), step):
                near |= (np.bitwise_count(reached[i : i + step, None] ^ left) <= max_bits).any(axis=0)
            reached, left = left[near], left[~near]
            found += [[x, y] for x, y in zip([int(root.view(np.int64))] * len(reached), reached.view(np.int64).tolist())]
    return found


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``(id, text_hash, fingerprint, group, component_id)``.

    ``group`` is one number for all documents that links of at most ``max_bits`` differing bits
    connect, and ``component_id`` the smallest id among them, null if none has an id. Repeated rows
    stay repeated. Documents without words share fingerprint 0 and are linked like any others.
    """
    marked = written(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), simhash(F.col(text_col), shingle_words).alias("fp")),
        "simhash",
    )
    roots = connected_components(near_links(marked, max_bits)).withColumnRenamed("node", "fp")
    smallest = marked.groupBy("fp").agg(F.min("id").alias("id"))
    groups = smallest.join(roots, "fp", "left").select("fp", "id", F.coalesce("root", "fp").alias("group"))
    ids = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    return marked.join(groups.drop("id").join(ids, "group"), "fp").select(
        "id", "text_hash", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "group", "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, nulls last."""
    first = (
        near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
        .groupBy("group")
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("first"))
        .select("first.id", "first.text_hash")
    )
    # The caller's columns travel as one, so that they may have any names.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"))
    kept = keyed.join(first, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left_semi")
    return kept.dropDuplicates(["own_id", "own_hash"]).select("row.*")
