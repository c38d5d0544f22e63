"""Mixing document sources to target weights by min-cost flow."""

from __future__ import annotations

from collections import deque
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm._tables import written

#: Documents of one size class are drawn in this many parts of equal chance.
PARTS = 256


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""

    def count(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary())
        ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        if ends[0] == ends[-1]:
            return pa.array(np.zeros(len(raw), np.int64))
        data = np.frombuffer(raw.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        inside = (data != 32) & ((data < 9) | (data > 13))
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts = ends[:-1][ends[:-1] < ends[1:]]
        first[starts] = inside[starts]
        words = np.flatnonzero(first)
        return pa.array(np.diff(np.searchsorted(words, ends)).astype(np.int64))

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.coalesce(F.arrow_udf(count, "long")(F.coalesce(text, F.lit(""))), F.lit(0))


def weighted_targets(sizes: dict[str | None, int], weights: list[float], share: float, most: float) -> dict[str | None, float]:
    """Targets for sources of the given ``sizes`` that together make ``share`` times all of them.

    ``weights`` go to the sources by code point, null last, and repeat. No target exceeds ``most`` times
    the size of its source; what is above goes to the other sources by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and weight[s] * level > most * sizes[s]]
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else weight[s] * level
        left -= sum(targets[s] for s in full)
        open_ = open_.difference(full) if full else set()
    return targets


def route(capacity: dict[tuple, int], quotas: dict[str | None, int], repeats: int) -> dict[tuple, int]:
    """How many words each membership pattern gives, by min-cost flow from patterns to the quotas of sources.

    ``capacity`` holds the words of the documents that belong to exactly the sources of a pattern. The
    n-th pass over a document costs ``n - 1`` a word, so flow first spreads over fresh documents of all
    patterns that can serve a source, and repeats only where quotas can't be met otherwise.
    """
    start, end = "start", "end"
    room, cost, near = {}, {}, {}

    def arc(a, b, size: float, price: int) -> None:
        room[a, b], room[b, a] = size, 0
        cost[a, b], cost[b, a] = price, -price
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)

    for pattern, words in capacity.items():
        for n in range(repeats):  # one node for each pass keeps the costs convex
            arc(start, ("pass", pattern, n), words, n)
            arc(("pass", pattern, n), ("pattern", pattern), inf, 0)
        for source in filter(quotas.__contains__, pattern):
            arc(("pattern", pattern), ("source", source), inf, 0)
    for source, quota in quotas.items():
        arc(("source", source), end, quota, 0)
    while True:
        price, back, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for b in near.get(a, []):
                if room[a, b] > 0 and price[a] + cost[a, b] < price.get(b, inf):
                    price[b], back[b] = price[a] + cost[a, b], a
                    queue.append(b)
        if end not in back:
            return {p: sum(room[("pass", p, n), start] for n in range(repeats)) for p in capacity}
        path, b = [], end
        while b != start:
            path.append((back[b], b))
            b = back[b]
        flow = min(room[step] for step in path)
        for a, b in path:
            room[a, b] -= flow
            room[b, a] += flow


def draws(cells: dict[tuple[int, int], int], words: int) -> dict[int, tuple[int, int]]:
    """``(whole passes, parts of one more pass)`` for each size class, so that about ``words`` are taken.

    ``cells`` maps (size class, part) to the words of those documents. Each class gives the same share of its
    words. What a class of long documents gives too much or too little, the next shorter one makes up for.
    """
    total = sum(cells.values())
    passes = words // total if total else 0
    share = words / total - passes if total else 0
    found, missing = {}, 0.0
    for size in sorted({s for s, _ in cells}, reverse=True):
        parts = [cells.get((size, i), 0) for i in range(PARTS)]
        wanted, taken, n = share * sum(parts) + missing, 0, 0
        while n < PARTS and taken + parts[n] / 2 <= wanted and share:
            taken += parts[n]
            n += 1
        found[size], missing = (passes, n), wanted - taken
    return found


def mix(docs: DataFrame, quotas: dict[str | None, int], seed: int = 0, repeats: int = 2, id_col: str = "id", sources_col: str = "sources", size_col: str = "size") -> DataFrame:
    """``docs`` with ``taken``: how many words of each document the mix takes, up to ``repeats`` times its size.

    ``sources_col`` is an array of all sources that a document belongs to; null and empty arrays belong
    to none, and take 0 words. ``quotas`` are words for each source. Documents are taken whole, by a hash of seed and id, so
    reruns agree and repeated rows fare alike. The driver sees word sums for each set of sources that
    occurs, size class and part, and no documents. A column named ``taken`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "taken"]
    pattern = F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources_col, F.array().cast("array<string>")))))
    size = F.coalesce(size_col, F.lit(0))
    placed = docs.select(
        F.struct(*kept).alias("row"),
        pattern.alias("pattern"),
        F.floor(F.log2(size)).cast("int").alias("class"),
        F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(PARTS)).cast("int").alias("part"),
        size.alias("size"),
    )
    sums = placed.where("size > 0").groupBy("pattern", "class", "part").agg(F.sum("size").alias("size")).collect()
    cells = {}
    for r in sorted(sums):
        cells.setdefault(r.pattern, {})[r["class"], r.part] = r.size
    members = {p: tuple(_names(p)) for p in cells}
    ordered = {s: quotas[s] for s in sorted(quotas, key=lambda s: (s is None, s or ""))}
    flow = route({members[p]: sum(c.values()) for p, c in cells.items()}, ordered, repeats)
    plan = [(p, size, *draw) for p in cells for size, draw in draws(cells[p], flow[members[p]]).items()]
    drawn = docs.sparkSession.createDataFrame(plan, "pattern string, class int, passes int, parts int")
    times = F.col("passes") + (F.col("part") < F.col("parts")).cast("int")
    taken = F.coalesce(F.col("size") * times, F.lit(0)).cast("long")
    return placed.join(drawn, ["pattern", "class"], "left").select("row.*", taken.alias("taken"))


def _names(pattern: str) -> list[str | None]:
    import json

    return json.loads(pattern)


def mix_to_weights(docs: DataFrame, weights: list[float], share: float, repeats: int = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``taken`` words, for sources that share no documents.

    The mix has ``share`` times the words of all documents; see ``weighted_targets`` for the targets. Null texts
    have no words, and documents without a source are a source of their own. Repeated rows count as documents.
    """
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = weighted_targets(sizes, weights, share, repeats)
    mixed = mix(sized.withColumn("sources", F.array("source")), {s: round(t) for s, t in targets.items()}, repeats=repeats)
    known = docs.sparkSession.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "of string, source_size long, target double")
    joined = mixed.join(known, F.col("source").eqNullSafe(F.col("of")))
    return joined.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "taken")
