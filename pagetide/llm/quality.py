"""Document quality from supervised subword embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm._bytes import SpanHash, buffers, byte_grams, runs
from pagetide.llm._folds import spread_sample

BITS = 16
GRAMS = (2, 3, 4)


def _features(texts):
    """Yield (row, feature buckets) of each text: its words, its runs of 2 to 4 bytes, a mark for each
    word that repeats the one before it, and one mark that every text has."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    for rows, data, starts, ends in buffers(texts):
        a, b = runs(~space[data])
        words = (SpanHash(data)(a, b) >> np.uint64(64 - BITS)).astype(np.uint32)
        first = np.searchsorted(a, np.append(starts, len(data)))
        grams = [byte_grams(data, n, BITS) for n in GRAMS]
        for i, row in enumerate(rows):
            parts = [g[starts[i] : max(starts[i], ends[i] - n + 1)] for n, g in zip(GRAMS, grams)]
            own = words[first[i] : first[i + 1]]
            repeats = np.ones(np.count_nonzero(own[1:] == own[:-1]), np.uint32)
            yield row, np.concatenate([own, *parts, repeats, np.zeros(1, np.uint32)])


@dataclass
class QualityModel:
    """The part of the trained network that a two-way softmax needs: one number per feature bucket.

    The output layer is linear in the average of the feature vectors, so the difference of its two
    scores is the average of each vector's own difference.
    """

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a whole text; null and empty texts get the score of no words."""
        weights = self.weights

        def scores(texts: pd.Series) -> pd.Series:
            out = np.zeros(len(texts))
            for row, features in _features(texts):
                out[row] = weights[features].mean(dtype=np.float64)
            return pd.Series(1 / (1 + np.exp(-np.clip(out, -500, 500))))

        return F.pandas_udf(scores, "double")(text)


def train_network(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 16, epochs: int = 12, rate: float = 1.0) -> np.ndarray:
    """Train feature vectors and a two-way softmax by stochastic gradient descent, one document a step.

    ``bags`` hold each document's distinct feature buckets and their shares of the document. Both
    labels weigh alike as a whole. Returns each bucket's difference of the output scores.
    """
    draw = np.random.default_rng(17)
    vectors = draw.normal(size=(1 << BITS, size)).astype(np.float32)
    output = np.zeros((2, size), np.float32)
    counts = np.bincount(labels, minlength=2)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in draw.permutation(len(bags)):
            features, shares = bags[i]
            y = labels[i]
            mean = shares @ vectors[features]
            raw = output @ mean
            chance = np.exp(raw - raw.max())
            chance /= chance.sum()
            chance[y] -= 1
            step = rate * (1 - done / steps) * min(4.0, len(bags) / (2 * counts[y]))
            back = chance @ output
            output -= step * np.outer(chance, mean)
            vectors[features] -= np.outer(step * shares, back)
            done += 1
    return vectors @ (output[1] - output[0])


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_label: int = 1000
) -> QualityModel:
    """Learn from at most ``per_label`` labelled documents of each label, none of them held out.

    Documents that the sample does not name are not read into the model. Executors turn texts into
    bags of features; only these bags, of at most ``2 ** BITS`` numbers each, reach the driver.
    Without labelled documents every score is one half.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    sample = spread_sample(marked.distinct(), "label", "_id", per_label)

    def bags(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(f, return_counts=True) for _, f in _features(texts)]
        return pd.DataFrame({"features": [f.astype("<i4").tobytes() for f, _ in found], "shares": [(n / n.sum()).astype("<f4").tobytes() for _, n in found]})

    bag = F.pandas_udf(bags, "features binary, shares binary")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "_id")
    rows = texts.orderBy(F.xxhash64("_id"), "_id", "text").limit(2 * per_label).select("label", bag("text").alias("bag")).collect()
    if not rows:
        return QualityModel(np.zeros(1 << BITS, np.float32))
    inputs = [(np.frombuffer(r.bag.features, "<i4"), np.frombuffer(r.bag.shares, "<f4")) for r in rows]
    return QualityModel(train_network(inputs, np.array([r.label for r in rows])))
