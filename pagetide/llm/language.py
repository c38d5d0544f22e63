"""Language of a text by kernel ridge regression on shared character sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm._bytes import buffers, byte_grams
from pagetide.llm._folds import spread_sample

BITS = 16
GRAMS = (1, 2, 3, 4)
BATCH = 64


def _spectra(texts):
    """Yield (row, bucket array) of each text: every run of 1 to 4 bytes in it, in lower case."""
    for rows, data, starts, ends in buffers(t.lower() if isinstance(t, str) else t for t in texts):
        grams = [byte_grams(data, n, BITS) for n in GRAMS]
        for i, row in enumerate(rows):
            yield row, np.concatenate([g[starts[i] : max(starts[i], ends[i] - n + 1)] for n, g in zip(GRAMS, grams)])


def _presence(spectra: list[np.ndarray]) -> np.ndarray:
    """A row of unit length for each text that marks the sequences present in it."""
    rows = np.zeros((len(spectra), 1 << BITS), np.float32)
    for row, buckets in zip(rows, spectra):
        row[buckets] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Languages, and for each of them the weight of every sequence.

    A text's kernel values with the landmarks are a matrix product, and so are the scores that
    follow from them. The product of landmarks and regression weights is formed once.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """``struct(lang, score)``: the likeliest language of a whole text and its score from 0 to 1.

        Null texts and texts without a letter are ``und`` with score 0, as is every text if no
        language was learned.
        """
        languages, weights = self.languages, self.weights

        def best(texts: pd.Series) -> pd.DataFrame:
            scores = np.zeros((len(texts), len(languages)))
            rows, spectra = [], []

            def add():
                scores[rows] = _presence(spectra) @ weights
                rows.clear(), spectra.clear()

            for row, buckets in _spectra(texts):
                rows.append(row), spectra.append(buckets)
                if len(rows) == BATCH:
                    add()
            if rows:
                add()
            return pd.DataFrame({"lang": [languages[i] for i in scores.argmax(axis=1)], "score": np.clip((scores.max(axis=1) + 1) / 2, 0, 1)})

        none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
        if not languages:
            return none
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.pandas_udf(best, "lang string, score double")(text)).otherwise(none)


def fit_ridge(inputs: np.ndarray, landmarks: np.ndarray, targets: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of each sequence from a one-versus-rest ridge regression in the Nyström space of the landmarks.

    ``inputs`` and ``landmarks`` are presence rows, ``targets`` holds 1 for a text's language and -1 elsewhere.
    """
    values, axes = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = axes[:, kept] / np.sqrt(values[kept])
    mapped = (inputs @ landmarks.T).astype(np.float64) @ root
    solved = np.linalg.solve(mapped.T @ mapped + penalty * len(inputs) * np.eye(mapped.shape[1]), mapped.T @ targets)
    return (landmarks.T @ (root @ solved).astype(np.float32)).astype(np.float32)


def train_language(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 150, landmarks: int = 40
) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each language, none of them held out.

    Repeated rows count once, and of several texts with one id and language the first in
    order counts. The first ``landmarks`` of each language are the Nyström landmarks. Only the distinct sequences of
    the sampled texts, at most ``2 ** BITS`` numbers each, reach the driver.
    """
    known = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"))
    sample = spread_sample(known.distinct(), "lang", "_id", per_language)

    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(s).astype("<i4").tobytes() for _, s in _spectra(texts)], dtype=object)

    texts = docs.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    # One text for each sampled id, so repeated rows don't add to what the driver gets.
    chosen_texts = texts.join(F.broadcast(sample), ["_id", "lang"]).groupBy("_id", "lang").agg(F.min("text").alias("text"))
    rows = chosen_texts.select("_id", "lang", F.pandas_udf(sets, "binary")("text").alias("s")).collect()
    rows.sort(key=lambda r: (r.lang, r["_id"], r.s))
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    rows = [r for lang in languages for r in [x for x in rows if x.lang == lang][:per_language]]
    inputs = _presence([np.frombuffer(r.s, "<i4") for r in rows])
    chosen = [i for lang in languages for i in [k for k, r in enumerate(rows) if r.lang == lang][:landmarks]]
    targets = np.array([[1.0 if r.lang == lang else -1.0 for lang in languages] for r in rows])
    return LanguageModel(languages, fit_ridge(inputs, inputs[chosen], targets))
