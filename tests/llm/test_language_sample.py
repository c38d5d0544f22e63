"""The sample a language model learns from, over rows made up for the test."""

from __future__ import annotations

import numpy as np

from pagetide.llm.language import train_language


def test_copies_of_a_row_change_nothing(spark):
    said = {"en": "the cat sat on the mat and looked at number", "de": "der hund liegt auf dem sofa und schaut auf nummer"}
    rows = [(2 * i + k, lang, f"{text} {i}") for i in range(40) for k, (lang, text) in enumerate(said.items())]
    odd = [(None, "en", "no id"), (500, None, "no language"), (501, "en", None)]
    once = train_language(spark.createDataFrame(rows + odd, "doc_id long, lang string, text string"), per_language=20, landmarks=5)
    copied = train_language(spark.createDataFrame(rows + odd + rows[:4] * 300, "doc_id long, lang string, text string"), per_language=20, landmarks=5)
    assert once.languages == copied.languages == ["de", "en"]
    assert np.array_equal(once.weights, copied.weights)
