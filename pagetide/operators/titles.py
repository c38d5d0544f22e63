"""Title forms: one page written as percent-encoded, decomposed or differently cased text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_canonical_form():
    # Built as a closure so that Spark ships it to workers by value: the
    # workers need no copy of this package to run it.
    import unicodedata
    from urllib.parse import unquote

    def canonical_form(title: str | None) -> str | None:
        """Percent-decoded, NFC-normalized, lower-cased title; ``+`` and ``_`` stay as they are."""
        if title is None:
            return None
        return unicodedata.normalize("NFC", unquote(title, errors="replace")).lower()

    return canonical_form


canonical_form = _make_canonical_form()


def canonical_title():
    """``canonical_form`` as a pandas UDF over Arrow batches of titles."""
    form = canonical_form

    def forms(titles: pd.Series) -> pd.Series:
        return titles.map(form)

    return F.pandas_udf(forms, T.StringType())


def title_form_variants(pv: DataFrame) -> DataFrame:
    """Titles that reach one canonical form through several spellings, with combined counts.

    Rows are summed per exact title first, so the Python helper sees each
    distinct title once, in Arrow batches, never each row.
    """
    per_title = (
        pv.where(F.col("page_name").isNotNull())
        .groupBy("page_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("n_views").alias("views"))
    )
    return (
        per_title.withColumn("canonical", canonical_title()("page_name"))
        .groupBy("canonical")
        .agg(
            F.sort_array(F.collect_list("page_name")).alias("forms"),
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
        )
        .where(F.size("forms") >= 2)
    )
