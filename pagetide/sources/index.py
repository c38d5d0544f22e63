"""Links of fetched dump-site listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An anchor's double-quoted href; suits directory listings, not general HTML.
LINK_PATTERN = r'<a\s[^>]*?href="([^"]*)"'


def index_links(index: DataFrame) -> DataFrame:
    """One row per anchor with a double-quoted href, repeats kept: url, href."""
    return index.select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(LINK_PATTERN), 1)).alias("href")
    )


def extract_links(index: DataFrame, token: str) -> DataFrame:
    """Links whose href contains ``token`` (case-sensitive), prefixed with the page URL as is."""
    return (
        index_links(index)
        .where(F.col("href").contains(token))
        .select("url", F.concat("url", "href").alias("link"))
    )
