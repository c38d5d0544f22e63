"""A copy of the fact table for lookups and series by page.

The copy is bucketed by the lower-cased page name and sorted by it within each file. A lookup opens only the buckets of the
names it asks for, and skips the row groups that can't hold them by their smallest and largest name and their Bloom filter.
Work per page, such as series and quartiles, needs no shuffle, since a page's rows lie in one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.sources.tables import ensure_database

#: The column that holds the lower-cased page name.
KEY = "page_key"
#: Keys under which series and quartiles of single pages need no shuffle on such a table.
PAGE_KEYS = (KEY, "page_name")


def write_by_page(pv: DataFrame, table: str, buckets: int = 64, row_group_bytes: int = 8 << 20) -> DataFrame:
    """Write all rows of ``pv`` to the new catalog table ``table``, with ``page_key``, and return it.

    Choose ``buckets`` so that a bucket of the whole table fits a few tasks, about one for each GB. A bucket that holds a hot page is
    written by several tasks, to a file each.
    """
    if "." in table:
        ensure_database(pv.sparkSession, table.split(".", 1)[0])
    keyed = pv.withColumn(KEY, F.lower("page_name"))
    # The same hash as the buckets', so that each task writes few of them; adaptive execution splits large ones.
    dealt = keyed.withColumn("bucket", F.pmod(F.hash(KEY), F.lit(buckets))).hint("rebalance", "bucket").drop("bucket")
    writer = dealt.write.format("parquet").bucketBy(buckets, KEY).sortBy(KEY)
    writer.options(**{f"parquet.bloom.filter.enabled#{KEY}": "true", "parquet.block.size": str(row_group_bytes)}).saveAsTable(table)
    return pv.sparkSession.table(table)


def look_up_pages(by_page: DataFrame, names: list[str]) -> DataFrame:
    """Rows of a table made by ``write_by_page`` whose whole page name is one of ``names`` but for its case.

    ``watched`` is the name as given. Names that differ only in case each get their page's rows.
    """
    watched = F.array(*map(F.lit, dict.fromkeys(names))).cast("array<string>")
    asked = F.filter(watched, lambda name: F.lower(name) == F.col(KEY))
    # The names reach the scan as literals, and so select buckets and row groups.
    return by_page.where(F.col(KEY).isin([F.lower(F.lit(name)) for name in names])).withColumn("watched", F.explode(asked)).drop(KEY)
