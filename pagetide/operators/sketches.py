"""Approximate answers in bounded memory per group: quantiles, distinct counts, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.series import PAGE, fences_from_quartiles, null_safe_join


def approx_page_quartiles(points: DataFrame, accuracy: int = 1000) -> DataFrame:
    """First and third quartiles per page from a mergeable quantile summary.

    Each quartile is one of the page's own counts, within about ``n/accuracy``
    ranks of the exact position; the summary stays small for any page size.
    """
    q = F.percentile_approx("n_views", [0.25, 0.75], accuracy)
    return points.groupBy("page_name").agg(q.alias("q")).select(
        "page_name", F.col("q")[0].cast("double").alias("q1"), F.col("q")[1].cast("double").alias("q3")
    )


def approx_tukey_outliers(points: DataFrame, k: float = 1.5, accuracy: int = 1000) -> DataFrame:
    """Tukey outliers per page against fences from approximate quartiles, without a histogram of exact counts."""
    fences = fences_from_quartiles(approx_page_quartiles(points, accuracy), k)
    outside = null_safe_join(points, fences.select(*PAGE, "lo", "hi"), PAGE).where("n_views < lo OR n_views > hi")
    return outside.select(*points.columns)


def approx_distinct_pages(pv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct page names per project (HyperLogLog++, relative error ``rsd``)."""
    return (
        pv.where(F.col("project_name").isNotNull())
        .groupBy("project_name")
        .agg(F.approx_count_distinct("page_name", rsd).alias("est_pages"))
    )


def approx_top_pages(pv: DataFrame, phi: float = 0.001, buckets: int = 1 << 20) -> DataFrame:
    """Pages whose views reach a share ``phi`` of all views, with their exact totals.

    A first pass sums the views of each of ``buckets`` groups of titles, told by a hash. A page can't have more views than its group, so
    only the titles of groups that reach the share are summed one by one in a second pass. At most ``1 / phi`` groups
    do, so about ``distinct titles / (buckets * phi)`` titles are shuffled, and no task holds more than ``buckets`` numbers
    in the first pass.
    """
    counted = pv.where(F.col("n_views").isNotNull()).withColumn("bucket", F.pmod(F.xxhash64("page_name"), F.lit(buckets)).cast("int"))
    # Counts below zero are left out of a group's most, since they could hide a page.
    most = F.sum(F.greatest("n_views", F.lit(0))).alias("most")
    groups = counted.groupBy("bucket").agg(F.sum("n_views").alias("views"), most)
    share = F.lit(phi) * groups.select(F.sum("views")).scalar()
    heavy = groups.where(F.col("most") >= share).select("bucket")
    totals = counted.join(heavy, "bucket", "left_semi").groupBy("page_name").agg(F.sum("n_views").alias("est_views"))
    return totals.where(F.col("est_views") >= share)
