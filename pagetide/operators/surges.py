"""Events: pages of all wikis that surge in the same hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.time import row_timestamp
from pagetide.operators.components import connected_components
from pagetide.schema import FACT_COLUMNS
from pagetide.session import written

PAGE = ["project_name", "page_name"]


def counted_rows(pv: DataFrame) -> DataFrame:
    """Each distinct row with names, a count and a valid hour ``ts``; the rows of a page lie together."""
    named = (F.col("project_name") != "") & (F.col("page_name") != "") & F.col("n_views").isNotNull()
    dealt = pv.where(named).select(*FACT_COLUMNS).repartition(*PAGE)
    return dealt.distinct().withColumn("ts", row_timestamp()).where("ts IS NOT NULL")


def above_fence(points: Column, quartiles: Column, k: float) -> Column:
    """Those of ``points`` (structs with ``views``) that lie more than ``k`` interquartile ranges above the third quartile."""
    fence = quartiles[1] + k * (quartiles[1] - quartiles[0])
    return F.filter(points, lambda p: p["views"] > fence)


def surging_hours(pv: DataFrame, k: float = 3.0) -> DataFrame:
    """``(project_name, page_name, hours)``: the sorted hours in which a page's views lie far above its usual ones.

    A page has one sum for each hour, so its arrays are bounded by the loaded span. All steps
    work on rows that are dealt out by page, so the table is shuffled once.
    """
    hourly = counted_rows(pv).groupBy(*PAGE, "ts").agg(F.sum("n_views").alias("views"))
    pages = hourly.groupBy(*PAGE).agg(F.percentile("views", [0.25, 0.75]).alias("q"), F.collect_list(F.struct("ts", "views")).alias("points"))
    hours = F.array_sort(F.transform(above_fence(F.col("points"), F.col("q"), k), lambda p: p["ts"]))
    return pages.select(*PAGE, hours.alias("hours")).where(F.size("hours") > 0)


def surge_events(pv: DataFrame, k: float = 3.0) -> DataFrame:
    """Pages that surge together, each with its event's first page by name, the event's pages and its own surging hours.

    Two pages are linked if they share two surging hours or more, and at least half of the hours in which either surges.
    An event is all pages that links connect; pages without a link have no row.

    Pages with the same hours are linked anyway, so links are sought between different sets of hours only. Two sets
    that share enough hours also share two among the rarest hours of each, so sets meet on pairs of rare hours
    and are then compared in full.
    """
    pages = written(surging_hours(pv, k).where(F.size("hours") >= 2), "surges")
    sets = written(pages.groupBy("hours").agg(F.min(F.struct(*PAGE)).alias("lead"), F.count(F.lit(1)).alias("n")), "surge-sets")
    roots = connected_components(_linked_sets(sets.select("lead", "hours")))
    events = sets.join(roots.withColumnRenamed("node", "lead"), "lead", "left").where("root IS NOT NULL OR n > 1")
    events = events.select("hours", "n", F.coalesce("root", "lead").alias("root"))
    sizes = events.groupBy("root").agg(F.sum("n").alias("pages"))
    return (
        pages.join(events.join(sizes, "root").select("hours", "root", "pages"), "hours")
        .select(
            *PAGE,
            F.col("root.project_name").alias("lead_project"),
            F.col("root.page_name").alias("lead_page"),
            "pages",
            F.size("hours").cast("long").alias("surge_hours"),
        )
    )


def _linked_sets(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the leads of different sets of hours that share two hours and half of their union."""
    each = sets.select("lead", F.explode("hours").alias("ts"))
    rarity = each.groupBy("ts").agg(F.count(F.lit(1)).alias("sets"))
    ranked = each.join(rarity, "ts").groupBy("lead").agg(F.sort_array(F.collect_list(F.struct("sets", "ts"))).alias("rare"))
    size = F.size("rare")
    # A partner shares at least this many hours, so all but that number, and two more, hold two shared ones.
    shared = F.greatest(F.lit(2), F.ceil(size / 2).cast("int"))
    first = ranked.select("lead", size.alias("size"), F.slice("rare.ts", F.lit(1), size - shared + 2).alias("first"))
    pairs = F.flatten(F.transform("first", lambda x, i: F.transform(F.slice("first", i + 2, F.size("first")), lambda y: F.struct(x.alias("x"), y.alias("y")))))
    keyed = first.select("lead", "size", F.explode(pairs).alias("pair"))
    other = keyed.select(F.col("lead").alias("b"), F.col("size").alias("size_b"), "pair")
    near = (F.col("size") <= 2 * F.col("size_b")) & (F.col("size_b") <= 2 * F.col("size"))
    met = keyed.withColumnRenamed("lead", "a").join(other, "pair").where(near & (F.col("a") < F.col("b"))).select("a", "b").distinct()
    whole = met.join(sets.select(F.col("lead").alias("a"), F.col("hours").alias("hours_a")), "a").join(
        sets.select(F.col("lead").alias("b"), F.col("hours").alias("hours_b")), "b"
    )
    both = F.size(F.array_intersect("hours_a", "hours_b"))
    return whole.where((both >= 2) & (2 * both >= F.size(F.array_union("hours_a", "hours_b")))).select("a", "b")
