"""The fact table written back as hourly dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.time import row_timestamp
from pagetide.schema import FACT_COLUMNS
from pagetide.session import fresh_name

#: What would break a line into other fields or lines.
SEPARATORS = r"[ \r\n]"


def exportable_views(pv: DataFrame) -> DataFrame:
    """Views per (hour, project, page) over the distinct rows that a dump line can hold: with a count, a valid hour, and names without separators.

    ``hour`` is the number YYYYMMDDHH. Each hour lies in one partition, which is sorted by hour, project and page. The
    counts are added up along that order, so the rows need no shuffle for the sums alone and no table of all pages in memory.
    """
    name = lambda c: (F.col(c) != "") & ~F.col(c).rlike(SEPARATORS)
    rows = pv.where(F.col("n_views").isNotNull() & name("project_name") & name("page_name")).select(*FACT_COLUMNS).distinct()
    hour = ((F.year("ts") * 100 + F.month("ts")) * 100 + F.day("ts")).cast("long") * 100 + F.hour("ts")
    timed = rows.withColumn("ts", row_timestamp()).where("ts IS NOT NULL")
    hourly = timed.select(hour.alias("hour"), "project_name", "page_name", "n_views").repartition("hour")

    page = Window.partitionBy("hour", "project_name", "page_name").orderBy("n_views")
    views = F.sum("n_views").over(page.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    numbered = hourly.select("hour", "project_name", "page_name", views.alias("n_views"), F.row_number().over(page).alias("place"))
    return numbered.where("place = 1").drop("place")


def write_hourly_dumps(pv: DataFrame, root: str) -> list[str]:
    """Write one gzip file ``pageviews-YYYYMMDD-HH0000.gz`` for each hour into the folder ``root``; returns their paths.

    Lines are ``project page views 0``, sorted by project and page. Loading the files into an empty fact table and
    exporting that gives the same files. A file is sorted and written by one task, so a task holds
    an hour at most, and spills beyond its memory.

    Spark writes into a new folder below ``root``, under names of its own. Only complete files are then renamed, so a
    lost executor or a stopped job leaves no half-written dump. A file of that name from an earlier export is not overwritten: the export fails
    before it writes anything.
    """
    spark = pv.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target, staging = path(root), path(root, f"_{fresh_name('export')}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) and any(s.getPath().getName().startswith("pageviews-") for s in fs.listStatus(target)):
        raise FileExistsError(f"{root} already holds hourly dump files")

    # A number names the hour's folder. Spark would convert a string there, and then sort the rows anew by it alone.
    ordered = exportable_views(pv).sortWithinPartitions("hour", "project_name", "page_name")
    lines = ordered.select("hour", F.concat_ws(" ", "project_name", "page_name", "n_views", F.lit("0")).alias("line"))
    lines.write.options(compression="gzip", lineSep="\n", maxRecordsPerFile=0).partitionBy("hour").text(staging.toString())

    written = []
    for folder in fs.globStatus(path(staging, "hour=*")):
        stamp = folder.getPath().getName().removeprefix("hour=").zfill(10)
        (part,) = fs.globStatus(path(folder.getPath(), "part-*"))
        dump = path(target, f"pageviews-{stamp[:8]}-{stamp[8:]}0000.gz")
        if not fs.rename(part.getPath(), dump):
            raise OSError(f"could not publish {dump.toString()}")
        written.append(dump.toString())
    fs.delete(staging, True)
    return sorted(written)
