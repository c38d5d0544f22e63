"""Continuous jobs over arriving dump files.

Each job keeps its progress in a checkpoint folder: a restarted job resumes
after the last committed micro-batch and never reads a file twice. Writes of
a micro-batch are idempotent (they overwrite the folder or partitions that
belong to that batch), so a batch replayed after a failure leaves the same
result. Late files are processed like any other file: no watermark drops them.
Running totals are kept as per-batch partial sums in files rather than in the
streaming state store, so a late file for an old hour costs the same as any
other, and nothing grows with the age of the stream but the partials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.lines import dump_fields, strip_cr
from pagetide.functions.names import DUMP_NAME_PATTERN, base_name
from pagetide.operators._order import asc, desc
from pagetide.operators.series import null_safe_join
from pagetide.schema import FACT_COLUMNS, TIME_PARTS
from pagetide.session import fresh_dir
from pagetide.sources.dumps import with_line_numbers
from pagetide.sources.tables import FactTable
from pagetide.streaming.landing import dump_files_only

#: Size in memory of the row groups in which arrived lines are kept between reading and handling them.
ROW_GROUP_BYTES = 4 << 20


def _parsed(lines: DataFrame) -> DataFrame:
    """Non-empty lines of valid dump files, split into the dump fields."""
    text = strip_cr("line")
    keep = [c for c in lines.columns if c != "line"]
    return (
        dump_files_only(lines)
        .withColumn("text", text)
        .where(F.col("text") != "")
        .select(*keep, *TIME_PARTS, "ts", *dump_fields("text"))
    )


def start_batches(
    stream: DataFrame, handler, checkpoint: str, trigger: dict | None, prepare=lambda batch: batch, read_once: bool = False
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch; by default on all that is there, and then stop.

    The handler gets what ``prepare`` makes of the micro-batch, from a folder that the next one overwrites. So arriving
    files are opened once, however often the handler reads them, and nothing needs to be cached. In the plan of a cached
    table each shuffle keeps ``spark.sql.shuffle.partitions`` tasks, and a write by hour leaves as many files for each
    hour, however little has arrived. A file that arrives as one gzip stream is kept in many row groups, which are the parts
    that several tasks can share.

    A handler that reads its rows only once can say so with ``read_once``. It gets them straight from the arriving files.
    """
    folder = fresh_dir(stream.sparkSession, "arrived")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch)
        if read_once:
            handler(rows, batch_id)
            return
        rows.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
        handler(batch.sparkSession.read.schema(rows.schema).parquet(folder), batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stream_dump_rows(
    lines: DataFrame, fact: FactTable, rejects_dir: str, checkpoint: str, trigger: dict | None = None, name: str = "stream"
) -> StreamingQuery:
    """Append the rows of each arriving dump file to the fact table, each file exactly once.

    Files that are not ``.gz`` hourly dumps are not loaded; their paths are
    reported in ``rejects_dir`` with a reason. Each micro-batch is a named load
    of the table and writes its own folder of rejects, so a replayed batch
    replaces itself. Streams with checkpoints of their own need names of their own.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        name_ok = base_name("path").rlike(DUMP_NAME_PATTERN)
        is_gz = F.col("path").endswith(".gz")
        rows = _parsed(batch).select(*FACT_COLUMNS)
        # A micro-batch has a session of its own, whose settings the write follows.
        FactTable(batch.sparkSession, fact.name).append_once(rows, f"{name}-{batch_id}")
        rejects = (
            batch.where(~(is_gz & name_ok))
            .groupBy("path")
            .agg(F.count(F.when(strip_cr("line") != "", 1)).alias("lines"))
            .withColumn("reason", F.when(is_gz, F.lit("invalid_name")).otherwise(F.lit("not_a_dump")))
        )
        rejects.write.mode("overwrite").parquet(f"{rejects_dir}/batch={batch_id}")

    return start_batches(lines, handle, checkpoint, trigger)


def _counted(lines: DataFrame, *names: str) -> DataFrame:
    """``names``, hour and views of the lines of dump files whose hour exists."""
    return _parsed(lines).where(F.col("ts").isNotNull()).select(*names, "ts", "n_views")


def _hour_key() -> Column:
    return F.concat(F.lit("h"), F.date_format("ts", "yyyyMMddHH"))


def _add_partials(rows: DataFrame, sums: DataFrame, partials_dir: str, batch_id: int) -> DataFrame | None:
    """Add the partial ``sums`` of one micro-batch's ``rows``; return all partial sums of the hours it touched, if any.

    Sums lie under ``hour_key=H/batch=N``. A replayed batch holds the same files and
    so overwrites its own folders, and a partial never counts twice. Only the
    folders of touched hours are listed, so a batch costs the same however long
    the stream has run. The hours are bounded by the files of the batch.
    """
    touched = [r.hour_key for r in rows.select(_hour_key().alias("hour_key")).distinct().collect()]
    if not touched:
        return None
    parts = sums.withColumns({"hour_key": _hour_key(), "batch": F.lit(batch_id)})
    writer = parts.hint("rebalance", "hour_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("hour_key", "batch").parquet(partials_dir)
    reader = sums.sparkSession.read.schema(parts.schema).option("basePath", partials_dir)
    return reader.parquet(*(f"{partials_dir}/hour_key={hour}" for hour in touched))


def _replace_hours(result: DataFrame, out_dir: str) -> None:
    """Overwrite the hour partitions present in ``result``; other hours stay as they are."""
    (
        result.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour_key")
        .parquet(out_dir)
    )


def stream_hourly_project_views(
    lines: DataFrame, work_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per-(project, hour) rows and views current as files arrive, late files included.

    Each micro-batch adds its partial sums to its hours' folders in ``work_dir/partials``
    and recomputes only the hours it touched, overwriting those hours'
    partitions of ``work_dir/totals``. No streaming state is kept, so nothing
    grows with the age of the stream, and the work of a batch follows the
    hours it touched.
    """
    partials_dir = f"{work_dir}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("project_name", "ts").agg(F.count(F.lit(1)).alias("rows"), F.sum("n_views").alias("views"))
        partials = _add_partials(batch, sums, partials_dir, batch_id)
        if partials is None:
            return
        totals = (
            partials.groupBy("hour_key", "project_name", "ts")
            .agg(
                F.sum("rows").alias("rows"),
                F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
            )
        )
        _replace_hours(totals.select("project_name", "ts", "rows", "total_views", "hour_key"), f"{work_dir}/totals")

    return start_batches(lines, handle, checkpoint, trigger, lambda batch: _counted(batch, "project_name"))


def stream_top_pages_hourly(
    lines: DataFrame, work_dir: str, checkpoint: str, k: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Per hour, the ``k`` (project, page) pairs with the most views, updated as files arrive.

    Each micro-batch adds its per-(hour, project, page) sums to its hours' folders in
    ``work_dir/partials`` and recomputes the ranking only for the hours
    it touched, overwriting those hours' partitions of ``work_dir/top``.
    """
    partials_dir = f"{work_dir}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("ts", "project_name", "page_name").agg(F.sum("n_views").alias("views"))
        partials = _add_partials(batch, sums, partials_dir, batch_id)
        if partials is None:
            return
        hours = (
            partials.groupBy("hour_key", "ts", "project_name", "page_name")
            .agg(F.sum("views").alias("views"))
        )
        w = Window.partitionBy("ts").orderBy(*desc("views"), *asc("project_name", "page_name"))
        ranked = hours.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
        _replace_hours(ranked.select("ts", "rank", "project_name", "page_name", "views", "hour_key"), f"{work_dir}/top")

    return start_batches(lines, handle, checkpoint, trigger, lambda batch: _counted(batch, "project_name", "page_name"))


def stream_outlier_alerts(
    lines: DataFrame, fences: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Alert on arriving page-hour counts outside the Tukey fences of the page's history.

    ``fences`` holds ``page_name, lo, hi`` per page; stage it as a table first
    so that each micro-batch joins a stored table instead of recomputing the
    history. Alerts carry the file path and line number of the count.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        points = (
            _parsed(with_line_numbers(batch))
            .where(F.col("ts").isNotNull() & F.col("n_views").isNotNull())
            .select("path", "line_no", "page_name", "ts", "n_views")
        )
        alerts = null_safe_join(points, fences.select("page_name", "lo", "hi"), ["page_name"]).where(
            (F.col("n_views") < F.col("lo")) | (F.col("n_views") > F.col("hi"))
        )
        alerts.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    # The row ids follow the lines of a file only where the file itself is read.
    numbered = lambda batch: batch.withColumn("row_id", F.monotonically_increasing_id())
    return start_batches(lines, handle, checkpoint, trigger, numbered, read_once=True)
