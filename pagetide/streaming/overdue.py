"""Alerts for hours whose dump file has not arrived by its deadline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.names import base_name, file_timestamp
from pagetide.streaming.jobs import start_batches

EPOCH = dt.datetime(1970, 1, 1)
SEEN = "hour bigint, first bigint, last bigint"
HOUR_MICROS = 3_600_000_000


def _hour_number(ts: Column) -> Column:
    """Hours from 1970 to an hour timestamp, whatever the session's time zone."""
    return F.timestamp_diff("HOUR", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def stream_overdue_hours(
    files: DataFrame, first_hour: dt.datetime, delay_minutes: int, work_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Alert once for each hour from ``first_hour`` (UTC) on that has no file ``delay_minutes`` after its end.

    ``files`` is a stream of ``path, modified`` in order of arrival. Time advances only with the arrival of files, whatever
    their names. Alerts ``(ts, deadline)`` lie in ``work_dir/alerts``. A file that comes after the
    deadline doesn't withdraw its hour's alert.

    Each micro-batch leaves the time it reached and the hours that still wait for their deadline in a folder of its
    own, and starts from the folder of the batch before. A batch that is replayed after a failure thus reaches the same
    alerts and overwrites its own. What is kept is bounded by the delay, not by the age of the stream.
    """
    start = int((first_hour - EPOCH).total_seconds()) // 3600
    wait = HOUR_MICROS + delay_minutes * 60_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = base_name("path")
        hour = F.when(name.endswith(".gz"), _hour_number(file_timestamp(name)))
        at = F.unix_micros("modified")
        arrived = batch.select(hour.alias("hour"), at.alias("first"), at.alias("last"))
        before = spark.read.schema(SEEN).parquet(f"{work_dir}/seen/batch={batch_id - 1}") if batch_id else arrived.limit(0)
        seen = before.union(arrived).groupBy("hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        reached, now = before.agg(F.max("last")).first()[0], seen.agg(F.max("last")).first()[0]
        if now is None:
            now = reached = start * HOUR_MICROS
        # Hours whose deadline the stream's time passes in this batch: deadline >= reached, deadline < now.
        due = max(start, -((wait - reached) // HOUR_MICROS)) if reached is not None else start
        passed = -((wait - now) // HOUR_MICROS)
        deadline = F.col("hour") * HOUR_MICROS + wait
        in_time = seen.where(F.col("first") <= deadline).select("hour")
        overdue = spark.range(due, max(due, passed)).toDF("hour").join(in_time, "hour", "left_anti")
        ts = F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour").cast("int"))
        alerts = overdue.select(ts.alias("ts"), F.timestamp_micros(deadline).alias("deadline"))
        alerts.coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/alerts/batch={batch_id}")
        # The row without an hour carries the time reached.
        clock = spark.range(1).select(F.lit(None).cast("bigint").alias("hour"), F.lit(now).alias("first"), F.lit(now).alias("last"))
        waiting = seen.where(deadline >= now).union(clock)
        waiting.coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/seen/batch={batch_id}")

    return start_batches(files, handle, checkpoint, trigger)
