"""A stream of the lines of files as they arrive in landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pagetide.functions.names import DUMP_NAME_PATTERN, base_name, file_time_parts
from pagetide.functions.time import hour_timestamp
from pagetide.schema import TIME_PARTS


def landing_stream(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    strip_prefix: str | None = None,
) -> DataFrame:
    """Streaming lines of every file below ``root``: line, path, modified.

    New files are taken oldest first (by modification time), each exactly
    once per checkpoint. No file is too old to be read, however late it
    arrives. Lines end at line feeds only. ``strip_prefix`` removes a
    leading part of each path, such as the landing root.
    """
    reader = _arrivals(spark, "text", max_files_per_trigger).option("lineSep", "\n")
    path = F.col("_metadata.file_path")
    if strip_prefix:
        path = F.when(path.startswith(strip_prefix), F.substring(path, len(strip_prefix) + 1, 1 << 30)).otherwise(path)
    return reader.load(root).select(
        F.col("value").alias("line"),
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def arrival_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``path, modified`` of every file below ``root`` as it arrives, in the order of ``landing_stream``; files are not opened."""
    reader = _arrivals(spark, "binaryFile", max_files_per_trigger)
    return reader.schema("path string, modificationTime timestamp, length bigint, content binary").load(root).select("path", F.col("modificationTime").alias("modified"))


def _arrivals(spark: SparkSession, form: str, max_files_per_trigger: int | None) -> DataStreamReader:
    options = {"recursiveFileLookup": "true", "latestFirst": "false", "maxFileAge": "100000d"}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.format(form).options(**options)


def dump_files_only(lines: DataFrame) -> DataFrame:
    """Lines of ``.gz`` files named like hourly dumps, with their time strings and hour ``ts``.

    ``ts`` is NULL when the name's date or hour does not exist.
    """
    name = base_name("path")
    parts = file_time_parts(name)
    return (
        lines.where(F.col("path").endswith(".gz") & name.rlike(DUMP_NAME_PATTERN))
        .withColumns({p: c for p, c in zip(TIME_PARTS, parts)})
        .withColumn("ts", hour_timestamp(*TIME_PARTS))
    )
