"""Hourly dump files: raw lines in, fact rows out.

The same parsing serves lines read from landing folders (``read_landing_lines``)
and lines already held in a table with the columns ``path, modified, line_no,
line``. Parsing is permissive: a malformed line stays a row and its bad fields
become NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.functions.lines import dump_fields, strip_cr
from pagetide.functions.names import DUMP_NAME_PATTERN, base_name, file_time_parts
from pagetide.schema import DUMP_SCHEMA, FACT_COLUMNS, TIME_PARTS


def landed_paths(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """``path`` of every file below ``root`` with a base name like ``glob``; the files are listed, not opened."""
    return spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter=glob).load(root).select("path")


def read_landing_lines(
    spark: SparkSession,
    root: str | list[str],
    glob: str | None = None,
    strip_prefix: str | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Lines of every file below ``root``, or of a list of files: path, modified, line_no, line.

    Gzip files are decompressed by their extension. Lines are numbered
    by the place of their split in the file and the scan's row ids, so large
    files may be split. ``glob`` keeps only base names matching it (``pathGlobFilter``);
    ``strip_prefix`` removes a leading part of each file path. Numbering
    groups the lines by file (a shuffle); loads do not need it and can pass
    ``numbered=False`` to get ``line_no`` as NULL without that shuffle.
    """
    if not root:
        return spark.createDataFrame([], "path string, modified timestamp, line_no bigint, line string")
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(root).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    if not numbered:
        raw = raw.withColumn("row_id", F.lit(None).cast("bigint"))
        return with_line_numbers(raw, strip_prefix, numbered=False)
    return with_line_numbers(raw, strip_prefix, order=("block", "row_id"))


def with_line_numbers(
    raw: DataFrame, strip_prefix: str | None = None, numbered: bool = True, order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Number each file's lines from 1, given columns that increase along a file, such as scan row ids.

    Every line is shuffled with these columns, so they should be plain numbers: a struct takes more room.
    """
    line_no = F.row_number().over(Window.partitionBy("path").orderBy(*order)) if numbered else F.lit(None)
    path = F.col("path")
    if strip_prefix:
        path = F.when(
            path.startswith(strip_prefix), F.substring(path, len(strip_prefix) + 1, 1 << 30)
        ).otherwise(path)
    # The numbers come first: if one step also made the other columns, each line would be shuffled with its path twice.
    return raw.withColumn("line_no", line_no.cast("bigint")).select(path.alias("path"), "modified", "line_no", "line")


def _is_gz(path: Column) -> Column:
    return path.endswith(".gz")


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """One row per non-empty line (after one trailing carriage return is removed), all paths.

    Columns: path, line_no and the four dump fields.
    """
    text = strip_cr("line")
    return (
        lines.select("path", "line_no", text.alias("text"))
        .where(F.col("text") != "")
        .select("path", "line_no", *dump_fields("text"))
    )


def dump_rows(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """Fact rows of the ``.gz`` files among ``lines``; other files are not dumps.

    year, month, day and hour are the groups of the base name, kept as strings
    even when the date is impossible; a name that does not match gives NULL
    parts (``require_valid_names`` rejects such loads first).
    """
    name = base_name("path")
    text = strip_cr("line")
    src = lines.where(_is_gz(F.col("path")))
    extra = ["path", "line_no", "modified"] if keep_source else []
    keep = [c for c in extra if c in lines.columns]
    rows = src.select(
        *keep,
        text.alias("text"),
        *[c.alias(p) for c, p in zip(file_time_parts(name), TIME_PARTS)],
    ).where(F.col("text") != "")
    return rows.select(*keep, *dump_fields("text"), *TIME_PARTS).select(*keep, *FACT_COLUMNS)


def invalid_dump_paths(lines: DataFrame) -> DataFrame:
    """Distinct ``.gz`` paths whose base name is not an hourly dump name."""
    return (
        lines.where(_is_gz(F.col("path")) & ~base_name("path").rlike(DUMP_NAME_PATTERN))
        .select("path")
        .distinct()
    )


def require_valid_names(lines: DataFrame, shown: int = 5) -> None:
    """Fail before anything is written when a ``.gz`` file has an invalid dump name."""
    bad = [r.path for r in invalid_dump_paths(lines).limit(shown).collect()]
    if bad:
        raise ValueError(f"not hourly dump names, load refused: {bad}")


def day_glob(day: str) -> str:
    """Glob of one day's hourly dump files, ``day`` as YYYYMMDD."""
    return f"pageviews-{day}-*.gz"


def scan_day(lines: DataFrame, day: str) -> DataFrame:
    """Fact rows of one day's hourly files, selected by the glob ``pageviews-DAY-*.gz``.

    Copies of a file under other folders count again. A selected file whose
    name is not a valid dump name fails the read.
    """
    like = day_glob(day).replace("_", r"\_").replace("*", "%")
    chosen = lines.where(base_name("path").like(like))
    require_valid_names(chosen)
    return dump_rows(chosen)


def scan_delimited(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> DataFrame:
    """Dump files read as space-delimited text with the declared schema of four positional columns.

    No quoting (a ``"`` is data), no header, no trimming; missing or empty fields and counts that do not parse are NULL,
    extra fields are dropped, and empty lines and lines of white space are skipped. Gzip files are decompressed by
    their extension. ``damaged`` holds the whole line where it does not fit the schema (or ends in a carriage return, which is left out), else NULL; what fields such a line does
    have are those that ``dump_fields`` finds. ``file_name`` is each row's file base name, for ``add_file_time``.
    """
    if not paths:
        return spark.createDataFrame([], T.StructType([*DUMP_SCHEMA, *(T.StructField(c, T.StringType()) for c in ("damaged", "file_name"))]))
    reader = spark.read.schema(T.StructType([*DUMP_SCHEMA, T.StructField("damaged", T.StringType())])).options(
        sep=" ", quote="", header="false", lineSep="\n", mode="PERMISSIVE", columnNameOfCorruptRecord="damaged", recursiveFileLookup="true"
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    fields = zip(DUMP_SCHEMA.names, dump_fields(strip_cr("damaged")))
    known = [F.when(F.col("damaged").isNull(), F.col(name)).otherwise(field).alias(name) for name, field in fields]
    return reader.csv(paths).select(*known, "damaged", F.col("_metadata.file_name").alias("file_name"))


def add_file_time(df: DataFrame, name: str = "file_name") -> DataFrame:
    """Add year, month, day and hour strings taken from each row's dump file name."""
    parts = file_time_parts(name)
    return df.withColumns({p: c for p, c in zip(TIME_PARTS, parts)})


def add_time_columns(df: DataFrame, year: str, month: str, day: str, hour: str) -> DataFrame:
    """Add four constant time strings to every row of a batch from one hourly file."""
    values = dict(zip(TIME_PARTS, (year, month, day, hour)))
    return df.withColumns({p: F.lit(v) for p, v in values.items()})


def scan_day_files(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Fact rows of one day's hourly dump files below ``root``, read with the declared schema.

    Only files matching ``pageviews-DAY-*.gz`` are listed and opened, so other
    days cost nothing. A matching file whose name is not a valid dump name
    fails the read.
    """
    rows = scan_delimited(spark, root, glob=day_glob(day))
    bad = rows.where(~F.col("file_name").rlike(DUMP_NAME_PATTERN)).select("file_name").distinct()
    names = [r.file_name for r in bad.limit(5).collect()]
    if names:
        raise ValueError(f"not hourly dump names, read refused: {names}")
    return add_file_time(rows).select(*FACT_COLUMNS)
