"""Parquet tables in a folder, catalog tables, and the partitioned fact table."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.schema import FACT_COLUMNS, TIME_PARTS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded fact table: one row per parsed dump line plus its four time strings."""
    return read_table(spark, folder, "pageviews")


def read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered dump files: path, modified, line_no, line."""
    return read_table(spark, folder, "dump_lines")


def read_dump_index(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched listing pages of the dump site: url, html."""
    return read_table(spark, folder, "dump_index")


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A catalog table by name, optionally in a given database."""
    return spark.table(f"{database}.{name}" if database else name)


def scan_sql_cached(spark: SparkSession, query: str) -> DataFrame:
    """The result of a SQL query, cached for the queries that follow."""
    return spark.sql(query).cache()


def create_table_as(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Create ``database.table`` from a DataFrame, creating the database first if needed."""
    spark = df.sparkSession
    if "." in table:
        ensure_database(spark, table.split(".", 1)[0])
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return table


def insert_append(df: DataFrame, table: str) -> str:
    """Append rows to an existing table by position, with no de-duplication."""
    df.write.insertInto(table)
    return table


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_or_append(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write a batch to ``database.table``: create database and table on first use, append after.

    An existing table keeps its schema: the batch must have the same column
    names and types, and rows are appended with no de-duplication.
    """
    spark = df.sparkSession
    if "." in table:
        ensure_database(spark, table.split(".", 1)[0])
    if spark.catalog.tableExists(table):
        existing = spark.table(table).schema
        if [(f.name, f.dataType) for f in existing] != [(f.name, f.dataType) for f in df.schema]:
            raise ValueError(f"batch schema {df.schema.simpleString()} differs from {table}")
        df.write.insertInto(table)
    else:
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
    return table


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Replace only the partitions a write touches; the writer option alone is ignored by insertInto."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


# A stored time part starts with this mark, so that NULL and the empty string stay two
# different partitions (a partition folder cannot tell them apart otherwise).
_MARK = "v"
# The partition of rows that no named load brought.
UNNAMED_LOAD = "all"


def _marked_parts() -> dict[str, Column]:
    """The time parts as the fact table stores them."""
    return {f"{p}_v": F.concat(F.lit(_MARK), F.col(p)) for p in TIME_PARTS}


class FactTable:
    """The page-view fact table, partitioned by its four time strings.

    Rows are stored in ``<name>_store``, partitioned by the marked parts
    ``year_v, month_v, day_v, hour_v``; the view ``<name>`` shows the eight
    columns of the fact schema. A filter on ``year`` or ``day`` through the view
    is a filter on partition columns, so Spark reads only matching hours, and
    reloading an hour rewrites only that hour's folder. Below its hour, a row lies
    in the partition ``load`` of the load that brought it, if that load has a name.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.store = f"{name}_store"

    @staticmethod
    def _stored(df: DataFrame, load: str = UNNAMED_LOAD) -> DataFrame:
        stored = df.select(*FACT_COLUMNS).withColumns(_marked_parts() | {"load": F.lit(load)}).drop(*TIME_PARTS)
        # Rebalance by hour before the write: each hour goes to few tasks (few files), while
        # adaptive execution splits an oversized hour and merges small ones.
        return stored.hint("rebalance", *[f"{p}_v" for p in TIME_PARTS])

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.store)

    def create(self, location: str | None = None) -> FactTable:
        """Create the database, the storage table and the view, if missing."""
        if "." in self.name:
            ensure_database(self.spark, self.name.split(".", 1)[0])
        where = f" LOCATION '{location}'" if location else ""
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.store} (
                  project_name STRING, page_name STRING, n_views BIGINT, n_bytes BIGINT,
                  year_v STRING, month_v STRING, day_v STRING, hour_v STRING, load STRING)
                USING parquet PARTITIONED BY (year_v, month_v, day_v, hour_v, load){where}"""
        )
        unmark = ", ".join(f"substr({p}_v, 2) AS {p}" for p in TIME_PARTS)
        self.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {self.name} AS
                SELECT project_name, page_name, n_views, n_bytes, {unmark} FROM {self.store}"""
        )
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows as they are, with no de-duplication."""
        self.create()
        self._stored(df).write.insertInto(self.store)

    def append_once(self, df: DataFrame, load: str) -> None:
        """Append the rows of the load named ``load``; the same load run again replaces its own rows.

        Rows must have the time parts of a valid dump name, and names consist of letters, digits and ``-``.
        """
        self.create()
        with dynamic_partition_overwrite(self.spark):
            self._stored(df, load).write.insertInto(self.store, overwrite=True)

    def replace_hours(self, df: DataFrame) -> None:
        """Overwrite exactly the hours present in ``df`` with its rows; other hours stay untouched.

        Rows of named loads in these hours go last. If the job stops before that, run it again.
        ``df`` must not read this table; write it to a folder first. It is read once, and again for its hours alone if
        the table has named loads.
        """
        self.create()
        with dynamic_partition_overwrite(self.spark):
            self._stored(df).write.insertInto(self.store, overwrite=True)
        hour = _marked_parts()
        named = self.spark.table(self.store).where(F.col("load") != UNNAMED_LOAD).select(*hour, "load")
        if named.isEmpty():
            return
        replaced = df.select(*[part.alias(name) for name, part in hour.items()]).distinct()
        for part in named.distinct().join(replaced, [*hour], "left_semi").collect():
            values = ", ".join(f"{name} = '{value}'" for name, value in part.asDict().items())
            self.spark.sql(f"ALTER TABLE {self.store} DROP IF EXISTS PARTITION ({values})")
