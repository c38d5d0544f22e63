"""Where jobs keep the tables they write between steps.

Intermediate and staged tables go to the shared folder the cluster names in
``spark.checkpoint.dir``; when that is unset, to the warehouse folder that
``saveAsTable`` uses anyway. Each run takes a fresh sub-folder so that reruns
never collide and every executor can read what another one wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A unique catalog identifier, for databases and tables of one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: a cut in the lineage that outlives any executor."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
