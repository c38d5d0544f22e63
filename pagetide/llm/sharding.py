"""A uniform shuffle of rows into shards of exact sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def communication_matrix(sources: list[int], targets: list[int], seed: int) -> np.ndarray:
    """How many rows each source sends to each target, drawn as a uniform shuffle would have it.

    Both lists hold row counts with the same sum. Each row of the matrix is a multivariate
    hypergeometric draw from the places that earlier sources left free.
    """
    draw, free = np.random.default_rng(seed), np.array(targets, np.int64)
    matrix = np.zeros((len(sources), len(free)), np.int64)
    for row, count in zip(matrix, sources):
        row[:] = draw.multivariate_hypergeometric(free, count, method="marginals")
        free -= row
    return matrix


def uniform_shards(rows: DataFrame, shards: int, seed: int = 0, rows_per_task: int = 1 << 14) -> DataFrame:
    """``rows`` with a ``shard`` from 0 and a gapless ``slot`` from 0 within it.

    Every assignment of rows to places is equally likely, and shard sizes differ by one at most.
    Rows are first dealt into sources by the hash of their content. The matrix fixes how many rows
    each source sends to each stretch of slots; a source permutes its rows and sends them, and a
    stretch permutes what it receives. Sources and stretches hold about ``rows_per_task`` rows, or
    more once there would be over 1,024 of them, so neither a task nor the matrix grows with the shard.

    The result depends on the rows and the seed alone, so lost tasks can run again. Repeated rows and
    nulls count like any others. Columns must be sortable by Arrow (numbers, strings, binary); give
    ids and sizes rather than texts. ``shard`` and ``slot`` of the input are replaced.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    if not total:
        return rows.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long"))
    size = max(rows_per_task, -(-total // 1024))
    sources = -(-total // size)
    dealt = rows.withColumn("_source", F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(sources)).cast("int"))
    counts = {r[0]: r[1] for r in dealt.groupBy("_source").count().collect()}

    in_shard = [total // shards + (i < total % shards) for i in range(shards)]
    stretches = [(shard, first, min(size, n - first)) for shard, n in enumerate(in_shard) for first in range(0, n, size)]
    order = sorted(counts)
    sends = dict(zip(order, communication_matrix([counts[s] for s in order], [n for _, _, n in stretches], seed)))

    def sent(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        source = key[0].as_py()
        places = np.random.default_rng([seed, 1, source]).permutation(np.repeat(np.arange(len(stretches), dtype=np.int32), sends[source]))
        return _sorted(table.drop_columns("_source")).append_column("_stretch", pa.array(places))

    def received(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        stretch = key[0].as_py()
        shard, first, n = stretches[stretch]
        slots = first + np.random.default_rng([seed, 2, stretch]).permutation(n)
        table = _sorted(table.drop_columns("_stretch"))
        return table.append_column("shard", pa.array(np.full(n, shard, np.int32))).append_column("slot", pa.array(slots))

    columns = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    moved = dealt.groupBy("_source").applyInArrow(sent, T.StructType(columns.fields + [T.StructField("_stretch", T.IntegerType())]))
    return moved.groupBy("_stretch").applyInArrow(
        received, T.StructType(columns.fields + [T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    )


def _sorted(table: pa.Table) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in table.column_names])
