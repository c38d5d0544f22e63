"""From raw documents to packed training sequences.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``. Each stage reads what the
one before it wrote; all but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import decontamination, lines, packing, quality, simhash
from pagetide.llm._tables import written
from pagetide.llm.queries import QUALITY_THRESHOLD
from pagetide.sources import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, finds unlikely to be good."""
    model = quality.train_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) >= QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut three-line passages that earlier text already holds."""
    return lines.remove_repeated_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ by up to three bits."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a ten-word passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens of the remaining documents in sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, each written to the shared folder before the next one starts."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "pipeline")
    return docs
