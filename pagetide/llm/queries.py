"""The corpus operators with production parameters, as queries ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import alignment, decontamination, fingerprints, language, lines, mixing, packing, quality, repeats, secrets, sharding, simhash
from pagetide.llm._folds import held_out
from pagetide.llm._tables import text_key
from pagetide.sources import read_table


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with words that lie in ten-word passages of benchmark items, and the items' digest."""
    docs = read_table(spark, folder, "documents")
    hits = decontamination.contamination(docs, read_table(spark, folder, "benchmark"))
    words = F.coalesce(F.regexp_count("text", F.lit(decontamination.WORD)), F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", words.alias("n_words"), text_key(F.col("text")).alias("key"))
        .join(hits, "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


QUALITY_THRESHOLD = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of good quality, learned from the labelled documents."""
    docs = read_table(spark, folder, "documents")
    model = quality.train_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from texts with a known one."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", held_out().alias("held_out"), language.train_language(docs).predict(F.col("text")).alias("best"))
    return found.select("doc_id", "held_out", F.col("best.lang").alias("lang_pred"), F.col("best.score").alias("score"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards by a uniform shuffle; shard sizes differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.uniform_shards(sizes, 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 tokens; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer, 2048)
    return packed.withColumn("length", F.col("length").cast("long"))


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without three-line passages that an earlier document, or the same one, holds."""
    kept = lines.remove_repeated_lines(read_table(spark, folder, "documents"), window=3)
    return kept.select("doc_id", "n_lines", "n_removed_lines", "text")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's spans of secrets of known forms and of random strings."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["order"] < len(secrets.FORMS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex", "random")), F.sha2(joined(known), 256).alias("base_sha256"), joined("spans").alias("spans")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, that of an edited version, and its likeness to that and to the next document."""
    found = fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))
    own = F.col("signature")
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        fingerprints.likeness(own, F.col("edited_signature")).alias("near_edited"),
        fingerprints.likeness(own, F.col("next_signature")).alias("near_next"),
    )


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without 200-byte strings that occur more than once."""
    docs = read_table(spark, folder, "documents")
    cut = repeats.remove_repeats(docs, length=200).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.xxhash64("text").alias("text_hash"), F.sha2(text, 256).alias("whole"))
    none = F.lit(0).cast("long")
    return whole.join(cut, "text_hash", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    of = lambda name: os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = alignment.align(docs, of("byte_bpe_50k.json"), of("piece_bpe_32k.model")).select("doc_id", "alignment.*")
    return found.withColumn("groups_sha256", F.coalesce(F.sha2("groups", 256), F.lit(""))).drop("groups")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes that is half as large again as the corpus."""
    return mixing.mix_to_weights(read_table(spark, folder, "documents"), [5, 2, 1], 1.5).drop("source")
