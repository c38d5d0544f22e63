"""Document fingerprints by consistent weighted sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm._tables import written

SAMPLES = 32
#: Words end at blanks and punctuation of any script.
WORD_BREAK = r"[\s\p{Z}\p{P}]+"
#: Letters of scripts without blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"
#: Where text has no words to split at: each such letter with the next one, and five characters from each one on that over 31 follow.
RUNS = rf"(?=({UNSPACED}{UNSPACED}?)){UNSPACED}|(?=([^\s\p{{Z}}\p{{P}}]{{5}})[^\s\p{{Z}}\p{{P}}]{{28}})."
#: Every text with such a run holds a match of one of these, and most texts hold neither. They are found faster.
HINTS = [r"[\u0E00-\x{3FFFF}]", r"(?:^| )[^ ]{33}"]
LOW = 0xFFFFFFFF
#: The log weight of a term that a text lacks: its value is above those of all others.
ABSENT = -1e6


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``(keys, signature)`` for each text; ``signature`` is an array of ``samples`` numbers, or null for a text without a word.

    Terms are lower-case words, weighted by the characters that all their occurrences take. Scripts
    without blanks and very long words give short overlapping runs of characters instead, so an edit
    changes only the terms it touches. For each sample a term draws two gamma variables and a uniform
    one from its hash; they give a quantized weight and a value that falls with it. The term of the smallest value, with its quantized weight, is the sample. Two texts
    then agree in a sample with a chance equal to the generalised Jaccard similarity of their
    weights: the sum of the smaller weights over the sum of the larger ones.

    Rows with equal keys count as one text; keys without any word have no row. If ``texts`` is already dealt by ``keys``, nothing is shuffled.
    """
    return version_fingerprints(texts, keys, {"signature": text_col}, samples)


def version_fingerprints(texts: DataFrame, keys: list[str], versions: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``fingerprints`` of several versions of each text; ``versions`` maps the name of each signature to its text column.

    A term's variables are drawn once for all versions that hold it, so versions that share most words cost little more than one.
    """
    each = F.inline(F.array(*(F.struct(F.lit(v).alias("version"), F.col(c).alias("text")) for v, c in enumerate(versions.values()))))
    lower = F.lower("text")
    parted = F.when(lower.rlike(HINTS[0]) | lower.rlike(HINTS[1]), F.regexp_replace(lower, RUNS, " $1$2 ")).otherwise(lower)
    words = F.explode(F.split(parted, WORD_BREAK)).alias("term")
    weight = lambda v: F.coalesce(F.log(F.sum(F.when(F.col("version") == v, F.length("term"))).cast("double")), F.lit(ABSENT))
    terms = (
        texts.select(*keys, each)
        .select(*keys, "version", words)
        .where("term <> ''")
        .groupBy(*keys, F.xxhash64("term").alias("term"))
        .agg(*(weight(v).alias(f"w{v}") for v in range(len(versions))))
    )
    least = [F.min(_sample(i, F.col(f"w{v}"))).alias(f"s{v}_{i}") for i in range(samples) for v in range(len(versions))]
    found = terms.groupBy(*keys).agg(*least, *(F.max(f"w{v}").alias(f"w{v}") for v in range(len(versions))))
    signature = lambda v: F.array(*(F.shiftright(F.shiftleft(f"s{v}_{i}", 32), 32).cast("int") for i in range(samples)))
    return found.select(*keys, *(F.when(F.col(f"w{v}") > ABSENT, signature(v)).alias(name) for v, name in enumerate(versions)))


def _sample(i: int, weight: Column) -> Column:
    """A term's value for sample ``i`` in the upper 31 bits, and what names the sample in the lower 32."""
    term, one, two = F.col("term"), F.xxhash64(F.lit(2 * i), "term"), F.xxhash64(F.lit(2 * i + 1), "term")
    part = lambda bits, shift, n: (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << n) - 1)) + 0.5) / float(1 << n)
    rate = -F.log(part(one, 43, 21) * part(one, 22, 21))
    level = F.floor(weight / rate + part(one, 0, 22))
    value = F.log(-F.log(part(two, 32, 32) * part(two, 0, 32))) - rate * (level - part(one, 0, 22) + 1)
    scaled = ((F.least(F.greatest(value + 100.0, F.lit(0.0)), F.lit(120.0))) * float(1 << 24)).cast("long")
    return F.shiftleft(scaled, 32).bitwiseOR(F.xxhash64(F.lit(i), term, level).bitwiseAND(F.lit(LOW)))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples; texts without words (null signatures) are alike and unlike all others."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / samples
    return F.when(a.isNull() | b.isNull(), (a.isNull() & b.isNull()).cast("double")).otherwise(same)


def as_text(signature: Column, samples: int = SAMPLES) -> Column:
    """Eight hexadecimal digits for each sample; zeros for texts without words."""
    digits = F.array_join(F.transform(signature, lambda x: F.lower(F.right(F.concat(F.lit("0" * 7), F.hex(x)), F.lit(8)))), "")
    return F.coalesce(digits, F.lit("0" * 8 * samples))


def next_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``next``: a struct of the ``order`` columns of the next row; the last row's is the first one.

    Rows are sorted in ranges, and only the first row of each range is compared across ranges.
    """
    parted = written(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ordered")
    here = F.struct(*order)
    firsts = parted.groupBy("_part").agg(F.min(here).alias("first"))
    parts = Window.orderBy("_part")
    around = firsts.agg(F.min("first").alias("start"))
    following = firsts.withColumn("after", F.lead("first").over(parts)).select("_part", "after")
    start = around.first()["start"]
    wrap = F.struct(*(F.lit(start[c]).cast(rows.schema[c].dataType).alias(c) for c in order)) if start else F.lit(None)
    inner = F.lead(here).over(Window.partitionBy("_part").orderBy(*order))
    return parted.withColumn("next", inner).join(following, "_part").select(*rows.columns, F.coalesce("next", "after", wrap).alias("next"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of all documents, of edited versions of them, and how alike they are.

    The edited text has its last quarter (rounded down, in code points) replaced by as many from the
    start of the next document by id, or by all of a shorter one; the last document is followed by
    the first. Returns ``id, n_chars, edited_sha256, signature, edited_signature, next_signature``.

    Null texts are empty. Rows without an id come first. Rows with equal id and text are one
    document, with one row in the result.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    keyed = keyed.withColumn("hash", F.xxhash64("text"))
    # One string names a document. Spark then deals texts by it once; a struct with a nullable id would be dealt anew for every step.
    key = lambda at: F.concat_ws(" ", f"{at}id", f"{at}hash")
    order = next_rows(keyed.select("id", "hash", F.length("text").alias("n_chars")).distinct(), ["id", "hash"])
    taken = F.floor(F.col("n_chars") / 4).cast("int").alias("taken")
    links = written(order.select("id", key("").alias("key"), "n_chars", taken, key("next.").alias("next")), "neighbours")
    keyed = keyed.select(key("").alias("key"), "text")

    given = (
        keyed.join(links.select(F.col("next").alias("key"), F.col("key").alias("to"), "taken"), "key")
        .select(F.col("to").alias("key"), F.substring("text", F.lit(1), F.col("taken")).alias("given"))
        .dropDuplicates(["key"])
    )
    own = keyed.join(links.select("key", "n_chars", "taken"), "key").dropDuplicates(["key"])
    start = F.substring("text", F.lit(1), F.col("n_chars") - F.col("taken"))
    edited = own.join(given, "key").select("key", "n_chars", "text", F.concat(start, "given").alias("edited"))
    found = version_fingerprints(edited, ["key"], {"signature": "text", "edited_signature": "edited"}, samples)
    digests = edited.select("key", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    marked = written(digests.join(found, "key", "left").join(links.select("key", "id", "next"), "key"), "fingerprints")
    following = marked.select(F.col("key").alias("next"), F.col("signature").alias("next_signature"))
    return marked.join(following, "next").select("id", "n_chars", "edited_sha256", "signature", "edited_signature", "next_signature")
