"""Secrets in texts: known forms, and strings that look random for their encoding."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm._tables import written

#: Known forms in the order in which spans with one start are listed: (kind, pattern, group, least length
#: of the group, words of which every match holds one in some case). Without words, a text is searched once
#: to see whether it has a match at all.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, ["password", "passwd", "secret", "token", "api"]),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18, ["akia"]),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16, []),
]
#: Strings to test: long runs of letters and digits, alone and with the signs of either base64 alphabet: (pattern, what
#: its strings must hold to differ from those of the first pattern). So a token after a path is tested without the path, too.
CANDIDATES = [
    (r"(?<![A-Za-z0-9])[A-Za-z0-9]{20,}", "[A-Za-z0-9]"),
    (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20,}", "[+/]"),
    (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}", "[_-]"),
]
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the narrowest alphabet to the widest.
ENCODINGS = [
    ("upper hex", "^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", "^[A-Z2-7]+$", UPPER + "234567"),
    ("base36", "^[0-9a-z]+$", DIGITS + LOWER),
    ("base64", "^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"),
    ("base64url", "^[A-Za-z0-9_-]+$", UPPER + LOWER + DIGITS + "-_"),
]
BINS = 100
BLOCK = 256


def find_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """The columns of ``docs`` but for the text, and ``spans``: an array of ``(start, order, kind, end)``.

    Positions count code points and ends are exclusive. Spans of the known forms always stay. To
    them come ``random`` spans: strings with both letters and digits whose letters pass three tests of
    randomness for the encoding they fit, namely a chi-squared test of even use of the alphabet, a
    runs test and a lag-one correlation test. How high a p-value a string needs is set over the
    whole corpus for each encoding and length class, where copies of a string count once, such that at most ``false_share`` of what
    passes is expected to be ordinary text. A random span within
    another one is left out. Null and empty texts have no spans. A column named
    ``spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("_text", text).withColumn("_length", F.length("_text")).drop("spans")
    names = [kind for kind, *_ in FORMS]
    for i, (kind, pattern, group, least, words) in enumerate(FORMS):
        found = _spans(found, f"_{kind}", pattern, group, words).withColumn(f"_{kind}", _listed(f"_{kind}", i, kind, least))
    for i, (pattern, _) in enumerate(CANDIDATES):
        found = _spans(found, f"_strings{i}", pattern, 0, [])
    strings = F.concat(*(F.filter(f"_strings{i}", _holding(sign)) for i, (_, sign) in enumerate(CANDIDATES)))
    found = found.withColumn("_strings", strings).withColumn("_known", F.concat(*(f"_{kind}" for kind in names)))
    overlap = lambda s, k: (k["start"] < s["end"]) & (s["start"] < k["end"])
    mixed = F.filter("_strings", lambda s: s["part"].rlike("[0-9]") & s["part"].rlike("[A-Za-z]"))
    tested = F.transform(_without(mixed, F.col("_known"), F.col("_length"), overlap), _tested)
    found = found.withColumn("_tested", tested)
    kept = [c for c in docs.columns if c not in (text_col, "spans")]
    found = written(found.select(*kept, "_known", "_tested", "_length"), "secrets")

    strings = found.select(F.explode("_tested").alias("t")).select("t.encoding", "t.band", "t.bin", "t.hash").distinct()
    least = thresholds(strings.groupBy("encoding", "band", "bin").count().collect(), false_share)
    passes = lambda t: F.lit(False)
    if least:
        limits = F.create_map(*(F.lit(x) for (encoding, band), n in least.items() for x in (f"{encoding} {band}", n)))
        passes = lambda t: t["bin"] >= F.try_element_at(limits, F.concat_ws(" ", t["encoding"], t["band"]))
    found = found.withColumn("_passed", F.filter("_tested", passes))
    within = lambda t, s: (s["start"] <= t["start"]) & (t["end"] <= s["end"]) & (s["end"] - s["start"] > t["end"] - t["start"])
    random = F.transform(
        _without(F.col("_passed"), F.col("_passed"), F.col("_length"), within),
        lambda t: F.struct(t["start"].alias("start"), F.lit(len(FORMS)).alias("order"), F.lit("random").alias("kind"), t["end"].alias("end")),
    )
    return found.select(*kept, F.array_sort(F.concat("_known", random)).alias("spans"))


def thresholds(histogram: list[tuple[str, int, int, int]], false_share: float) -> dict[tuple[str, int], int]:
    """The lowest bin of p-values that passes, for each encoding and length class.

    ``histogram`` has (encoding, class, bin, count). P-values of random strings are spread evenly and
    those of ordinary ones lie near 0, so the upper half tells how many strings are random, and
    what exceeds that number among those that pass is false. Classes with too few strings in the upper
    half to tell take the highest limit that the others need, or a tenth of the bins.
    """
    counts = defaultdict(lambda: [0] * BINS)
    for encoding, band, at, n in histogram:
        counts[encoding, band][at] += n
    found = {}
    for key, bins in counts.items():
        random = sum(bins[BINS // 2 :]) / (BINS - BINS // 2)
        if sum(bins[BINS // 2 :]) >= 20:
            false = lambda at: sum(bins[at:]) - random * (BINS - at)
            found[key] = next(at for at in range(1, BINS // 2 + 1) if false(at) <= false_share * sum(bins[at:]))
    usual = max(found.values(), default=BINS // 10)
    return {key: found.get(key, usual) for key in counts}


def _spans(df: DataFrame, name: str, pattern: str, group: int, words: list[str]) -> DataFrame:
    """``df`` with an array of all matches of ``pattern`` in ``_text``: ``(start, end, part)``.

    A match starts after all text between matches and all matches before it. These sums are
    taken in blocks, so a text of many matches needs no time in the square of their number.
    """
    literal, lower = F.lit(pattern), F.lower("_text")
    likely = reduce(or_, (F.contains(lower, F.lit(word)) for word in words)) if words else F.col("_text").rlike(pattern)
    df = df.withColumn("_source", F.when(likely, F.col("_text")).otherwise("")).withColumns({
        "_parts": F.regexp_extract_all("_source", literal, F.lit(group)),
        "_sizes": F.transform(F.regexp_extract_all("_source", literal, F.lit(0)), F.length),
        "_gaps": F.transform(F.split("_source", pattern, -1), F.length),
    })
    df = df.withColumn("_steps", F.zip_with(F.slice("_gaps", 1, F.size("_sizes")), "_sizes", lambda gap, size: gap + size))
    total = lambda steps: F.aggregate(steps, F.lit(0), lambda a, b: a + b)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size("_steps") / BLOCK)), lambda b: total(F.slice("_steps", (b * BLOCK + 1).cast("int"), BLOCK)))
    df = df.withColumn("_blocks", F.when(F.size("_steps") > 0, blocks))

    def span(part: Column, i: Column) -> Column:
        block = F.floor(i / BLOCK).cast("int")
        end = total(F.slice("_blocks", 1, block)) + total(F.slice("_steps", block * BLOCK + 1, i - block * BLOCK + 1))
        return F.struct((end - F.get("_sizes", i)).alias("start"), end.alias("end"), part.alias("part"))

    return df.withColumn(name, F.transform("_parts", span)).drop("_source", "_parts", "_sizes", "_gaps", "_steps", "_blocks")


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, though ``body`` may use it for each element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _without(spans: Column, others: Column, length: Column, test) -> Column:
    """The ``spans`` for which ``test(span, other)`` holds for none of the ``others`` that overlap it.

    Texts are cut into stretches that grow with the root of their length, and a span is compared only with what reaches into its
    own. So neither the number of stretches nor what one holds grows in proportion to the text.
    """

    def compared(given: Column) -> Column:
        width, others = given["width"], given["others"]
        reaching = lambda b: F.filter(others, lambda o: (o["start"] < (b + 1) * width) & (o["end"] > b * width))
        stretches = F.transform(F.sequence(F.lit(0), (given["length"] / width).cast("int")), reaching)

        def clear(near: Column):
            first = lambda s: (s["start"] / width).cast("int")
            own = lambda s: F.slice(near, first(s) + 1, ((s["end"] - 1) / width).cast("int") - first(s) + 1)
            return lambda s: ~F.exists(own(s), lambda part: F.exists(part, lambda o: test(s, o)))

        return _let(stretches, lambda near: F.filter(given["spans"], clear(near)))

    width = F.greatest(F.lit(1024), 8 * F.sqrt(length)).cast("int")
    given = F.struct(spans.alias("spans"), others.alias("others"), length.alias("length"), width.alias("width"))
    return _let(given, compared)


def _holding(sign: str):
    return lambda s: s["part"].rlike(sign)


def _listed(name: str, order: int, kind: str, least: int) -> Column:
    long = F.filter(name, lambda s: F.length(s["part"]) >= least)
    return F.transform(long, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _tested(span: Column) -> Column:
    """The span with its encoding, its length class, the bin of its p-value and a hash of its string."""
    part, n = span["part"], F.length(span["part"])
    encoding, value = F.lit("mixed"), F.lit(0.0)
    for name, pattern, alphabet in reversed(ENCODINGS):
        encoding = F.when(part.rlike(pattern), F.lit(name)).otherwise(encoding)
        value = F.when(part.rlike(pattern), _p_value(part, n, alphabet)).otherwise(value)
    band = F.least(F.floor(F.log2(n / 20) * 2), F.lit(8)).cast("int")
    at = F.least(F.floor(value * BINS), F.lit(BINS - 1)).cast("int")
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), encoding.alias("encoding"), band.alias("band"), at.alias("bin"), F.xxhash64(part).alias("hash"))


def _above(z: Column) -> Column:
    """The chance that a normal variable exceeds ``z``, to about three digits."""
    return 1 / (1 + F.exp(F.least(F.greatest(1.5976 * z + 0.070566 * z * z * z, F.lit(-500.0)), F.lit(500.0))))


def _p_value(part: Column, n: Column, alphabet: str) -> Column:
    """The smallest p-value of the three tests, corrected for their number."""
    k, half = len(alphabet), len(alphabet) // 2
    letters = F.array(*map(F.lit, alphabet))
    uses = lambda letter: n - F.length(F.replace(part, letter, F.lit("")))
    squares = F.aggregate(F.transform(letters, uses), F.lit(0.0), lambda a, b: a + b * b)
    even = _above((k * squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n)))

    sides = F.translate(part, alphabet, "a" * half + "b" * (k - half))
    low = F.length(F.replace(sides, F.lit("b"), F.lit("")))
    mean = 2.0 * low * (n - low) / n + 1
    spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(0.01)))
    runs = 2 * _above(F.abs(F.length(F.regexp_replace(sides, "a+|b+", "x")) - mean) / spread)

    values = F.transform(F.split(part, ""), lambda c: F.instr(F.lit(alphabet), c) - (k + 1) / 2)
    start = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares"))
    add = lambda a, v: F.struct(v.alias("last"), (a["sum"] + a["last"] * v).alias("sum"), (a["squares"] + v * v).alias("squares"))
    series = 2 * _above(F.abs(F.aggregate(values, start, add, lambda a: a["sum"] / F.greatest(a["squares"], F.lit(1.0)))) * F.sqrt(n))
    return F.least(F.lit(1.0), 3 * F.least(even, runs, series))
