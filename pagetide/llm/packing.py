"""Best-fit packing of tokenized documents into training sequences."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm._tables import written

PIECE = "struct<piece:int,start:long,length:int,ids_crc32:long>"
#: How byte-level BPE splits text before it merges bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_ranks(model: dict) -> dict[bytes, int]:
    """The tokens of a byte-level BPE ``model`` as bytes, with their ids.

    Such files write each byte as a printable character: Latin letters and signs stand for themselves, and
    the other bytes, in order, for the characters from U+0100 on. Merges must rank as their results' ids do.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(set(merged)):
        raise ValueError("the ids of merged tokens must follow the order of merges")
    ids = {*merged, *(model["vocab"][c] for c in byte)}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if i in ids}


def _pieces(ranks: dict[bytes, int], added: dict[str, int], tokenizer: str, size: int, end_id: int):
    """A function from texts to their pieces of at most ``size`` tokens."""
    from tiktoken import Encoding

    encoding = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    @cache
    def patient():
        from tokenizers import Tokenizer

        return Tokenizer.from_str(tokenizer)

    def encoded(text: str):
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of over a million blanks is too long for its pattern search
            return patient().encode(text, add_special_tokens=False).ids

    def pieces(text: str | None) -> list[dict]:
        ids = np.append(encoded(text or ""), end_id).astype("<u4")
        n = len(ids)
        cuts = [0, *range(n % size or size, n, size), n]
        return [{"piece": i, "start": a, "length": b - a, "ids_crc32": crc32(ids[a:b])} for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]

    return pieces


def token_pieces(text: Column, tokenizer_file: str, size: int, end_id: int = 0) -> Column:
    """The pieces of a text's tokens and one ``end_id``: an array of ``piece, start, length, ids_crc32``.

    Only longer documents are cut; all pieces but the first then have ``size`` tokens. Null texts are
    empty. Added tokens of the tokenizer, such as ``<|endoftext|>``, count as one token where a text has
    them. The tokenizer must be a byte-level BPE without a normalizer or a prefix blank; its file is
    read once and travels with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    settings = json.loads(tokenizer)
    if settings["model"]["type"] != "BPE" or settings["normalizer"] or settings["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in settings["added_tokens"]):
        raise ValueError("added tokens that depend on the text around them are not supported")
    ranks = byte_ranks(settings["model"])
    added = {t["content"]: t["id"] for t in settings["added_tokens"]}

    def batches(parts):
        pieces = _pieces(ranks, added, tokenizer, size, end_id)
        for texts in parts:
            yield pd.Series([pieces(t) for t in texts], dtype=object)

    from collections.abc import Iterator

    batches.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(batches, f"array<{PIECE}>")(text)


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts: ``(length, first rank, first sequence, places, offset)``.

    The pieces of one length with ranks from ``first rank`` on take the ``places`` sequences from
    ``first sequence`` on, one each, at ``offset``. Sequences that look alike are planned as one
    range, so the plan's size depends on the number of lengths and not on that of documents.
    """
    open_, plan, made = defaultdict(list), [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = next((r for r in range(length, size) if open_[r]), None)
            if room is None:
                room, first = size, made
                bins = -(-left // (size // length))
                made += bins
            else:
                first, bins = open_[room].pop()
            each = min(room // length, left)
            used = min(bins, left // each)
            for i in range(each):
                plan.append((length, rank, first, used, size - room + i * length))
                rank += used
            left -= used * each
            open_[room - each * length].append((first, used))
            if used < bins:
                if room == size:
                    made = first + used
                else:
                    open_[room].append((first + used, bins - used))
    return plan


def pack(pieces: DataFrame, size: int, key: list[str], salts: int = 64) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each of them goes.

    ``pieces`` has a ``length`` from 1 to ``size``; ``key`` names the columns that order pieces of one
    length. The driver sees a histogram of lengths only. Ranks within a length are counted in
    ``salts`` parts, so a length that most pieces share is spread over as many tasks.
    """
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*key), F.lit(salts)).cast("int"))
    parts = sorted(map(tuple, salted.groupBy("length", "_salt").count().collect()))
    counts, before = defaultdict(int), np.zeros((size + 1, salts), np.int64)
    for length, salt, n in parts:
        before[length, salt] = counts[length]
        counts[length] += n
    plan = np.array(sorted(plan_sequences(counts, size)), np.int64).reshape(-1, 5)
    starts = plan[:, 0] << 48 | plan[:, 1]

    def places(length: pd.Series, salt: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = before[length, salt] + rank.to_numpy()
        row = plan[np.searchsorted(starts, length.to_numpy(np.int64) << 48 | rank, "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + rank - row[:, 1], "offset": row[:, 4]})

    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*key)) - 1
    place = F.pandas_udf(places, "sequence_id long, offset long")("length", "_salt", "_rank")
    return salted.withColumn("_rank", rank).withColumn("_place", place).select(*pieces.columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents in as few sequences of at most ``size`` tokens as best-fit finds.

    One row per piece: the id, ``piece, start, length, ids_crc32, sequence_id, offset``. Repeated rows and
    rows without an id are packed like any others.
    """
    found = docs.select(F.col(id_col), F.explode(token_pieces(F.col(text_col), tokenizer_file, size)).alias("p")).select(id_col, "p.*")
    return pack(written(found, "pieces"), size, [id_col, "piece", "ids_crc32"])
