"""Alignment of two tokenizers over a corpus, with corpus-wide counts of aligned token pairs."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm._bytes import mixed
from pagetide.llm._tables import written
from pagetide.llm.packing import SPLIT, byte_ranks

#: A pair of ids is one number: the first tokenizer's id in the upper bits.
SHIFT = 32
#: Count vectors travel in blocks of this many entries.
BLOCK = 1 << 16
#: So many vectors are added at a time.
FAN_IN = 32
#: Texts are aligned together up to about so many bytes of token ids, and tokenized in groups of so many.
TOGETHER, ENCODED = 1 << 19, 256
FOUND = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class PairIndex:
    """A minimal perfect hash of a set of pairs: each gets its own number from 0 to their count less one.

    Each level gives the pairs that are left two places each and keeps those that share theirs with no other pair.
    A pair's number is that of its place among the kept ones. ``pairs`` lists the pairs by number, to verify a hit.
    """

    def __init__(self, pairs: np.ndarray):
        self.levels, start, left, numbers = [], 0, np.unique(pairs), []
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            taken = np.bincount(places, minlength=2 * len(left)) == 1
            alone = taken[places]
            rank = np.cumsum(taken, dtype=np.int32) - 1 + start
            self.levels.append((taken, rank.astype(np.int32)))
            numbers.append((rank[places[alone]], left[alone]))
            start, left = start + int(taken.sum()), left[~alone]
        self.pairs = np.zeros(start, np.int64)
        for number, pair in numbers:
            self.pairs[number] = pair

    @staticmethod
    def _places(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
        seeded = pairs.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mixed(seeded) % np.uint64(size)).astype(np.int64)

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair; -1 for pairs that are not in the set."""
        found, left = np.full(len(pairs), -1, np.int64), np.arange(len(pairs))
        for level, (taken, rank) in enumerate(self.levels):
            places = self._places(pairs[left], level, len(taken))
            hit = taken[places]
            found[left[hit]] = rank[places[hit]]
            left = left[~hit]
        known = found >= 0
        known[known] = self.pairs[found[known]] == pairs[known]
        return np.where(known, found, -1)


def id_type(sizes: np.ndarray) -> np.dtype:
    """How the ids of a vocabulary are stored: two bytes each if that is enough."""
    return np.min_scalar_type(len(sizes) - 1).newbyteorder("<")


class Tokenizers:
    """Both tokenizers. Travels to executors as the contents of their files."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        self.byte_bpe, self.piece_model = byte_bpe, piece_model

    def __reduce__(self):
        return Tokenizers, (self.byte_bpe, self.piece_model)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return byte_ranks(json.loads(self.byte_bpe)["model"])

    @cached_property
    def first(self):
        from tiktoken import Encoding

        return Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def patient(self):
        from tokenizers import Tokenizer

        found = Tokenizer.from_str(self.byte_bpe)
        found.encode_special_tokens = True
        return found

    @cached_property
    def second(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of the second tokenizer's tokens."""
        model = self.second
        of = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        return [of(i) for i in range(model.get_piece_size())]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of bytes of each token, by id, for either tokenizer."""
        first = np.zeros(max(self.ranks.values()) + 1, np.int64)
        first[list(self.ranks.values())] = list(map(len, self.ranks))
        return first, np.array(list(map(len, self.pieces)), np.int64)

    @cached_property
    def types(self) -> tuple[np.dtype, np.dtype]:
        return tuple(map(id_type, self.sizes))

    def encode(self, text: str | None) -> tuple[bytes | None, bytes | None]:
        """The stored token ids of both; nulls for a text without tokens."""
        if not text:
            return None, None
        spaced = f" {text}"
        b = self.second.encode(text, num_threads=1)
        if b"".join(map(self.pieces.__getitem__, b)) != spaced.encode():
            return None, None
        try:
            a = self.first.encode_ordinary(spaced)
        except ValueError:  # a run of over a million blanks is too long for its pattern search
            a = self.patient.encode(spaced, add_special_tokens=False).ids
        return np.array(a, self.types[0]).tobytes(), np.array(b, self.types[1]).tobytes()


class Aligned:
    """The tokens ``a`` and ``b`` of some texts, laid end to end, and which of them end together.

    Both tokenizers cover the same bytes of each text, so the ends of one text's tokens never meet those of another's.
    """

    def __init__(self, tokens: pd.DataFrame, sizes: tuple[np.ndarray, np.ndarray]):
        self.a, self.b = (np.frombuffer(b"".join(tokens[side]), id_type(size)).astype(np.int64) for side, size in zip("ab", sizes))
        a_ends, b_ends = np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b])
        self.a_last, self.b_last = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        self.pairs = self.a[self.a_last] << SHIFT | self.b[self.b_last]

    def written_out(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens as strings in the order of ``a1,a2|b1;a3|b2,b3;``, and how many there are up to the end of each group."""
        a_before, b_before = (np.concatenate(([0], np.flatnonzero(last) + 1)) for last in (self.a_last, self.b_last))
        group = lambda last: np.cumsum(last) - last
        out = np.empty(len(self.a) + len(self.b), object)
        for ids, last, places, mark in (
            (self.a, self.a_last, b_before[group(self.a_last)], "|"),
            (self.b, self.b_last, a_before[group(self.b_last) + 1], ";"),
        ):
            known, which = np.unique(ids << 1 | last, return_inverse=True)
            names = np.array([f"{i >> 1}{mark if i & 1 else ','}" for i in known.tolist()], object)
            out[np.arange(len(ids)) + places] = names[which]
        return out, a_before + b_before


def _together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches in their order, in pieces of bounded size."""
    for tokens in batches:
        size = tokens["a"].map(len, na_action="ignore").fillna(0).cumsum()
        for _, part in tokens.groupby(size // TOGETHER):
            yield part


def _summed(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(pairs, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, which, n)
    return distinct, total


def pair_counts(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[PairIndex, np.ndarray]:
    """An index of all linked id pairs in the columns ``a`` and ``b``, and how many links hold each.

    One of two tokens that end together is a suffix of the other, or both are equal. So there are fewer
    distinct pairs than bytes in both vocabularies (under a million for the usual ones), however large
    the corpus; this bounds what the driver gets. Each task counts its pairs in one vector, with
    the place of a pair given by a minimal perfect hash, and the vectors are added in a tree.
    """

    def local(batches):
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in _together(batches):
            more, times = np.unique(Aligned(part, sizes).pairs, return_counts=True)
            pairs, n = _summed(np.concatenate((pairs, more)), np.concatenate((n, times)))
        yield pd.DataFrame({"pair": pairs, "n": n})

    found = tokens.select("a", "b").where("a IS NOT NULL").mapInPandas(local, "pair long, n long")
    partial = written(found.withColumn("task", F.spark_partition_id()), "pairs")
    index = PairIndex(np.array([r.pair for r in partial.select("pair").distinct().toLocalIterator()], np.int64))
    size = len(index.pairs)

    def vectors(part: pd.DataFrame) -> pd.DataFrame:
        dense = np.zeros(size, np.int64)
        np.add.at(dense, index(part["pair"].to_numpy()), part["n"].to_numpy())
        blocks = range(0, size, BLOCK)
        return pd.DataFrame({"task": part["task"].iloc[0], "block": blocks, "counts": [dense[i : i + BLOCK].tobytes() for i in blocks]})

    def added(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in part["counts"])
        return pd.DataFrame({"task": [part["task"].iloc[0] // FAN_IN], "block": [part["block"].iloc[0]], "counts": [total.tobytes()]})

    schema = "task long, block long, counts binary"
    dense = partial.groupBy("task").applyInPandas(vectors, schema)
    tasks = (partial.agg(F.max("task")).first()[0] or 0) + 1
    while tasks > 1:
        dense = dense.groupBy("block", F.floor(F.col("task") / FAN_IN)).applyInPandas(added, schema)
        tasks = -(-tasks // FAN_IN)
    blocks = {r.block: r.counts for r in dense.collect()}
    return index, np.frombuffer(b"".join(blocks[i] for i in sorted(blocks)), np.int64)


def align(docs: DataFrame, byte_bpe_file: str, piece_model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``alignment``: how the tokens of both tokenizers line up in each text.

    ``byte_bpe_file`` is a byte-level BPE for the text after one space, and ``piece_model_file`` a
    sentencepiece model that adds the space itself. Strings of special tokens are plain text. The fields of
    ``alignment`` are ``n_a`` and ``n_b`` (tokens), ``n_groups`` (runs of tokens that cover the same bytes), ``n_links`` (pairs
    of tokens that end together), ``n_best`` (links whose pair no other pair of its second token outnumbers in the corpus),
    ``count_sum`` (the corpus-wide counts of all links' pairs) and ``groups`` as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts and those that a tokenizer changes have no tokens: numbers are 0 and ``groups`` is
    null. Repeated rows count as texts of their own. A column named ``alignment`` is replaced.

    Texts are tokenized once. The rows with their token ids are written to the shared folder, and
    both passes, the one that counts pairs and the one that looks their counts up, align the stored ids.
    """
    with open(byte_bpe_file, encoding="utf-8") as file, open(piece_model_file, "rb") as model:
        tokenizers = Tokenizers(file.read(), model.read())

    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for i in range(0, len(texts), ENCODED):
                yield pd.DataFrame(map(tokenizers.encode, texts[i : i + ENCODED]), columns=["a", "b"])

    stored = written(docs.withColumn("alignment", F.pandas_udf(encoded, "a binary, b binary")(text_col)), "tokens")
    sizes = tokenizers.sizes
    index, counts = pair_counts(stored.select("alignment.*"), sizes)
    low = (1 << SHIFT) - 1
    highest = np.zeros(len(sizes[1]), np.int64)
    np.maximum.at(highest, index.pairs & low, counts)

    def rows(part: pd.DataFrame) -> pd.DataFrame:
        tokens = part[part["a"].notna()]
        found = pd.DataFrame({"groups": None}, index=part.index).reindex(columns=[field.split()[0] for field in FOUND.split(", ")])
        if len(tokens):
            both = Aligned(tokens, sizes)
            n = counts[index(both.pairs)]
            n_a, n_b = (tokens[side].map(len).to_numpy() // id_type(size).itemsize for side, size in zip("ab", sizes))
            upto = lambda values, ends: np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends))])
            links = upto(both.a_last, np.cumsum(n_a))
            ends = np.cumsum(links)
            names, places = both.written_out()
            starts = [0, *places[ends].tolist()]
            groups = ["".join(names[i:j].tolist())[:-1] for i, j in zip(starts, starts[1:])]
            columns = n_a, n_b, links, links, upto(n == highest[both.pairs & low], ends), upto(n, ends), groups
            found.loc[tokens.index] = pd.DataFrame(dict(zip(found.columns, columns)), index=tokens.index)
        return found.fillna({name: 0 for name in found.columns[:-1]})

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(rows, _together(batches))

    return stored.withColumn("alignment", F.pandas_udf(looked_up, FOUND)("alignment"))
