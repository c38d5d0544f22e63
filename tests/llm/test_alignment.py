"""Token alignment against a plain walk over the tokens of small made-up texts."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pagetide.llm.alignment import PairIndex, align

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    None, "", "a", "The cat sat on the mat, and the cat slept.", "The cat sat on the mat, and the cat slept.", "  two  spaces ",
    "<|endoftext|> and <s> </s> <unk>", "▁x", "tab\tnew\nline\r\n", "日本語テキスト🙂", "x\x00y", "ﬁ ligature ½", " " * 3000 + "a", "é", "word " * 20_000,
]


def plainly_aligned(texts):
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    out, counts = [], Counter()
    for text in texts:
        spaced = f" {text or ''}"
        found = first.encode(spaced, add_special_tokens=False)
        b = second.encode(text or "")
        pieces = [bytes([second.id_to_piece(i).startswith("<0x") and int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(pieces) != spaced.encode():
            out.append(None)
            continue
        # A byte-level token has one printable character for each of its bytes.
        sizes = [len(first.id_to_token(i)) for i in found.ids]
        a_ends, b_ends = np.cumsum(sizes).tolist(), np.cumsum([len(p) for p in pieces]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted({*a_ends} & {*b_ends}):
            x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, found.ids[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links.append((found.ids[x - 1], b[y - 1]))
            i, j = x, y
        counts.update(links)
        out.append((len(found.ids), len(b), links, ";".join(groups)))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    row = lambda a, b, links, groups: (a, b, len(links), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), groups)
    return [row(*found) if found else (0, 0, 0, 0, 0, 0, None) for found in out]


def test_alignment_equals_a_plain_walk(spark):
    texts = TEXTS[:-1] + ["word " * 50]
    docs = spark.createDataFrame([(i, t, 1, "theirs") for i, t in enumerate(texts)], "i int, text string, pair int, alignment string")
    got = align(docs.repartition(3), FIRST, SECOND).orderBy("i").collect()
    assert [tuple(r.alignment) for r in got] == plainly_aligned(texts)
    assert {r.pair for r in got} == {1}


def test_long_texts_and_many_tasks(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS * 12], "text string")
    got = align(docs.repartition(70), FIRST, SECOND)
    n_words = got.where("text like 'word %'").select("alignment.*").first()
    assert n_words.n_a > 20_000 and n_words.count_sum > 12 * 20_000 * 20_000


def test_empty_table(spark):
    assert align(spark.createDataFrame([], "text string"), FIRST, SECOND).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_every_pair_has_its_own_number(size):
    pairs = np.random.default_rng(size).choice(1 << 45, size, replace=False)
    index = PairIndex(pairs)
    assert sorted(index(pairs)) == list(range(size))
    assert (index(pairs + (1 << 46)) == -1).all()
