"""Token alignment against a search through all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sightline.llm import token_alignment
from sightline.llm.rows import read_documents


@pytest.fixture(scope="module")
def vocabularies():
    return token_alignment.read_vocabularies()


@pytest.fixture(scope="module")
def spans():
    """The tokens of a text by both libraries, with the bytes that they cover; none if they don't cover it all."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))
    letters = token_alignment.byte_letters()

    def cut(ids, token_bytes, whole):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(token_bytes(i))))
        return out if b"".join(map(token_bytes, ids)) == whole else None

    def of(text):
        whole = (" " + text).encode()
        first = cut(a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i)), whole)
        second = cut(b.encode(text), lambda i: token_alignment.piece_bytes(b.id_to_piece(i), b.is_byte(i)), whole)
        return (first, second) if text and first and second else ([], [])

    return of


def every_pair(rows, spans):
    """The expected rows by comparing every A token with every B token."""
    linked, out = [], []
    for _, text in rows:
        a, b = spans(text or "")
        linked.append([(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]])
    held = Counter(pair for links in linked for pair in set(links))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    for (i, text), links in zip(rows, linked):
        a, b = spans(text or "")
        common = sorted({x[2] for x in a} & {x[2] for x in b})
        inside = lambda side, low, high: ",".join(str(x[0]) for x in side if low < x[2] <= high)
        groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *common], common))
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        best = sum(held[pair] == most[pair[0]] for pair in links)
        out.append((i, len(a), len(b), len(common), len(links), best, sum(held[pair] for pair in links), digest))
    return out


def made_up_texts():
    rng = random.Random(5)
    words = ["the", "Straße", "naïve", "x" * 40, "12345", "한국어", "😀", "  ", "\n", "\t", "<s>", "<|endoftext|>", "<0x41>", "it's", "▁", "　"]
    texts = [None, "", " ", "a", "the the the", "the the the", "á Å"]
    return texts + [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(60)]


@pytest.mark.parametrize("block", [40, 1_500_000])
def test_equals_comparison_of_every_pair(spark, vocabularies, spans, documents, monkeypatch, block):
    rows = [*enumerate(made_up_texts()), (3, "a"), (None, "the the the")]
    want = every_pair(rows, spans)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block)
    found = token_alignment.align_tokens(documents(rows), vocabularies).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_stored_documents(spark, data_dir, vocabularies, spans):
    rows = [tuple(r) for r in read_documents(spark, data_dir).select("doc_id", "text").collect() if len(r["text"] or "") < 1500]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_alignment.align_tokens(docs, vocabularies)
    assert found.columns == ["doc_id", *token_alignment.COUNTED, "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(every_pair(rows, spans))


def test_groups_as_text(vocabularies, documents, spans):
    row = token_alignment.with_token_groups(documents([(1, "unbelievable 12345"), (2, None)]), vocabularies).orderBy("doc_id").collect()
    assert hashlib.sha256(row[0]["token_groups"].encode()).hexdigest() == every_pair([(1, "unbelievable 12345")], spans)[0][-1]
    assert row[1]["token_groups"] == ""


def test_galloping_finds_every_rank():
    rng = np.random.default_rng(1)
    for size, of in ((1, 1), (5, 9), (40, 4000), (900, 1000)):
        longer = np.unique(rng.integers(1, 10**6, of))
        shorter = np.unique(np.append(rng.choice(np.arange(1, longer[-1] + 1), size), longer[-1]))
        start = rng.integers(0, len(longer), len(shorter))
        assert (token_alignment.gallop(shorter, longer, start) == np.searchsorted(longer, shorter)).all()


def test_no_rows_and_a_very_long_text(vocabularies, documents):
    assert token_alignment.align_tokens(documents([]), vocabularies).count() == 0
    (row,) = token_alignment.align_tokens(documents([(1, "word " * 400_000)]), vocabularies).collect()
    assert row["n_a"] >= 400_000 and row["n_links"] >= row["n_groups"] > 0
