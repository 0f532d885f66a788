"""Personal data: patterns against plain regular expressions, the segmentation against all segmentations."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sightline.llm import personal_data
from sightline.llm.personal_data import CARD, EMAIL, IP, KINDS, PHONE
from sightline.llm.rows import read_documents

PLAIN = {
    EMAIL: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    IP: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    CARD: r"[0-9]([\x20-]?[0-9])+",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, match):
        digits = [int(c) for c in match if c in "0123456789"]
        luhn = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])) % 10 == 0
        return {
            EMAIL: True, IP: kind == IP and all(int(x) <= 255 for x in match.split(".")),
            CARD: 14 <= len(digits) <= 19 and luhn, PHONE: 10 <= len(digits) <= 15,
        }[kind]

    return sorted((m.start(), kind, m.end()) for kind, form in PLAIN.items() for m in re.finditer(form, text) if valid(kind, m[0]))


def test_patterns_on_made_up_strings():
    rng = random.Random(11)
    parts = ["a@b.c", "@", ".", "_", "a", "é", "+1 (651) 555-8500", "+", "(", " ", "-", "4111111111111111", "1.2.3.4", "256", "0255.1", "7", "٣"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert personal_data.known_spans(text) == plain_spans(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "+1" * 100_000, "a@" * 100_000, "(at) " * 30_000):
        known = personal_data.known_spans(text)
        personal_data.SpanModel({"any": [0.0] * 4}).added_spans(text, known)


def all_segmentations(held):
    """Every way to cut a stretch into single tokens and segments, as lists of segment numbers."""
    def rest(at):
        if at == len(held.tokens):
            yield []
            return
        yield from rest(at + 1)
        for n, (i, j) in enumerate(held.segments):
            if i == at:
                for tail in rest(j):
                    yield [n, *tail]

    return list(rest(0))


def test_segmentation_equals_trying_all():
    text = "+1 (651) 555-8500 97 12"
    held = personal_data.lattice(text, 0, len(text), [])
    rng = np.random.default_rng(2)
    other = personal_data.lattice("1234567 1", 0, 9, [])
    ways = all_segmentations(held)
    for _ in range(20):
        scores = rng.normal(1, 4, (len(held.segments), len(KINDS)))
        total = np.logaddexp.reduce(scores, axis=1)
        weight = [math.exp(sum(total[n] for n in way)) for way in ways]
        odds = [sum(w for w, way in zip(weight, ways) if n in way) / sum(weight) for n in range(len(held.segments))]
        assert np.allclose(personal_data.segment_odds([other, held], np.append(np.ones(len(other.segments)), total))[len(other.segments) :], odds)
        worth = lambda way: sum(scores[n].max() for n in way)
        sure = [way for way in ways if all(scores[n].max() >= personal_data.MIN_SCORE for n in way)]
        found = personal_data.best_segments(held, scores)
        ends = {(held.tokens[i][0], held.tokens[j - 1][1]): n for n, (i, j) in enumerate(held.segments)}
        assert math.isclose(worth([ends[s, e] for s, _, e in found]), max(map(worth, sure)))


def luhn(body):
    return next(f"{body}{d}" for d in range(10) if personal_data.passes_luhn(f"{body}{d}"))


def made_up_values(rng):
    """Values made up for the test, none of them anyone's."""
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    return [
        f"bo.{number(2)}@mail{number(1)}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)),
        luhn("4" + number(14)), f"+1 ({number(3)}) 555-{number(4)}",
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(i, f"wer da {made_up_values(rng)[i % 4]} und {rng.randrange(10**15, 10**16)} so") for i in range(400)]
    return personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))


def test_held_out_values_in_other_forms(model):
    rng = random.Random(9)
    right = Counter()
    for _ in range(100):
        email, _, card, phone = made_up_values(rng)
        digits = re.sub("[^0-9]", "", phone)[1:]
        wrong = card[:-1] + str((int(card[-1]) + 3) % 10)
        for name, value, kind in (
            ("email", email.replace("@", " (at) "), EMAIL), ("phone", f"{digits[:3]}-{digits[3:6]}-{digits[6:]}", PHONE),
            ("two cards", card + " " + wrong, CARD), ("none", wrong, None),
        ):
            text = f"bei {value} ist"
            found = [(kind, text[s:e]) for s, kind, e in model.added_spans(text, personal_data.known_spans(text))]
            right[name] += found == ([] if kind is None else [(kind, card if name == "two cards" else value)])
    assert min(right[name] for name in ("email", "phone", "two cards", "none")) >= 90, right


def test_odd_rows(model, documents):
    texts = [None, "", "x" * 200_000 + " a@b.cd", "a@b.cd", "a@b.cd", "é😀 a@b.cd (651) 555-8500"]
    docs = documents([*enumerate(texts), (None, "1.2.3.4")]).withColumnRenamed("row", "known")
    found = {r["doc_id"]: r for r in personal_data.with_personal_data(docs, model).collect()}
    spans = lambda i, name="known": [tuple(s) for s in found[i][name]]
    assert spans(0) == spans(1) == [] and spans(2) == [(200_001, EMAIL, 200_007)] and spans(3) == spans(4) == [(0, EMAIL, 6)]
    assert spans(None) == [(0, IP, 7)] and spans(5, "personal") == [(3, EMAIL, 9), (10, PHONE, 24)]
    assert personal_data.with_personal_data(documents([]), personal_data.train(documents([]))).count() == 0


def test_result_on_stored_documents(spark, data_dir):
    texts = dict(read_documents(spark, data_dir).select("doc_id", "text").collect())
    found = personal_data.scan_personal_data(spark, data_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        known = plain_spans(texts[row["doc_id"]] or "")
        written = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in known]
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[1] == k for s in known) for k in range(4)]
        assert row["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert {*written} <= {*row["spans"].split(",")}
