"""The filter audit against applying the filters one after another."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from sightline.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def fails(name, row, rows):
    text = row["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if name == "E":
        return any((x["text"] or "") == text and x["doc_id"] < row["doc_id"] for x in rows)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in text for c in "#$%&*|"),
    }[name]


def applied_in_turn(rows, labels):
    """Every order applied literally, filter by filter."""
    failed = {row["doc_id"]: {name for name in "ABCDE" if fails(name, row, rows)} for row in rows}
    label = lambda i, name: any(x[0] == i and x[1 + (name == "toxic")] == 1 for x in labels)
    good, toxic = ({i for i in failed if label(i, name)} for name in ("quality", "toxic"))
    out = {}
    for part in {row["lang"] or "" for row in rows}:
        own = {row["doc_id"] for row in rows if (row["lang"] or "") == part}
        removed_in_all = Counter()
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failed[i]}
                left -= gone
                removed_in_all[name] += len(gone)
                failing = {i for i in own if name in failed[i]}
                only = {i for i in own if failed[i] == {name}}
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing - gone), len(only), len(gone & good), len(gone & toxic), name
                ]
        for key in out:
            if key[0] == part:
                out[key][-1] = removed_in_all[out[key][-1]]
    return out


def made_up_rows():
    """Texts made up to fail every mix of filters, some of them copies, some missing."""
    rng = random.Random(3)
    bodies = [None, "", " \t ", "few words", "FEW WORDS", "a|b " * 120, "é" * 300]
    for many in (60, 99, 100, 140):
        for vocabulary in (40, 5000):
            for extra in ("", " #", " AAAAAAAA" * 20):
                bodies.append("\n".join(f"w{rng.randrange(vocabulary)}" for _ in range(many)) + extra)
    return [(i, rng.choice(bodies), rng.choice(["en", "de", None])) for i in range(90)]


def test_equals_filters_applied_in_turn(spark):
    rows = made_up_rows()
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 90, 2)] + [(1, None, 1), (4, 1, 0), (4, 0, 1), (None, 1, 1), (999, 1, 1)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    docs = spark.createDataFrame([(*row, "other", 1) for row in rows], "doc_id long, text string, lang string, part string, good int")
    found = filter_audit.audit(filter_audit.failure_counts(docs, spark.createDataFrame(labels, LABELS))).collect()
    want = applied_in_turn([{"doc_id": i, "text": t, "lang": p} for i, t, p in rows], labels)
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == want
    assert len(found) == len(want) == 3 * 600


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "x", "en"), (1, "x", "en"), (None, "x", "en"), (None, None, None)], "doc_id long, text string, lang string")
    counts = filter_audit.failure_counts(docs, spark.createDataFrame([], LABELS))
    copies = {(r["part"], r["failed"] >> 4): r["documents"] for r in counts.collect() if r["documents"]}
    assert copies == {("en", 0): 1, ("en", 1): 2, ("", 0): 1}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    counts = filter_audit.failure_counts(docs, spark.createDataFrame([], LABELS))
    assert filter_audit.audit(counts).count() == 0


def test_paths_through_the_lattice():
    forward, backward = filter_audit.path_counts(5)
    assert forward[-1] == backward[0] == 120
    assert forward[0b00111] == 6 and backward[0b00111] == 2
