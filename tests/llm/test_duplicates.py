"""Repeated lines, near-duplicates and repeated strings, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from sightline.llm import line_dedup, simhash, substring_dedup

ODD = [(None, None), (5, None), (6, ""), (None, "x"), (8, "\n\n")]


def long_line(seed):
    return " ".join(random.Random(seed).choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=45))


def test_later_runs_of_lines_go(documents):
    a, b, c = map(long_line, range(3))
    short = [f"only a few words {i}" for i in range(12)]
    docs = documents(
        [(1, f"{a}\nhello\n{b}"), (2, f"new\n{b}\nnew too"), (3, "\n".join(short)), (4, "\n".join(["x", *short, "y"])), (7, "hello\n" + c), *ODD]
    )
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect() if r["doc_id"]}
    assert left == {1: f"{a}\nhello\n{b}", 2: "new\nnew too", 3: "\n".join(short), 4: "x\ny", 5: None, 6: "", 7: "hello\n" + c, 8: "\n\n"}
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def without_repeats(texts, min_words):
    """Lines left by brute force: a run of ``min_words`` words that stood earlier goes with all its lines."""
    docs = [t.split("\n") for t in texts]
    seen, gone = set(), set()
    for d, lines in enumerate(docs):
        for end in range(1, len(lines) + 1):
            for start in range(end):
                run = tuple(lines[start:end])
                if sum(len(x.split()) for x in run) >= min_words:
                    gone |= {(d, i) for i in range(start, end)} if run in seen else set()
                    seen.add(run)
    return ["\n".join(x for i, x in enumerate(lines) if (d, i) not in gone) for d, lines in enumerate(docs)]


def test_repeated_runs_go_with_their_short_ends(documents):
    a, b = long_line(0), long_line(1)
    tail = "a short last line\nand one more"
    rng = random.Random(2)
    lines = [" ".join([c] * n) for c, n in zip("abcdef", (1, 2, 3, 5, 8, 13))]
    texts = [f"{a}\n{tail}", f"new\nshort\n{a}\n{tail}\n{b}", f"short\n{a}\n{tail}\nend"]
    made = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(40)]
    for texts, words in ((texts, 40), (made, 10), (made, 17)):
        left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(enumerate(texts)), min_words=words).collect()}
        assert [left[i] for i in range(len(texts))] == without_repeats(texts, words)
    assert without_repeats([f"{a}\n{tail}", f"{a}\n{tail}\n{b}"], 40)[1] == b


def test_documents_delivered_twice_count_once(documents):
    parts = [" ".join([c] * 15) for c in "abcd"]
    text, part = "\n".join(parts), "\n".join(parts[:2])
    docs = documents([(1, text), (1, text), (2, f"new\n{text}"), (3, part), (4, part), (4, part), (5, f"{part}\nx")])
    left = sorted((r["doc_id"], r["text"]) for r in line_dedup.drop_repeated_lines(docs).collect())
    assert left == [(1, text), (1, text), (2, "new"), (3, part), (4, part), (4, part), (5, f"{part}\nx")]


def test_white_space_is_no_word(documents):
    wide = "x" + " " * 45 + "\t" * 45 + "y"
    left = line_dedup.drop_repeated_lines(documents([(1, wide), (2, wide)])).collect()
    assert {r["text"] for r in left} == {wide} and len(left) == 2


def components(prints, bits):
    roots = list(range(len(prints)))
    for _ in prints:
        roots = [min(roots[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= bits) for x in prints]
    return roots


def test_fingerprints_link_as_by_brute_force(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(15)] + [0, 7, (1 << 64) - 1]
    for _ in range(60):
        near = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            near ^= 1 << bit
        prints.append(near)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rooted = simhash.with_root(spark.createDataFrame([(p,) for p in signed], "print long"), 3).collect()
    found = {r["print"]: r["root"] for r in rooted}
    same = components(prints, 3)
    for i, x in enumerate(signed):
        for j, y in enumerate(signed):
            assert (found[x] == found[y]) == (same[i] == same[j])


def test_large_lists_look_up_neighbours(monkeypatch):
    rng = np.random.default_rng(5)
    members = np.unique(rng.integers(0, 1 << 14, 300, np.uint64))
    compared = simhash.nearest_roots(members, 2)
    monkeypatch.setattr(simhash, "COMPARE_UP_TO", 10)
    assert simhash.nearest_roots(members, 2).tolist() == compared.tolist()


def test_entries_of_fingerprints_are_not_broadcast(spark):
    prints = spark.createDataFrame([(i,) for i in range(0, 1 << 12, 5)], "print long")
    links = simhash.similar_fingerprints(prints)
    links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_are_not_broadcast_to_find_their_group(spark, data_dir):
    groups = simhash.near_duplicate_groups(spark, data_dir)
    groups.collect()
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [root" in plan and "BroadcastHashJoin [root" not in plan


def test_one_of_each_group_stays(documents):
    text = long_line(1)
    docs = documents([(3, text), (2, text), (2, text), (9, text.upper()), (10, long_line(2)), *ODD])
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect() if r["doc_id"]) == [(2, text), (5, None), (10, long_line(2))]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


def left_by_brute_force(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = {i + k for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for k in range(length)}
        yield bytes(b for i, b in enumerate(text) if i not in gone)


def made_up_texts():
    rng = random.Random(6)
    parts = ["".join(rng.choices("ab é", k=rng.randint(10, 70))) for _ in range(8)]
    return ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(40)] + ["a" * 300, "", "a" * 39]


def test_repeated_strings_go(documents, monkeypatch):
    texts = made_up_texts()
    want = dict(enumerate(left_by_brute_force([t.encode() for t in texts], 40)))
    docs = documents([*enumerate(texts), (None, None)])
    for part, most in ((1_000_000, 2_400_000), (300, 2_400_000), (300, 150)):  # with the last, most keys are split further
        monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", part)
        monkeypatch.setattr(substring_dedup, "KEY_BYTES", most)
        left = substring_dedup.with_kept_bytes(docs, length=40).select("row.doc_id", "kept.bytes").collect()
        assert {r["doc_id"]: bytes(r["bytes"]) for r in left} == want | {None: b""}
    assert substring_dedup.with_kept_bytes(docs.limit(0)).count() == 0


def test_texts_that_share_only_phrases_are_not_compared():
    rng = random.Random(7)
    phrase = rng.randbytes(50)
    keys = [set(substring_dedup.segments(b"".join(rng.randbytes(60) + phrase for _ in range(40)))[0]) for _ in range(2)]
    assert all(keys) and not keys[0] & keys[1]


def test_repeated_starts_of_any_bytes():
    rng = random.Random(8)
    for length in (9, 20, 40) * 60:
        # Made-up bytes, among them those that stand between and after texts when they are sorted.
        letters = rng.choice([b"\0", b"\0\1", b"\0\xff", b"ab\0", bytes(range(256))])
        parts = [bytes(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(5)]
        texts = {b"".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(8)} | {bytes(length)}
        texts = sorted(t for t in texts if len(t) >= length)
        weights = np.array([rng.choice((1, 1, 2)) for _ in texts])
        seen = Counter()
        for text, weight in zip(texts, weights.tolist()):
            for i in range(len(text) - length + 1):
                seen[text[i : i + length]] += weight
        want = [[i for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1] for t in texts]
        assert [x.tolist() for x in substring_dedup.repeated_starts(texts, weights, length)] == want
