"""Building blocks on small inputs built here, checked against brute force."""

from __future__ import annotations

import random
import unicodedata

from pyspark.sql import functions as F

from sightline.functions.unicode import normalize_label
from sightline.operators.graph import connected_components
from sightline.operators.ordinal import ordinal_starts
from sightline.operators.ranking import top_k, top_k_per_group
from sightline.plans.chunks import assign_chunks


def test_ordinals_with_one_hot_key(spark):
    # One key carries a third of all rows; its copies straddle several chunks.
    rows = [("d1", i) for i in range(50)] + [("d1", 50)] * 40 + [("d2", i) for i in range(30)]
    pages = spark.createDataFrame(rows, "dump_file string, page_pos int")
    got = sorted((r.page_ord, r.dump_file, r.page_pos, r.chunk_id) for r in assign_chunks(pages, size=7).collect())
    want = sorted(rows)
    assert [g[0] for g in got] == list(range(len(rows)))
    assert [(g[1], g[2]) for g in got] == want
    assert all(g[3] == g[0] // 7 + 1 for g in got)


def test_ordinals_do_not_depend_on_partition_count(spark):
    keys = spark.createDataFrame([(f"k{i:03d}", i % 5 + 1) for i in range(200)], "k string, w int")
    results = []
    for n in (1, 3, 16):
        results.append({r.k: r.start for r in ordinal_starts(keys, ["k"], "w", n).collect()})
    assert results[0] == results[1] == results[2]
    acc, expect = 0, {}
    for i in range(200):
        expect[f"k{i:03d}"] = acc
        acc += i % 5 + 1
    assert results[0] == expect


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n, h in edges:
        a, b = find(n), find("hub:" + h)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comps = {}
    for n, _ in edges:
        comps.setdefault(find(n), set()).add(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"n{rng.randrange(60):02d}", f"h{rng.randrange(40)}") for _ in range(70)]
    # A long chain, so that labels need many rounds to travel.
    edges += [(f"c{i:02d}", f"ch{i}") for i in range(20)] + [(f"c{i + 1:02d}", f"ch{i}") for i in range(19)]
    df = spark.createDataFrame(edges, "node string, hub string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_normalize_label_folds_form_case_and_space(spark):
    name = "가나 의원"
    variants = [unicodedata.normalize("NFD", name), "  가나　의원 ", "가나  의원", "ABC Clinic", "abc\tclinic"]
    df = spark.createDataFrame([(v,) for v in variants] + [(None,)], "s string")
    got = [r.n for r in df.select(normalize_label(F.col("s")).alias("n")).collect()]
    assert got == ["가나 의원", "가나 의원", "가나 의원", "abc clinic", "abc clinic", None]


def test_top_k_breaks_ties_by_the_order(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 5)], "kw string, n int")
    got = [(r["rank"], r.kw) for r in top_k(df, [F.col("n").desc(), F.col("kw")], 3).collect()]
    assert sorted(got) == [(1, "d"), (2, "a"), (3, "b")]
    g = spark.createDataFrame([("x", "a", 2), ("x", "b", 2), ("x", "c", 1), ("y", "z", 1)], "g string, kw string, n int")
    got = sorted((r.g, r["rank"], r.kw) for r in top_k_per_group(g, ["g"], [F.col("n").desc(), F.col("kw")], 2).collect())
    assert got == [("x", 1, "a"), ("x", 2, "b"), ("y", 1, "z")]


def test_long_chain_settles(spark):
    # A chain of 300 listings, each linked to the next by a made-up shared number.
    edges = [(f"n{i:04d}", f"h{i}") for i in range(300)] + [(f"n{i + 1:04d}", f"h{i}") for i in range(299)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "node string, hub string")).collect()}
    assert set(got.values()) == {"n0000"} and len(got) == 300
