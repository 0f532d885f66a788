"""Byte-pair coding, vector search, page text and the pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from sightline.llm import byte_pairs, html_text, vector_search


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))


def test_ids_equal_the_library_and_decode_back(ranks):
    rng = random.Random(7)
    texts = ["", "a" * 5000, "ab" * 2000, " \n\t x", "it's 123 Éa😀\x1c 　z", "<|endoftext|>"]
    texts += ["".join(rng.choices(letters, k=n)) for letters in ("ab", "esthin ", " \n") for n in (5, 50, 99, 400) for _ in range(20)]
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_pairs.BytePairCoder(ranks)
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_tokens_of_odd_rows(documents, ranks):
    coded = byte_pairs.with_tokens(documents([(None, None), (1, ""), (2, "hi"), (2, "hi")]), ranks)
    assert sorted(bytes(r["tokens"]["decoded"]) for r in coded.collect()) == [b"", b"", b"hi", b"hi"]


@pytest.mark.parametrize("size", [1, 7, 64])
def test_nearest_equal_brute_force(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(300, size)).round(1)
    vectors[50:80] = vectors[49]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (None, [1.0] * size), (1100, [float("nan")] * size), (1200, [None] * size)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 1024).astype(int)
    want = []
    for q in range(0, 300, 20):
        scores = sorted((-int(whole[q] @ whole[v]), v) for v in range(300) if v != q)[:5]
        want += [(q, rank, v, -score) for rank, (score, v) in enumerate(scores, 1)]
    assert [tuple(r) for r in found] == want


def test_page_text_keeps_its_layout():
    page = (
        "<head><title>no</title></head><body><h1>T &amp; U</h1><p>one<p>two <b>bold<br>next</b><div style='display: none'>no<div>no</div></div>"
        "<ul><li>a<li>b<ol><li>x</ol></ul><table><tr><th>Name<th>Qty<tr><td>longer<td>1</table><script>no</script>end<pre>  a\n b</pre>"
    )
    text = "T & U\n\none\n\ntwo bold\nnext\n\n- a\n- b\n  1. x\n\nName    Qty\nlonger  1\n\nend\n\n  a\n b"
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("page", ["", "<", "</p></td><td>x<tr>", "<div>" * 30_000, "<!doctype", "<p hidden>a", "<table><td><table>"])
def test_broken_pages_have_a_text(page):
    assert isinstance(html_text.visible_text(page), str)
    assert html_text.visible_text(None) is None


@pytest.mark.parametrize(
    "page, text",
    [
        ("<head><title>x</title><p>text", "text"),
        ("<head><title>x</title>text <b>more</b>", "text more"),
        ("<ul><li>a<li hidden>b</ul>after", "- a\n\nafter"),
        ("<table><tr><td>a<td hidden>b</tr><tr><td>c</table>after", "a\nc\n\nafter"),
        ("<ul><li>a<template><li>b</template>c</ul>d", "- ac\n\nd"),
        ("<div hidden><div>a<br></div><img>b</div>c", "c"),
        ("<p hidden>a<select><option>b<option>c</select></p>d", "d"),
    ],
)
def test_unseen_elements_end_as_others_do(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        ("so <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> holds", "so x=2 holds"),
        ("<svg><title>no</title><defs><text>no</text></defs><path/><text>Jan</text><text>Feb</text></svg>", "Jan\nFeb"),
        ("<p>Size<select><option>S<option>M</select>and<textarea>a  b\n<p>c</p><br/></textarea>end", "Size\nS\nM\nand\na  b\n<p>c</p><br/>\nend"),
        ("<div style='backface-visibility: hidden'>a</div><div style='color:red;VISIBILITY : hidden'>b</div>", "a"),
        ("<div style='display:none; display:block'>a</div><div style='display:none!important'>b</div>", "a"),
    ],
)
def test_all_that_a_browser_shows_is_kept(page, text):
    assert html_text.visible_text(page) == text


def test_pipeline_keeps_the_columns_and_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, data_dir).cache()
        assert docs.columns == columns and 0.7 * before < docs.count() <= before, name
    assert corpus_pipeline.run(spark, data_dir).count() == docs.count()
