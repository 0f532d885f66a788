"""Page jobs against plain-Python versions, over the smallest stored tables and the odd copy."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from sightline import schemas as S
from sightline.operators.pages import json_entities
from sightline.plans import chunks, pages

from compare import assert_same_rows, dict_rows, rows_of
import reference as ref


def _page_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "place_pages.parquet")).to_pylist()


def test_normalize_hospital_records(spark, data_dir):
    df = pages.normalize_hospital_records(spark, data_dir)
    cols = ["dump_file", "page_pos", "entity_key"] + [dst for _, dst, _ in S.HOSPITAL_FIELDS]
    assert df.columns == cols
    expected = ref.hospital_records(_page_rows(data_dir))
    assert_same_rows(rows_of(df), dict_rows(expected, cols), "hospital records")


def test_normalize_root_records(spark, data_dir):
    df = pages.normalize_root_records(spark, data_dir)
    cols = ["dump_file", "page_pos", "base_ref", "fsas_reviews_total", "kin_qna_answer_count"]
    assert df.columns == cols
    assert_same_rows(rows_of(df), dict_rows(ref.root_records(_page_rows(data_dir)), cols), "root records")


def test_page_entities_payload_parses_to_the_same_value(spark, data_dir):
    df = pages.page_entities(spark, data_dir)
    got = [
        (r.dump_file, r.page_pos, r.key_pos, r.entity_key, json.dumps(json.loads(r.payload), sort_keys=True))
        for r in df.collect()
    ]
    want = [
        (d, p, k, key, json.dumps(v, sort_keys=True))
        for d, p, k, key, v in ref.page_entities(_page_rows(data_dir))
    ]
    assert_same_rows(got, want, "page entities")


def test_page_entities_keep_the_type_of_every_value(spark):
    values = {"a": "12", "b": 12, "c": "true", "d": True, "e": None, "f": "{x", "g": '{"x":1}', "h": {"x": [1.5]}, "i": 'q"', "j": ""}
    repeated_member = '{"a": {"x": 1, "x": 2}, "b": 3}'
    rows = [("d", 0, json.dumps(values)), ("d", 1, '{"a": {"x": "[y"}}'), ("d", 2, repeated_member), ("d", 3, "{"), ("d", 4, None)]
    got = json_entities(spark.createDataFrame(rows, "dump_file string, page_pos int, page string"), ["page_pos"]).collect()
    assert {r.entity_key: json.loads(r.payload) for r in got if r.page_pos == 0} == values
    rest = {(r.page_pos, r.entity_key): json.loads(r.payload) for r in got if r.page_pos}
    assert rest == {(1, "a"): {"x": "[y"}, (2, "a"): {"x": 2}, (2, "b"): 3}


def test_quarantine_and_repeated_keys(spark, data_dir):
    rows = _page_rows(data_dir)
    q = pages.page_parse_quarantine(spark, data_dir)
    want = [(r["dump_file"], r["page_pos"], "null" if r["page"] is None else "invalid") for r in rows if not ref.parse_page(r["page"])[0]]
    assert_same_rows(rows_of(q, ["dump_file", "page_pos", "reason"]), want, "quarantine")
    rep = pages.repeated_page_keys(spark, data_dir)
    want = []
    for r in rows:
        c = ref.key_counts(r["page"])
        if c:
            want += [(r["dump_file"], r["page_pos"], k, n) for k, n in c.items() if n > 1]
    assert_same_rows(rows_of(rep), want, "repeated keys")


def test_entity_sighting_counts(spark, data_dir):
    rows = _page_rows(data_dir)
    agg = {}
    for r in rows:
        ok, kv = ref.parse_page(r["page"])
        if not ok:
            continue
        ids = {k.split(":")[1].strip() for k, _ in kv if k.startswith("HospitalBase:")}
        for i in ids:
            n, dumps, lo, hi = agg.get(i, (0, set(), None, None))
            t = r["fetched_at"]
            agg[i] = (n + 1, dumps | {r["dump_file"]}, t if lo is None or t < lo else lo, t if hi is None or t > hi else hi)
    want = [(i, n, len(d), lo.replace(tzinfo=None), hi.replace(tzinfo=None)) for i, (n, d, lo, hi) in agg.items()]
    got = rows_of(pages.entity_sighting_counts(spark, data_dir))
    assert_same_rows(got, want, "sighting counts")


def test_assign_page_chunks_is_a_dense_order(spark, data_dir):
    got = sorted(rows_of(chunks.assign_page_chunks(spark, data_dir)), key=lambda r: r[2])
    rows = _page_rows(data_dir)
    assert [r[2] for r in got] == list(range(len(rows)))
    assert [(r[0], r[1]) for r in got] == sorted((r["dump_file"], r["page_pos"]) for r in rows)
    assert all(r[3] == r[2] // 1000 + 1 for r in got)


def test_assign_chunks_across_many_range_partitions(spark, data_dir):
    from sightline.operators.ordinal import ordinal_starts

    keys = chunks.page_copy_counts(spark.read.parquet(os.path.join(data_dir, "place_pages.parquet")))
    few = {(r.dump_file, r.page_pos): r.start for r in ordinal_starts(keys, chunks.PAGE_KEY, "copies", 1).collect()}
    many = {(r.dump_file, r.page_pos): r.start for r in ordinal_starts(keys, chunks.PAGE_KEY, "copies", 13).collect()}
    assert few == many


def test_listing_features_from_pages(spark, data_dir):
    df = chunks.listing_features_from_pages(spark, data_dir)
    assert df.columns == S.LISTING_NAMES
    want = ref.listing_features_from_pages(_page_rows(data_dir))
    assert_same_rows(rows_of(df), dict_rows(want, S.LISTING_NAMES), "listing features from pages")


def test_pack_chunk_envelopes(spark, data_dir):
    got = {r.chunk_id: r for r in chunks.pack_chunk_envelopes(spark, data_dir).collect()}
    by_chunk = {}
    for _, chunk, r in ref.chunk_pages(_page_rows(data_dir)):
        e = by_chunk.setdefault(chunk, {"n": 0, "ids": [], "refs": []})
        e["n"] += 1
        e["ids"] += [h["id"] for h in ref.hospital_records([r])]
        e["refs"] += [x["base_ref"] for x in ref.root_records([r])]
    assert set(got) == set(by_chunk)
    for c, e in by_chunk.items():
        assert got[c].n_pages == e["n"]
        assert list(got[c].hospital_ids) == e["ids"]
        assert list(got[c].root_refs) == e["refs"]
        assert got[c].n_hospital == len(e["ids"]) and got[c].n_root == len(e["refs"])
