"""Incremental jobs on small landed files built here: exactly-once output across restarts."""

from __future__ import annotations

import json
import os
from glob import glob

from pyspark.sql import functions as F

from sightline.operators.records import hospital_records
from sightline.plans.pages import sighting_counts
from sightline.streaming import normalize, profiles
from sightline.streaming.buckets import current_buckets, upsert_buckets
from sightline.streaming.counts import pages_per_day_stream, read_pages_per_day, read_sighting_counts, sighting_count_stream
from sightline.streaming.distinct import distinct_page_stream, read_distinct_pages
from sightline.streaming.ingest import ingest_envelopes, read_ingested
from sightline.streaming.normalize import normalize_page_stream, read_normalized
from sightline.streaming.profiles import read_profiles, upsert_profile_stream

from compare import assert_same_rows, rows_of


def _write(path, lines, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        for line in lines:
            f.write(json.dumps(line, ensure_ascii=False) + "\n")
    os.utime(path, (mtime, mtime))


def _envelope(ids, root_ids=()):
    return {
        "root": [{"hospital": {"base": {"__ref": f"HospitalBase:{r}"}, "fsasReviews": {"total": 1}}} for r in root_ids],
        "hospital": [{"id": i, "name": f"n{i}"} for i in ids],
    }


def test_envelopes_are_ingested_once_per_file_name(spark, scratch_dir):
    land, out, ckpt = (os.path.join(scratch_dir, x) for x in ("land", "out", "ckpt"))
    key = r"^[^/]+/(.*)$"
    _write(f"{land}/d1/chunks/a.json", [_envelope(["1", "2"], ["1"])], 1_000)
    _write(f"{land}/d2/chunks/b.json", [_envelope(["3"])], 2_000)
    ingest_envelopes(spark, land, out, ckpt, key_pattern=key, max_files=1)
    # A later copy of a.json with other content, and a new file.
    _write(f"{land}/d3/chunks/a.json", [_envelope(["9"])], 3_000)
    _write(f"{land}/d4/chunks/c.json", [_envelope(["4"])], 4_000)
    # Two copies of one new file landing together: the earlier one counts.
    _write(f"{land}/d5/chunks/e.json", [_envelope(["5"])], 5_000)
    _write(f"{land}/d6/chunks/e.json", [_envelope(["6"])], 6_000)
    ingest_envelopes(spark, land, out, ckpt, key_pattern=key, max_files=None)
    ingest_envelopes(spark, land, out, ckpt, key_pattern=key, max_files=None)
    got = sorted((r.chunk_file, r.id, r.fsas_reviews_count) for r in read_ingested(spark, out).collect())
    assert got == [
        ("chunks/a.json", "1", 1), ("chunks/a.json", "2", None), ("chunks/b.json", "3", None),
        ("chunks/c.json", "4", None), ("chunks/e.json", "5", None),
    ]


# Made-up pages: two dumps, a repeated page, an invalid page and a late page.
DUMP_1 = [
    {"page_pos": 0, "fetched_at": "2026-03-10T01:00:00Z", "page": json.dumps({"HospitalBase:1": {"id": "1", "name": "a"}})},
    {"page_pos": 1, "fetched_at": "2026-03-10T02:00:00Z", "page": '{"HospitalBase:2": {"id": "2"'},
    {"page_pos": 2, "fetched_at": "2026-03-10T03:00:00Z", "page": None},
]
DUMP_2 = [
    {"page_pos": 0, "fetched_at": "2026-03-12T01:00:00Z",
     "page": json.dumps({"HospitalBase:1": {"id": "1", "name": "b", "phone": "010-1"}, "Panorama:p": {"lon": "127.5", "lat": "37.5"}})},
    {"page_pos": 0, "fetched_at": "2026-03-12T01:00:00Z",
     "page": json.dumps({"HospitalBase:1": {"id": "1", "name": "b", "phone": "010-1"}, "Panorama:p": {"lon": "127.5", "lat": "37.5"}})},
    {"page_pos": 1, "fetched_at": "2026-03-02T05:00:00Z",
     "page": json.dumps({"HospitalBase:3": {"id": "3", "streetPanorama": {"__ref": "Panorama:p"}}})},
]


def _land_two_dumps(land):
    _write(f"{land}/dumps/d1.json", DUMP_1, 1_000)


def _land_second(land):
    _write(f"{land}/dumps/d2.json", DUMP_2, 2_000)


def _batch_pages(spark):
    rows = [("dumps/d1.json", r) for r in DUMP_1] + [("dumps/d2.json", r) for r in DUMP_2]
    data = [(d, r["page_pos"], r["fetched_at"].replace("T", " ").replace("Z", ""), None, r["page"]) for d, r in rows]
    df = spark.createDataFrame(data, "dump_file string, page_pos int, fetched_at string, target_id string, page string")
    return df.selectExpr("dump_file", "page_pos", "to_timestamp(fetched_at) AS fetched_at", "target_id", "page")


def _run_in_waves(spark, scratch_dir, job):
    land, out, ckpt = (os.path.join(scratch_dir, x) for x in ("land", "out", "ckpt"))
    _land_two_dumps(land)
    job(spark, land, out, ckpt)
    _land_second(land)
    job(spark, land, out, ckpt)
    job(spark, land, out, ckpt)
    return out


def test_normalisation_stream_equals_batch(spark, scratch_dir):
    out = _run_in_waves(spark, scratch_dir, lambda s, l, o, c: normalize_page_stream(s, l, o, c, max_files=1))
    want = hospital_records(_batch_pages(spark))
    assert_same_rows(rows_of(read_normalized(spark, out), want.columns), rows_of(want), "stream records")
    bad = sorted((r.dump_file, r.page_pos, r.reason) for r in read_normalized(spark, out, "quarantine").collect())
    assert bad == [("dumps/d1.json", 1, "invalid"), ("dumps/d1.json", 2, "null")]


def test_distinct_page_stream(spark, scratch_dir):
    out = _run_in_waves(spark, scratch_dir, lambda s, l, o, c: distinct_page_stream(s, l, o, c, max_files=1))
    got = sorted((r.dump_file, r.page_pos) for r in read_distinct_pages(spark, out).collect())
    assert got == [("dumps/d1.json", 0), ("dumps/d1.json", 1), ("dumps/d1.json", 2), ("dumps/d2.json", 0), ("dumps/d2.json", 1)]


def test_pages_per_day_counts_late_rows(spark, scratch_dir):
    out = _run_in_waves(spark, scratch_dir, lambda s, l, o, c: pages_per_day_stream(s, l, o, c, max_files=1))
    got = sorted((str(r.day), r.n_rows, r.n_invalid, r.n_sightings) for r in read_pages_per_day(spark, out).collect())
    assert got == [("2026-03-02", 1, 0, 1), ("2026-03-10", 3, 2, 1), ("2026-03-12", 2, 0, 2)]


def test_sighting_counts_stream_equals_batch(spark, scratch_dir):
    out = _run_in_waves(spark, scratch_dir, lambda s, l, o, c: sighting_count_stream(s, l, o, c, max_files=1, buckets=4))
    want = sighting_counts(_batch_pages(spark))
    assert_same_rows(rows_of(read_sighting_counts(spark, out), want.columns), rows_of(want), "sightings")


def test_continuous_run_reaches_the_same_counts(spark, scratch_dir):
    land, out, ckpt = (os.path.join(scratch_dir, x) for x in ("land", "out", "ckpt"))
    _land_two_dumps(land)
    _land_second(land)
    q = pages_per_day_stream(spark, land, out, ckpt, max_files=1, every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = sorted((str(r.day), r.n_rows) for r in read_pages_per_day(spark, out).collect())
    assert got == [("2026-03-02", 1), ("2026-03-10", 3), ("2026-03-12", 2)]


def _plan_after_cache(df):
    """The optimized plan above what is cached."""
    return df._jdf.queryExecution().withCachedData().toString().split("InMemoryRelation")[0]


# Made up: a page with a repeated key, one without entities, an empty text and one that is no object.
ODD_DUMP = [
    {"page_pos": 0, "fetched_at": "2026-03-10T01:00:00Z",
     "page": '{"Other:1": {"a": 1}, "HospitalBase:7": {"id": "7", "name": "old"}, "HospitalBase:7": {"id": "7", "name": "new"}, "ROOT_QUERY": {"hospital": null}}'},
    {"page_pos": 1, "fetched_at": "2026-03-10T01:00:00Z", "page": "{}"},
    {"page_pos": 2, "fetched_at": "2026-03-10T01:00:00Z", "page": ""},
    {"page_pos": 3, "fetched_at": "2026-03-10T01:00:00Z", "page": '[{"HospitalBase:8": {"id": "8"}}]'},
    {"page_pos": 4, "fetched_at": "2026-03-10T01:00:00Z", "page": '{"HospitalBase: ": {"id": "9"}, "HospitalBase:": null, "Panorama:q": null}'},
]


def test_normalisation_parses_pages_once(spark, scratch_dir, monkeypatch):
    plans, write = [], normalize.write_batch
    monkeypatch.setattr(normalize, "write_batch", lambda df, *a: (plans.append(_plan_after_cache(df)), write(df, *a)))
    land, out = f"{scratch_dir}/land", f"{scratch_dir}/out"
    _write(f"{land}/dumps/odd.json", ODD_DUMP, 1_000)
    normalize_page_stream(spark, land, out, f"{scratch_dir}/ckpt")
    assert len(plans) == 3
    # The parse of a whole page, which belongs below the cache.
    assert not any("from_json(ArrayType(MapType" in plan for plan in plans)
    assert [(r.page_pos, r.id, r.name) for r in read_normalized(spark, out).orderBy("page_pos", "id").collect()] == [
        (0, "7", "new"), (4, None, None), (4, "9", None),
    ]
    assert [r.page_pos for r in read_normalized(spark, out, "root").collect()] == [0]
    bad = sorted((r.page_pos, r.reason, r.page) for r in read_normalized(spark, out, "quarantine").collect())
    assert bad == [(2, "invalid", ""), (3, "invalid", ODD_DUMP[3]["page"])]


def test_profile_upserts_parse_pages_once(spark, scratch_dir, monkeypatch):
    plans, upsert = [], profiles.upsert_buckets
    monkeypatch.setattr(profiles, "upsert_buckets", lambda s, p, new, *a: (plans.append(_plan_after_cache(new)), upsert(s, p, new, *a)))
    land, out = f"{scratch_dir}/land", f"{scratch_dir}/out"
    _write(f"{land}/dumps/odd.json", ODD_DUMP, 1_000)
    upsert_profile_stream(spark, land, out, f"{scratch_dir}/ckpt")
    assert len(plans) == 2
    # Pages are unpivoted by an explode, which belongs below the cache.
    assert not any("Generate" in plan for plan in plans)
    assert [(r.id, r.name) for r in read_profiles(spark, out).collect()] == [("7", "new")]


def test_buckets_are_written_as_one_file_each(spark, scratch_dir):
    path = f"{scratch_dir}/state"
    most = lambda a, b: a.unionByName(b).groupBy("k").agg(F.max("n").alias("n"))
    keyed = lambda first, last, n: spark.range(first, last, 1, 8).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("k"), F.lit(n).alias("n"))
    state = lambda: {r.k: r.n for r in current_buckets(spark, path).collect()}

    upsert_buckets(spark, path, keyed(0, 1000, 1), "k", most, 0, 64)
    assert len(glob(f"{path}/state/bucket=*/batch_id=0/*.parquet")) == 64
    for _ in range(2):  # the second time as a replay
        touched = upsert_buckets(spark, path, keyed(0, 3, 2), "k", most, 1, 64)
        assert len(glob(f"{path}/state/bucket=*/batch_id=1/*.parquet")) == len(touched) == 3
        assert state() == {str(k) if k else None: 2 if k < 3 else 1 for k in range(1000)}
    assert upsert_buckets(spark, path, keyed(0, 0, 3), "k", most, 2, 64) == []
    assert len(state()) == 1000
