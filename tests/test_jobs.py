"""Jobs that write files: CSV round trip, single-file merge, chunk reruns, store refresh."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.plans.chunks import features_from_pages, pack_envelopes, write_envelopes
from sightline.plans.exports import run_merge_exports
from sightline.plans.listing import run_listing_features
from sightline.plans.publish import (
    publish_envelopes,
    read_chunk_features,
    read_envelope_store,
    rerun_chunks,
    write_chunk_features,
)
from sightline.sources import read_csv_parts, write_csv_append

from compare import assert_same_rows, rows_of


def _odd_text_rows(spark):
    # Made-up values that CSV tends to lose: empty text, NULL, outer spaces, separators, newlines.
    values = ["", None, "  padded ", 'quote " inside', "comma, inside", "line\nbreak", "\\N literal", "가나"]
    rows = [tuple(values[(i + j) % len(values)] for j in range(len(S.LISTING_NAMES))) for i in range(len(values))]
    return spark.createDataFrame(rows, S.LISTING_TEXT)


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    df = _odd_text_rows(spark)
    out = os.path.join(scratch_dir, "parts")
    write_csv_append(df, out)
    write_csv_append(df, out)
    back = read_csv_parts(spark, out)
    # Every value survives; only a value that is exactly the NULL marker \N could not.
    assert_same_rows(rows_of(back), rows_of(df) * 2, "csv round trip")


def test_merge_writes_one_file_and_refuses_an_existing_target(spark, scratch_dir):
    df = _odd_text_rows(spark)
    parts = os.path.join(scratch_dir, "parts")
    write_csv_append(df, parts)
    write_csv_append(df, parts)
    out = os.path.join(scratch_dir, "merged")
    run_merge_exports(spark, parts, out)
    assert len(glob.glob(os.path.join(out, "*.csv"))) == 1
    assert read_csv_parts(spark, out).count() == df.count()
    with pytest.raises(Exception):
        run_merge_exports(spark, parts, out)


def test_envelope_files_give_the_same_listing_table(spark, data_dir, scratch_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "place_pages.parquet"))
    env_dir, csv_dir = os.path.join(scratch_dir, "envelopes"), os.path.join(scratch_dir, "listing")
    write_envelopes(pack_envelopes(pages), env_dir)
    assert len(glob.glob(os.path.join(env_dir, "chunk_id=*"))) >= 1
    run_listing_features(spark, env_dir, csv_dir, files=1)
    assert len(glob.glob(os.path.join(csv_dir, "*.csv"))) == 1
    back = read_csv_parts(spark, csv_dir, S.LISTING)
    assert_same_rows(rows_of(back), rows_of(features_from_pages(pages)), "listing table via envelope files")


def test_rerun_replaces_only_the_chosen_chunks(spark, data_dir, scratch_dir):
    chunks = spark.read.parquet(os.path.join(data_dir, "listing_chunks.parquet"))
    out = os.path.join(scratch_dir, "by_chunk")
    write_chunk_features(chunks, out)
    before = rows_of(read_chunk_features(spark, out))
    ids = chunks.select("chunk_id").distinct().orderBy("chunk_id").limit(1)
    rerun_chunks(chunks, ids, out)
    rerun_chunks(chunks, ids, out)
    assert_same_rows(rows_of(read_chunk_features(spark, out)), before, "after reruns")


def test_refresh_shows_only_the_last_store_and_guards_the_source(spark, data_dir, scratch_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "place_pages.parquet"))
    target = os.path.join(scratch_dir, "store")
    os.makedirs(target)
    stale = os.path.join(target, "stale.json")
    with open(stale, "w") as f:
        f.write('{"chunk_id": 999}\n')
    publish_envelopes(spark, pages.limit(1), [data_dir], target)
    first = rows_of(read_envelope_store(spark, target))
    with pytest.raises(Exception, match="broken"):
        publish_envelopes(spark, pages.withColumn("page", F.raise_error(F.lit("broken"))), [data_dir], target)
    assert rows_of(read_envelope_store(spark, target)) == first
    publish_envelopes(spark, pages, [data_dir], target)
    # What others put there is neither read nor removed.
    assert os.path.exists(stale)
    ids = sorted(r.chunk_id for r in read_envelope_store(spark, target).collect())
    assert ids == sorted(r.chunk_id for r in pack_envelopes(pages).collect())
    with pytest.raises(ValueError):
        publish_envelopes(spark, pages, [os.path.join(target, "inside")], target)


def test_normalize_pages_writes_chunk_files_and_quarantine(spark, data_dir, scratch_dir):
    from sightline.plans.chunks import run_normalize_pages
    from sightline.plans.pages import normalize_hospital_records, normalize_root_records, page_parse_quarantine

    pages = spark.read.parquet(os.path.join(data_dir, "place_pages.parquet"))
    out = os.path.join(scratch_dir, "normalized")
    run_normalize_pages(spark, pages, out)
    hosp = spark.read.schema("chunk_id bigint, dump_file string, page_pos int, entity_key string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in S.HOSPITAL_RECORD.fields
    )).json(os.path.join(out, "hospital"))
    want = normalize_hospital_records(spark, data_dir)
    assert_same_rows(rows_of(hosp, want.columns), rows_of(want), "records from JSON chunk files")
    roots = spark.read.schema(
        "chunk_id bigint, base_ref string, fsas_reviews_total bigint, kin_qna_answer_count bigint"
    ).json(os.path.join(out, "root"))
    assert roots.count() == normalize_root_records(spark, data_dir).count()
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert_same_rows(rows_of(q), rows_of(page_parse_quarantine(spark, data_dir)), "quarantine")
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(os.path.join(out, "hospital", "*", "*.json")))
    assert '"description":null' in text or '"description": null' in text
    assert "\\u" not in text


def test_page_dump_readers(spark, scratch_dir):
    import json

    # Made-up pages: an object, a NULL, one with a nested array, in one dump array.
    pages = [{"HospitalBase:1": {"id": "1", "name": "가"}}, None, {"ROOT_QUERY": {"hospital": None}, "x": [1, {"y": 2}]}]
    dump = os.path.join(scratch_dir, "dumps", "d1.json")
    os.makedirs(os.path.dirname(dump))
    with open(dump, "w", encoding="utf-8") as f:
        json.dump(pages, f, ensure_ascii=False)
    from sightline.sources import read_page_dumps, read_page_lines

    got = sorted((r.page_pos, json.loads(r.page) if r.page else None) for r in read_page_dumps(spark, dump).collect())
    assert got == [(0, pages[0]), (1, None), (2, pages[2])]
    lines = os.path.join(scratch_dir, "lines", "d2.jsonl")
    os.makedirs(os.path.dirname(lines))
    with open(lines, "w", encoding="utf-8") as f:
        for i, p in enumerate(pages):
            f.write(json.dumps({"page_pos": i, "fetched_at": "2026-03-02T00:00:00Z", "page": json.dumps(p, ensure_ascii=False) if p else None}) + "\n")
    rows = sorted(read_page_lines(spark, lines).collect(), key=lambda r: r.page_pos)
    assert [r.page_pos for r in rows] == [0, 1, 2]
    assert rows[0].dump_file.endswith("d2.jsonl") and rows[1].page is None
    assert json.loads(rows[2].page) == pages[2]


def test_envelope_file_spanning_lines(spark, scratch_dir):
    import json

    from sightline.operators.listing import listing_features_from_envelopes
    from sightline.sources import read_envelope_files

    # A made-up envelope written with indentation, so that it spans many lines.
    env = {"root": [{"hospital": {"base": {"__ref": "HospitalBase:5"}, "fsasReviews": {"total": 3}, "kinQna": None}}],
           "hospital": [{"id": "5", "name": "n", "keywords": ["a", "b"]}, {"id": "6"}]}
    path = os.path.join(scratch_dir, "env", "place_meta_1.json")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as f:
        json.dump(env, f, indent=2)
    chunks = read_envelope_files(spark, path, whole_files=True)
    assert chunks.first().chunk_file.endswith("place_meta_1.json")
    rows = sorted((r.id, r.fsas_reviews_count, r.keywords_2) for r in listing_features_from_envelopes(chunks).collect())
    assert rows == [("5", 3, "b"), ("6", None, None)]


def test_default_dialect_reads_plain_csv(spark, scratch_dir):
    # Made-up rows written with Spark's default CSV options.
    df = spark.createDataFrame([tuple(["x"] * len(S.LISTING_NAMES)), tuple([""] + ["y"] * (len(S.LISTING_NAMES) - 1))], S.LISTING_TEXT)
    out = os.path.join(scratch_dir, "plain")
    df.write.option("header", "true").csv(out)
    # With the default options an empty value reads back as NULL.
    got = [r[0] for r in read_csv_parts(spark, out, dialect="default").collect()]
    assert sorted(got, key=lambda v: v or "") == [None, "x"]
