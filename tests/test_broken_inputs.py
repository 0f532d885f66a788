"""Inputs that are malformed or in an unusual form, made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline import schemas as S
from sightline.functions.text import parse_coordinate
from sightline.operators.pages import quarantine, unpivot_entities
from sightline.operators.records import hospital_records
from sightline.operators.typed_json import parse_typed
from sightline.plans.page_tables import missing_listings, reviews_of
from sightline.plans.publish import check_target, publish_envelopes, read_chunk_features, write_chunk_features
from sightline.sources import read_page_dumps, read_page_lines, work_dir
from sightline.sources.tables import checkpoint_root
from sightline.streaming.ingest import ingest_envelopes, read_ingested


def test_only_one_whole_object_is_a_page(spark):
    texts = ['{"a":1}', ' {"a":{"b":"]"}}\n', "{}", '{"a":1}{"b":2}', '{"a":1} x}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1},{"b":2}]', '{"a":1},{"end":1}] x', "[1]", "5", "", '{"a":', None]
    pages = spark.createDataFrame([("d", i, None, t) for i, t in enumerate(texts)], "dump_file string, page_pos int, fetched_at timestamp, page string")
    assert sorted(r["page_pos"] for r in quarantine(pages).collect()) == list(range(3, len(texts)))
    entities = unpivot_entities(pages.repartition(2), ["page_pos"])
    assert sorted(r["page_pos"] for r in entities.collect()) == [0, 1]


def made_up_pages(spark, pages):
    rows = [("d", i, None, None, page) for i, page in enumerate(pages)]
    return spark.createDataFrame(rows, "dump_file string, page_pos int, fetched_at timestamp, target_id string, page string")


def test_numbers_keep_their_digits(spark):
    written = ["12345678.5", "127.10", "0.00012", "1.25e3", "12345678901234567890.125", "12345678901234567890"]
    texts = [f'{{"HospitalBase:1":{{"name":{x},"phone":"x","description":"{{"}}}}' for x in written]
    names = {r["page_pos"]: r["name"] for r in hospital_records(made_up_pages(spark, texts)).collect()}
    assert [names[i] for i in range(6)] == ["12345678.5", "127.1", "0.00012", "1250", "12345678901234567890.125", "12345678901234567890"]


def test_strings_that_look_like_objects(spark):
    root = '"ROOT_QUERY":{"hospital":{"base":{"__ref":"HospitalBase:7"}}}'
    pages = made_up_pages(spark, [f'{{{root},"HospitalBase:7":"{{x","VisitorReview:1":"{{y","VisitorReview:2":{{"rating":4}}}}', "{", None])
    assert [(r["review_id"], r["listing_id"], r["rating"]) for r in reviews_of(pages).collect()] == [("2", "7", 4)]
    assert [(r["listing_id"], r["n_links"]) for r in missing_listings(pages).collect()] == [("7", 1)]


def test_a_dump_cut_short_is_quarantined(spark, scratch_dir):
    texts = {"good": '[{"a":1},{"b":2}]\n', "none": " [ ] ", "cut": '[{"a":1},{"b"', "two": '[{"a":1}][{"b":2}]'}
    for name, text in texts.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text)
    pages = read_page_dumps(spark, scratch_dir)
    assert sorted(r["page"] for r in pages.collect()) == sorted(['{"a":1}', '{"b":2}', texts["cut"], texts["two"]])
    assert sorted(os.path.basename(r["dump_file"]) for r in quarantine(pages).collect()) == ["cut", "two"]


def test_a_malformed_line_is_quarantined_with_its_text(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "pages.json"), "w") as f:
        f.write('{"page_pos":1,"page":"{}"}\n{"page_pos":2,"pa\n')
    assert [r["page"] for r in quarantine(read_page_lines(spark, scratch_dir)).collect()] == ['{"page_pos":2,"pa']


def test_a_good_redelivery_follows_a_malformed_envelope(spark, scratch_dir):
    landing, out, checkpoint = (os.path.join(scratch_dir, x) for x in ("landing", "out", "checkpoint"))
    whole = json.dumps({"root": [], "hospital": [{"id": "7", "name": "x"}]})
    for delivery, text in (("1", whole[:-9]), ("2", whole)):
        os.makedirs(os.path.join(landing, delivery))
        with open(os.path.join(landing, delivery, "a.json"), "w") as f:
            f.write(text + "\n")
        ingest_envelopes(spark, landing, out, checkpoint, key_pattern=r"^[^/]+/(.*)$")
        assert read_ingested(spark, out).count() == int(delivery) - 1
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_a_rerun_without_listings_leaves_none(spark, scratch_dir):
    schema = StructType([*S.ENVELOPE.fields]).add("chunk_id", "long")
    listing = {"id": "7", "name": "x"}
    out = os.path.join(scratch_dir, "features")
    write_chunk_features(spark.createDataFrame([{"chunk_id": i, "root": [], "hospital": [listing]} for i in (1, 2)], schema), out)
    write_chunk_features(spark.createDataFrame([{"chunk_id": 1, "root": [], "hospital": []}], schema), out)
    assert [r["chunk_id"] for r in read_chunk_features(spark, out).collect()] == [2]


def test_publishing_over_the_working_folder_is_refused(spark, data_dir):
    root = checkpoint_root(spark)
    with pytest.raises(ValueError):
        publish_envelopes(spark, spark.read.parquet(f"{data_dir}/place_pages.parquet"), [], os.path.dirname(root.removeprefix("file:")))
    check_target(work_dir(spark, "store"), [root])


def test_numbers_in_text_members_are_plain_decimals(spark):
    schema = StructType().add("a", "string").add("name", "string")
    texts = [f'{{"a":{a},"name":"{name}"}}' for a in ("127.0", "12345678.5", "7") for name in ("x", "[x")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_typed(F.col("t"), schema).alias("r"))
    assert [r["r"]["a"] for r in rows.collect()] == ["127", "127", "12345678.5", "12345678.5", "7", "7"]


def test_loose_numbers_are_no_coordinates(spark):
    rows = spark.createDataFrame([("4.5",), ("4.5f",), ("NaN",), (" 1e2 ",)], "t string").select(parse_coordinate(F.col("t")).alias("x"))
    assert [r["x"] for r in rows.collect()] == [4.5, None, None, 100.0]
