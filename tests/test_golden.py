"""A hand-worked case: three pages with a full listing, a sparse one, and a second sighting.

The pages are made up for the test. Expected cells follow from the job definitions.
"""

from __future__ import annotations

import datetime
import json

import pytest

from sightline.plans.chunks import features_from_pages

PAGES = [
    {
        "ROOT_QUERY": {
            "hospital": {"base": {"__ref": "HospitalBase:11"}, "fsasReviews": {"total": 7}, "kinQna": {"answerCount": 2}}
        },
        "HospitalBase:11": {
            "id": "11",
            "name": "가나의원",
            "description": "*Kind,fast\ncare",
            "road": "Exit 2,left\nside",
            "phone": "010-0000-0000",
            "virtualPhone": "",
            "paymentInfo": ["card", "제로페이"],
            "reviewSettings": {"keyword": 'a\\"b'},
            "keywords": ["back", "neck"],
            "visitorReviewsTotal": 8,
            "visitorReviewsTextReviewTotal": 6,
            "images": [{"n": 1}, {"n": 2}],
            "homepages": {
                "repr": {"url": "a.example", "type": "home", "order": 0, "isDeadUrl": False},
                "etc": [{"url": "b.example", "type": "블로그", "order": 1, "isDeadUrl": True}],
            },
            "coordinate": {"x": "127.25", "y": "37.25"},
            "streetPanorama": {"__ref": "Panorama:p1"},
        },
    },
    {
        "ROOT_QUERY": {"other": 1},
        "HospitalBase:22": {
            "id": "22",
            "name": "Old name",
            "description": "",
            "virtualPhone": "0507-0000-0000",
            "paymentInfo": ["제로페이 QR"],
            "keywords": [],
            "images": [],
            "visitorReviewsTotal": 0,
            "visitorReviewsTextReviewTotal": 0,
            "homepages": {"repr": {"url": "c.example", "type": "home", "order": 0, "isDeadUrl": False}},
            "streetPanorama": {"__ref": "Panorama:gone"},
        },
    },
    {"HospitalBase:22": {"id": "22", "name": "New name", "phone": "02-000-0000"}, "Panorama:p1": {"lon": "127.5", "lat": "37.5"}},
]


@pytest.fixture()
def golden_pages(spark):
    t = datetime.datetime(2026, 3, 2)
    rows = [("golden.json", i, t, None, json.dumps(p, ensure_ascii=False)) for i, p in enumerate(PAGES)]
    return spark.createDataFrame(rows, "dump_file string, page_pos int, fetched_at timestamp, target_id string, page string")


def test_listing_table_cells(golden_pages):
    rows = sorted(features_from_pages(golden_pages).collect(), key=lambda r: (r.id, r.name))
    p1, p3, p2 = rows  # ids 11, 22 (New name), 22 (Old name)
    assert (p1.id, p2.id, p3.id) == ("11", "22", "22")
    assert (p1.description, p2.description, p3.description) == ("Kindfastcare", "", None)
    assert (p1.description_length, p2.description_length, p3.description_length) == (12, 0, None)
    assert (p1.road, p2.road, p3.road) == ("Exit 2leftside", None, None)
    assert p1.review_keyword == "a\\b" and p2.review_keyword is None
    assert (p1.images_count, p2.images_count, p3.images_count) == (2, 0, None)
    assert (p1.photo_review_ratio, p2.photo_review_ratio, p3.photo_review_ratio) == (0.25, None, None)
    assert (p1.is_rep, p2.is_rep, p3.is_rep) == ("a.example", "c.example", None)
    assert (p1.homepages_url, p2.homepages_url, p3.homepages_url) == ("a.example,b.example", "", "")
    assert (p1.homepages_order, p2.homepages_order, p3.homepages_order) == (2, None, 0)
    assert (p1.isDeadUrl, p2.isDeadUrl, p3.isDeadUrl) == ("false,true", "", "")
    assert (p1.is_smart_phone, p2.is_smart_phone, p3.is_smart_phone) == (True, None, False)
    assert (p1.is_zero_pay, p2.is_zero_pay, p3.is_zero_pay) == (True, False, None)
    assert (p1.keywords_2, p2.keywords_2) == ("neck", None)
    assert (p1.lon, p2.lon) == ("127.25", None)
    assert (p1.fsas_reviews_count, p2.fsas_reviews_count, p3.fsas_reviews_count) == (7, None, None)


def test_values_of_the_wrong_type(spark):
    # Made-up payloads whose members carry JSON values of unexpected types.
    page = {
        "HospitalBase:9": {
            "id": 9, "name": True, "category": {"a": 1}, "phone": ["010"], "road": 12.5,
            "visitorReviewsScore": "4.52", "visitorReviewsTotal": 3.5, "categoryCount": "2",
            "keywords": ["a", 1, True, None, {"b": 2}], "images": [{"u": "x", "a": 1}, "p"],
            "reviewSettings": {"keyword": False}, "coordinate": {"x": 127.25, "y": [37]},
            "homepages": {"repr": {"url": 5, "type": {"t": 1}, "order": "0", "isDeadUrl": "false"}, "etc": "none"},
        },
        "ROOT_QUERY": {"hospital": {"base": {"__ref": True}, "fsasReviews": {"total": "7"}}},
    }
    t = datetime.datetime(2026, 3, 2)
    rows = [{"dump_file": "d", "page_pos": 0, "fetched_at": t, "target_id": None, "page": json.dumps(page)}]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "dump_file string, page_pos int, fetched_at timestamp, target_id string, page string")
    from sightline import schemas as S
    from sightline.operators.records import hospital_records, root_records

    import reference as ref
    from compare import assert_same_rows, dict_rows, rows_of

    got = hospital_records(df)
    want = ref.hospital_records(rows)
    assert_same_rows(rows_of(got), dict_rows(want, got.columns), "wrong types")
    r = got.first()
    assert (r.id, r.name, r.category, r.phone, r.road) == ("9", None, None, None, "12.5")
    assert r.keywords == ["a", "1", None, None, None] and r.images == ['{"u":"x","a":1}', "p"]
    assert r.coordinate.x == "127.25" and r.coordinate.y is None and r.homepages.etc is None
    roots = root_records(df).first()
    assert roots.base_ref is None and roots.fsas_reviews_total is None
