"""Hot keys: a page copied many times and one listing on most pages give exact results."""

from __future__ import annotations

import datetime
import json
import random

from sightline import schemas as S
from sightline.plans.chunks import features_from_pages, pack_envelopes

from compare import assert_same_rows, dict_rows, rows_of
import reference as ref


def _made_up_pages():
    # Made-up crawl: listing 1 is on most pages, page (d1, 5) arrives 40 times.
    rng = random.Random(11)
    rows = []
    t = datetime.datetime(2026, 3, 2)
    for dump in ("d1", "d2"):
        for pos in range(30):
            page = {"ROOT_QUERY": {"hospital": {"base": {"__ref": "HospitalBase:1"}, "fsasReviews": {"total": pos}}}}
            if rng.random() < 0.8:
                page["HospitalBase:1"] = {"id": "1", "name": rng.choice(["a", "b", None]), "keywords": ["k", str(pos)]}
            if rng.random() < 0.5:
                page[f"HospitalBase:{pos + 100}"] = {"id": str(pos + 100), "phone": "010-0"}
            if pos % 9 == 0:
                page["Panorama:p"] = {"lon": 127.25, "lat": "37.5"}
            copies = 40 if (dump, pos) == ("d1", 5) else 1
            for _ in range(copies):
                rows.append({"dump_file": dump, "page_pos": pos, "fetched_at": t, "target_id": None, "page": json.dumps(page)})
    rng.shuffle(rows)
    return rows


def _df(spark, rows):
    schema = "dump_file string, page_pos int, fetched_at timestamp, target_id string, page string"
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema).repartition(5)


def test_hot_listing_and_copies_in_chunks(spark):
    rows = _made_up_pages()
    pages = _df(spark, rows)
    want = ref.listing_features_from_pages(rows, size=7)
    assert_same_rows(rows_of(features_from_pages(pages, size=7)), dict_rows(want, S.LISTING_NAMES), "hot listing")
    envs = {r.chunk_id: r.n_pages for r in pack_envelopes(pages, size=7).collect()}
    assert sum(envs.values()) == len(rows) and max(envs.values()) == 7
