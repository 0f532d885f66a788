"""Page audits against plain-Python versions, over the smallest stored tables and the odd copy."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from sightline.plans import pages

from compare import assert_same_rows, rows_of
import reference as ref


def _page_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "place_pages.parquet")).to_pylist()


def _valid(rows):
    for r in rows:
        ok, kv = ref.parse_page(r["page"])
        if ok:
            yield r, [(k, ref.to_plain(v)) for k, v in kv]


def test_root_query_audit(spark, data_dir):
    per = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in _page_rows(data_dir):
        c = per[r["dump_file"]]
        c[0] += 1
        ok, kv = ref.parse_page(r["page"])
        if not ok:
            c[1] += 1
            continue
        d = {k: ref.to_plain(v) for k, v in kv}
        if "ROOT_QUERY" in d:
            c[2] += 1
            rq = d["ROOT_QUERY"]
            if not (isinstance(rq, dict) and "hospital" in rq):
                c[3] += 1
            else:
                h = rq["hospital"] if isinstance(rq["hospital"], dict) else {}
                base = h.get("base") if isinstance(h.get("base"), dict) else {}
                if ref.as_string(base.get("__ref")) not in d:
                    c[4] += 1
        if not any(k.startswith("HospitalBase:") for k in d):
            c[5] += 1
    want = [(k, *v) for k, v in per.items()]
    assert_same_rows(rows_of(pages.root_query_audit(spark, data_dir)), want, "root query audit")


def test_page_key_types(spark, data_dir):
    keys, pages_n, ids = Counter(), Counter(), defaultdict(set)
    for _, kv in _valid(_page_rows(data_dir)):
        types = set()
        for k, _ in kv:
            t = k.split(":", 1)[0]
            keys[t] += 1
            types.add(t)
            if ":" in k:
                ids[t].add(k.split(":", 1)[1].strip())
        for t in types:
            pages_n[t] += 1
    route = lambda t: "root" if t == "ROOT_QUERY" else "hospital" if t == "HospitalBase" else "other"
    want = [(t, route(t), keys[t], pages_n[t], len(ids[t])) for t in keys]
    assert_same_rows(rows_of(pages.page_key_types(spark, data_dir)), want, "key types")


def test_entity_key_variants(spark, data_dir):
    n = Counter()
    for _, kv in _valid(_page_rows(data_dir)):
        for k, _ in kv:
            if "HospitalBase" not in k:
                continue
            after = k.split(":", 1)[1] if ":" in k else None
            if not k.startswith("HospitalBase:") or (after is not None and after != after.strip()):
                n[k] += 1
    want = [(k, k.split(":")[1].strip() if ":" in k else None, c) for k, c in n.items()]
    assert_same_rows(rows_of(pages.entity_key_variants(spark, data_dir)), want, "key variants")


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def test_leaf_type_conflicts(spark, data_dir):
    n = Counter()
    for _, kv in _valid(_page_rows(data_dir)):
        for k, v in kv:
            if k.startswith("HospitalBase:") and isinstance(v, dict):
                for f, x in v.items():
                    n[(f, _json_type(x))] += 1
    want = [(f, t, c) for (f, t), c in n.items()]
    assert_same_rows(rows_of(pages.leaf_type_conflicts(spark, data_dir)), want, "leaf types")


def test_repeated_member_names_cost_no_payload(spark):
    # A page made up for the test.
    payload = r'{"a":1,"a":"x\"{","b":{"c":1,"c":2},"d":[{"e":1,"e":1}],"f":null,"g":true,"h":-1.5,"i":"12","":"true"}'
    made = spark.createDataFrame([("d", 0, '{"HospitalBase:1":' + payload + "}")], "dump_file string, page_pos long, page string")
    want = {"a": "string", "b": "object", "d": "array", "f": "null", "g": "boolean", "h": "number", "i": "string", "": "string"}
    assert {(r["field"], r["json_type"], r["n"]) for r in pages.member_types(made).collect()} == {(f, t, 1) for f, t in want.items()}


def test_record_audits(spark, data_dir):
    recs = ref.hospital_records(_page_rows(data_dir))
    got = rows_of(pages.review_count_anomalies(spark, data_dir))
    want = []
    for r in recs:
        t, x, s = r["visitor_reviews_total"], r["visitor_reviews_text_review_total"], r["visitor_reviews_score"]
        f1 = t is not None and x is not None and x > t
        f2 = (t is not None and t < 0) or (x is not None and x < 0)
        f3 = s is not None and (s < 0 or s > 5)
        if f1 or f2 or f3:
            want.append((r["dump_file"], r["page_pos"], r["id"], t, x, s, f1, f2, f3))
    assert_same_rows(got, want, "review anomalies")

    want = []
    for r in recs:
        key_id = r["entity_key"].split(":", 1)[1].strip()
        if r["id"] is None or r["id"] != key_id:
            want.append((r["dump_file"], r["page_pos"], r["entity_key"], key_id, r["id"]))
    assert_same_rows(rows_of(pages.payload_id_mismatch(spark, data_dir)), want, "id mismatch")

    dec = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    parse = lambda s: float(s.strip()) if s is not None and dec.match(s.strip()) else None
    want = []
    for r in recs:
        c = r["coordinate"]
        if c is None:
            continue
        x, y = c["x"], c["y"]
        if x is None or y is None:
            issue = "missing"
        elif parse(x) is None or parse(y) is None:
            issue = "unparseable"
        elif not (124 <= parse(x) <= 132 and 33 <= parse(y) <= 39):
            issue = "out_of_range"
        else:
            continue
        want.append((r["dump_file"], r["page_pos"], r["id"], x, y, issue))
    assert_same_rows(rows_of(pages.coordinate_check(spark, data_dir)), want, "coordinate check")

    cols = ["dump_file", "page_pos", "id", "name", "category", "road_address", "phone", "virtual_phone", "description"]
    want = [tuple(r[c] for c in cols) for r in recs if r["name"] is not None]
    assert_same_rows(rows_of(pages.named_entity_strings(spark, data_dir)), want, "named strings")


def test_listing_name_changes(spark, data_dir):
    first = {}
    for d, p, kp, key, v in sorted(ref.page_entities(_page_rows(data_dir)), key=lambda e: e[:3]):
        if not key.startswith("HospitalBase:"):
            continue
        name = ref.hospital_record(v)["name"]
        if name is None:
            continue
        eid = key.split(":", 1)[1].strip()
        first.setdefault(eid, {})
        first[eid].setdefault(name, (d, p, kp))
    want = []
    for eid, names in first.items():
        if len(names) >= 2:
            ordered = tuple(n for n, _ in sorted(names.items(), key=lambda x: (x[1], x[0])))
            want.append((eid, ordered, len(ordered)))
    assert_same_rows(rows_of(pages.listing_name_changes(spark, data_dir)), want, "name changes")


def test_approx_distinct_listings_within_bound(spark, data_dir):
    exact, nrows, valid = defaultdict(set), Counter(), set()
    for r in _page_rows(data_dir):
        nrows[r["dump_file"]] += 1
        ok, kv = ref.parse_page(r["page"])
        if ok:
            valid.add(r["dump_file"])
            exact[r["dump_file"]] |= {k.split(":")[1].strip() for k, _ in kv if k.startswith("HospitalBase:")}
    got = {r.dump_file: (r.est_ids, r.n_rows) for r in pages.approx_distinct_listings_per_dump(spark, data_dir).collect()}
    assert set(got) == valid
    for d, (est, n) in got.items():
        assert n == nrows[d]
        assert abs(est - len(exact[d])) <= 0.05 * len(exact[d]) + 1


def test_contact_format_issues(spark, data_dir):
    want = []
    for r in ref.hospital_records(_page_rows(data_dir)):
        for field in ("phone", "virtual_phone"):
            v = r[field]
            if not v:
                continue
            if v.strip() != v:
                issue = "outer_space"
            elif not re.match(r"^[0-9][0-9-]*[0-9]$", v):
                issue = "bad_chars"
            else:
                continue
            want.append((r["dump_file"], r["page_pos"], r["id"], field, v, issue))
    assert_same_rows(rows_of(pages.contact_format_issues(spark, data_dir)), want, "contact format")


def test_late_pages_per_dump(spark, data_dir):
    import datetime as dt

    by_dump = defaultdict(list)
    for r in _page_rows(data_dir):
        by_dump[r["dump_file"]].append(r["fetched_at"].timestamp())
    got = {r.dump_file: r for r in pages.late_pages_per_dump(spark, data_dir).collect()}
    assert set(got) == set(by_dump)
    for d, ts in by_dump.items():
        g = got[d]
        assert g.n_rows == len(ts)
        fence = g.lower_fence.replace(tzinfo=dt.timezone.utc).timestamp()
        assert g.n_late == sum(1 for t in ts if t < fence - 1e-6) or g.n_late == sum(1 for t in ts if t < fence + 1e-6)
        srt = sorted(ts)
        q1, q3 = srt[(len(srt) - 1) // 4], srt[(3 * (len(srt) - 1)) // 4]
        spread = max(srt) - min(srt)
        assert abs(fence - (q1 - 1.5 * (q3 - q1))) <= 0.2 * spread + 1


def test_keyword_trends_by_month(spark, data_dir):
    import datetime as dt

    listings, carriers = defaultdict(set), defaultdict(set)
    for r in _page_rows(data_dir):
        ok, kv = ref.parse_page(r["page"])
        if not ok:
            continue
        t = r["fetched_at"].astimezone(dt.timezone.utc)
        month = dt.date(t.year, t.month, 1)
        for k, v in kv:
            if not k.startswith("HospitalBase:"):
                continue
            eid = k.split(":", 1)[1].strip()
            listings[month].add(eid)
            for kw in ref.hospital_record(ref.to_plain(v))["keywords"] or []:
                if kw is not None:
                    carriers[(month, kw)].add(eid)
    want = [(m, kw, len(ids), round(len(ids) / len(listings[m]), 9)) for (m, kw), ids in carriers.items()]
    assert_same_rows(rows_of(pages.keyword_trends_by_month(spark, data_dir)), want, "keyword trends")
