"""Plain-Python versions of the jobs, written from their definitions, for small inputs.

They load every row into memory and loop, which is only sensible for the small tables the
tests use; the Spark jobs are compared with them row for row.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

HOSPITAL_FIELDS = [
    ("id", "id", "s"),
    ("name", "name", "s"),
    ("category", "category", "s"),
    ("categoryCode", "category_code", "s"),
    ("categoryCodeList", "category_code_list", "as"),
    ("categoryCount", "category_count", "i"),
    ("description", "description", "s"),
    ("roadAddress", "road_address", "s"),
    ("road", "road", "s"),
    ("rcode", "rcode", "s"),
    ("virtualPhone", "virtual_phone", "s"),
    ("phone", "phone", "s"),
    ("paymentInfo", "payment_info", "as"),
    ("conveniences", "conveniences", "as"),
    ("reviewSettings", "review_setting", "rs"),
    ("keywords", "keywords", "as"),
    ("bookingBusinessId", "booking_business_id", "s"),
    ("bookingDisplayName", "booking_display_name", "s"),
    ("visitorReviewsScore", "visitor_reviews_score", "d"),
    ("visitorReviewsTotal", "visitor_reviews_total", "i"),
    ("visitorReviewsTextReviewTotal", "visitor_reviews_text_review_total", "i"),
    ("images", "images", "img"),
    ("homepages", "homepages", "hp"),
    ("naverBookingUrl", "booking_url", "s"),
    ("talktalkUrl", "talktalk_url", "s"),
    ("coordinate", "coordinate", "co"),
]


def parse_page(text):
    """(valid, [(key, value)] distinct keys in first-occurrence order with last values)."""
    if text is None:
        return False, None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: ("__obj__", kv), parse_constant=_reject)
    except ValueError:
        return False, None
    if not (isinstance(pairs, tuple) and pairs[0] == "__obj__"):
        return False, None
    order, last = [], {}
    for k, v in pairs[1]:
        if k not in last:
            order.append(k)
        last[k] = v
    return True, [(k, last[k]) for k in order]


def key_counts(text):
    ok, _ = parse_page(text)
    if not ok:
        return None
    pairs = json.loads(text, object_pairs_hook=lambda kv: ("__obj__", kv))
    return Counter(k for k, _ in pairs[1])


def _reject(token):
    raise ValueError(token)


def to_plain(v):
    """Turn the object_pairs_hook representation into dicts (last key wins)."""
    if isinstance(v, tuple) and v and v[0] == "__obj__":
        d = {}
        for k, x in v[1]:
            d[k] = to_plain(x)
        return d
    if isinstance(v, list):
        return [to_plain(x) for x in v]
    return v


def _num_text(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return None


def as_string(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return _num_text(v)


def as_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def as_double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def as_bool(v):
    return v if isinstance(v, bool) else None


def as_str_array(v, objects_as_json=False):
    if not isinstance(v, list):
        return None
    out = []
    for x in v:
        if isinstance(x, dict) and objects_as_json:
            out.append(json.dumps(x, ensure_ascii=False, separators=(",", ":")))
        elif objects_as_json and isinstance(x, bool):
            out.append("true" if x else "false")
        elif objects_as_json and isinstance(x, list):
            out.append(json.dumps(x, ensure_ascii=False, separators=(",", ":")))
        else:
            out.append(as_string(x))
    return out


def as_homepage(v):
    if not isinstance(v, dict):
        return None
    return {
        "url": as_string(v.get("url")),
        "type": as_string(v.get("type")),
        "order": as_int(v.get("order")),
        "isDeadUrl": as_bool(v.get("isDeadUrl")),
    }


def typed_field(kind, v):
    if kind == "s":
        return as_string(v)
    if kind == "i":
        return as_int(v)
    if kind == "d":
        return as_double(v)
    if kind == "as":
        return as_str_array(v)
    if kind == "img":
        return as_str_array(v, objects_as_json=True)
    if kind == "rs":
        return {"keyword": as_string(v.get("keyword"))} if isinstance(v, dict) else None
    if kind == "co":
        return {"x": as_string(v.get("x")), "y": as_string(v.get("y"))} if isinstance(v, dict) else None
    if kind == "hp":
        if not isinstance(v, dict):
            return None
        etc = v.get("etc")
        etc = [as_homepage(e) for e in etc] if isinstance(etc, list) else None
        return {"repr": as_homepage(v.get("repr")), "etc": etc}
    raise ValueError(kind)


def hospital_record(payload):
    p = payload if isinstance(payload, dict) else {}
    return {dst: typed_field(kind, p.get(src)) for src, dst, kind in HOSPITAL_FIELDS}


def page_entities(rows):
    """[(dump_file, page_pos, key_pos, key, plain value)] for valid pages (copies repeat)."""
    out = []
    for r in rows:
        ok, kv = parse_page(r["page"])
        if not ok:
            continue
        for i, (k, v) in enumerate(kv):
            out.append((r["dump_file"], r["page_pos"], i, k, to_plain(v)))
    return out


def hospital_records(rows):
    out = []
    for dump, pos, _, key, v in page_entities(rows):
        if key.startswith("HospitalBase:"):
            out.append({"dump_file": dump, "page_pos": pos, "entity_key": key, **hospital_record(v)})
    return out


def root_records(rows):
    out = []
    for dump, pos, _, key, v in page_entities(rows):
        if key == "ROOT_QUERY" and isinstance(v, dict) and "hospital" in v:
            h = v["hospital"] if isinstance(v["hospital"], dict) else {}
            base = h.get("base") if isinstance(h.get("base"), dict) else {}
            fs = h.get("fsasReviews") if isinstance(h.get("fsasReviews"), dict) else {}
            kq = h.get("kinQna") if isinstance(h.get("kinQna"), dict) else {}
            out.append(
                {
                    "dump_file": dump,
                    "page_pos": pos,
                    "base_ref": as_string(base.get("__ref")),
                    "fsas_reviews_total": as_int(fs.get("total")),
                    "kin_qna_answer_count": as_int(kq.get("answerCount")),
                }
            )
    return out


# ---- listing features ----------------------------------------------------------------


def _join(xs):
    if xs is None:
        return ""
    return ",".join(("true" if x else "false") if isinstance(x, bool) else x for x in xs if x is not None)


def _strip(s, chars):
    return None if s is None else "".join(c for c in s if c not in chars)


def ref_id(ref):
    if ref is None:
        return None
    m = re.search(r"HospitalBase:([A-Za-z0-9_]+)", ref)
    return m.group(1) if m else ""


def listing_row(h, fsas, kin):
    h = h or {k: None for _, k, _ in HOSPITAL_FIELDS}
    hp = h.get("homepages") or {}
    rep = hp.get("repr")
    etc = hp.get("etc")
    desc = _strip(h["description"], "\n\r*,")

    def gather(field):
        if etc is None:
            return None
        return [rep[field] if rep else None] + [e[field] if e else None for e in etc]

    total, text = h["visitor_reviews_total"], h["visitor_reviews_text_review_total"]
    ratio = None
    if total is not None and text is not None and total != 0:
        ratio = (total - text) / total
    if rep is None or rep["order"] is None:
        order = 0
    else:
        order = None if etc is None else len(etc) + 1
    pay = h["payment_info"]
    if pay is None:
        zero = None
    elif "제로페이" in pay:
        zero = True
    elif any(x is None for x in pay):
        zero = None
    else:
        zero = False
    kws = h["keywords"]
    rs = h["review_setting"]
    coord = h["coordinate"]
    return {
        "id": h["id"],
        "name": h["name"],
        "category": h["category"],
        "category_code": h["category_code"],
        "category_code_list": _join(h["category_code_list"]),
        "category_count": h["category_count"],
        "description": desc,
        "road_address": h["road_address"],
        "road": _strip(h["road"], "\n\r*,"),
        "rcode": h["rcode"],
        "virtual_phone": h["virtual_phone"],
        "phone": h["phone"],
        "payment_info": _join(pay),
        "conveniences": _join(h["conveniences"]),
        "review_keyword": _strip(rs["keyword"], '"') if rs else None,
        "booking_business_id": h["booking_business_id"],
        "booking_display_name": h["booking_display_name"],
        "visitor_reviews_score": h["visitor_reviews_score"],
        "visitor_reviews_total": total,
        "visitor_reviews_text_review_total": text,
        "is_rep": rep["url"] if rep else None,
        "booking_url": h["booking_url"],
        "talktalk_url": h["talktalk_url"],
        "lon": coord["x"] if coord else None,
        "lat": coord["y"] if coord else None,
        "description_length": None if desc is None else len(desc),
        "images_count": None if h["images"] is None else len(h["images"]),
        "photo_review_ratio": ratio,
        "homepages_url": _join(gather("url")),
        "homepages_type": _join(gather("type")),
        "homepages_order": order,
        "is_smart_phone": None if h["phone"] is None else h["phone"].startswith("010"),
        "is_zero_pay": zero,
        "isDeadUrl": _join(gather("isDeadUrl")),
        **{f"keywords_{i + 1}": (kws[i] if kws is not None and i < len(kws) else None) for i in range(5)},
        "fsas_reviews_count": fsas,
        "kin_qna_count": kin,
    }


def listing_features_for_envelope(root, hospital):
    rows = []
    roots = []
    for r in root or []:
        h = (r or {}).get("hospital") or {}
        rid = ref_id(((h.get("base") or {}).get("__ref")))
        roots.append((rid or None, (h.get("fsasReviews") or {}).get("total"), (h.get("kinQna") or {}).get("answerCount")))
    for h in hospital or []:
        hid = (h or {}).get("id")
        matches = [x for x in roots if hid is not None and x[0] == hid]
        if not matches:
            rows.append(listing_row(h, None, None))
        for _, fs, kin in matches:
            rows.append(listing_row(h, fs, kin))
    return rows


def chunk_pages(rows, size=1000):
    """Page rows sorted by (dump_file, page_pos) with their 0-based ordinal and chunk id."""
    ordered = sorted(rows, key=lambda r: (r["dump_file"], r["page_pos"]))
    return [(i, i // size + 1, r) for i, r in enumerate(ordered)]


def listing_features_from_pages(rows, size=1000):
    recs_by_chunk = defaultdict(list)
    roots_by_chunk = defaultdict(list)
    for _, chunk, r in chunk_pages(rows, size):
        for rec in hospital_records([r]):
            recs_by_chunk[chunk].append(rec)
        for root in root_records([r]):
            roots_by_chunk[chunk].append(root)
    out = []
    for chunk, recs in recs_by_chunk.items():
        roots = [(ref_id(x["base_ref"]) or None, x["fsas_reviews_total"], x["kin_qna_answer_count"]) for x in roots_by_chunk[chunk]]
        for rec in recs:
            h = {k: rec[k] for _, k, _ in HOSPITAL_FIELDS}
            matches = [x for x in roots if h["id"] is not None and x[0] == h["id"]]
            if not matches:
                out.append(listing_row(h, None, None))
            for _, fs, kin in matches:
                out.append(listing_row(h, fs, kin))
    return out


# ---- profiles ------------------------------------------------------------------------

PROFILE_SOURCES = [
    "id", "name", "reviewSettings", "description", "road", "bookingBusinessId", "bookingDisplayName", "category",
    "categoryCode", "categoryCodeList", "categoryCount", "rcode", "virtualPhone", "phone", "naverBookingUrl",
    "conveniences", "talktalkUrl", "roadAddress", "keywords", "paymentInfo", "streetPanorama",
]
KINDS = {src: kind for src, _, kind in HOSPITAL_FIELDS}
KINDS["streetPanorama"] = "ref"


def _typed_profile_field(src, v):
    kind = KINDS[src]
    if kind == "ref":
        return {"__ref": as_string(v.get("__ref"))} if isinstance(v, dict) else None
    return typed_field(kind, v)


def _render(xs):
    if xs is None:
        return None
    return "[" + ", ".join("null" if x is None else x for x in xs) + "]"


def _double_text(s):
    if s is None:
        return None
    try:
        f = float(s.strip())
    except ValueError:
        return None
    if math.isnan(f) or math.isinf(f):
        return None
    return repr(f)


def merged_entities(rows):
    """entity id -> (first order, {source field: first non-NULL typed value})."""
    ents = {}
    ordered = sorted(page_entities(rows), key=lambda e: (e[0], e[1], e[2]))
    for dump, pos, kpos, key, v in ordered:
        if "HospitalBase" not in key or ":" not in key:
            continue
        eid = key.split(":")[1].strip()
        if eid == "":
            continue
        p = v if isinstance(v, dict) else {}
        first, fields = ents.setdefault(eid, ((dump, pos, kpos), {}))
        for src in PROFILE_SOURCES + ["coordinate"]:
            if src in fields:
                continue
            tv = _typed_profile_field(src, p.get(src)) if src != "coordinate" else typed_field("co", p.get(src))
            if tv is not None:
                fields[src] = tv
    return ents


def first_panoramas(rows):
    out = {}
    for _, _, _, key, v in sorted(page_entities(rows), key=lambda e: (e[0], e[1], e[2])):
        if key.startswith("Panorama:") and v is not None and key not in out:
            out[key] = v
    return out


def profiles(rows, only_ids=None):
    ents = merged_entities(rows)
    if only_ids is not None:
        ents = {e: v for e, v in ents.items() if e in only_ids}
    panos = first_panoramas(rows)
    table = []
    for eid, (first, f) in ents.items():
        ref = (f.get("streetPanorama") or {}).get("__ref")
        lon = lat = None
        if ref is not None and ":" in ref:
            pano = panos.get("Panorama:" + ref.split(":", 1)[1])
            if isinstance(pano, dict):
                lon = _double_text(as_string(pano.get("lon")))
                lat = _double_text(as_string(pano.get("lat")))
        kw_text = _render(f.get("keywords"))
        pay_text = _render(f.get("paymentInfo"))
        desc = f.get("description")
        road = f.get("road")
        rs = f.get("reviewSettings")
        kw = None if rs is None or rs["keyword"] is None else rs["keyword"].replace("\\", "").replace('"', "")
        parts = kw_text.split(",") if kw_text is not None else None
        row = {
            "id": f.get("id"),
            "name": f.get("name"),
            "keyword": kw,
            "description": None if not desc else desc.replace("\n", " ").replace("\r", " ").replace(",", " ").replace("*", ""),
            "road": None if not road else road.replace("\n", "").replace("\r", "").replace("*", "").replace(",", " "),
            "booking_business_id": f.get("bookingBusinessId"),
            "booking_display_name": f.get("bookingDisplayName"),
            "category": f.get("category"),
            "category_code": f.get("categoryCode"),
            "category_code_list": _render(f.get("categoryCodeList")),
            "category_count": None if f.get("categoryCount") is None else str(f.get("categoryCount")),
            "rcode": f.get("rcode"),
            "virtual_phone": f.get("virtualPhone"),
            "phone": f.get("phone"),
            "naver_booking_url": f.get("naverBookingUrl"),
            "conveniences": _render(f.get("conveniences")),
            "talktalk_url": f.get("talktalkUrl"),
            "road_address": f.get("roadAddress"),
            "keywords": kw_text,
            "payment_info": pay_text,
            "ref": ref,
            "lon": lon,
            "lat": lat,
            "is_smart_phone": bool(f.get("virtualPhone")),
            "zero_pay": pay_text is not None and "제로페이" in pay_text,
        }
        for i in range(5):
            row[f"keywords_{i + 1}"] = (
                parts[i].replace("[", "").replace("]", "") if parts is not None and i < len(parts) else None
            )
        table.append((first, row))
    keys = list(table[0][1].keys())[:20] if table else []
    best = {}
    for first, row in table:
        k = tuple(row[c] for c in keys)
        if k not in best or first < best[k][0]:
            best[k] = (first, row)
    return [row for _, row in best.values()]
