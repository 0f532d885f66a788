"""Reviews, panoramas, the crawl queue, histories and master records against plain-Python versions."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
from sightline.plans import history, linked, page_tables

from compare import _norm, assert_same_rows, rows_of
import reference as ref


def table_rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, name + ".parquet")).to_pylist()


def pages_in_order(data_dir):
    """Each page once, in order, with its entities (None if the page is not valid)."""
    seen = {}
    for r in table_rows(data_dir, "place_pages"):
        ok, kv = ref.parse_page(r["page"])
        seen[r["dump_file"], r["page_pos"]] = r, {k: ref.to_plain(v) for k, v in kv} if ok else None
    return [seen[k] for k in sorted(seen)]


def root_link(entities):
    at = entities.get("ROOT_QUERY")
    for member in ("hospital", "base", "__ref"):
        at = at.get(member) if isinstance(at, dict) else None
    found = re.search(r"HospitalBase:([A-Za-z0-9_]+)", at or "")
    return found and found[1]


def test_visitor_reviews(spark, data_dir):
    want = {}
    for row, entities in pages_in_order(data_dir):
        for key, v in (entities or {}).items():
            if key.startswith("VisitorReview:") and isinstance(v, dict):
                rating, body = ref.as_int(v.get("rating")), v.get("body")
                body = body if isinstance(body, str) else None
                want.setdefault(key[14:], (root_link(entities), rating, body, row["fetched_at"]))
    got = rows_of(page_tables.visitor_reviews(spark, data_dir))
    assert_same_rows(got, [(k, *map(_norm, v)) for k, v in want.items()], "reviews")


def test_panorama_locations(spark, data_dir):
    def number(v):
        text = ref.as_string(v)
        return float(text) if text and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text) else None

    want = {}
    for row, entities in pages_in_order(data_dir):
        for key, v in (entities or {}).items():
            if key.startswith("Panorama:") and v is not None:
                own = v if isinstance(v, dict) else {}
                want.setdefault(key[9:], (number(own.get("lon")), number(own.get("lat")), row["dump_file"], row["page_pos"]))
    got = rows_of(page_tables.panorama_locations(spark, data_dir))
    assert_same_rows(got, [(k, *map(_norm, v)) for k, v in want.items()], "panoramas")


def test_recrawl_queue(spark, data_dir):
    requests, links, carried = defaultdict(list), defaultdict(int), set()
    for row, entities in pages_in_order(data_dir):
        if (row["target_id"] or "").strip():
            requests[row["target_id"].strip()].append(row["fetched_at"])
        if entities:
            if link := root_link(entities):
                links[link] += 1
            carried |= {k.split(":")[1].strip() for k, v in entities.items() if k.startswith("HospitalBase:") and isinstance(v, dict)}
    wanted = (requests.keys() | links.keys()) - carried
    want = [(i, len(requests[i]), links[i], _norm(max(requests[i], default=None))) for i in wanted]
    assert_same_rows(rows_of(page_tables.recrawl_queue(spark, data_dir)), want, "crawl queue")


def test_listing_history(spark, data_dir):
    sightings = defaultdict(list)
    for row, entities in pages_in_order(data_dir):
        for pos, (key, v) in enumerate((entities or {}).items()):
            if key.startswith("HospitalBase:"):
                record = ref.hospital_record(v)
                order = row["fetched_at"], row["dump_file"], row["page_pos"], pos
                sightings[key.split(":")[1].strip()].append((order, [record[f] for f in history.FIELDS]))
    want = []
    for entity, seen in sightings.items():
        state, at_time = [None] * len(history.FIELDS), {}
        for order, values in sorted(seen, key=lambda x: x[0]):
            state = [old if new is None else new for old, new in zip(state, values)]
            at_time[order[0]] = state
        runs = []
        for time, state in at_time.items():
            if not runs or runs[-1][1] != state:
                runs.append((time, state))
        ends = [time for time, _ in runs[1:]] + [None]
        want += [(entity, _norm(time), _norm(end), *state) for (time, state), end in zip(runs, ends)]
    assert_same_rows(rows_of(history.listing_history(spark, data_dir)), want, "history")


def label(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text or "").lower()).strip()


def test_consolidated_listings(spark, data_dir):
    latest = {}
    for row in table_rows(data_dir, "chunk_deliveries"):
        if row["chunk_id"] not in latest or latest[row["chunk_id"]]["arrived_at"] < row["arrived_at"]:
            latest[row["chunk_id"]] = row
    records = [h for _, row in sorted(latest.items()) for h in row["hospital"] or [] if h and h["id"] is not None]
    parent = {h["id"]: h["id"] for h in records}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owners = {}
    for h in records:
        hubs = [("b", (h["booking_business_id"] or "").strip(" "))]
        hubs += [("t", re.sub("[^0-9]", "", h[f] or "")) for f in ("phone", "virtual_phone")]
        hubs += [("n", (label(h["name"]), label(h["road_address"])))] if label(h["name"]) and label(h["road_address"]) else []
        for hub in hubs:
            if hub[1]:
                a, b = sorted((top(h["id"]), top(owners.setdefault(hub, h["id"]))))
                parent[b] = a
    groups = defaultdict(list)
    for h in records:
        groups[top(h["id"])].append(h)
    want = []
    for first, own in groups.items():
        ids = tuple(sorted({h["id"] for h in own}))
        values = [next((h[f] for h in own if h[f] is not None), None) for f in linked.MASTER_FIELDS]
        want.append((first, len(ids), ids, *values))
    assert_same_rows(rows_of(linked.consolidate_duplicate_listings(spark, data_dir)), want, "master records")
