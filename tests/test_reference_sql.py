"""Jobs over envelopes and exports against their reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

import os

import duckdb
import pytest

from sightline.plans import chunk_reports as C
from sightline.plans import chunks as K
from sightline.plans import pages as P
from sightline.plans import exports as X
from sightline.plans import linked as N
from sightline.plans import listing as L
from sightline.plans import listing_reports as R

from compare import assert_same_rows, rows_of

CASES = [
    ("listing_features", L.listing_features, L.LISTING_FEATURES_SQL),
    ("chunk_inventory", C.chunk_inventory, C.CHUNK_INVENTORY_SQL),
    ("flatten_root_counters", C.flatten_root_counters, C.FLATTEN_ROOT_COUNTERS_SQL),
    ("root_listing_key_audit", C.root_listing_key_audit, C.ROOT_LISTING_KEY_AUDIT_SQL),
    ("field_coverage", C.field_coverage, C.FIELD_COVERAGE_SQL),
    ("chunk_redelivery_audit", C.chunk_redelivery_audit, C.CHUNK_REDELIVERY_AUDIT_SQL),
    ("blog_exposed_listings", C.blog_exposed_listings, C.BLOG_EXPOSED_LISTINGS_SQL),
    ("payment_method_counts", C.payment_method_counts, C.PAYMENT_METHOD_COUNTS_SQL),
    ("convenience_counts", C.convenience_counts, C.CONVENIENCE_COUNTS_SQL),
    ("homepage_type_counts", C.homepage_type_counts, C.HOMEPAGE_TYPE_COUNTS_SQL),
    ("dead_homepage_urls", C.dead_homepage_urls, C.DEAD_HOMEPAGE_URLS_SQL),
    ("top_keywords", C.top_keywords, C.TOP_KEYWORDS_SQL),
    ("top_keywords_per_category", C.top_keywords_per_category, C.TOP_KEYWORDS_PER_CATEGORY_SQL),
    ("shared_contact_numbers", C.shared_contact_numbers, C.SHARED_CONTACT_NUMBERS_SQL),
    ("category_code_pairs", C.category_code_pairs, C.CATEGORY_CODE_PAIRS_SQL),
    ("keyword_pairs", C.keyword_pairs, C.KEYWORD_PAIRS_SQL),
    ("listings_per_city", C.listings_per_city, C.LISTINGS_PER_CITY_SQL),
    ("approx_top_keywords", C.approx_top_keywords, C.APPROX_TOP_KEYWORDS_SQL),
    ("category_code_conflicts", C.category_code_conflicts, C.CATEGORY_CODE_CONFLICTS_SQL),
    ("category_review_summary", R.category_review_summary, R.CATEGORY_REVIEW_SUMMARY_SQL),
    ("zero_pay_share_by_category", R.zero_pay_share_by_category, R.ZERO_PAY_SHARE_BY_CATEGORY_SQL),
    ("mobile_phone_share_by_category", R.mobile_phone_share_by_category, R.MOBILE_PHONE_SHARE_BY_CATEGORY_SQL),
    ("booking_and_chat_share_by_category", R.booking_and_chat_share_by_category, R.BOOKING_AND_CHAT_SHARE_BY_CATEGORY_SQL),
    ("photo_review_ratio_by_category", R.photo_review_ratio_by_category, R.PHOTO_REVIEW_RATIO_BY_CATEGORY_SQL),
    ("description_length_by_category", R.description_length_by_category, R.DESCRIPTION_LENGTH_BY_CATEGORY_SQL),
    ("images_count_histogram", R.images_count_histogram, R.IMAGES_COUNT_HISTOGRAM_SQL),
    ("root_counter_rollup", R.root_counter_rollup, R.ROOT_COUNTER_ROLLUP_SQL),
    ("merge_listing_exports", X.merge_listing_exports, X.MERGE_LISTING_EXPORTS_SQL),
    ("convert_exports_parquet", X.convert_exports_parquet, X.CONVERT_EXPORTS_PARQUET_SQL),
    ("page_parse_quarantine", P.page_parse_quarantine, P.PAGE_PARSE_QUARANTINE_SQL),
    ("repeated_page_keys", P.repeated_page_keys, P.REPEATED_PAGE_KEYS_SQL),
    ("entity_sighting_counts", P.entity_sighting_counts, P.ENTITY_SIGHTING_COUNTS_SQL),
    ("entity_key_variants", P.entity_key_variants, P.ENTITY_KEY_VARIANTS_SQL),
    ("page_key_types", P.page_key_types, P.PAGE_KEY_TYPES_SQL),
    ("assign_page_chunks", K.assign_page_chunks, K.ASSIGN_PAGE_CHUNKS_SQL),
    ("export_id_versions", X.export_id_versions, X.EXPORT_ID_VERSIONS_SQL),
    ("normalized_name_duplicates", N.normalized_name_duplicates, N.NORMALIZED_NAME_DUPLICATES_SQL),
]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("listing_chunks", "listing_exports", "place_pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, query, sql):
    from compare import _norm

    df = query(spark, data_dir)
    cols, want = duckdb_rows(data_dir, sql)
    assert df.columns == cols, name
    assert_same_rows(rows_of(df), [tuple(_norm(v) for v in r) for r in want], name)
