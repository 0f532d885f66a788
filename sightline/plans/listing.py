"""Listing table jobs: envelopes to the 41-column listing table, and its merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline import schemas as S
from sightline.operators.listing import listing_features_from_envelopes
from sightline.sources import read_envelope_files, read_spread, write_csv_append


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41-column listing table from every envelope row of ``listing_chunks``.

    Each envelope's listings are joined with that envelope's root counters inside the row,
    so the whole job is one map-only stage over the envelopes.
    """
    chunks = read_spread(spark, data_dir, "listing_chunks").select("root", "hospital")
    return listing_features_from_envelopes(chunks)


def merged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged listing table: distinct rows of the listing table."""
    return listing_features(spark, data_dir).dropDuplicates()


def run_listing_features(
    spark: SparkSession, envelope_path: str, out_path: str, whole_files: bool = False, files: int | None = None
) -> None:
    """Read envelope JSON files with the declared schema and append the listing table as CSV.

    ``files=1`` appends exactly one CSV part per run.
    """
    chunks = read_envelope_files(spark, envelope_path, whole_files)
    write_csv_append(listing_features_from_envelopes(chunks).select(*S.LISTING_NAMES), out_path, files)


# Reference SQL (DuckDB dialect) for the listing table, used by the tests as an oracle.
# Each envelope row is numbered so that the root join stays inside its own envelope.
LISTING_FEATURES_SQL = r"""
WITH env AS (
    SELECT row_number() OVER () AS env_id, root, hospital FROM listing_chunks
), hs AS (
    SELECT env_id, unnest(hospital) AS h FROM env
), rs AS (
    SELECT env_id,
           nullif(regexp_extract(x.hospital.base.__ref, 'HospitalBase:([A-Za-z0-9_]+)', 1), '') AS rid,
           x.hospital.fsasReviews.total AS fsas,
           x.hospital.kinQna.answerCount AS kin
    FROM (SELECT env_id, unnest(root) AS x FROM env)
), t AS (
    SELECT hs.h, rs.fsas, rs.kin,
           regexp_replace(hs.h.description, '[\n\r*,]', '', 'g') AS descr,
           hs.h.homepages."repr" AS rep,
           hs.h.homepages.etc AS etc
    FROM hs LEFT JOIN rs ON hs.env_id = rs.env_id AND hs.h.id = rs.rid
)
SELECT
    h.id AS id, h.name AS name, h.category AS category, h.category_code AS category_code,
    coalesce(array_to_string(h.category_code_list, ','), '') AS category_code_list,
    h.category_count AS category_count,
    descr AS description,
    h.road_address AS road_address,
    regexp_replace(h.road, '[\n\r*,]', '', 'g') AS road,
    h.rcode AS rcode, h.virtual_phone AS virtual_phone, h.phone AS phone,
    coalesce(array_to_string(h.payment_info, ','), '') AS payment_info,
    coalesce(array_to_string(h.conveniences, ','), '') AS conveniences,
    replace(h.review_setting.keyword, '"', '') AS review_keyword,
    h.booking_business_id AS booking_business_id, h.booking_display_name AS booking_display_name,
    h.visitor_reviews_score AS visitor_reviews_score,
    h.visitor_reviews_total AS visitor_reviews_total,
    h.visitor_reviews_text_review_total AS visitor_reviews_text_review_total,
    rep.url AS is_rep,
    h.booking_url AS booking_url, h.talktalk_url AS talktalk_url,
    h.coordinate.x AS lon, h.coordinate.y AS lat,
    CAST(length(descr) AS INTEGER) AS description_length,
    CAST(len(h.images) AS INTEGER) AS images_count,
    CAST(h.visitor_reviews_total - h.visitor_reviews_text_review_total AS DOUBLE)
        / nullif(h.visitor_reviews_total, 0) AS photo_review_ratio,
    CASE WHEN etc IS NULL THEN '' ELSE coalesce(array_to_string(list_prepend(rep.url, list_transform(etc, lambda e: e.url)), ','), '') END AS homepages_url,
    CASE WHEN etc IS NULL THEN '' ELSE coalesce(array_to_string(list_prepend(rep.type, list_transform(etc, lambda e: e.type)), ','), '') END AS homepages_type,
    CAST(CASE WHEN rep."order" IS NULL THEN 0 ELSE len(etc) + 1 END AS INTEGER) AS homepages_order,
    starts_with(h.phone, '010') AS is_smart_phone,
    CASE WHEN h.payment_info IS NULL THEN NULL
         WHEN list_contains(h.payment_info, '제로페이') THEN TRUE
         WHEN len(list_filter(h.payment_info, lambda x: x IS NULL)) > 0 THEN NULL
         ELSE FALSE END AS is_zero_pay,
    CASE WHEN etc IS NULL THEN '' ELSE coalesce(array_to_string(list_prepend(CAST(rep.isDeadUrl AS VARCHAR), list_transform(etc, lambda e: CAST(e.isDeadUrl AS VARCHAR))), ','), '') END AS isDeadUrl,
    h.keywords[1] AS keywords_1, h.keywords[2] AS keywords_2, h.keywords[3] AS keywords_3,
    h.keywords[4] AS keywords_4, h.keywords[5] AS keywords_5,
    fsas AS fsas_reviews_count, kin AS kin_qna_count
FROM t
"""

# The merged listing table: distinct rows of the listing table.
MERGED_LISTINGS_SQL = f"SELECT DISTINCT * FROM ({LISTING_FEATURES_SQL})"
