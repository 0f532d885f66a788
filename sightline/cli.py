"""Command line: run a job or a report and write its result.

    spark-submit sightline/cli.py report top_keywords --data /data/listings --out /out/top
    python -m sightline listing-features --envelopes /landing/chunks --out /out/listing_csv

The session comes from the environment (``spark-submit`` settings, or local mode).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans import (
    category_model,
    chunk_reports,
    chunks,
    exports,
    history,
    linked,
    listing,
    listing_reports,
    page_tables,
    pages,
    places,
    profiles,
    publish,
    review_drivers,
    search,
    unified,
)
from sightline.sources import read_csv_parts, read_page_dumps, read_page_lines
from sightline.sources.files import CSV_WRITE

# Reports and tables that take the folder of stored tables, by name.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "listing_features": listing.listing_features,
    "listing_features_from_pages": chunks.listing_features_from_pages,
    "normalize_hospital_records": pages.normalize_hospital_records,
    "normalize_root_records": pages.normalize_root_records,
    "page_entities": pages.page_entities,
    "page_key_types": pages.page_key_types,
    "page_parse_quarantine": pages.page_parse_quarantine,
    "repeated_page_keys": pages.repeated_page_keys,
    "entity_key_variants": pages.entity_key_variants,
    "root_query_audit": pages.root_query_audit,
    "entity_sighting_counts": pages.entity_sighting_counts,
    "approx_distinct_listings_per_dump": pages.approx_distinct_listings_per_dump,
    "leaf_type_conflicts": pages.leaf_type_conflicts,
    "review_count_anomalies": pages.review_count_anomalies,
    "coordinate_check": pages.coordinate_check,
    "payload_id_mismatch": pages.payload_id_mismatch,
    "named_entity_strings": pages.named_entity_strings,
    "listing_name_changes": pages.listing_name_changes,
    "late_pages_per_dump": pages.late_pages_per_dump,
    "contact_format_issues": pages.contact_format_issues,
    "keyword_trends_by_month": pages.keyword_trends_by_month,
    "assign_page_chunks": chunks.assign_page_chunks,
    "pack_chunk_envelopes": chunks.pack_chunk_envelopes,
    "entity_profiles": profiles.entity_profiles,
    "entity_profiles_limited": profiles.entity_profiles_limited,
    "first_entity_ids": profiles.first_entity_ids,
    "profile_field_provenance": profiles.profile_field_provenance,
    "dangling_panorama_links": profiles.dangling_panorama_links,
    "coordinate_source_disagreement": profiles.coordinate_source_disagreement,
    "chunk_inventory": chunk_reports.chunk_inventory,
    "flatten_root_counters": chunk_reports.flatten_root_counters,
    "root_listing_key_audit": chunk_reports.root_listing_key_audit,
    "field_coverage": chunk_reports.field_coverage,
    "chunk_redelivery_audit": chunk_reports.chunk_redelivery_audit,
    "blog_exposed_listings": chunk_reports.blog_exposed_listings,
    "payment_method_counts": chunk_reports.payment_method_counts,
    "convenience_counts": chunk_reports.convenience_counts,
    "homepage_type_counts": chunk_reports.homepage_type_counts,
    "dead_homepage_urls": chunk_reports.dead_homepage_urls,
    "top_keywords": chunk_reports.top_keywords,
    "top_keywords_per_category": chunk_reports.top_keywords_per_category,
    "shared_contact_numbers": chunk_reports.shared_contact_numbers,
    "category_code_pairs": chunk_reports.category_code_pairs,
    "keyword_pairs": chunk_reports.keyword_pairs,
    "listings_per_city": chunk_reports.listings_per_city,
    "approx_top_keywords": chunk_reports.approx_top_keywords,
    "category_code_conflicts": chunk_reports.category_code_conflicts,
    "category_review_summary": listing_reports.category_review_summary,
    "zero_pay_share_by_category": listing_reports.zero_pay_share_by_category,
    "mobile_phone_share_by_category": listing_reports.mobile_phone_share_by_category,
    "booking_and_chat_share_by_category": listing_reports.booking_and_chat_share_by_category,
    "photo_review_ratio_by_category": listing_reports.photo_review_ratio_by_category,
    "description_length_by_category": listing_reports.description_length_by_category,
    "images_count_histogram": listing_reports.images_count_histogram,
    "root_counter_rollup": listing_reports.root_counter_rollup,
    "approx_description_length_quantiles": listing_reports.approx_description_length_quantiles,
    "listing_clusters_shared_contacts": linked.listing_clusters_shared_contacts,
    "normalized_name_duplicates": linked.normalized_name_duplicates,
    "consolidate_duplicate_listings": linked.consolidate_duplicate_listings,
    "listing_history": history.listing_history,
    "nearest_same_category": places.nearest_same_category,
    "locate_listings": places.locate_listings,
    "listing_search_index": search.listing_search_index,
    "review_count_drivers": review_drivers.review_count_drivers,
    "entity_links": page_tables.entity_links,
    "first_complete_sightings": page_tables.first_complete_sightings,
    "panorama_locations": page_tables.panorama_locations,
    "recrawl_queue": page_tables.recrawl_queue,
    "visitor_reviews": page_tables.visitor_reviews,
    "unify_listing_tables": unified.unify_listing_tables,
    "predict_missing_category": category_model.predict_missing_category,
    "merge_listing_exports": exports.merge_listing_exports,
    "convert_exports_parquet": exports.convert_exports_parquet,
    "export_id_versions": exports.export_id_versions,
    "rerun_chunks_replace": publish.rerun_chunks_replace,
    "refresh_envelope_store": publish.refresh_envelope_store,
}


def read_pages(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Raw pages from a Parquet page table, JSON-array dumps, or JSON-lines pages."""
    if layout == "parquet":
        return spark.read.parquet(path)
    if layout == "dumps":
        return read_page_dumps(spark, path)
    if layout == "lines":
        return read_page_lines(spark, path)
    raise ValueError(f"unknown page layout {layout!r}")


def write(df: DataFrame, out: str, fmt: str, mode: str) -> None:
    """Write a result as Parquet, CSV (with header) or JSON lines."""
    w = df.write.mode(mode)
    if fmt == "csv":
        w.options(**CSV_WRITE).csv(out)
    elif fmt == "json":
        w.option("ignoreNullFields", "false").json(out)
    else:
        w.parquet(out)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sightline", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report names")
    r = sub.add_parser("report", help="run a report over a folder of stored tables and write it")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--data", required=True, help="folder holding <table>.parquet")
    r.add_argument("--out", required=True)
    r.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    r.add_argument("--mode", choices=["errorifexists", "append"], default="errorifexists")
    lf = sub.add_parser("listing-features", help="envelope JSON files to the listing table, appended as CSV")
    lf.add_argument("--envelopes", required=True)
    lf.add_argument("--out", required=True)
    lf.add_argument("--whole-files", action="store_true", help="each file is one envelope spanning lines")
    lf.add_argument("--files", type=int, default=None, help="number of CSV parts to append (1 for a single part)")
    for name, text in (("normalize", "quarantine pages and write records as JSON chunk files"),
                       ("profiles", "quarantine pages and append the profile table as CSV"),
                       ("listing-from-pages", "quarantine pages and append the listing table as CSV")):
        c = sub.add_parser(name, help=text)
        c.add_argument("--pages", required=True)
        c.add_argument("--layout", choices=["parquet", "dumps", "lines"], default="parquet")
        c.add_argument("--out", required=True)
        if name != "normalize":
            c.add_argument("--quarantine", required=True)
    m = sub.add_parser("merge-exports", help="merge appended CSV parts into one de-duplicated CSV file")
    m.add_argument("--parts", required=True)
    m.add_argument("--out", required=True)
    cv = sub.add_parser("convert-exports", help="appended CSV parts to a typed Parquet table")
    cv.add_argument("--parts", required=True)
    cv.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    spark = SparkSession.builder.appName(f"sightline {args.command}").getOrCreate()
    if args.command == "report":
        write(REPORTS[args.name](spark, args.data), args.out, args.format, args.mode)
    elif args.command == "listing-features":
        listing.run_listing_features(spark, args.envelopes, args.out, whole_files=args.whole_files, files=args.files)
    elif args.command == "normalize":
        chunks.run_normalize_pages(spark, read_pages(spark, args.pages, args.layout), args.out)
    elif args.command == "profiles":
        profiles.run_entity_profiles(spark, read_pages(spark, args.pages, args.layout), args.out, args.quarantine)
    elif args.command == "listing-from-pages":
        pages_df = read_pages(spark, args.pages, args.layout)
        chunks.run_listing_features_from_pages(spark, pages_df, args.out, args.quarantine)
    elif args.command == "merge-exports":
        exports.run_merge_exports(spark, args.parts, args.out)
    elif args.command == "convert-exports":
        parts = read_csv_parts(spark, args.parts)
        exports.run_convert_exports(spark, parts.withColumn("export_file", F.col("_metadata.file_path")), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
