"""Chunked export of raw pages: numbering, envelope packing, and listing features per chunk.

Pages are numbered in (dump_file, page_pos) order and cut into chunks of 1,000 consecutive
page rows. The ordinals are computed on the narrow table of page keys and their copy
counts. The listing and root entities are unpivoted and parsed once (staged), folded to
one record per page key (copies of a page row are equal, and a partial aggregate collapses
them on the map side), and each copy of a record then gets its own ordinal and chunk.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.operators.listing import join_root_counters
from sightline.operators.ordinal import chunk_of, ordinal_starts
from sightline.operators.pages import quarantine, unpivot_entities
from sightline.operators.records import hospital_columns, hospital_payload, root_member
from sightline.sources import read_spread, stage, write_csv_append, write_json_partitioned, write_parquet

PAGE_KEY = ["dump_file", "page_pos"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "place_pages")


def page_copy_counts(pages: DataFrame) -> DataFrame:
    """One row per page key with ``copies``, the number of page rows that share it."""
    return pages.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))


def expand_copies(keyed: DataFrame, size: int) -> DataFrame:
    """One row per page row: each copy of a key gets its own ``page_ord`` and ``chunk_id``."""
    copy = F.explode(F.sequence(F.lit(0).cast("bigint"), (F.col("copies") - 1).cast("bigint"))).alias("_copy")
    rows = keyed.select("*", copy).withColumn("page_ord", F.col("start") + F.col("_copy"))
    return rows.withColumn("chunk_id", chunk_of(F.col("page_ord"), size)).drop("_copy", "start", "copies")


def assign_chunks(pages: DataFrame, size: int = S.CHUNK_SIZE) -> DataFrame:
    """``dump_file``, ``page_pos``, ``page_ord`` (dense, 0-based) and ``chunk_id`` for every page row."""
    starts = ordinal_starts(page_copy_counts(pages), PAGE_KEY, "copies")
    return expand_copies(starts, size).select(*PAGE_KEY, "page_ord", "chunk_id")


def assign_page_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page row numbered in (dump_file, page_pos) order and assigned to a chunk of 1,000."""
    return assign_chunks(_pages(spark, data_dir))


def chunk_entities(pages: DataFrame) -> DataFrame:
    """Listing and root entities of every valid page row, parsed once and staged.

    Output: dump_file, page_pos, key_pos, entity_key, payload. Other entities (reviews and
    the like) are dropped here, so the staged table is much smaller than the pages.
    """
    ents = unpivot_entities(pages, PAGE_KEY)
    wanted = F.col("entity_key").startswith(S.HOSPITAL_PREFIX) | (F.col("entity_key") == S.ROOT_KEY)
    return stage(ents.filter(wanted))


def _hospital_per_key(entities: DataFrame) -> DataFrame:
    """One typed record per (page key, key position) with the number of page copies holding it.

    Copies of a page row are equal, so a partial aggregate on the map side folds them into
    one record before the shuffle, however many copies a page has.
    """
    h = entities.filter(F.col("entity_key").startswith(S.HOSPITAL_PREFIX))
    parsed = h.select(*PAGE_KEY, "key_pos", "entity_key", hospital_payload(F.col("payload")).alias("_p"))
    rec = parsed.select(*PAGE_KEY, "key_pos", "entity_key", F.struct(*hospital_columns(F.col("_p"))).alias("record"))
    return rec.groupBy(*PAGE_KEY, "key_pos").agg(
        F.count(F.lit(1)).alias("copies"), F.first("entity_key").alias("entity_key"), F.first("record").alias("record")
    )


def _root_per_key(entities: DataFrame) -> DataFrame:
    """One root record ``hospital`` per page key whose ROOT_QUERY has the member, with its copies."""
    r = entities.filter(F.col("entity_key") == S.ROOT_KEY)
    present, h = root_member(F.col("payload"))
    rows = r.filter(present).select(*PAGE_KEY, h.alias("hospital"))
    return rows.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("copies"), F.first("hospital").alias("hospital"))


def _with_chunks(per_key: DataFrame, starts: DataFrame, size: int) -> DataFrame:
    """Give each copy of each record its page ordinal and chunk."""
    return expand_copies(per_key.join(starts.select(*PAGE_KEY, "start"), PAGE_KEY), size)


class ChunkedPages(NamedTuple):
    """Pages cut into chunks: page ordinals, and listing and root records with their chunk.

    ``pages``: one row per page row (dump_file, page_pos, page_ord, chunk_id).
    ``hospital``: one row per listing record copy (..., key_pos, entity_key, record).
    ``root``: one row per root record copy (..., hospital).
    """

    pages: DataFrame
    hospital: DataFrame
    root: DataFrame


def chunk_pages(pages: DataFrame, size: int = S.CHUNK_SIZE) -> ChunkedPages:
    """Number the page rows, cut them into chunks of ``size`` and attach each record to its chunk."""
    starts = ordinal_starts(page_copy_counts(pages), PAGE_KEY, "copies")
    entities = chunk_entities(pages)
    return ChunkedPages(
        expand_copies(starts, size),
        _with_chunks(_hospital_per_key(entities), starts, size),
        _with_chunks(_root_per_key(entities), starts, size),
    )


def _chunk_hospital_rows(chunked: ChunkedPages) -> DataFrame:
    return chunked.hospital.select("chunk_id", "record.*")


def _chunk_root_rows(chunked: ChunkedPages) -> DataFrame:
    return chunked.root.select(
        "chunk_id",
        F.col("hospital.base.__ref").alias("base_ref"),
        F.col("hospital.fsasReviews.total").alias("fsas_reviews_total"),
        F.col("hospital.kinQna.answerCount").alias("kin_qna_answer_count"),
    )


def features_from_pages(pages: DataFrame, size: int = S.CHUNK_SIZE) -> DataFrame:
    """The 41-column listing table from raw pages, each record joined with the roots of its chunk."""
    chunked = chunk_pages(pages, size)
    out = join_root_counters(_chunk_hospital_rows(chunked), _chunk_root_rows(chunked), ["chunk_id"])
    return out.drop("chunk_id")


def listing_features_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalisation then listing features straight from raw pages, with no envelope files."""
    return features_from_pages(_pages(spark, data_dir))


def _empty(element_type) -> Column:
    return F.array_repeat(F.lit(None).cast(element_type), 0)


def pack_envelopes(pages: DataFrame, size: int = S.CHUNK_SIZE) -> DataFrame:
    """One envelope per chunk: ``chunk_id``, ``n_pages``, ``root`` and ``hospital`` arrays in page order.

    A chunk holds at most ``size`` page rows, so each group collected here is bounded.
    """
    chunked = chunk_pages(pages, size)
    n_pages = chunked.pages.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("n_pages"))
    hosp = chunked.hospital.groupBy("chunk_id").agg(
        F.sort_array(F.collect_list(F.struct("page_ord", "key_pos", "record"))).alias("_h")
    )
    root = chunked.root.groupBy("chunk_id").agg(F.sort_array(F.collect_list(F.struct("page_ord", "hospital"))).alias("_r"))
    env = n_pages.join(hosp, "chunk_id", "left").join(root, "chunk_id", "left")
    return env.select(
        "chunk_id",
        "n_pages",
        F.coalesce(F.transform("_r", lambda x: F.struct(x["hospital"].alias("hospital"))), _empty(S.ROOT_RECORD)).alias("root"),
        F.coalesce(F.transform("_h", lambda x: x["record"]), _empty(S.HOSPITAL_RECORD)).alias("hospital"),
    )


def envelope_summary(envelopes: DataFrame) -> DataFrame:
    """Per chunk: page, listing and root counts with the listed ids and root links."""
    return envelopes.select(
        "chunk_id",
        F.col("n_pages").cast("bigint"),
        F.coalesce(F.array_size("hospital"), F.lit(0)).cast("bigint").alias("n_hospital"),
        F.coalesce(F.array_size("root"), F.lit(0)).cast("bigint").alias("n_root"),
        F.coalesce(F.transform("hospital", lambda h: h["id"]), F.array().cast("array<string>")).alias("hospital_ids"),
        F.coalesce(F.transform("root", lambda r: r["hospital"]["base"]["__ref"]), F.array().cast("array<string>")).alias(
            "root_refs"
        ),
    )


def pack_chunk_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages grouped into numbered chunks of 1,000, each chunk's records packed into one envelope."""
    return envelope_summary(pack_envelopes(_pages(spark, data_dir)))


def write_envelopes(envelopes: DataFrame, path: str) -> None:
    """One JSON envelope ``{root, hospital}`` per chunk under ``chunk_id=<n>`` folders; NULL fields kept."""
    write_json_partitioned(envelopes.select("chunk_id", "root", "hospital"), path, "chunk_id")


def run_normalize_pages(spark: SparkSession, pages: DataFrame, out: str, size: int = S.CHUNK_SIZE) -> None:
    """Normalise raw pages: quarantine what does not parse, write records as JSON chunk files.

    ``out/quarantine`` gets the bad pages (Parquet); ``out/hospital`` and ``out/root`` get one
    JSON-lines file set per ``chunk_id=<n>`` folder, NULL fields kept, non-ASCII unescaped.
    Fails if ``out`` holds an earlier run's output.
    """
    write_parquet(quarantine(pages), f"{out}/quarantine")
    chunked = chunk_pages(pages, size)
    hosp = chunked.hospital.select("chunk_id", "dump_file", "page_pos", "entity_key", "record.*")
    write_json_partitioned(hosp, f"{out}/hospital", "chunk_id")
    write_json_partitioned(_chunk_root_rows(chunked), f"{out}/root", "chunk_id")


def run_listing_features_from_pages(spark: SparkSession, pages: DataFrame, out: str, quarantine_out: str) -> None:
    """Quarantine bad pages and append the listing table built straight from pages as CSV."""
    write_parquet(quarantine(pages), quarantine_out, mode="append")
    write_csv_append(features_from_pages(pages), out)


# Reference SQL (DuckDB dialect), used by the tests as an oracle.
ASSIGN_PAGE_CHUNKS_SQL = """
SELECT dump_file, page_pos, page_ord, page_ord // 1000 + 1 AS chunk_id
FROM (SELECT dump_file, page_pos, row_number() OVER (ORDER BY dump_file, page_pos) - 1 AS page_ord FROM place_pages)
"""
