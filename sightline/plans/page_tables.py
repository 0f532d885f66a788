"""Tables read off the pages: reviews, panoramas, links, complete sightings, and listings still to fetch.

Pages are parsed once. Where several pages carry one key, the first page in
(dump_file, page_pos) order supplies the whole row; that is a ``min`` per key, so a key
carried by very many pages is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions import key_id, parse_coordinate, ref_id
from sightline.operators.links import links_of
from sightline.operators.pages import JSON_OPTIONS, json_entries, unpivot_entities, valid_pages, with_parsed
from sightline.operators.records import PAGE_ID, hospital_records, root_member
from sightline.operators.typed_json import parse_typed
from sightline.sources import read_spread

REVIEW_PREFIX = "VisitorReview:"


def after_prefix(key: Column, prefix: str) -> Column:
    """The rest of a key that starts with ``prefix``, unchanged."""
    return F.substring(key, F.lit(len(prefix) + 1), F.length(key))


def linked_listing(entries: Column) -> Column:
    """The id of the listing that a page's root points at; NULL without one."""
    root = F.get(F.filter(entries, lambda e: e["entity_key"] == S.ROOT_KEY), F.lit(0))["payload"]
    _, member = root_member(root)
    return F.nullif(ref_id(member["base"]["__ref"], S.HOSPITAL_TYPE), F.lit(""))


def reviews_of(pages: DataFrame) -> DataFrame:
    """One row per visitor review: the listing of its page, its rating and text, and when it was fetched.

    A rating that is not a whole number and a text that is not a string are NULL.
    """
    entries = json_entries(valid_pages(pages), [*PAGE_ID, "fetched_at"])
    is_review = lambda e: e["entity_key"].startswith(REVIEW_PREFIX) & e["payload"].startswith("{")
    linked = entries.withColumn("listing_id", linked_listing(F.col("entries")))
    held = linked.select(*PAGE_ID, "fetched_at", "listing_id", F.explode(F.filter("entries", is_review)).alias("e"))
    parsed = held.select(
        after_prefix(F.col("e.entity_key"), REVIEW_PREFIX).alias("review_id"), F.struct(*PAGE_ID).alias("at"), "listing_id",
        F.from_json("e.payload", "rating variant, body variant", JSON_OPTIONS).alias("p"), "fetched_at",
    )
    typed = lambda name, json_type, sql_type: F.when(
        F.schema_of_variant(F.col("p")[name]) == json_type, F.try_variant_get(F.col("p")[name], "$", sql_type)
    ).alias(name)
    row = F.struct("listing_id", typed("rating", "BIGINT", "bigint"), typed("body", "STRING", "string"), "fetched_at")
    return parsed.groupBy("review_id").agg(F.min_by(row, "at").alias("row")).select("review_id", "row.*")


def visitor_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor reviews of all pages, linked to their listings."""
    return reviews_of(read_spread(spark, data_dir, "place_pages"))


def panoramas_of(pages: DataFrame) -> DataFrame:
    """One row per street panorama: its coordinate and page, from the first page that provides it."""
    entities = unpivot_entities(pages, PAGE_ID)
    provided = entities.filter(F.col("entity_key").startswith(S.PANORAMA_PREFIX) & F.col("payload").isNotNull())
    first = provided.groupBy("entity_key").agg(F.min(F.struct(*PAGE_ID, "payload")).alias("first"))
    located = first.select("entity_key", "first.*", parse_typed(F.col("first.payload"), S.PANORAMA_PAYLOAD).alias("p"))
    return located.select(
        after_prefix(F.col("entity_key"), S.PANORAMA_PREFIX).alias("panorama_id"),
        parse_coordinate(F.col("p.lon")).alias("lon"),
        parse_coordinate(F.col("p.lat")).alias("lat"),
        *PAGE_ID,
    )


def panorama_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup table of street panoramas, linked to or not."""
    return panoramas_of(read_spread(spark, data_dir, "place_pages"))


def missing_listings(pages: DataFrame) -> DataFrame:
    """Listings that a crawler asked for or a page links to, but that no page carries.

    Every page gives what it asks for, links to and carries; pages delivered twice count once.
    """
    entries = json_entries(with_parsed(pages), [*PAGE_ID, "fetched_at", "target_id"])
    carries = lambda e: e["entity_key"].startswith(S.HOSPITAL_PREFIX) & e["payload"].startswith("{")
    mention = lambda listing_id, kind: F.struct(listing_id.alias("listing_id"), F.lit(kind).alias("kind"))
    carried = F.transform(F.filter("entries", carries), lambda e: mention(key_id(e["entity_key"]), "carried"))
    wanted = F.array(mention(F.trim("target_id"), "request"), mention(linked_listing(F.col("entries")), "link"))
    mentions = entries.select(
        *PAGE_ID, "fetched_at", F.explode(F.concat(wanted, F.coalesce(carried, F.slice(wanted, 1, 0)))).alias("m")
    ).filter(F.col("m.listing_id") != "")
    # What is carried needs no page, so a listing on very many pages is one row here.
    of_page = lambda name: F.when(F.col("m.kind") != "carried", F.col(name)).alias(name)
    once = mentions.select("m.*", *map(of_page, [*PAGE_ID, "fetched_at"])).distinct()
    requested = F.col("kind") == "request"
    return (
        once.groupBy("listing_id")
        .agg(
            F.count_if(requested).alias("n_requests"),
            F.count_if(F.col("kind") == "link").alias("n_links"),
            F.max(F.when(requested, F.col("fetched_at"))).alias("last_requested"),
            F.bool_or(F.col("kind") == "carried").alias("carried"),
        )
        .filter(~F.col("carried"))
        .drop("carried")
    )


def recrawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings that the crawler must fetch again."""
    return missing_listings(read_spread(spark, data_dir, "place_pages"))


def entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link between entities of the pages, at any depth, and whether its target was delivered."""
    return links_of(read_spread(spark, data_dir, "place_pages"))


def complete_sightings(pages: DataFrame) -> DataFrame:
    """Per listing, its first sighting that states name, category, road address and position by itself.

    All columns come from that one sighting. A listing on very many pages is reduced to one row
    per task before the shuffle.
    """
    stated = ["name", "category", "road_address"]
    others = ["phone", "virtual_phone", "description"]
    seen = hospital_records(pages, with_key_pos=True, fields=[*stated, *others, "coordinate"])
    complete = F.col("coordinate.x").isNotNull() & F.col("coordinate.y").isNotNull()
    for field in stated:
        complete &= F.col(field).rlike(r"(?U)\S")
    row = F.struct(
        *PAGE_ID, *stated, F.col("coordinate.x").alias("lon"), F.col("coordinate.y").alias("lat"), *others
    )
    first = seen.filter(complete).groupBy(key_id(F.col("entity_key")).alias("entity_id")).agg(
        F.min_by(row, F.struct(*PAGE_ID, "key_pos")).alias("first")
    )
    return first.select("entity_id", "first.*")


def first_complete_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A record per listing that never mixes pages: its first complete sighting."""
    return complete_sightings(read_spread(spark, data_dir, "place_pages"))
