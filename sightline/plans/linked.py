"""Listings linked through shared contacts or near-identical names and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import digits_only
from sightline.functions.unicode import normalize_label
from sightline.operators.envelopes import hospital_elements
from sightline.operators.graph import connected_components
from sightline.sources import read_spread, stage


def _elements(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    e = hospital_elements(read_spread(spark, data_dir, "listing_chunks"), fields=["id", *fields])
    return e.filter(F.col("id").isNotNull())


def listing_clusters_shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings linked, directly or through others, by a booking business id or virtual phone number."""
    e = _elements(spark, data_dir, ["booking_business_id", "virtual_phone"])
    booking = F.trim(F.col("booking_business_id"))
    phone = digits_only(F.col("virtual_phone"))
    hubs = F.array(
        F.when(booking != "", F.concat(F.lit("b:"), booking)),
        F.when(phone != "", F.concat(F.lit("v:"), phone)),
    )
    edges = e.select(F.col("id").alias("node"), F.explode(hubs).alias("hub")).filter(F.col("hub").isNotNull())
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, "label").filter(F.col("cluster_size") >= 2)
    return out.select(F.col("node").alias("id"), F.col("label").alias("cluster_id"), "cluster_size")


def normalized_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different listings whose name and road address agree after Unicode, case and space normalisation."""
    e = _elements(spark, data_dir, ["name", "road_address"])
    pairs = e.select("id", "name", "road_address").distinct()
    normed = pairs.select(
        "id", normalize_label(F.col("name")).alias("norm_name"), normalize_label(F.col("road_address")).alias("norm_address")
    )
    normed = normed.filter(
        F.col("norm_name").isNotNull() & (F.col("norm_name") != "")
        & F.col("norm_address").isNotNull() & (F.col("norm_address") != "")
    ).distinct()
    groups = normed.groupBy("norm_name", "norm_address").agg(
        F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids")
    )
    return groups.filter(F.col("n_ids") >= 2)


MASTER_FIELDS = ["name", "category", "road_address", "phone", "virtual_phone", "booking_business_id", "description"]


def latest_elements(deliveries: DataFrame) -> DataFrame:
    """Listing records of each chunk's latest delivery, with their place ``ord`` (chunk, position).

    Only chunk ids and arrival times are compared. A delivery stored twice gives its records twice.
    """
    latest = deliveries.groupBy("chunk_id").agg(F.max("arrived_at").alias("arrived_at"))
    rows = deliveries.join(latest, ["chunk_id", "arrived_at"], "left_semi")
    placed = rows.select("chunk_id", F.posexplode("hospital").alias("pos", "h")).filter(F.col("h.id").isNotNull())
    return placed.select("h.id", F.struct("chunk_id", "pos").alias("ord"), *[F.col("h")[f].alias(f) for f in MASTER_FIELDS])


def consolidate(elements: DataFrame) -> DataFrame:
    """One master record per group of listings that share a booking account, a number, or name and address.

    Each field is the group's first non-NULL value by ``ord``.
    """
    elements = stage(elements)
    booking = F.trim("booking_business_id")
    phones = [digits_only(F.col(f)) for f in ("phone", "virtual_phone")]
    name, address = normalize_label(F.col("name")), normalize_label(F.col("road_address"))
    hubs = F.array(
        F.when(booking != "", F.concat(F.lit("b:"), booking)),
        *[F.when(digits != "", F.concat(F.lit("t:"), digits)) for digits in phones],
        F.when((name != "") & (address != ""), F.concat(F.lit("n:"), name, F.lit("\n"), address)),
    )
    edges = elements.select(F.col("id").alias("node"), F.explode(F.array_compact(hubs)).alias("hub"))
    labels = connected_components(edges).select(F.col("node").alias("id"), "label")
    # Records fold to one row per listing before they meet their group.
    seen = [F.min(F.when(F.col(f).isNotNull(), F.struct("ord", F.col(f).alias("v")))).alias(f) for f in MASTER_FIELDS]
    per_id = elements.groupBy("id").agg(*seen).join(labels, "id", "left")
    merged = per_id.groupBy(F.coalesce("label", "id").alias("business_id")).agg(
        F.count("*").alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"), *[F.min(f).alias(f) for f in MASTER_FIELDS]
    )
    return merged.select("business_id", "n_ids", "ids", *[F.col(f)["v"].alias(f) for f in MASTER_FIELDS])


def consolidate_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per business from listings registered under several ids, corrected deliveries applied."""
    return consolidate(latest_elements(read_spread(spark, data_dir, "chunk_deliveries")))


# Reference SQL (DuckDB dialect), used by the tests as an oracle.
NORMALIZED_NAME_DUPLICATES_SQL = r"""
WITH e AS (SELECT unnest(hospital) AS h FROM listing_chunks),
n AS (
    SELECT DISTINCT h.id AS id,
           trim(regexp_replace(lower(nfc_normalize(h.name)), '[\s\p{Z}]+', ' ', 'g')) AS norm_name,
           trim(regexp_replace(lower(nfc_normalize(h.road_address)), '[\s\p{Z}]+', ' ', 'g')) AS norm_address
    FROM e WHERE h.id IS NOT NULL AND h.name IS NOT NULL AND h.road_address IS NOT NULL
)
SELECT norm_name, norm_address, count(*) AS n_ids, list_sort(list(id)) AS ids
FROM n WHERE norm_name <> '' AND norm_address <> ''
GROUP BY norm_name, norm_address HAVING count(*) >= 2
"""
