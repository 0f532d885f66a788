"""Keep the profile table current as page dumps land.

The merge state is kept as ``{order, value}`` per entity and field (see
``operators.profiles.field_firsts``): merging a batch into it is another ``min``, so a
field that is still NULL takes the batch's first value and a filled field never changes
(earlier pages win).

The state is kept in buckets (see ``streaming.buckets``), of which a batch rewrites those that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.operators.profiles import (
    PROFILE_MERGE_FIELDS,
    build_profiles,
    combine_firsts,
    field_firsts,
    listing_sightings,
    page_entities_ordered,
    panorama_coordinates,
    panorama_firsts,
    unwrap_firsts,
)
from sightline.streaming.buckets import BUCKETS, current_buckets, upsert_buckets
from sightline.streaming.common import MAX_FILES, page_stream, run_available

def upsert_profile_stream(
    spark: SparkSession,
    src: str,
    out: str,
    checkpoint: str,
    max_files: int | None = MAX_FILES,
    buckets: int = BUCKETS,
    every: str | None = None,
):
    """Merge every landed dump into the entity and panorama state under ``out``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both merges read these, so what is kept is the parsed entities that they use, not the pages.
        listing_or_panorama = F.col("entity_key").contains(S.HOSPITAL_TYPE) | F.col("entity_key").startswith(S.PANORAMA_PREFIX)
        entities = page_entities_ordered(batch).filter(listing_or_panorama).drop("key_pos").cache()
        try:
            new_ents = field_firsts(listing_sightings(entities), "entity_id", PROFILE_MERGE_FIELDS)
            merge = lambda a, b: combine_firsts(a, b, "entity_id", PROFILE_MERGE_FIELDS)
            upsert_buckets(spark, f"{out}/entities", new_ents, "entity_id", merge, batch_id, buckets)
            new_panos = panorama_firsts(entities)
            merge_panos = lambda a, b: combine_firsts(a, b, "entity_key", ["payload"])
            upsert_buckets(spark, f"{out}/panoramas", new_panos, "entity_key", merge_panos, batch_id, buckets)
        finally:
            entities.unpersist()

    return run_available(page_stream(spark, src, max_files), handle, checkpoint, every=every)


def read_profiles(spark: SparkSession, out: str) -> DataFrame:
    """The profile table from the current state."""
    merged = unwrap_firsts(current_buckets(spark, f"{out}/entities"), "entity_id", PROFILE_MERGE_FIELDS)
    panos = current_buckets(spark, f"{out}/panoramas")
    return build_profiles(merged, panorama_coordinates(panos))
