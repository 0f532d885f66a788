"""The history of listings over repeated crawls.

A sighting states some fields of a listing; what it leaves out still holds from before. The
state after each fetch is therefore the last stated value of every field so far. A listing
may be on a third of all pages, so its sightings are never put into one ordered group: they
are filled forward within each hour, and only one row per listing and hour is ordered to
carry values from hour to hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sightline.functions import key_id
from sightline.operators.records import PAGE_ID, hospital_records
from sightline.sources import read_spread, stage

FIELDS = ["name", "category", "phone", "virtual_phone", "road_address"]

HOUR = ["entity_id", "hour"]


def within_hour(order: str) -> WindowSpec:
    """A listing's rows of one hour, in order."""
    return Window.partitionBy(*HOUR).orderBy(order)


def hours() -> WindowSpec:
    """A listing's hours in order."""
    return Window.partitionBy("entity_id").orderBy("hour")


def last_stated(order: str) -> list:
    """Aggregates: for each field its last non-NULL value by ``order``."""
    return [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(order))).alias(f) for f in FIELDS]


def changes(pages: DataFrame) -> DataFrame:
    """The fetch times at which a listing's state changed: ``entity_id, hour, valid_from, state``."""
    seen = hospital_records(pages, keep=[*PAGE_ID, "fetched_at"], with_key_pos=True, fields=FIELDS)
    seen = seen.select(
        key_id(F.col("entity_key")).alias("entity_id"), "fetched_at", F.struct(*PAGE_ID, "key_pos").alias("place"), *FIELDS
    )
    moments = stage(
        seen.groupBy("entity_id", "fetched_at").agg(*last_stated("place")).withColumn("hour", F.date_trunc("hour", "fetched_at"))
    )
    earlier = hours().rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy(*HOUR).agg(*last_stated("fetched_at")).select(
        *HOUR,
        F.when(F.row_number().over(hours()) > 1, F.struct(*[F.last(f, ignorenulls=True).over(earlier).alias(f) for f in FIELDS])).alias("before"),
    )
    filled = moments.select(*HOUR, "fetched_at", *[F.last(f, ignorenulls=True).over(within_hour("fetched_at")).alias(f) for f in FIELDS])
    states = filled.join(before, HOUR).select(
        *HOUR, "fetched_at", "before", F.struct(*[F.coalesce(F.col(f), F.col("before")[f]).alias(f) for f in FIELDS]).alias("state")
    )
    previous = states.withColumn("previous", F.coalesce(F.lag("state").over(within_hour("fetched_at")), "before"))
    changed = F.col("previous").isNull() | ~F.col("state").eqNullSafe(F.col("previous"))
    return previous.filter(changed).select(*HOUR, F.col("fetched_at").alias("valid_from"), "state")


def history_of(pages: DataFrame) -> DataFrame:
    """One row per listing and longest run of fetches with equal state; the last one is open-ended."""
    starts = stage(changes(pages))
    following = starts.groupBy(*HOUR).agg(F.min("valid_from").alias("first")).select(*HOUR, F.lead("first").over(hours()).alias("next"))
    within = F.lead("valid_from").over(within_hour("valid_from"))
    return (
        starts.withColumn("valid_to", within)
        .join(following, HOUR)
        .select("entity_id", "valid_from", F.coalesce("valid_to", "next").alias("valid_to"), "state.*")
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name, category, phones and address every listing had, from when until when."""
    return history_of(read_spread(spark, data_dir, "place_pages"))
