"""Both listing products, the merged exports and the profiles, in one table of text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline import schemas as S
from sightline.operators.shape import conform
from sightline.plans.exports import merge_listing_exports
from sightline.plans.profiles import entity_profiles

#: The profile columns from ``id`` to ``lat``.
UNIFIED = StructType(S.PROFILE.fields[: S.PROFILE_NAMES.index("lat") + 1])
#: Export columns that have another name there.
RENAMED = {"review_keyword": "keyword", "booking_url": "naver_booking_url"}


def unify(exports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every row of both tables in the columns of ``UNIFIED``, with its ``source``."""
    return (
        conform(exports.withColumnsRenamed(RENAMED), UNIFIED)
        .withColumn("source", F.lit("export"))
        .unionByName(conform(profiles, UNIFIED).withColumn("source", F.lit("profile")))
    )


def unify_listing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged exports and the entity profiles as one table."""
    return unify(merge_listing_exports(spark, data_dir), entity_profiles(spark, data_dir))
