"""State of an incremental job in buckets, of which each micro-batch rewrites only those that it touches.

A bucket holds the rows of some keys, by a hash. A batch writes each bucket that it touches as a
new version under ``bucket=<b>/batch_id=<n>``, and a small manifest (one row per bucket)
records which version of each bucket is current. A batch that fails half-way leaves the
previous state readable, and a replayed batch rebuilds the same versions from the ones before.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources import stage
from sightline.streaming.common import read_batches, write_batch

BUCKETS = 64


def entity_bucket(entity_id, buckets: int):
    """Bucket of an entity id (stable hash), which partitions the per-entity tables."""
    return F.pmod(F.xxhash64(entity_id), F.lit(buckets)).cast("int")


def by_bucket(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Deal ``rows`` by their bucket, so that a bucket is written as few files, not as one per task.

    With many shuffle partitions a bucket is shared by several tasks: there are about four shares
    per partition or more, which keeps tasks even however large the buckets get.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = math.ceil(4 * partitions / buckets)
    return rows.repartition("bucket", F.pmod(F.hash(key), F.lit(shares)))


def bucket_versions(spark: SparkSession, path: str, before: int) -> dict[int, int]:
    """The current version of each bucket as of the last batch before ``before``."""
    versions = read_batches(spark, f"{path}/manifest", before=before)
    if versions is None:
        return {}
    # Every manifest names all buckets so far, and versions only grow.
    return {r.bucket: r.version for r in versions.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def rows_of_versions(spark: SparkSession, path: str, versions: dict[int, int]) -> DataFrame:
    """The state rows of these versions of buckets. Folders of other versions are not even listed."""
    folders = [f"{path}/state/bucket={bucket}/batch_id={version}" for bucket, version in sorted(versions.items())]
    return spark.read.option("basePath", f"{path}/state").parquet(*folders).drop("batch_id")


def upsert_buckets(
    spark: SparkSession, path: str, new: DataFrame, key: str, combine: Callable[[DataFrame, DataFrame], DataFrame], batch_id: int, buckets: int
) -> list[int]:
    """Merge ``new`` into the state under ``path`` and return the buckets that it touches.

    ``combine`` makes one state of two; it gets the old rows of the touched buckets and ``new``.
    """
    new = new.withColumn("bucket", entity_bucket(F.col(key), buckets)).cache()
    try:
        # At most ``buckets`` values.
        touched = sorted(r.bucket for r in new.select("bucket").distinct().collect())
        current = bucket_versions(spark, path, batch_id)
        known = {bucket: version for bucket, version in current.items() if bucket in touched}
        merged = new
        if known:
            old = rows_of_versions(spark, path, known)
            merged = combine(old.drop("bucket"), new.drop("bucket"))
            # Staged, since the new versions are written under the folder the old ones are read from.
            merged = stage(merged.withColumn("bucket", entity_bucket(F.col(key), buckets)))
        if touched:
            write_batch(by_bucket(merged, key, buckets), f"{path}/state", batch_id, partition_by=["bucket"])
        rows = sorted((current | dict.fromkeys(touched, batch_id)).items())
        # One small file, since all later batches read it.
        write_batch(spark.createDataFrame(rows, "bucket int, version bigint").coalesce(1), f"{path}/manifest", batch_id)
        return touched
    finally:
        new.unpersist()


def current_buckets(spark: SparkSession, path: str, touched: list[int] | None = None) -> DataFrame:
    """The current rows of all buckets, or of the ``touched`` ones."""
    versions = bucket_versions(spark, path, 1 << 62)
    return rows_of_versions(spark, path, {b: v for b, v in versions.items() if touched is None or b in touched})
