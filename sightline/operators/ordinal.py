"""Dense ordinals over a global sort order, without a single-partition window.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves the whole table into
one task. Instead the keys are range-partitioned on the sort order, each partition computes
its local running total, and the per-partition totals (one row per partition, so bounded by
the partition count) are turned into offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.sources.tables import stage


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordinal_starts(keys: DataFrame, order: list[str], weight: str, n_partitions: int | None = None) -> DataFrame:
    """Add ``start``: the sum of ``weight`` over all rows that sort before this one.

    ``keys`` must hold one row per distinct ``order`` value. With ``weight`` the number of
    copies of a key, the copies of the key take ordinals ``start .. start + weight - 1``.
    """
    n = _partitions(keys, n_partitions)
    ranged = keys.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    running = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Staged, so that the totals and the join below see one and the same partitioning.
    local = stage(ranged.withColumn("_local_end", F.sum(weight).over(running)))
    totals = local.groupBy("_part").agg(F.max("_local_end").alias("_total"))
    # One row per partition: a global window here sorts at most n rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), "_part")
    start = F.col("_offset") + F.col("_local_end") - F.col(weight)
    return joined.withColumn("start", start.cast("bigint")).drop("_part", "_local_end", "_offset")


def chunk_of(ordinal, size: int):
    """Chunk number of a 0-based ordinal: ``ordinal div size + 1``."""
    return (F.floor(ordinal / F.lit(size)) + 1).cast("bigint")
