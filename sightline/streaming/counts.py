"""Running counts over streamed pages: sightings per entity and pages per fetch day.

Both keep their aggregates in Spark's checkpointed state store and emit, per micro-batch,
only the groups that changed (update mode), and both keep an output table that is updated
in place: only the partitions holding changed groups are rewritten, so a replayed batch
writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions import key_id
from sightline.operators.pages import valid_pages, with_parsed
from sightline.streaming.buckets import BUCKETS, current_buckets, upsert_buckets
from sightline.streaming.common import MAX_FILES, page_stream, run_available

DAY_SECONDS = 86400


def _sightings(pages: DataFrame) -> DataFrame:
    """One row per valid page row and distinct trimmed listing id on it."""
    p = valid_pages(pages)
    hk = F.filter(F.map_keys("_map"), lambda k: k.startswith(S.HOSPITAL_PREFIX))
    ids = F.array_distinct(F.transform(hk, lambda k: key_id(k)))
    return p.select("dump_file", "fetched_at", F.explode(ids).alias("entity_id"))


def _overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def sighting_count_stream(
    spark: SparkSession,
    src: str,
    out: str,
    checkpoint: str,
    max_files: int | None = MAX_FILES,
    buckets: int = BUCKETS,
    every: str | None = None,
):
    """Keep ``out/entities`` (one row per entity) current as pages stream in.

    Spark's checkpointed state is keyed by (entity, dump), so a heavily re-crawled entity spreads
    over many small entries instead of one that grows with every dump. Each batch's changed
    entries are merged into ``out/dumps``, in buckets by entity, and the entities of the buckets
    that they touch are summed anew. What earlier batches wrote is not read again.
    """
    agg = _sightings(page_stream(spark, src, max_files)).groupBy("entity_id", "dump_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )

    def latest(old: DataFrame, new: DataFrame) -> DataFrame:
        # An entry's count only grows and its times only spread, so the later state is the wider one.
        return old.unionByName(new).groupBy("entity_id", "dump_file").agg(
            F.max("n_rows").alias("n_rows"), F.min("first_fetched").alias("first_fetched"), F.max("last_fetched").alias("last_fetched")
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_buckets(spark, f"{out}/dumps", batch, "entity_id", latest, batch_id, buckets)
        if not touched:
            return
        per_entity = current_buckets(spark, f"{out}/dumps", touched).groupBy("bucket", "entity_id").agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_dumps"),
            F.min("first_fetched").alias("first_fetched"),
            F.max("last_fetched").alias("last_fetched"),
        )
        _overwrite(per_entity, f"{out}/entities", ["bucket"])

    return run_available(agg, handle, checkpoint, output_mode="update", every=every)


def read_sighting_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per entity: page rows, distinct dumps, first and last fetch time."""
    return spark.read.parquet(f"{out}/entities").select("entity_id", "n_rows", "n_dumps", "first_fetched", "last_fetched")


def pages_per_day_stream(
    spark: SparkSession,
    src: str,
    out: str,
    checkpoint: str,
    lateness: str = "30 days",
    max_files: int | None = MAX_FILES,
    every: str | None = None,
):
    """Pages, invalid pages and listing sightings per UTC fetch day, with late rows updating their day.

    The watermark trails the latest fetch time by ``lateness``; state of older days is
    dropped, and rows later than that would be too. Each batch replaces the partitions of
    the days it changed with their full current counts.
    """
    p = with_parsed(page_stream(spark, src, max_files))
    n_sight = F.when(
        F.col("_valid"),
        F.size(F.filter(F.array_distinct(F.map_keys("_map")), lambda k: k.startswith(S.HOSPITAL_PREFIX))),
    ).otherwise(F.lit(0))
    rows = p.select("fetched_at", F.col("_valid"), n_sight.alias("_n"))
    agg = (
        rows.withWatermark("fetched_at", lateness)
        .groupBy(F.window("fetched_at", "1 day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~F.col("_valid")).alias("n_invalid"),
            F.sum("_n").cast("bigint").alias("n_sightings"),
        )
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / DAY_SECONDS).cast("int"))
    out_rows = agg.select(day.alias("day"), "n_rows", "n_invalid", "n_sightings")
    return run_available(out_rows, lambda b, i: _overwrite(b, out, ["day"]), checkpoint, output_mode="update", every=every)


def read_pages_per_day(spark: SparkSession, out: str) -> DataFrame:
    """Current counts per day."""
    return spark.read.parquet(out).select(F.col("day").cast("date").alias("day"), "n_rows", "n_invalid", "n_sightings")
