"""Continuous de-duplication of raw page rows by (dump_file, page_pos)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.streaming.common import MAX_FILES, page_stream


def distinct_page_stream(
    spark: SparkSession, src: str, out: str, checkpoint: str, max_files: int | None = MAX_FILES, every: str | None = None
):
    """Keep each (dump_file, page_pos) once; the keys seen live in the checkpointed state store.

    The file sink commits each batch exactly once, so a restart neither loses nor repeats rows.
    """
    pages = page_stream(spark, src, max_files)
    writer = (
        pages.dropDuplicates(["dump_file", "page_pos"])
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if every:
        return writer.trigger(processingTime=every).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return None


def read_distinct_pages(spark: SparkSession, out: str) -> DataFrame:
    """The de-duplicated page rows written so far."""
    return spark.read.parquet(out).select("dump_file", "page_pos", "fetched_at", "target_id", "page")
