"""Shared pieces of the incremental jobs: file streams and batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

# Files that one micro-batch takes at most, unless a job says otherwise.
MAX_FILES = 1000

# One raw page per line of a landed dump file.
PAGE_LINE = StructType(
    [
        StructField("dump_file", StringType(), True),
        StructField("page_pos", IntegerType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("target_id", StringType(), True),
        StructField("page", StringType(), True),
        StructField("_corrupt_record", StringType(), True),
    ]
)


def relative_path(file_path: Column, root: str) -> Column:
    """Path of a file relative to ``root`` (scheme and root folder removed)."""
    bare = F.regexp_replace(file_path, r"^file:(//)?", "")
    root_bare = root.rstrip("/")
    if root_bare.startswith("file:"):
        root_bare = root_bare[len("file:"):].lstrip("/")
        root_bare = "/" + root_bare
    return F.when(bare.startswith(root_bare + "/"), bare.substr(len(root_bare) + 2, 1 << 30)).otherwise(bare)


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    """JSON-lines files under ``path`` as a stream, oldest files first, with file metadata."""
    reader = spark.readStream.schema(schema).option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.json(path)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_modification_time").alias("_file_time"),
    )


def page_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed page dumps as a stream: dump_file, page_pos, fetched_at, target_id, page.

    A line may name its dump; otherwise ``dump_file`` is the path of its file below ``path``.
    A malformed line becomes a page with the line's text.
    """
    s = file_stream(spark, path, PAGE_LINE, max_files)
    return s.select(
        F.coalesce("dump_file", relative_path(F.col("_file_path"), path)).alias("dump_file"),
        "page_pos",
        "fetched_at",
        "target_id",
        F.coalesce("page", "_corrupt_record").alias("page"),
    )


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into ``[<partition_by>/]batch_id=<n>``, replacing those partitions only."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), "batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All written batches (or those before ``before``); None when nothing was written yet."""
    try:
        df = spark.read.parquet(path)
    except Exception as err:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery | None:
    """Run ``handler`` on each micro-batch of ``stream``.

    By default everything available now is processed and the call returns when it is done
    (a scheduled job). With ``every`` (such as ``"5 minutes"``) the query keeps running and
    its handle is returned.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if every:
        return writer.trigger(processingTime=every).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return None


__all__ = [
    "MAX_FILES",
    "PAGE_LINE",
    "file_stream",
    "page_stream",
    "read_batches",
    "relative_path",
    "run_available",
    "write_batch",
]
