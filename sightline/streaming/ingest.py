"""Incremental ingest of chunk envelope files into the listing table.

Each envelope file that lands is turned into listing rows exactly once: within a
micro-batch the earliest-arriving copy of each file name wins, and a file name already
recorded by an earlier batch is skipped. A malformed envelope is set aside under
``out/quarantine`` and not recorded, so a good redelivery is ingested. The ledger of ingested names is one small row per
file, so checking it costs far less than the listing rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline import schemas as S
from sightline.operators.listing import listing_features_from_envelopes
from sightline.streaming.common import MAX_FILES, file_stream, read_batches, relative_path, run_available, write_batch


def envelope_stream(spark: SparkSession, src: str, key_pattern: str = r"^(.*)$", max_files: int | None = MAX_FILES) -> DataFrame:
    """Envelopes as a stream: ``chunk_file``, ``arrived``, root, hospital, and ``malformed``, text that did not parse.

    A line may state its ``chunk_file`` and ``arrived_at``; otherwise they are the path below
    ``src`` and the time of its file. ``key_pattern`` extracts the file's name from its relative path (group 1), so that a
    landing layout with per-delivery folders still identifies redelivered files.
    """
    schema = StructType([*S.ENVELOPE.fields]).add("chunk_file", "string").add("arrived_at", "timestamp").add("_corrupt_record", "string")
    s = file_stream(spark, src, schema, max_files)
    rel = relative_path(F.col("_file_path"), src)
    return s.select(
        F.coalesce("chunk_file", F.regexp_extract(rel, key_pattern, 1)).alias("chunk_file"),
        F.coalesce("arrived_at", "_file_time").alias("arrived"),
        "root",
        "hospital",
        F.col("_corrupt_record").alias("malformed"),
    )


def ingest_envelopes(
    spark: SparkSession,
    src: str,
    out: str,
    checkpoint: str,
    key_pattern: str = r"^(.*)$",
    max_files: int | None = MAX_FILES,
    every: str | None = None,
):
    """Turn every envelope file not yet ingested into listing rows under ``out/rows``."""
    rows_path, ledger_path = f"{out}/rows", f"{out}/ledger"

    def handle(batch: DataFrame, batch_id: int) -> None:
        malformed = batch.filter(F.col("malformed").isNotNull())
        write_batch(malformed.select("chunk_file", "arrived", "malformed"), f"{out}/quarantine", batch_id)
        earliest = batch.filter(F.col("malformed").isNull()).groupBy("chunk_file").agg(
            F.min_by(F.struct("root", "hospital"), "arrived").alias("e")
        ).select("chunk_file", "e.root", "e.hospital")
        seen = read_batches(spark, ledger_path, before=batch_id)
        if seen is not None:
            earliest = earliest.join(seen.select("chunk_file"), "chunk_file", "left_anti")
        earliest = earliest.cache()
        try:
            write_batch(listing_features_from_envelopes(earliest, ["chunk_file"]), rows_path, batch_id)
            write_batch(earliest.select("chunk_file"), ledger_path, batch_id)
        finally:
            earliest.unpersist()

    return run_available(envelope_stream(spark, src, key_pattern, max_files), handle, checkpoint, every=every)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The ingested listing rows: ``chunk_file`` then the 41 listing columns."""
    rows = read_batches(spark, f"{out}/rows")
    if rows is None:
        none = spark.createDataFrame([], StructType([*S.ENVELOPE.fields]).add("chunk_file", "string"))
        rows = listing_features_from_envelopes(none, ["chunk_file"])
    return rows.select("chunk_file", *S.LISTING_NAMES)
