"""Output maintenance jobs: replacing chosen chunks, and full refreshes of an envelope store.

Nothing is overwritten. New output is written beside the old and shown when it is complete, so a run
that fails half-way leaves the old output readable (see ``sources.versions``).
"""

from __future__ import annotations

import datetime
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sightline import schemas as S
from sightline.operators.listing import listing_features_from_envelopes
from sightline.plans.chunks import envelope_summary, pack_envelopes
from sightline.sources import read_spread, work_dir
from sightline.sources.tables import checkpoint_root
from sightline.sources.versions import VersionedTable


def chunk_runs(spark: SparkSession, out: str) -> VersionedTable:
    """The per-chunk listing output under ``out``: one version for each run that wrote some chunks."""
    return VersionedTable(spark, out, keep=None)


def write_chunk_features(chunks: DataFrame, out: str, chunk_ids: DataFrame | None = None) -> None:
    """Listing rows of ``chunks``, which take the place of the output of ``chunk_ids`` only.

    By default those are the ids of ``chunks``. Every chunk gets one more row that is no listing,
    so that a chunk without listings replaces its earlier output too.
    """
    ids = (chunks if chunk_ids is None else chunk_ids).select("chunk_id").distinct()
    listings = listing_features_from_envelopes(chunks, ["chunk_id"]).withColumn("is_listing", F.lit(True))
    rows = listings.unionByName(ids.withColumn("is_listing", F.lit(False)), allowMissingColumns=True)
    runs = chunk_runs(chunks.sparkSession, out)
    run = runs.next_number()
    runs.publish(run, rows.withColumn("run", F.lit(run)))


def read_chunk_features(spark: SparkSession, out: str) -> DataFrame:
    """The per-chunk listing output: ``chunk_id`` then the 41 listing columns, each chunk from its latest run."""
    runs = chunk_runs(spark, out)
    rows = runs.read(*runs.versions())
    latest = rows.filter(~F.col("is_listing")).groupBy("chunk_id").agg(F.max("run").alias("run"))
    return rows.filter("is_listing").join(latest, ["chunk_id", "run"]).select("chunk_id", *S.LISTING_NAMES)


def rerun_chunks(chunks: DataFrame, chunk_ids: DataFrame, out: str) -> None:
    """Recompute the listing rows of the chunks in ``chunk_ids`` and replace only their output.

    The id list is usually small, but its size is not bounded, so the join strategy is left
    to the planner (which broadcasts it only below its size threshold).
    """
    chosen = chunks.join(chunk_ids.select("chunk_id").distinct(), "chunk_id", "left_semi")
    write_chunk_features(chosen, out, chunk_ids)


def redelivered_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Chunks whose envelope file arrived more than once: the ones to reprocess after a redelivery."""
    per_file = chunks.groupBy("chunk_id", "chunk_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.filter(F.col("n") >= 2).select("chunk_id").distinct()


def rerun_chunks_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every chunk's listing rows, then reprocess the redelivered chunks; read the output back."""
    chunks = read_spread(spark, data_dir, "listing_chunks")
    out = work_dir(spark, "chunk-features")
    write_chunk_features(chunks, out)
    rerun_chunks(chunks, redelivered_chunk_ids(chunks), out)
    return read_chunk_features(spark, out)


def _norm(path: str) -> str:
    """A path in one comparable form: local paths absolute and without ``file:``."""
    p = path.rstrip("/")
    for scheme in ("file://", "file:"):
        if p.startswith(scheme):
            p = p[len(scheme):]
            break
    if "://" not in p:
        p = os.path.abspath(p)
    return p


def check_target(target: str, sources: list[str]) -> None:
    """Refuse a target that contains (or is) one of the sources."""
    t = _norm(target)
    for s in sources:
        if _norm(s) == t or _norm(s).startswith(t + "/"):
            raise ValueError(f"target {target} contains the source {s}")


def envelope_store(spark: SparkSession, target: str) -> VersionedTable:
    """The envelope store under ``target``: JSON, one envelope per line, of which readers see the last refresh."""
    return VersionedTable(spark, target, keep=1, fmt="json")


def publish_envelopes(spark: SparkSession, pages: DataFrame, sources: list[str], target: str) -> None:
    """Full refresh: the envelopes of ``pages`` take the place of all that was published under ``target``.

    Neither the sources nor the working folder may lie under the target, since its owner may remove
    what ``envelope_store(...).unneeded()`` lists.
    """
    check_target(target, [*sources, checkpoint_root(spark)])
    store = envelope_store(spark, target)
    store.publish(store.next_number(), pack_envelopes(pages).select("chunk_id", "n_pages", "root", "hospital"))


def read_envelope_store(spark: SparkSession, target: str) -> DataFrame:
    """The published envelopes, one per line."""
    schema = StructType([StructField("chunk_id", S.L), StructField("n_pages", S.L), *S.ENVELOPE.fields])
    store = envelope_store(spark, target)
    return store.read(*store.versions(), schema=schema)


def refresh_envelope_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the chunk envelopes under a fresh target prefix and read the store back."""
    source = f"{data_dir.rstrip('/')}/place_pages.parquet"
    pages = read_spread(spark, data_dir, "place_pages")
    target = work_dir(spark, "envelope-store")
    publish_envelopes(spark, pages, [source], target)
    return envelope_summary(read_envelope_store(spark, target))


#: What a published listing record holds, beside its chunk and its position there.
LISTING_RECORD = ["id", "name", "category", "road_address", "phone", "virtual_phone"]


def utc_date(at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def store_at(deliveries: DataFrame, date: datetime.date) -> DataFrame:
    """The listing records as of the end of a UTC date: those of each chunk's latest delivery by then.

    A chunk's deliveries are reduced to the latest in each task before they are shuffled.
    """
    known = deliveries.filter(utc_date(F.col("arrived_at")) <= F.lit(date))
    latest = known.groupBy("chunk_id").agg(F.max_by("hospital", "arrived_at").alias("hospital"))
    records = latest.select("chunk_id", F.posexplode("hospital").alias("record_pos", "record")).filter(F.col("record").isNotNull())
    return records.select("chunk_id", "record_pos", *(F.col(f"record.{name}").alias(name) for name in LISTING_RECORD))


def publish_days(deliveries: DataFrame, table: VersionedTable) -> list[str]:
    """Publish the listing store for each day of deliveries that has no version yet; returns those days.

    Days whose version would be outdated by the end of the run are passed over. A run after
    a failure goes on with the day that failed.
    """
    days = [r["day"] for r in deliveries.select(utc_date(F.col("arrived_at")).alias("day")).distinct().orderBy(F.desc("day")).limit(table.keep).collect()]
    return [str(day) for day in reversed(days) if table.publish(str(day), store_at(deliveries, day))]


def read_days(table: VersionedTable) -> DataFrame:
    """All readable versions, told apart by ``version_date``."""
    parts = [table.read(day).select(F.lit(day).cast("date").alias("version_date"), "*") for day in table.versions()]
    return reduce(DataFrame.unionByName, parts)


def publish_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listing store for each day of deliveries and read the remaining versions back."""
    table = VersionedTable(spark, work_dir(spark, "listing-versions"))
    publish_days(read_spread(spark, data_dir, "chunk_deliveries"), table)
    return read_days(table)
