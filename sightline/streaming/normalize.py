"""Continuous normalisation of landed page dumps into listing and root records.

Each micro-batch is parsed once: pages that do not parse go to ``quarantine``, listing
records to ``hospital`` and root records to ``root``, each in its own ``batch_id``
partition so that a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline import schemas as S
from sightline.operators.pages import keep_parsed, quarantine
from sightline.operators.records import hospital_records, root_records
from sightline.streaming.common import MAX_FILES, page_stream, read_batches, run_available, write_batch


def normalize_page_stream(
    spark: SparkSession, src: str, out: str, checkpoint: str, max_files: int | None = MAX_FILES, every: str | None = None
):
    """Normalise every landed dump under ``src`` into ``out/{hospital,root,quarantine}``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = keep_parsed(batch, lambda key: key.startswith(S.HOSPITAL_PREFIX) | (key == S.ROOT_KEY)).cache()
        try:
            write_batch(quarantine(pages), f"{out}/quarantine", batch_id)
            write_batch(hospital_records(pages), f"{out}/hospital", batch_id)
            write_batch(root_records(pages), f"{out}/root", batch_id)
        finally:
            pages.unpersist()

    return run_available(page_stream(spark, src, max_files), handle, checkpoint, every=every)


def read_normalized(spark: SparkSession, out: str, kind: str = "hospital") -> DataFrame:
    """Records written so far: ``hospital``, ``root`` or ``quarantine``."""
    return read_batches(spark, f"{out}/{kind}").drop("batch_id")
