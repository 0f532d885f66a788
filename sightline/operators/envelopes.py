"""Operators over chunk envelope rows (``root`` and ``hospital`` arrays)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions import ref_id


def hospital_elements(chunks: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """One row per listing element of every envelope row (copies included), ``fields`` flattened.

    The fields are taken as per-field arrays (``hospital.<field>``) and zipped before the
    explode: the scan then reads only those fields of the nested records, where exploding
    whole elements would read all of them.
    """
    keep = keep or []
    fields = fields or [dst for _, dst, _ in S.HOSPITAL_FIELDS]
    zipped = F.arrays_zip(*[F.col("hospital").getField(f).alias(f) for f in fields])
    return chunks.select(*keep, F.explode(zipped).alias("h")).select(*keep, *[F.col("h").getField(f).alias(f) for f in fields])


def root_elements(chunks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per root element: ``root_id`` ('' without a match, NULL for a NULL link) and counters."""
    keep = keep or []
    r = chunks.select(*keep, F.explode("root").alias("r"))
    return r.select(
        *keep,
        ref_id(F.col("r.hospital.base.__ref"), S.HOSPITAL_TYPE).alias("root_id"),
        F.col("r.hospital.fsasReviews.total").alias("fsas_reviews_count"),
        F.col("r.hospital.kinQna.answerCount").alias("kin_qna_count"),
    )


def homepage_entries(homepages: Column) -> Column:
    """``homepages.repr`` when not NULL and every non-NULL ``homepages.etc`` element."""
    none = F.array_repeat(F.lit(None).cast(S.HOMEPAGE), 0)
    return F.array_compact(F.concat(F.array(homepages["repr"]), F.coalesce(homepages["etc"], none)))


def id_values(elements: DataFrame, value: Column, name: str) -> DataFrame:
    """Distinct (id, value) pairs for non-NULL ids and values; copies of a listing collapse."""
    return (
        elements.filter(F.col("id").isNotNull())
        .select("id", value.alias(name))
        .filter(F.col(name).isNotNull())
        .distinct()
    )
