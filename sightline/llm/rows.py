"""What the operators share: which documents to read and how a row is told from others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: ``doc_id``, ``text`` and what describes them."""
    return read_table(spark, data_dir, "documents")


def text_key(id_col: str, text_col: str) -> Column:
    """A key for one document: its id and 128 bits of its text.

    Ids may be missing or repeated, so the text takes part. Rows equal in both are one
    document delivered twice; they share a key and get the same result. Keys compare with
    ``=`` even where the id is NULL, and sort by id first.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")
    )
