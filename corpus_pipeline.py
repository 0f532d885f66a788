"""A training corpus from raw documents: filter, de-duplicate, decontaminate, tokenise.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written and
read again as the ``docs`` of the next stage. All stages but the last return the documents
that they keep, with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import byte_pairs, decontaminate, line_dedup, simhash, toxicity
from sightline.sources.tables import read_table, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose expected severity of abuse reaches one half."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that occurred earlier; ``n_chars`` follows the text."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a test item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text and decode it again: token counts and digests."""
    return byte_pairs.token_digests(docs)


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_repeated_lines", remove_repeated_lines),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_contaminated", remove_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's output is a table in the shared working folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, data_dir))
    return docs
