"""Predict a listing's category from its text, for listings that have none.

The distinct texts of a listing's records (name, description and keywords joined) are hashed
to word counts, summed per listing: a listing has at most ``NUM_FEATURES`` of them, however
many records it has. They feed a multinomial naive Bayes model trained on the listings that
carry a category; the model then scores the listings without one. Naive Bayes trains in one
aggregation pass over the data (no iterations), and training and scoring are Spark ML
stages, distributed over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline.operators.envelopes import hospital_elements
from sightline.sources import read_spread, stage

TOKEN_GAPS = r"(?U)[^\p{L}\p{N}]+"
NUM_FEATURES = 1 << 14


def record_texts(chunks: DataFrame) -> DataFrame:
    """One row per listing record: ``id``, ``category``, if any, and ``text`` (name, description, keywords)."""
    e = hospital_elements(chunks, fields=["id", "name", "description", "keywords", "category"])
    text = F.concat_ws(" ", F.col("name"), F.col("description"), F.concat_ws(" ", F.col("keywords")))
    return e.filter(F.col("id").isNotNull()).select("id", "category", text.alias("text"))


def sparse_vector(counts: Column) -> Column:
    """An ML vector from an array of ``(slot, n)``, read from JSON since Spark has no function that makes sparse ones."""
    ordered = F.array_sort(counts)
    parts = F.struct(
        F.lit(0).alias("type"),
        F.lit(NUM_FEATURES).alias("size"),
        F.transform(ordered, lambda c: c["slot"]).alias("indices"),
        F.transform(ordered, lambda c: c["n"].cast("double")).alias("values"),
    )
    return F.from_json(F.to_json(F.struct(parts.alias("vector"))), StructType().add("vector", VectorUDT()))["vector"]


def word_counts(records: DataFrame) -> DataFrame:
    """One row per listing id: its category, if any, and ``features``, the hashed word counts of its distinct texts."""
    texts = records.groupBy("id", "text").agg(F.max("category").alias("category"))
    words = F.filter(F.split(F.lower("text"), TOKEN_GAPS), lambda w: w != "")
    slots = texts.select("id", "category", F.explode_outer(words).alias("word")).select(
        "id", "category", F.when(F.col("word").isNotNull(), F.pmod(F.hash("word"), F.lit(NUM_FEATURES))).alias("slot")
    )
    counts = slots.groupBy("id", "slot").agg(F.count("*").alias("n"), F.max("category").alias("category"))
    per = counts.groupBy("id").agg(
        F.max("category").alias("category"),
        F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("slot", "n"))).alias("counts"),
    )
    return per.select("id", "category", sparse_vector(F.col("counts")).alias("features"))


def category_estimator() -> Pipeline:
    """Index the categories and fit a multinomial naive Bayes model to word counts."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
        ]
    )


def fit_category_model(counts: DataFrame) -> PipelineModel:
    """Fit the estimator on the ``word_counts`` of the listings that carry a category."""
    return category_estimator().fit(counts.filter(F.col("category").isNotNull()))


def predict_categories(model: PipelineModel, counts: DataFrame) -> DataFrame:
    """Per listing without a category: ``id``, ``predicted_category`` and ``confidence`` (the winning class probability)."""
    scored = model.transform(counts.filter(F.col("category").isNull()))
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    named = to_name.transform(scored)
    return named.select("id", "predicted_category", F.array_max(vector_to_array("probability")).alias("confidence"))


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category predictions for every listing id that has no category in any of its records."""
    # Fitting takes two passes over the counts and scoring another, so they are stored once.
    counts = stage(word_counts(record_texts(read_spread(spark, data_dir, "listing_chunks"))))
    return predict_categories(fit_category_model(counts), counts)
