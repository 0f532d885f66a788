"""Toxicity: how severe the abuse in a text is, by cumulative-link ordinal regression.

Grades are ordered (0 clean, then 1, 2, ... ever more abusive). One weight per sparse text
feature is shared by all the thresholds between grades::

    P(grade <= j) = sigmoid(threshold_j - sum(weight_f * ln(1 + count_f)))

and the result is the expected grade. Features are whole words and the first four and five
letters of longer words, so inflected and compound forms of an abusive stem count too.

The model is fitted on a bounded sample of labelled texts (``SAMPLE_ROWS``); scoring reads
every text whole, in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.rows import read_documents
from sightline.sources.tables import read_table

#: Labelled texts used for fitting, at most, chosen by a hash of their id.
SAMPLE_ROWS = 4000
#: Texts of the sample that a feature must occur in.
MIN_TEXTS = 8
#: An abusive text has grade 1, 2 or 3 with at least so many uses of words that mark abuse.
GRADE_USES = (0, 3, 8)
#: Texts expected to be at least this severe are toxic.
TOXIC_FROM = 0.5

WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class SeverityModel:
    """Feature weights (absent: 0) and the rising thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def expected(self, text: str | None) -> float:
        """The expected grade of a text; 0 for an empty or missing one."""
        if not text:
            return 0.0
        weights = self.weights
        found: Counter[str] = Counter()
        for word, n in Counter(WORD.findall(text.lower())).items():
            for feature in word_features(word):
                if feature in weights:
                    found[feature] += n
        score = sum(weights[f] * np.log1p(n) for f, n in found.items())
        return float(sum(sigmoid(np.asarray(score - t)) for t in self.thresholds))


def word_features(word: str) -> tuple[str, ...]:
    """The word, and its first four and five letters with a hyphen if it is longer."""
    if len(word) > 5:
        return word, word[:4] + "-", word[:5] + "-"
    return (word, word[:4] + "-") if len(word) == 5 else (word,)


def text_features(text: str | None) -> dict[str, int]:
    """How often each feature occurs in a text."""
    found: Counter[str] = Counter()
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        for feature in word_features(word):
            found[feature] += n
    return dict(found)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit the model on at most ``sample_rows`` of ``labels(doc_id, toxic)`` joined to their texts.

    Labels state only whether a text is abusive. Its grade follows from how often it uses
    words that mark abuse, those found almost only in abusive texts of the sample.
    Labels that are NULL or lack an id are ignored; without labelled texts of both kinds
    every text is expected to be clean.
    """
    sample = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc in batch.to_pylist():
                if found := text_features(doc["text"]):
                    names, n = pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())
                    doc_id = pa.array([doc["doc_id"]] * len(found), pa.int64())
                    toxic = pa.array([doc["toxic"]] * len(found), pa.int32())
                    yield pa.RecordBatch.from_arrays([doc_id, toxic, names, n], ["doc_id", "toxic", "feature", "n"])

    rows = texts.mapInArrow(counted, "doc_id long, toxic int, feature string, n long")
    frequent = rows.groupBy("feature").agg(F.count("*").alias("texts")).filter(F.col("texts") >= MIN_TEXTS)
    counts = rows.join(frequent, "feature").select("doc_id", "toxic", "feature", "n").toArrow().to_pandas()
    if counts["toxic"].nunique() < 2:
        return SeverityModel({}, (50.0,))
    doc, docs_seen = pd.factorize(counts["doc_id"], sort=True)
    feature, names = pd.factorize(counts["feature"], sort=True)
    n = counts["n"].to_numpy(float)
    toxic = np.zeros(len(docs_seen), int)
    toxic[doc] = counts["toxic"] > 0
    grade = grades(doc, feature, n, toxic)
    weights, thresholds = fit_cumulative_link(doc, feature, np.log1p(n), grade)
    return SeverityModel({names[i]: float(weights[i]) for i in np.flatnonzero(weights)}, tuple(thresholds))


def grades(doc: np.ndarray, feature: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grade of each labelled text: 0 if clean, else by its uses of words that mark abuse."""
    texts = np.bincount(feature)
    marks = np.bincount(feature, weights=toxic[doc]) >= 0.9 * texts
    uses = np.bincount(doc, weights=n * marks[feature], minlength=len(toxic))
    return np.where(toxic > 0, np.searchsorted(GRADE_USES, uses, side="right"), 0)


def fit_cumulative_link(
    doc: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, l1: float = 1e-3, steps: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and rising thresholds, by gradient steps with an L1 penalty.

    ``doc``, ``feature`` and ``value`` list the non-zero entries of the feature matrix.
    """
    levels, grade = np.unique(grade, return_inverse=True)
    texts, width, cuts = len(grade), int(feature.max()) + 1, len(levels) - 1
    share = np.cumsum(np.bincount(grade))[:-1] / texts
    thresholds, weights = np.log(share / (1 - share)), np.zeros(width)
    first, second = np.zeros(width + cuts), np.zeros(width + cuts)
    for step in range(1, steps + 1):
        score = np.bincount(doc, weights=value * weights[feature], minlength=texts)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        high, low = sigmoid(edges[grade + 1] - score), sigmoid(edges[grade] - score)
        chance = np.maximum(high - low, 1e-9)
        by_score = (1 - high - low) / texts
        slope = np.zeros(cuts + 2)
        np.add.at(slope, grade + 1, -high * (1 - high) / chance / texts)
        np.add.at(slope, grade, low * (1 - low) / chance / texts)
        gradient = np.concatenate([np.bincount(feature, weights=value * by_score[doc], minlength=width), slope[1:-1]])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        rate = 0.1 / (1 + step / 100) / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
        moved = np.concatenate([weights, thresholds]) - rate * first / (1 - 0.9**step)
        weights = np.sign(moved[:width]) * np.maximum(np.abs(moved[:width]) - rate[:width] * l1, 0)
        thresholds = np.maximum.accumulate(moved[width:] + 1e-3 * np.arange(cuts))
    return weights, thresholds


def with_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text", out_col: str = "severity") -> DataFrame:
    """Add the expected grade of every text; a NULL or empty text has grade 0."""

    @F.pandas_udf("double")
    def severity(texts: pd.Series) -> pd.Series:
        return pd.Series([model.expected(text) for text in texts], dtype=float)

    return docs.withColumn(out_col, severity(F.col(text_col)))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with their own columns only."""
    whole = docs.select(F.struct("*").alias("row"), F.col("text"))
    scored = with_severity(whole, fit_severity(docs, labels))
    return scored.filter(F.col("severity") < TOXIC_FROM).select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: ``doc_id``, expected ``severity`` and whether it counts as ``toxic``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, data_dir, "labels"))
    return with_severity(docs, model).select("doc_id", "severity", (F.col("severity") >= TOXIC_FROM).alias("toxic"))
