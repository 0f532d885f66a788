"""Which features of a listing go along with more visitor reviews, all others being equal.

A linear model of ln(1 + reviews), with a small penalty on large coefficients, over numbers, flags
and one 0/1 feature per category. A row has at most one category, so given the other
coefficients each category's own one follows from sums over its rows. What remains to be solved is a
system of eleven equations, whose terms are sums as well: the rows are never gathered, and there
may be any number of categories.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import parse_decimal
from sightline.plans.exports import merge_listing_exports
from sightline.sources import stage

NUMBERS = [
    "description_length", "images_count", "photo_review_ratio", "homepages_order", "fsas_reviews_count", "kin_qna_count",
]
FLAGS = ["is_smart_phone", "is_zero_pay"]
LINKS = ["booking_url", "talktalk_url"]
FEATURES = NUMBERS + FLAGS + LINKS


def total(terms: list[Column]) -> Column:
    """The sum of some columns."""
    return sum(terms[1:], terms[0])


def model_rows(listings: DataFrame) -> DataFrame:
    """``category``, the target ``y`` and the features, for rows with a review count. Missing numbers are NULL."""
    number = lambda name: parse_decimal(F.col(name))
    finite = lambda c: F.when(F.abs(c) < float("inf"), c)
    return listings.filter(F.col("visitor_reviews_total").rlike(r"^[0-9]+\z")).select(
        "category",
        F.log1p(F.col("visitor_reviews_total").cast("double")).alias("y"),
        *[finite(number(n)).alias(n) for n in NUMBERS],
        *[F.coalesce(F.col(n) == "true", F.lit(False)).cast("double").alias(n) for n in FLAGS],
        *[F.col(n).isNotNull().cast("double").alias(n) for n in LINKS],
    )


def standardised(rows: DataFrame) -> tuple[DataFrame, dict[str, float], int]:
    """The rows with every feature centred and divided by its standard deviation, the features' means, and
    the number of rows. A missing number takes the mean, and a feature with one value becomes 0."""
    kinds = {"n": F.count, "mean": F.avg, "sd": F.stddev_pop, "low": F.min, "high": F.max}
    found = rows.agg(F.count("*").alias("rows"), *[f(c).alias(f"{k}_{c}") for k, f in kinds.items() for c in FEATURES]).first()
    scaled, means = [F.lit(1.0).alias("one")], {}
    for name in FEATURES:
        n, mean, sd, low, high = (found[f"{k}_{name}"] for k in kinds)
        means[name] = mean or 0.0
        if n and low < high:
            # The missing values, which equal the mean, make the deviation smaller.
            sd *= (n / found["rows"]) ** 0.5
            scaled.append(F.coalesce((F.col(name) - mean) / sd, F.lit(0.0)).alias(name))
        else:
            scaled.append(F.lit(0.0).alias(name))
    return rows.select("category", "y", *scaled), means, found["rows"]


def coefficients(listings: DataFrame) -> DataFrame:
    """One row per feature: its coefficient per standard deviation, its mean, and the number of rows.

    Without any row with a review count, all is 0.
    """
    rows, means, n_rows = standardised(stage(model_rows(listings)))
    terms = ["one", *FEATURES]
    pairs = [(a, b) for i, a in enumerate(terms) for b in [*terms[i:], "y"]]
    per_category = stage(
        rows.groupBy("category").agg(
            F.sum("y").alias("y"), *[F.sum(t).alias(t) for t in terms],
            F.struct(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs]).alias("products"),
        )
    )
    share = F.col("one") / F.lit(float(max(n_rows, 1)))
    variance = share * (1 - share)
    # A category that no row or every row has explains nothing.
    own = F.col("category").isNotNull() & (variance > 0)
    explained = lambda a, b: F.when(own, F.col(a) * F.col(b) / (F.col("one") + variance)).otherwise(0.0)
    sums = per_category.agg(*[F.sum(F.col("products")[f"{a}*{b}"] - explained(a, b)).alias(f"{a}*{b}") for a, b in pairs]).first()
    value = lambda a, b: sums[f"{a}*{b}"] or 0.0
    penalty = np.diag([0.0] + [1.0] * len(FEATURES))
    upper = np.array([[value(a, b) if i <= j else 0.0 for j, b in enumerate(terms)] for i, a in enumerate(terms)])
    matrix = upper + np.triu(upper, 1).T + penalty
    solved = np.linalg.solve(matrix, [value(t, "y") for t in terms]) if n_rows else np.zeros(len(terms))
    solution = dict(zip(terms, map(float, solved)))

    schema = "feature string, coefficient double, mean double, n_rows bigint"
    fixed = listings.sparkSession.createDataFrame([(f, solution[f], means[f], n_rows) for f in FEATURES], schema)
    rest = F.col("y") - total([F.col(t) * F.lit(solution[t]) for t in terms])
    of_category = F.when(variance > 0, rest / (F.col("one") + variance) * F.sqrt(variance)).otherwise(0.0)
    categories = per_category.filter(F.col("category").isNotNull()).select(
        F.concat(F.lit("category="), "category").alias("feature"), of_category.alias("coefficient"),
        share.alias("mean"), F.lit(n_rows).cast("bigint").alias("n_rows"),
    )
    return fixed.unionByName(categories)


def review_count_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What goes along with more visitor reviews, over the merged listing exports."""
    return coefficients(merge_listing_exports(spark, data_dir))
