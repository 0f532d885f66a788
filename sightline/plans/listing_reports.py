"""Reports over the merged listing table (the distinct rows of the listing table).

Every report here is one partial-then-final aggregate per category (or per value) over the
merged table; the merge itself is a whole-row distinct, also aggregated on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.listing import MERGED_LISTINGS_SQL, merged_listings


def _share(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def category_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: listings, average visitor score and review totals."""
    m = merged_listings(spark, data_dir)
    return m.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_ids"),
        F.avg("visitor_reviews_score").alias("avg_score"),
        F.coalesce(F.sum("visitor_reviews_total"), F.lit(0)).cast("bigint").alias("sum_reviews"),
        F.coalesce(F.sum("visitor_reviews_text_review_total"), F.lit(0)).cast("bigint").alias("sum_text_reviews"),
    )


def zero_pay_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: share of listings whose payment methods include the zero-fee mobile payment."""
    m = merged_listings(spark, data_dir)
    agg = m.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("is_zero_pay").alias("n_known"),
        F.count_if("is_zero_pay").alias("n_zero_pay"),
    )
    return agg.withColumn("share", _share("n_zero_pay", "n_known"))


def mobile_phone_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: share of listings whose phone is a mobile number."""
    m = merged_listings(spark, data_dir)
    agg = m.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("is_smart_phone").alias("n_known"),
        F.count_if("is_smart_phone").alias("n_mobile"),
    )
    return agg.withColumn("share", _share("n_mobile", "n_known"))


def booking_and_chat_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: share of listings offering online booking, and chat contact."""
    m = merged_listings(spark, data_dir)
    agg = m.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("booking_business_id").alias("n_booking"),
        F.count("talktalk_url").alias("n_chat"),
    )
    return agg.withColumn("booking_share", _share("n_booking", "n_rows")).withColumn(
        "chat_share", _share("n_chat", "n_rows")
    )


def photo_review_ratio_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: average share of photo (non-text) reviews."""
    m = merged_listings(spark, data_dir)
    return m.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("photo_review_ratio").alias("n_ratio"),
        F.avg("photo_review_ratio").alias("avg_ratio"),
        F.count_if(F.col("photo_review_ratio") < 0).alias("n_negative"),
    )


def description_length_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: how much cleaned description text listings carry."""
    m = merged_listings(spark, data_dir)
    return m.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("description_length") > 0).alias("n_described"),
        F.count_if(F.col("description_length") == 0).alias("n_empty"),
        F.avg("description_length").alias("avg_length"),
        F.max("description_length").cast("int").alias("max_length"),
    )


def images_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings by number of images (NULL when the listing has no image list)."""
    m = merged_listings(spark, data_dir)
    return m.groupBy("images_count").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids"))


def root_counter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: official review counts and Q&A answers from the root counters."""
    m = merged_listings(spark, data_dir)
    return m.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("fsas_reviews_count").isNotNull() | F.col("kin_qna_count").isNotNull()).alias("n_with_root"),
        F.coalesce(F.sum("fsas_reviews_count"), F.lit(0)).cast("bigint").alias("sum_fsas"),
        F.coalesce(F.sum("kin_qna_count"), F.lit(0)).cast("bigint").alias("sum_kin"),
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_description_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and tail quantiles of cleaned description length, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges them; with
    ``accuracy`` 10000 the rank error is at most N / 10000.
    """
    m = merged_listings(spark, data_dir).filter(F.col("description_length").isNotNull())
    agg = m.agg(
        F.percentile_approx("description_length", QUANTILES, accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    )
    rows = agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))).alias("z"), "n"
    )
    return rows.select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("int").alias("value"), "n")


# Reference SQL (DuckDB dialect) for the reports, over the merged listing table.
_M = f"({MERGED_LISTINGS_SQL}) m"

CATEGORY_REVIEW_SUMMARY_SQL = f"""
SELECT category, count(*) AS n_rows, count(DISTINCT id) AS n_ids, avg(visitor_reviews_score) AS avg_score,
       CAST(coalesce(sum(visitor_reviews_total), 0) AS BIGINT) AS sum_reviews,
       CAST(coalesce(sum(visitor_reviews_text_review_total), 0) AS BIGINT) AS sum_text_reviews
FROM {_M} GROUP BY category
"""

ZERO_PAY_SHARE_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS n_rows, count(is_zero_pay) AS n_known, count(*) FILTER (WHERE is_zero_pay) AS n_zero_pay,
       CAST(count(*) FILTER (WHERE is_zero_pay) AS DOUBLE) / nullif(count(is_zero_pay), 0) AS share
FROM {_M} GROUP BY category
"""

MOBILE_PHONE_SHARE_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS n_rows, count(is_smart_phone) AS n_known, count(*) FILTER (WHERE is_smart_phone) AS n_mobile,
       CAST(count(*) FILTER (WHERE is_smart_phone) AS DOUBLE) / nullif(count(is_smart_phone), 0) AS share
FROM {_M} GROUP BY category
"""

BOOKING_AND_CHAT_SHARE_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS n_rows, count(booking_business_id) AS n_booking, count(talktalk_url) AS n_chat,
       CAST(count(booking_business_id) AS DOUBLE) / count(*) AS booking_share,
       CAST(count(talktalk_url) AS DOUBLE) / count(*) AS chat_share
FROM {_M} GROUP BY category
"""

PHOTO_REVIEW_RATIO_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS n_rows, count(photo_review_ratio) AS n_ratio, avg(photo_review_ratio) AS avg_ratio,
       count(*) FILTER (WHERE photo_review_ratio < 0) AS n_negative
FROM {_M} GROUP BY category
"""

DESCRIPTION_LENGTH_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS n_rows, count(*) FILTER (WHERE description_length > 0) AS n_described,
       count(*) FILTER (WHERE description_length = 0) AS n_empty, avg(description_length) AS avg_length,
       CAST(max(description_length) AS INTEGER) AS max_length
FROM {_M} GROUP BY category
"""

IMAGES_COUNT_HISTOGRAM_SQL = f"""
SELECT images_count, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM {_M} GROUP BY images_count
"""

ROOT_COUNTER_ROLLUP_SQL = f"""
SELECT category, count(*) AS n_rows,
       count(*) FILTER (WHERE fsas_reviews_count IS NOT NULL OR kin_qna_count IS NOT NULL) AS n_with_root,
       CAST(coalesce(sum(fsas_reviews_count), 0) AS BIGINT) AS sum_fsas,
       CAST(coalesce(sum(kin_qna_count), 0) AS BIGINT) AS sum_kin
FROM {_M} GROUP BY category
"""
