"""The index behind a search box: for every word, the listings that match it best (BM25)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import clean_description
from sightline.functions.unicode import nfc
from sightline.operators.profiles import coalesce_entity, listing_sightings, page_entities_ordered
from sightline.operators.ranking import top_k_per_group
from sightline.sources import read_spread, stage

WORD = r"[\p{L}\p{M}\p{N}]+"
PER_WORD = 10
#: BM25's saturation of repeated words and weight of a text's length.
K1, B = 1.2, 0.75


def listing_words(pages: DataFrame) -> DataFrame:
    """``entity_id`` and ``words``: those of its name, category, keywords and description, repeats included.

    Each field is the listing's first non-NULL one in page order. Words are in lower case and composed form.
    """
    fields = ["name", "category", "keywords", "description"]
    merged = coalesce_entity(listing_sightings(page_entities_ordered(pages), fields), "entity_id", fields)
    text = F.concat_ws(" ", "name", "category", "keywords", clean_description(F.col("description")))
    return merged.select("entity_id", F.regexp_extract_all(F.lower(nfc(text)), F.lit(WORD), F.lit(0)).alias("words"))


def search_index(listings: DataFrame, per_word: int = PER_WORD) -> DataFrame:
    """Per word its ``per_word`` best listings, best first, with their scores and the number that have the word.

    How rare a word is weighs all its listings alike, so they are ranked before it is known: each
    task keeps only the best listings of a word, also of a word that every listing has.
    """
    texts = stage(listings.filter(F.size("words") > 0).withColumn("length", F.size("words")))
    whole = texts.agg(F.count("*").alias("n"), F.avg("length").alias("mean_length")).first()
    counts = stage(
        texts.select("entity_id", "length", F.explode("words").alias("word"))
        .groupBy("word", "entity_id", "length")
        .agg(F.count("*").alias("f"))
    )
    share = F.col("length") / F.lit(whole["mean_length"])
    weighed = counts.select("word", "entity_id", ((K1 + 1) * F.col("f") / (F.col("f") + K1 * (1 - B) + K1 * B * share)).alias("weight"))
    # Equal weights may differ in their last digit when they come from different counts.
    best = top_k_per_group(weighed, ["word"], [F.round("weight", 12).desc(), F.col("entity_id").asc()], per_word)
    spread = counts.groupBy("word").agg(F.count("*").alias("n_listings"))
    rarity = F.log1p((F.lit(whole["n"]) - F.col("n_listings") + 0.5) / (F.col("n_listings") + 0.5))
    return best.join(spread, "word").select(
        "word", "rank", "entity_id", (rarity * F.col("weight")).alias("score"), "n_listings"
    )


def listing_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best listings for every word that listings use."""
    return search_index(listing_words(read_spread(spark, data_dir, "place_pages")))
