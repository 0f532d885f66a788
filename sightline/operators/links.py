"""Links between the entities of a page, wherever they stand.

A link is an object with a text member ``__ref`` that holds another entity's key. It may lie at
any depth, which no fixed schema covers, so each page is walked in Python, a batch of pages at
a time.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from sightline.operators.hot_keys import join_lookup
from sightline.operators.pages import valid_pages
from sightline.operators.records import PAGE_ID
from sightline.sources.tables import stage

LINK = ["source_key", "path", "target_key"]


def links_in(page: str) -> list[dict]:
    """The distinct links of a valid page, and for each whether the page has its target itself.

    Of a repeated member the last counts. Half a surrogate pair, which is no character, becomes '?'.
    """
    no_number = lambda text: None
    entities = json.loads(page, parse_int=no_number, parse_float=no_number, strict=False)
    found = {}
    waiting = [(key, None, value) for key, value in entities.items()]
    while waiting:
        key, path, value = waiting.pop()
        if isinstance(value, dict):
            target = value.get("__ref")
            if isinstance(target, str):
                found[key, path or "", target] = target in entities
            members = value.items()
        elif isinstance(value, list):
            members = (("[]", element) for element in value)
        else:
            continue
        waiting += [(key, name if path is None else f"{path}.{name}", inner) for name, inner in members]
    text = lambda s: s.encode(errors="replace").decode()
    return [dict(zip(LINK, map(text, link)), here=here) for link, here in found.items()]


@pandas_udf(ArrayType(StructType([*[StructField(name, StringType()) for name in LINK], StructField("here", BooleanType())])))
def page_links(pages: pd.Series) -> pd.Series:
    """``links_in`` for every page."""
    return pages.map(links_in)


def links_of(pages: DataFrame) -> DataFrame:
    """One row per link: ``source_key``, ``path``, ``target_key``, the pages with it, those that have its
    target too, and whether any page has that. Pages delivered twice count once."""
    parsed = stage(
        valid_pages(pages).select(*PAGE_ID, F.map_keys("_map").alias("keys"), page_links("page").alias("links"))
    )
    once = parsed.select(*PAGE_ID, F.explode("links").alias("link")).select(*PAGE_ID, "link.*").distinct()
    counted = once.groupBy(*LINK).agg(F.count("*").alias("n_pages"), F.count_if("here").alias("n_same_page"))
    delivered = parsed.select(F.explode("keys").alias("target_key")).distinct().withColumn("is_delivered", F.lit(True))
    # Very many entities may link to one and the same target.
    return join_lookup(stage(counted), delivered, "target_key").select(
        *LINK, "n_pages", "n_same_page", F.coalesce("is_delivered", F.lit(False)).alias("is_delivered")
    )
