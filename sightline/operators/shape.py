"""Reshaping helpers: fixed schemas, wide page tables, array columns, appends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from sightline.functions import join_list


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Put ``df`` into ``schema``: columns in its order and types, absent ones as NULL, extra ones dropped."""
    have = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def columns_like(df: DataFrame, text: str) -> list[str]:
    """Names of the columns whose name contains ``text`` (case matters)."""
    return [c for c in df.columns if text in c]


def keyed_field(name: str, field: str | None = None) -> Column:
    """A column whose name holds a ':' (such as ``HospitalBase:123``), or one of its fields."""
    c = F.col(f"`{name}`")
    return c.getField(field) if field else c


def unpivot_wide(df: DataFrame, ids: list[str]) -> DataFrame:
    """A wide page table (one column per entity key) as rows of ``entity_key``, ``payload`` (JSON text).

    This is the shape schema inference gives raw pages; the long form does not grow a
    column per entity. Entity columns that are NULL on a row give no row for it.
    """
    def as_json(name: str, dtype) -> Column:
        c = F.col(f"`{name}`")
        return F.to_json(c) if isinstance(dtype, (StructType, ArrayType, MapType)) else c.cast("string")

    keys = [f for f in df.schema.fields if f.name not in ids]
    as_text = df.select(*ids, *[as_json(f.name, f.dataType).alias(f.name) for f in keys])
    long = as_text.unpivot(ids, [f"`{f.name}`" for f in keys], "entity_key", "payload")
    return long.filter(F.col("payload").isNotNull())


def join_array_columns(df: DataFrame, sep: str = ",") -> DataFrame:
    """Every top-level array column joined into text (NULL elements skipped, NULL array gives '')."""
    arrays = {f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)}
    return df.select(*[join_list(F.col(c), sep).alias(c) if c in arrays else F.col(c) for c in df.columns])


def union_non_null(acc: DataFrame, df: DataFrame, cols: list[str], required: str) -> DataFrame:
    """Append the rows of ``df`` whose ``required`` column is not NULL (an empty string passes)."""
    return acc.unionByName(df.select(*cols).filter(F.col(required).isNotNull()))


def first_match(df: DataFrame, predicate: Column, order: list[Column]) -> DataFrame:
    """The first row passing ``predicate`` in ``order``, or no row."""
    return df.filter(predicate).orderBy(*order).limit(1)
