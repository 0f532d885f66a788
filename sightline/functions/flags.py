"""Boolean flags derived from listing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_prefix(c: Column, prefix: str) -> Column:
    """Text starts with ``prefix``; NULL for NULL."""
    return c.startswith(prefix)


def flag_member(c: Column, value: str) -> Column:
    """Some array element equals ``value``; NULL if none does and an element is NULL."""
    return F.array_contains(c, value)


def flag_non_empty(c: Column) -> Column:
    """Text is neither NULL nor empty; never NULL."""
    return F.coalesce(c != "", F.lit(False))


def flag_substring(c: Column, text: str) -> Column:
    """Text contains ``text``; never NULL."""
    return F.coalesce(c.contains(text), F.lit(False))
