"""Expressions on entity keys and links (``Type:id`` strings)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_type(key: Column) -> Column:
    """Text before the first ':'; the whole key when there is none."""
    return F.substring_index(key, ":", 1)


def key_after_colon(key: Column) -> Column:
    """Text after the first ':'; NULL when there is none."""
    pos = F.instr(key, ":")
    return F.when(pos > 0, key.substr(pos + F.lit(1), F.length(key)))


def key_id(key: Column) -> Column:
    """Text between the first and second ':' of a key, trimmed; NULL without ':'."""
    return F.when(F.instr(key, ":") > 0, F.trim(F.split_part(key, F.lit(":"), F.lit(2))))


def ref_id(ref: Column, entity_type: str) -> Column:
    """The [A-Za-z0-9_]+ run right after ``entity_type + ':'``; '' without a match, NULL for NULL.

    The run stops at the first other character, so ``HospitalBase:123-4`` gives ``123``.
    """
    return F.regexp_extract(ref, entity_type + r":([A-Za-z0-9_]+)", 1)
