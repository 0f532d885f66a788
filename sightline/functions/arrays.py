"""Array expressions used to flatten listing records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_list(c: Column, sep: str = ",") -> Column:
    """Join an array into text. NULL elements are skipped; a NULL array gives ''."""
    return F.concat_ws(sep, c.cast("array<string>"))


def gather_field(primary: Column, others: Column, field: str, null_as_empty: bool = False) -> Column:
    """``primary[field]`` followed by ``field`` of each element of ``others``.

    A NULL primary contributes a NULL element; NULL ``others`` makes the result NULL, or,
    with ``null_as_empty``, keeps the primary's field alone.
    """
    rest = others.getField(field)
    if null_as_empty:
        rest = F.coalesce(rest, F.array_repeat(primary.getField(field), 0))
    return F.concat(F.array(primary.getField(field)), rest)


def count_gathered(primary: Column, others: Column, field: str, null_size: int | None = None) -> Column:
    """0 when ``primary[field]`` is NULL, else 1 + the number of ``others``.

    An unknown count (NULL ``others``) is NULL, or ``null_size`` when given (-1 reproduces
    the legacy ``size(NULL)`` sentinel).
    """
    n = F.array_size(others) + 1
    if null_size is not None:
        n = F.coalesce(n, F.lit(null_size))
    return F.when(primary.getField(field).isNull(), F.lit(0)).otherwise(n)


def count_elements(c: Column, null_size: int | None = None) -> Column:
    """Number of elements; NULL for a NULL array, or ``null_size`` when given."""
    n = F.array_size(c)
    return n if null_size is None else F.coalesce(n, F.lit(null_size))


def split_to_columns(c: Column, sep: str, n: int, prefix: str) -> list[Column]:
    """Text split on ``sep`` into ``prefix_1 .. prefix_n`` (no trimming; extra parts are dropped)."""
    parts = F.split(c, sep)
    return [F.get(parts, F.lit(i)).alias(f"{prefix}_{i + 1}") for i in range(n)]



def nth(c: Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array; NULL when out of range."""
    return F.get(c, F.lit(i))


def render_list(c: Column) -> Column:
    """A list as bracketed text, ``[a, b]``."""
    return c.cast("string")


def remainder_ratio(total: Column, part: Column) -> Column:
    """(total - part) / total as a double; NULL when total is 0 or NULL."""
    return F.try_divide((total - part).cast("double"), total.cast("double"))
