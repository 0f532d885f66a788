"""Text cleaning expressions. All are built-in Spark expressions (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delete_chars(c: Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def strip_noise(c: Column) -> Column:
    """Listing cleaner for description and road: delete LF, CR, '*' and ','."""
    return delete_chars(c, "\n\r*,")


def strip_quotes(c: Column) -> Column:
    """Listing cleaner for the review keyword: delete '"'; backslashes stay."""
    return delete_chars(c, '"')


def strip_escapes(c: Column) -> Column:
    """Profile cleaner for the review keyword: delete '\\' and '"'; '' stays ''."""
    return delete_chars(c, '\\"')


def clean_directions(c: Column) -> Column:
    """Profile cleaner for road: LF, CR and '*' deleted, ',' becomes a space; '' input is NULL."""
    return F.translate(F.nullif(c, F.lit("")), ",\n\r*", " ")


def clean_description(c: Column) -> Column:
    """Profile cleaner for description: LF, CR and ',' become spaces, '*' deleted; '' input is NULL."""
    return F.translate(F.nullif(c, F.lit("")), "\n\r,*", "   ")


def strip_brackets(c: Column) -> Column:
    """Delete every '[' and ']'."""
    return delete_chars(c, "[]")


def digits_only(c: Column) -> Column:
    """Keep only the ASCII digits of a phone-like text."""
    return F.regexp_replace(c, r"[^0-9]", "")


def first_word(c: Column) -> Column:
    """First run of non-white-space characters after trimming; NULL for NULL or blank text."""
    w = F.regexp_extract(c, r"(?U)^\s*(\S+)", 1)
    return F.when(w != "", w)


def squash_space(c: Column) -> Column:
    """Lower case, every run of white space (ideographic space included) one space, trimmed."""
    spaced = F.regexp_replace(F.lower(c), r"(?U)\s+", " ")
    return F.regexp_replace(spaced, r"^ | $", "")


def parse_decimal(c: Column) -> Column:
    """Text read as a decimal number after trimming outer white space; NULL when it does not parse."""
    t = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def parse_coordinate(c: Column) -> Column:
    """A coordinate given as text or number, as a double; NULL when it does not convert."""
    return parse_decimal(c.cast("string"))
