"""Parsing JSON payloads into declared types, with strict text fields.

A plain ``from_json`` copies any JSON value into a text field: ``true`` becomes ``"true"``
and an object becomes its JSON text. Payload text fields must hold a JSON string or
number, and anything else counts as a value of the wrong type. Every payload is parsed
the plain way first; only a payload with a text leaf that reads ``true``, ``false``, like
``1.2E7`` or ``127.0``, or starts with ``{`` or ``[`` (rare) is parsed again with its text leaves read as VARIANT,
which keeps the JSON type, so that each leaf becomes text only when it is a string or a
number. Both parses give the declared types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from sightline.operators.pages import JSON_OPTIONS

# What the plain parse makes of numbers whose decimal text differs: ``1.2E7``, ``127.0``.
LOOSE_NUMBER = r"^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+|(?<=\.0))$"
NUMBER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def text_of(v: Column) -> Column:
    """A JSON value held as VARIANT, as text when it is a string or a number, else NULL.

    A number becomes its decimal text (``1.10`` gives ``1.1``).
    """
    t = F.schema_of_variant(v)
    ok = (t == "STRING") | t.isin(*NUMBER_SCHEMAS) | t.startswith("DECIMAL")
    return F.when(ok, F.variant_get(v, "$", "string"))


def _probe_type(dt: DataType, keep_text: bool) -> DataType:
    if isinstance(dt, StringType):
        return dt if keep_text else VariantType()
    if isinstance(dt, StructType):
        return StructType([StructField(f.name, _probe_type(f.dataType, keep_text), True) for f in dt.fields])
    if isinstance(dt, ArrayType):
        return ArrayType(_probe_type(dt.elementType, keep_text), True)
    return dt


def _from_probe(c: Column, dt: DataType, keep_text: bool) -> Column:
    if isinstance(dt, StringType):
        return c if keep_text else text_of(c)
    if isinstance(dt, StructType):
        fields = [_from_probe(c.getField(f.name), f.dataType, keep_text).alias(f.name) for f in dt.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dt, ArrayType):
        return F.transform(c, lambda e: _from_probe(e, dt.elementType, keep_text))
    return c


def _suspect(c: Column, dt: DataType, keep_text: bool) -> Column:
    """True when a plainly parsed value has a text leaf that may not have been a JSON string.

    Built from codegen-friendly expressions only (no per-element lambdas), since it runs on
    every payload.
    """
    if keep_text:
        return F.lit(False)
    if isinstance(dt, StringType):
        odd = c.isin("true", "false") | c.startswith("{") | c.startswith("[") | c.rlike(LOOSE_NUMBER)
        return F.coalesce(odd, F.lit(False))
    if isinstance(dt, StructType):
        return _any([_suspect(c.getField(f.name), f.dataType, keep_text) for f in dt.fields])
    if isinstance(dt, ArrayType):
        return _suspect_texts(c, dt.elementType)
    return F.lit(False)


def _suspect_texts(arr: Column, element: DataType) -> Column:
    """The array form of ``_suspect``: text elements (or text fields of struct elements)."""
    if isinstance(element, StringType):
        literal = F.arrays_overlap(arr, F.array(F.lit("true"), F.lit("false")))
        nested = F.concat_ws("\x01", arr).rlike(r"(^|\x01)[\[{]")
        return F.coalesce(literal, F.lit(False)) | F.coalesce(nested, F.lit(False))
    if isinstance(element, StructType):
        return _any([_suspect_texts(arr.getField(f.name), f.dataType) for f in element.fields])
    return F.lit(False)


def _any(flags: list[Column]) -> Column:
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def strict_parse(text: Column, schema: StructType, keep_text: frozenset[str] = frozenset()) -> Column:
    """Parse JSON ``text`` into ``schema``, text leaves read as VARIANT and kept only for strings and numbers."""
    probe = StructType([StructField(f.name, _probe_type(f.dataType, f.name in keep_text), True) for f in schema.fields])
    parsed = F.from_json(text, probe, JSON_OPTIONS)
    fields = [_from_probe(parsed.getField(f.name), f.dataType, f.name in keep_text).alias(f.name) for f in schema.fields]
    return F.struct(*fields)


def parse_typed(text: Column, schema: StructType, keep_text: frozenset[str] = frozenset()) -> Column:
    """Parse JSON ``text`` into ``schema`` with strict text leaves.

    Members named in ``keep_text`` keep the plain behaviour, so an object in a list of text
    becomes its JSON text (document key order preserved). The result is one expression;
    project it into a column once before reading several of its members.
    """
    plain = F.from_json(text, schema, JSON_OPTIONS)
    suspect = _any([_suspect(plain.getField(f.name), f.dataType, f.name in keep_text) for f in schema.fields])
    return F.when(suspect, strict_parse(text, schema, keep_text)).otherwise(plain)
