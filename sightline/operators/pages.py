"""Parsing raw pages and unpivoting their data-carrying keys.

A page is one JSON object whose top-level keys carry data (``HospitalBase:<id>``,
``Panorama:<id>``, ``ROOT_QUERY``, ...). Inferring a schema would make one column per
entity, so the schema would grow with the data. Instead each page is parsed once into
``map<string,string>``: keys keep their document order and repeated keys, and every
value stays JSON text (objects and arrays) to be parsed later with a declared schema.

Everything here is a per-row expression: parsing and unpivoting never shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.keys import key_after_colon, key_type

# Strict JSON: no single quotes, no NaN / Infinity tokens.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "mode": "PERMISSIVE",
}


#: Numbers that a plain parse would write with an exponent or fewer digits.
REWRITTEN_NUMBER = r"[:,\[]\s*-?([0-9]+[eE]|[0-9]{8,}\.|[0-9]+\.([0-9]*[eE]|[0-9]{10,})|0\.00)"


def parse_page(page: Column, values: str) -> Column:
    """``page_objects`` with the values read as ``values``.

    The text is parsed as the first of two array elements. The second is named after a hash of
    the page, so anything that follows the object (a second object, a stray bracket, an array's
    end with more text behind it) leaves no such element in its place.
    """
    end = F.xxhash64(page).cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), page, F.lit(',{"'), end, F.lit('":1}]')), f"array<map<string,{values}>>", JSON_OPTIONS
    )
    whole = (F.size(parsed) == 2) & F.map_contains_key(F.get(parsed, F.lit(1)), end)
    return F.when(whole & F.get(parsed, F.lit(0)).isNotNull(), F.slice(parsed, 1, 1))


def page_objects(page: Column) -> Column:
    """The page's object as the one element of an array; NULL unless the page is exactly one JSON object.

    Strings lose their quotes; all other values are JSON text. A plain parse writes some numbers
    inside them anew (``12345678.5`` as ``1.23456785E7``), so pages with such numbers are parsed
    as VARIANT, which keeps decimals (but writes ``4.0`` as 4).
    """
    plain = parse_page(page, "string")
    text = lambda v: F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string")).when(~F.is_variant_null(v), F.to_json(v))
    exact = F.transform(parse_page(page, "variant"), lambda x: F.transform_values(x, lambda _, v: text(v)))
    # VARIANT refuses an object that names a member twice; such pages keep the plain parse.
    return F.when(page.rlike(REWRITTEN_NUMBER), F.coalesce(exact, plain)).otherwise(plain)


def page_entries(parsed: Column) -> Column:
    """Distinct top-level keys in document order, each with its last value.

    Returns ``array<struct<key_pos:int, entity_key:string, payload:string>>``: ``key_pos`` is
    the 0-based position of the key's first occurrence among the distinct keys; a repeated
    key counts once, with the value of its last occurrence, as JSON loaders do. Pages
    without a repeated key (nearly all) take a linear path; only the others pay for the
    per-key lookup of the last value.
    """
    entries = F.map_entries(parsed)
    all_keys = F.map_keys(parsed)
    keys = F.array_distinct(all_keys)
    simple = F.transform(
        entries,
        lambda e, i: F.struct(i.alias("key_pos"), e["key"].alias("entity_key"), e["value"].alias("payload")),
    )
    repeated = F.transform(
        keys,
        lambda k, i: F.struct(
            i.alias("key_pos"),
            k.alias("entity_key"),
            F.try_element_at(F.filter(entries, lambda e: e["key"] == k), F.lit(-1))["value"].alias("payload"),
        ),
    )
    return F.when(F.size(keys) == F.size(all_keys), simple).otherwise(repeated)


def key_occurrences(parsed: Column) -> Column:
    """``array<struct<entity_key, occurrences>>`` for every distinct top-level key."""
    all_keys = F.map_keys(parsed)
    return F.transform(
        F.array_distinct(all_keys),
        lambda k: F.struct(
            k.alias("entity_key"), F.size(F.filter(all_keys, lambda x: x == k)).alias("occurrences")
        ),
    )


#: Column of pages that ``keep_parsed`` has parsed.
OBJECTS = "_objects"


def keep_parsed(pages: DataFrame, wanted: Callable[[Column], Column], page_col: str = "page") -> DataFrame:
    """Pages with their ``page_objects`` in a column, for several uses of pages that are then cached.

    ``with_parsed`` and ``valid_pages`` read that column instead of parsing again. To hold no more
    than the pages did, it has only the keys that are ``wanted`` (positions count only these), and
    the text is kept only of pages that are no valid object.
    """
    objects = F.transform(page_objects(F.col(page_col)), lambda page: F.map_filter(page, lambda key, _: wanted(key)))
    parsed = pages.withColumn(OBJECTS, objects)
    return parsed.withColumn(page_col, F.when(F.col(OBJECTS).isNull(), F.col(page_col)))


def _objects(pages: DataFrame, page_col: str) -> Column:
    return F.col(OBJECTS) if OBJECTS in pages.columns else page_objects(F.col(page_col))


def with_parsed(pages: DataFrame, page_col: str = "page") -> DataFrame:
    """Add ``_map`` (parsed page) and ``_valid`` (one valid JSON object) columns."""
    parsed = F.get(_objects(pages, page_col), F.lit(0))
    return pages.withColumn("_map", parsed).withColumn("_valid", F.col("_map").isNotNull())


def valid_pages(pages: DataFrame, page_col: str = "page") -> DataFrame:
    """Pages that parse as one JSON object, with the parsed map in ``_map``.

    Invalid pages fall out because they have nothing to explode. A filter would be pushed
    below a shuffle of the pages and parse them a second time.
    """
    return pages.select("*", F.explode(_objects(pages, page_col)).alias("_map"))


def invalid_pages(pages: DataFrame, page_col: str = "page") -> DataFrame:
    """Pages that are NULL or not one valid JSON object, with ``reason`` 'null' or 'invalid'."""
    p = with_parsed(pages, page_col)
    return (
        p.filter(~F.col("_valid"))
        .withColumn("reason", F.when(F.col(page_col).isNull(), F.lit("null")).otherwise(F.lit("invalid")))
        .drop("_map", "_valid")
    )


def quarantine(pages: DataFrame, page_col: str = "page") -> DataFrame:
    """Pages set aside: dump_file, page_pos, fetched_at, reason ('null' or 'invalid'), page."""
    return invalid_pages(pages, page_col).select("dump_file", "page_pos", "fetched_at", "reason", page_col)


def unpivot_entities(pages: DataFrame, keep: list[str], page_col: str = "page") -> DataFrame:
    """One row per valid page row and distinct top-level key.

    Output: ``keep`` columns, then ``key_pos``, ``entity_key``, ``payload`` (value as JSON text).
    """
    v = valid_pages(pages, page_col)
    return v.select(*keep, F.explode(page_entries(F.col("_map"))).alias("_e")).select(
        *keep, "_e.key_pos", "_e.entity_key", "_e.payload"
    )


def json_entries(parsed: DataFrame, keep: list[str], page_col: str = "page") -> DataFrame:
    """``keep`` and ``entries``: ``page_entries`` of ``_map`` with each payload as JSON text of its own type.

    A parsed page holds strings without their quotes, so ``"12"`` looks like 12 and ``"{x"`` like
    an object. Here strings are quoted and null is ``null``. Only pages where that can matter are
    parsed again with typed values: those with a value that is no object or array, or with a
    string that starts like one.
    """
    page = F.col(page_col)
    plain = F.exists(F.map_values("_map"), lambda x: x.isNull() | ~(x.startswith("{") | x.startswith("[")))
    unclear = plain | page.rlike(r':\s*"\s*[\[{]')
    typed = F.when(unclear, F.get(parse_page(page, "variant"), F.lit(0)))
    entries = parsed.select(*keep, page_entries(F.col("_map")).alias("_all"), typed.alias("_typed"))
    entries = entries.select(*keep, "_all", page_entries(F.col("_typed")).alias("_typed"))

    def as_json(entry: Column, place: Column) -> Column:
        payload = entry["payload"]
        exact = F.to_json(F.get("_typed", place)["payload"])
        # Everything but strings keeps the text that the page has.
        text = F.coalesce(
            F.when(exact.startswith('"'), exact), F.when(exact.isNotNull(), payload), payload_as_json(payload), F.lit("null")
        )
        return F.struct(entry["key_pos"].alias("key_pos"), entry["entity_key"].alias("entity_key"), text.alias("payload"))

    clear = F.col("_typed").isNull() & ~F.exists("_all", lambda e: e["payload"].isNull() | ~e["payload"].rlike(r"^[\[{]"))
    return entries.select(*keep, F.when(clear, F.col("_all")).otherwise(F.transform("_all", as_json)).alias("entries"))


def json_entities(pages: DataFrame, keep: list[str], page_col: str = "page") -> DataFrame:
    """``unpivot_entities`` with each payload as JSON text of its own type: strings quoted, null as ``null``."""
    entries = json_entries(valid_pages(pages, page_col), keep, page_col)
    return entries.select(*keep, F.explode("entries").alias("_e")).select(*keep, "_e.*")


def with_key_parts(entities: DataFrame) -> DataFrame:
    """Add ``entity_type`` (before the first ':') and ``entity_id`` (after it, trimmed)."""
    return entities.withColumn("entity_type", key_type(F.col("entity_key"))).withColumn(
        "entity_id", F.trim(key_after_colon(F.col("entity_key")))
    )


def payload_as_json(payload: Column) -> Column:
    """Top-level value text as JSON text.

    Objects and arrays already are JSON text. Scalars arrive unquoted: literals and numbers
    are kept, anything else is quoted as a JSON string.
    """
    literal = payload.rlike(r"^(true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)$")
    structured = payload.startswith("{") | payload.startswith("[")
    wrapped = F.to_json(F.array(payload))
    quoted = wrapped.substr(F.lit(2), F.length(wrapped) - 2)
    return F.when(structured | literal, payload).otherwise(F.when(payload.isNotNull(), quoted))
