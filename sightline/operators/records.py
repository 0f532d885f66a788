"""Typed listing and root records from page payloads (routing and renaming).

Payloads are parsed with declared schemas. A JSON value of the wrong type becomes NULL
(for example a quoted score ``"4.52"`` in a double field, or ``true`` in a text field), a
number in a text field becomes its decimal text, and an object inside the list of images
becomes its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sightline import schemas as S
from sightline.operators.pages import JSON_OPTIONS, unpivot_entities
from sightline.operators.typed_json import parse_typed

PAGE_ID = ["dump_file", "page_pos"]
# The images list may hold objects, kept as their JSON text.
IMAGES = frozenset({"images"})


def payload_schema(fields: list[str] | None = None) -> StructType:
    """The listing payload schema, or only the source fields whose record names are ``fields``."""
    if fields is None:
        return S.HOSPITAL_PAYLOAD
    return StructType([StructField(src, t, True) for src, dst, t in S.HOSPITAL_FIELDS if dst in fields])


def hospital_payload(payload: Column, fields: list[str] | None = None) -> Column:
    """Parse a listing entity payload (camelCase fields, panorama link included).

    With ``fields`` (record names) only those are parsed into values; the parser still reads
    the whole text but builds nothing for the other members.
    """
    return parse_typed(payload, payload_schema(fields), keep_text=IMAGES)


def hospital_columns(parsed: Column, fields: list[str] | None = None) -> list[Column]:
    """The renamed record columns (all 26, or ``fields``) of a parsed payload, in envelope order."""
    return [parsed.getField(src).alias(dst) for src, dst, _ in S.HOSPITAL_FIELDS if fields is None or dst in fields]


def route_hospitals(entities: DataFrame, prefix: str = S.HOSPITAL_PREFIX) -> DataFrame:
    """Entities whose key starts exactly with ``prefix`` (case matters)."""
    return entities.filter(F.col("entity_key").startswith(prefix))


def route_exact(entities: DataFrame, key: str) -> DataFrame:
    """Entities whose key equals ``key``."""
    return entities.filter(F.col("entity_key") == key)


def hospital_records(
    pages: DataFrame, keep: list[str] | None = None, with_key_pos: bool = False, fields: list[str] | None = None
) -> DataFrame:
    """One typed record per page row and ``HospitalBase:`` key.

    Output: ``keep`` (default dump_file, page_pos), ``key_pos`` if asked, ``entity_key``,
    then the 26 record columns (or only ``fields``).
    """
    keep = PAGE_ID if keep is None else keep
    ents = route_hospitals(unpivot_entities(pages, keep))
    pos = ["key_pos"] if with_key_pos else []
    parsed = ents.select(*keep, *pos, "entity_key", hospital_payload(F.col("payload"), fields).alias("_p"))
    return parsed.select(*keep, *pos, "entity_key", *hospital_columns(F.col("_p"), fields))


def root_member(payload: Column, member: str = S.ROOT_MEMBER) -> tuple[Column, Column]:
    """(has the member, member value as a typed struct) for a ROOT_QUERY payload.

    A member whose value is JSON null still counts as present.
    """
    as_map = F.from_json(payload, "map<string,string>", JSON_OPTIONS)
    present = F.coalesce(F.array_contains(F.map_keys(as_map), F.lit(member)), F.lit(False))
    typed = parse_typed(payload, S.ROOT_RECORD).getField(member)
    return present, typed


def root_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per page row whose ROOT_QUERY has a ``hospital`` member.

    Output: ``keep``, ``base_ref``, ``fsas_reviews_total``, ``kin_qna_answer_count``.
    """
    keep = PAGE_ID if keep is None else keep
    roots = route_exact(unpivot_entities(pages, keep), S.ROOT_KEY)
    present, h = root_member(F.col("payload"))
    parsed = roots.filter(present).select(*keep, h.alias("_h"))
    return parsed.select(
        *keep,
        F.col("_h.base.__ref").alias("base_ref"),
        F.col("_h.fsasReviews.total").alias("fsas_reviews_total"),
        F.col("_h.kinQna.answerCount").alias("kin_qna_answer_count"),
    )
