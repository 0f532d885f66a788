"""The 41-column listing table: flatten, clean, derive, attach root counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions import (
    count_elements,
    count_gathered,
    flag_member,
    flag_prefix,
    gather_field,
    join_list,
    nth,
    ref_id,
    remainder_ratio,
    strip_noise,
    strip_quotes,
)


def listing_columns(h: Column, fsas: Column, kin: Column) -> list[Column]:
    """The 41 listing columns, in order, from a listing record struct ``h`` and root counters."""
    hp = h["homepages"]
    rep = hp["repr"]
    etc = hp["etc"]
    desc = strip_noise(h["description"])
    keywords = h["keywords"]
    cols = [
        h["id"],
        h["name"],
        h["category"],
        h["category_code"],
        join_list(h["category_code_list"]),
        h["category_count"],
        desc,
        h["road_address"],
        strip_noise(h["road"]),
        h["rcode"],
        h["virtual_phone"],
        h["phone"],
        join_list(h["payment_info"]),
        join_list(h["conveniences"]),
        strip_quotes(h["review_setting"]["keyword"]),
        h["booking_business_id"],
        h["booking_display_name"],
        h["visitor_reviews_score"],
        h["visitor_reviews_total"],
        h["visitor_reviews_text_review_total"],
        rep["url"],
        h["booking_url"],
        h["talktalk_url"],
        h["coordinate"]["x"],
        h["coordinate"]["y"],
        F.length(desc),
        count_elements(h["images"]),
        remainder_ratio(h["visitor_reviews_total"], h["visitor_reviews_text_review_total"]),
        join_list(gather_field(rep, etc, "url")),
        join_list(gather_field(rep, etc, "type")),
        count_gathered(rep, etc, "order"),
        flag_prefix(h["phone"], S.MOBILE_PREFIX),
        flag_member(h["payment_info"], S.ZERO_PAY),
        join_list(gather_field(rep, etc, "isDeadUrl")),
        nth(keywords, 0),
        nth(keywords, 1),
        nth(keywords, 2),
        nth(keywords, 3),
        nth(keywords, 4),
        fsas,
        kin,
    ]
    return [c.cast(t).alias(n) for c, (n, t) in zip(cols, S.LISTING_COLUMNS)]


def record_struct(df: DataFrame) -> Column:
    """The 26 record columns of ``df`` packed into one struct."""
    return F.struct(*[F.col(dst) for _, dst, _ in S.HOSPITAL_FIELDS])


def root_counters(roots: Column) -> Column:
    """Envelope root elements as ``struct<rid, fsas_reviews_count, kin_qna_count>``.

    ``rid`` is the id run after ``HospitalBase:`` in the link; a link without one gives
    NULL, so it matches no listing.
    """
    return F.transform(
        roots,
        lambda r: F.struct(
            F.nullif(ref_id(r["hospital"]["base"]["__ref"], S.HOSPITAL_TYPE), F.lit("")).alias("rid"),
            r["hospital"]["fsasReviews"]["total"].alias("fsas_reviews_count"),
            r["hospital"]["kinQna"]["answerCount"].alias("kin_qna_count"),
        ),
    )


def match_within_envelope(hospital: Column, root: Column) -> Column:
    """Pair each listing element with the root elements of the same envelope that point at it.

    Returns ``array<struct<h, m: array<roots>>>``. The match runs inside the row, so the
    envelope join needs no shuffle; the work per envelope is listings x roots, which the
    chunk size bounds.
    """
    roots = root_counters(root)
    return F.transform(
        hospital, lambda h: F.struct(h.alias("h"), F.filter(roots, lambda r: r["rid"] == h["id"]).alias("m"))
    )


def listing_features_from_envelopes(chunks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Listing table from envelope rows, with each join scoped to its own envelope.

    Every envelope row counts (copies included). One row per listing element and matching
    root element; a listing without a root keeps one row with NULL counters.
    """
    keep = keep or []
    pairs = chunks.select(*keep, F.explode(match_within_envelope(F.col("hospital"), F.col("root"))).alias("p"))
    matched = pairs.select(*keep, F.col("p.h").alias("h"), F.explode_outer("p.m").alias("r"))
    return matched.select(
        *keep, *listing_columns(F.col("h"), F.col("r.fsas_reviews_count"), F.col("r.kin_qna_count"))
    )


def join_root_counters(records: DataFrame, roots: DataFrame, scope: list[str]) -> DataFrame:
    """Listing table from separate record and root tables, joined within ``scope``.

    ``records`` holds the 26 record columns plus ``scope``; ``roots`` holds ``base_ref``,
    ``fsas_reviews_total``, ``kin_qna_answer_count`` plus ``scope``. Left equi-join on the
    scope columns and id; repeated keys on both sides give every pair, NULL ids never match.
    """
    r = roots.select(
        *[F.col(c).alias("_r_" + c) for c in scope],
        F.nullif(ref_id(F.col("base_ref"), S.HOSPITAL_TYPE), F.lit("")).alias("_rid"),
        F.col("fsas_reviews_total").alias("_fsas"),
        F.col("kin_qna_answer_count").alias("_kin"),
    )
    cond = [records[c] == r["_r_" + c] for c in scope] + [records["id"] == r["_rid"]]
    joined = records.join(r, cond, "left")
    return joined.select(*scope, *listing_columns(record_struct(records), F.col("_fsas"), F.col("_kin")))
