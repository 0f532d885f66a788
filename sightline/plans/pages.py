"""Jobs and audits over raw scraped pages.

Each page is parsed once per job into a key -> JSON-text map (``operators.pages``); every
per-page quantity is a row expression, and reports end in one partial-then-final
aggregate. Nothing here joins two large tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions import key_after_colon, key_id, key_type, parse_decimal
from sightline.operators.pages import (
    json_entities,
    quarantine,
    key_occurrences,
    unpivot_entities,
    valid_pages,
    with_key_parts,
    with_parsed,
)
from sightline.operators.records import PAGE_ID, hospital_records, root_member, root_records
from sightline.sources import read_spread, write_parquet


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "place_pages")


def page_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid page unpivoted: one row per distinct top-level key, in document order."""
    ents = with_key_parts(json_entities(_pages(spark, data_dir), PAGE_ID))
    return ents.select("dump_file", "page_pos", "key_pos", "entity_key", "entity_type", "entity_id", "payload")


def page_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that are NULL or not one valid JSON object, set aside with where they came from."""
    return quarantine(_pages(spark, data_dir))


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined page counts per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def run_quarantine(spark: SparkSession, pages: DataFrame, out: str) -> DataFrame:
    """Append the quarantined pages to their own Parquet table; return the counts per reason written."""
    write_parquet(quarantine(pages), out, mode="append")
    return quarantine_counts(spark.read.parquet(out))


def repeated_page_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys that occur more than once in a page object (loaders keep the last)."""
    v = valid_pages(_pages(spark, data_dir))
    occ = v.select(*PAGE_ID, F.explode(key_occurrences(F.col("_map"))).alias("o"))
    return occ.filter(F.col("o.occurrences") > 1).select(
        *PAGE_ID, F.col("o.entity_key").alias("entity_key"), F.col("o.occurrences").cast("int").alias("occurrences")
    )


def page_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity kinds the pages carry, how the routing step splits them, and how often they occur."""
    v = valid_pages(_pages(spark, data_dir))
    keys = F.array_distinct(F.map_keys("_map"))
    types = F.transform(keys, lambda k: key_type(k))
    # Per page row, each key with its type and whether it is the first key of that type,
    # so that one aggregate counts keys, page rows and ids together.
    tagged = F.transform(
        keys,
        lambda k, i: F.struct(
            key_type(k).alias("entity_type"),
            F.trim(key_after_colon(k)).alias("entity_id"),
            (F.array_position(types, key_type(k)) == i + 1).alias("first"),
        ),
    )
    rows = v.select(F.explode(tagged).alias("t")).select("t.*")
    agg = rows.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if("first").alias("n_pages"),
        F.countDistinct("entity_id").alias("n_ids"),
    )
    route = (
        F.when(F.col("entity_type") == S.ROOT_KEY, F.lit("root"))
        .when(F.col("entity_type") == S.HOSPITAL_TYPE, F.lit("hospital"))
        .otherwise(F.lit("other"))
    )
    return agg.select("entity_type", route.alias("route"), "n_keys", "n_pages", "n_ids")


def normalize_hospital_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One renamed, typed listing record per page row and ``HospitalBase:`` key."""
    return hospital_records(_pages(spark, data_dir))


def normalize_root_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root query's listing link and counters, one row per page row that has them."""
    return root_records(_pages(spark, data_dir))


def named_entity_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields of every listing sighting that carries a name (union all, no de-duplication)."""
    fields = ["id", "name", "category", "road_address", "phone", "virtual_phone", "description"]
    recs = hospital_records(_pages(spark, data_dir), fields=fields)
    return recs.filter(F.col("name").isNotNull()).select(
        "dump_file", "page_pos", "id", "name", "category", "road_address", "phone", "virtual_phone", "description"
    )


def entity_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing keys that only a loose match finds, or whose id needs trimming."""
    v = valid_pages(_pages(spark, data_dir))
    keys = v.select(F.explode(F.array_distinct(F.map_keys("_map"))).alias("entity_key"))
    keys = keys.filter(F.col("entity_key").contains(S.HOSPITAL_TYPE))
    after = key_after_colon(F.col("entity_key"))
    odd = (~F.col("entity_key").startswith(S.HOSPITAL_PREFIX)) | F.coalesce(after != F.trim(after), F.lit(False))
    return (
        keys.filter(odd)
        .groupBy("entity_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("entity_key", key_id(F.col("entity_key")).alias("trimmed_id"), "n_rows")
    )


def root_query_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump: invalid pages, roots without a listing member, roots pointing elsewhere, pages without a listing."""
    p = with_parsed(_pages(spark, data_dir))
    m = F.col("_map")
    keys = F.map_keys(m)
    valid = F.col("_valid")
    root_payload = F.try_element_at(F.filter(F.map_entries(m), lambda e: e["key"] == S.ROOT_KEY), F.lit(-1))["value"]
    has_root = valid & F.coalesce(F.array_contains(keys, F.lit(S.ROOT_KEY)), F.lit(False))
    present, h = root_member(root_payload)
    ref = h["base"]["__ref"]
    with_member = has_root & present
    foreign = with_member & ~F.coalesce(F.array_contains(keys, ref), F.lit(False))
    has_listing = F.exists(keys, lambda k: k.startswith(S.HOSPITAL_PREFIX))
    no_listing = valid & ~F.coalesce(has_listing, F.lit(False))

    def n(flag: Column) -> Column:
        return F.count_if(flag)

    return p.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(~valid).alias("n_invalid"),
        n(has_root).alias("n_root"),
        n(has_root & ~present).alias("n_no_member"),
        n(foreign).alias("n_foreign_ref"),
        n(no_listing).alias("n_no_listing"),
    )


def _sighting_ids(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct trimmed listing ids per valid page row (two keys with one id count once)."""
    v = valid_pages(pages)
    hk = F.filter(F.map_keys("_map"), lambda k: k.startswith(S.HOSPITAL_PREFIX))
    ids = F.array_distinct(F.transform(hk, lambda k: key_id(k)))
    return v.select(*keep, F.explode(ids).alias("entity_id"))


def entity_sighting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, in how many dumps and over what period each listing entity was seen."""
    return sighting_counts(_pages(spark, data_dir))


def sighting_counts(pages: DataFrame) -> DataFrame:
    """Per listing entity: page rows, distinct dumps, first and last fetch time."""
    s = _sighting_ids(pages, ["dump_file", "fetched_at"])
    return s.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("dump_file").alias("n_dumps"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def approx_distinct_listings_per_dump(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per dump: a HyperLogLog estimate of distinct listing entities, and exact page rows.

    The sketch is mergeable, so each task keeps a fixed-size register array per dump and
    the shuffle moves sketches, not ids.
    """
    p = with_parsed(_pages(spark, data_dir))
    hk = F.filter(F.map_keys("_map"), lambda k: k.startswith(S.HOSPITAL_PREFIX))
    ids = F.when(F.col("_valid"), F.array_distinct(F.transform(hk, lambda k: key_id(k))))
    per_id = p.select("dump_file", "_valid", F.posexplode_outer(ids).alias("_pos", "_id"))
    first_of_row = F.col("_pos").isNull() | (F.col("_pos") == 0)
    per_dump = per_id.groupBy("dump_file").agg(
        F.approx_count_distinct("_id", rsd).alias("est_ids"),
        F.count_if(first_of_row).alias("n_rows"),
        F.bool_or("_valid").alias("_any_valid"),
    )
    return per_dump.filter("_any_valid").select("dump_file", F.col("est_ids").cast("bigint"), "n_rows")


#: A JSON string, of a name or a value.
JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def json_type(value: Column) -> Column:
    """JSON type name of a member's text in which strings begin with ``s``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def leaf_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON value types each listing field takes in raw pages (quoted numbers and other drift)."""
    return member_types(_pages(spark, data_dir))


def member_types(pages: DataFrame) -> DataFrame:
    """Per member name of listing payloads and JSON type: how many payloads have it.

    Payloads are parsed to texts, which lose their quotes, so every string gets a leading ``s``
    first. A name repeated in a payload counts once, with its last value; names repeated further
    inside do no harm.
    """
    ents = unpivot_entities(pages, PAGE_ID)
    hosp = ents.filter(F.col("entity_key").startswith(S.HOSPITAL_PREFIX))
    marked = hosp.select(F.regexp_replace("payload", JSON_STRING, '"s$1"').alias("page"))
    members = unpivot_entities(marked, [])
    typed = members.select(F.substring("entity_key", 2, 2**31 - 1).alias("field"), json_type(F.col("payload")).alias("json_type"))
    return typed.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("n"))


def review_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing sightings whose review counters or score are impossible."""
    fields = ["id", "visitor_reviews_total", "visitor_reviews_text_review_total", "visitor_reviews_score"]
    r = hospital_records(_pages(spark, data_dir), fields=fields)
    total = F.col("visitor_reviews_total")
    text = F.col("visitor_reviews_text_review_total")
    score = F.col("visitor_reviews_score")
    flags = r.select(
        "dump_file",
        "page_pos",
        "id",
        "visitor_reviews_total",
        "visitor_reviews_text_review_total",
        "visitor_reviews_score",
        F.coalesce(text > total, F.lit(False)).alias("text_over_total"),
        (F.coalesce(total < 0, F.lit(False)) | F.coalesce(text < 0, F.lit(False))).alias("negative"),
        F.coalesce((score < 0) | (score > 5), F.lit(False)).alias("bad_score"),
    )
    return flags.filter(F.col("text_over_total") | F.col("negative") | F.col("bad_score"))


LON_RANGE = (124.0, 132.0)
LAT_RANGE = (33.0, 39.0)


def coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing sightings whose map coordinate is missing parts, unparseable or outside the service area."""
    r = hospital_records(_pages(spark, data_dir), fields=["id", "coordinate"]).filter(F.col("coordinate").isNotNull())
    x = F.col("coordinate")["x"]
    y = F.col("coordinate")["y"]
    lon, lat = parse_decimal(x), parse_decimal(y)
    outside = ~lon.between(*LON_RANGE) | ~lat.between(*LAT_RANGE)
    issue = (
        F.when(x.isNull() | y.isNull(), F.lit("missing"))
        .when(lon.isNull() | lat.isNull(), F.lit("unparseable"))
        .when(outside, F.lit("out_of_range"))
    )
    out = r.select("dump_file", "page_pos", "id", x.alias("x"), y.alias("y"), issue.alias("issue"))
    return out.filter(F.col("issue").isNotNull())


def _suffix_id(entity_key: Column) -> Column:
    """Text after ``HospitalBase:`` in a listing key, trimmed."""
    return F.trim(key_after_colon(entity_key))


def payload_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing sightings whose payload id is missing or differs from the id in the entity key."""
    r = hospital_records(_pages(spark, data_dir), fields=["id"]).withColumn("key_id", _suffix_id(F.col("entity_key")))
    bad = F.col("id").isNull() | (F.col("id") != F.col("key_id"))
    return r.filter(bad).select("dump_file", "page_pos", "entity_key", "key_id", F.col("id").alias("payload_id"))


def listing_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose name changed across sightings, names in order of first sighting."""
    r = hospital_records(_pages(spark, data_dir), with_key_pos=True, fields=["name"])
    r = r.filter(F.col("name").isNotNull()).withColumn("entity_id", _suffix_id(F.col("entity_key")))
    first = r.groupBy("entity_id", "name").agg(F.min(F.struct("dump_file", "page_pos", "key_pos")).alias("o"))
    per = first.groupBy("entity_id").agg(F.sort_array(F.collect_list(F.struct("o", "name"))).alias("_n"))
    per = per.filter(F.size("_n") >= 2)
    return per.select("entity_id", F.transform("_n", lambda e: e["name"]).alias("names"), F.size("_n").cast("int").alias("n_names"))


FENCE_IQR = 1.5


def late_pages_per_dump(spark: SparkSession, data_dir: str, k: float = FENCE_IQR) -> DataFrame:
    """Per dump: pages fetched unusually early, below the dump's lower fence ``Q1 - k * IQR``.

    A dump is crawled over a few days; a page whose fetch time lies far below the bulk of
    its dump was delivered late and its content may be stale. The quartiles come from a
    mergeable quantile sketch per dump (bounded memory even for a very large dump), and
    the per-dump fences are joined back to the pages.
    """
    p = _pages(spark, data_dir).select("dump_file", "fetched_at")
    secs = F.unix_micros("fetched_at") / F.lit(1e6)
    q = p.groupBy("dump_file").agg(F.percentile_approx(secs, [0.25, 0.75], 10000).alias("_q"))
    fence = q.select("dump_file", (F.col("_q")[0] - F.lit(k) * (F.col("_q")[1] - F.col("_q")[0])).alias("_fence"))
    flagged = p.join(fence, "dump_file").withColumn("_late", secs < F.col("_fence"))
    out = flagged.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("_late").alias("n_late"),
        F.first("_fence").alias("_fence"),
    )
    return out.select(
        "dump_file",
        "n_rows",
        "n_late",
        (F.col("n_late") / F.col("n_rows")).alias("late_share"),
        F.timestamp_micros((F.col("_fence") * F.lit(1e6)).cast("bigint")).alias("lower_fence"),
    )


PHONE_TEXT = r"^[0-9][0-9-]*[0-9]$"


def contact_format_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing sightings whose phone or virtual number carries outer spaces or stray characters.

    ``issue`` is 'outer_space' when trimming changes the text, else 'bad_chars' when the
    text is not digits joined by dashes; empty numbers are not reported.
    """
    r = hospital_records(_pages(spark, data_dir), fields=["id", "phone", "virtual_phone"])
    per_field = r.select(
        "dump_file", "page_pos", "id",
        F.explode(F.array(
            F.struct(F.lit("phone").alias("field"), F.col("phone").alias("value")),
            F.struct(F.lit("virtual_phone").alias("field"), F.col("virtual_phone").alias("value")),
        )).alias("c"),
    ).select("dump_file", "page_pos", "id", "c.field", "c.value")
    v = F.col("value")
    issue = (
        F.when(F.regexp_replace(v, r"(?U)^\s+|\s+$", "") != v, F.lit("outer_space"))
        .when(~v.rlike(PHONE_TEXT), F.lit("bad_chars"))
    )
    out = per_field.filter(v.isNotNull() & (v != "")).withColumn("issue", issue)
    return out.filter(F.col("issue").isNotNull())


# Reference SQL (DuckDB dialect), used by the tests as an oracle. A page is valid when it is
# one JSON object; json_keys keeps repeated keys and their order.
_VALID_PAGES = """(SELECT row_number() OVER () AS rid, * FROM place_pages
                   WHERE page IS NOT NULL AND json_valid(page) AND json_type(page) = 'OBJECT')"""
_PAGE_KEYS = f"(SELECT rid, dump_file, page_pos, fetched_at, unnest(json_keys(page)) AS k FROM {_VALID_PAGES})"

PAGE_PARSE_QUARANTINE_SQL = """
SELECT dump_file, page_pos, fetched_at, CASE WHEN page IS NULL THEN 'null' ELSE 'invalid' END AS reason, page
FROM place_pages
WHERE page IS NULL OR NOT json_valid(page) OR json_type(page) <> 'OBJECT'
"""

REPEATED_PAGE_KEYS_SQL = f"""
SELECT dump_file, page_pos, k AS entity_key, CAST(count(*) AS INTEGER) AS occurrences
FROM {_PAGE_KEYS} GROUP BY rid, dump_file, page_pos, k HAVING count(*) > 1
"""

ENTITY_SIGHTING_COUNTS_SQL = f"""
WITH s AS (
    SELECT DISTINCT rid, dump_file, fetched_at, trim(split_part(k, ':', 2)) AS entity_id
    FROM {_PAGE_KEYS} WHERE starts_with(k, 'HospitalBase:')
)
SELECT entity_id, count(*) AS n_rows, count(DISTINCT dump_file) AS n_dumps,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM s GROUP BY entity_id
"""

ENTITY_KEY_VARIANTS_SQL = f"""
WITH k AS (SELECT DISTINCT rid, k FROM {_PAGE_KEYS} WHERE contains(k, 'HospitalBase')),
a AS (SELECT rid, k, CASE WHEN contains(k, ':') THEN substr(k, strpos(k, ':') + 1) END AS after FROM k)
SELECT k AS entity_key, CASE WHEN contains(k, ':') THEN trim(split_part(k, ':', 2)) END AS trimmed_id,
       count(*) AS n_rows
FROM a WHERE NOT starts_with(k, 'HospitalBase:') OR coalesce(after <> trim(after), false)
GROUP BY k
"""

PAGE_KEY_TYPES_SQL = f"""
WITH k AS (SELECT DISTINCT rid, k, split_part(k, ':', 1) AS entity_type,
                  CASE WHEN contains(k, ':') THEN trim(substr(k, strpos(k, ':') + 1)) END AS entity_id
           FROM {_PAGE_KEYS})
SELECT entity_type,
       CASE WHEN entity_type = 'ROOT_QUERY' THEN 'root' WHEN entity_type = 'HospitalBase' THEN 'hospital'
            ELSE 'other' END AS route,
       count(*) AS n_keys, count(DISTINCT rid) AS n_pages, count(DISTINCT entity_id) AS n_ids
FROM k GROUP BY entity_type
"""


def keyword_trends_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch month (UTC) and keyword: listings carrying it, and their share of the month's listings.

    Listings are distinct trimmed entity ids of the month's sightings; a listing carries a
    keyword when any of its sightings that month lists it. Shows how keyword use shifts.
    """
    pages = _pages(spark, data_dir)
    month = F.date_trunc("month", F.to_utc_timestamp(F.col("fetched_at"), F.current_timezone()))
    recs = hospital_records(pages, keep=["dump_file", "page_pos", "fetched_at"], fields=["keywords"])
    recs = recs.select(
        F.to_date(month).alias("month"), F.trim(key_after_colon(F.col("entity_key"))).alias("entity_id"), "keywords"
    )
    listings = recs.select("month", "entity_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("n_listings"))
    pairs = recs.select("month", "entity_id", F.explode("keywords").alias("keyword")).filter(F.col("keyword").isNotNull())
    counts = pairs.distinct().groupBy("month", "keyword").agg(F.count(F.lit(1)).alias("n_ids"))
    out = counts.join(listings, "month")
    return out.select("month", "keyword", "n_ids", (F.col("n_ids") / F.col("n_listings")).alias("share"))
