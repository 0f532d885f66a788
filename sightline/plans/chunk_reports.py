"""Reports over the chunk envelopes: inventories, audits and per-listing counts.

Counts "per listing" are over distinct non-NULL ids, so repeated envelope rows and
redelivered copies do not change them. Each report first reduces to distinct (id, value)
pairs (a partial aggregate on the map side collapses copies of a busy listing before the
shuffle), then counts per value with another partial aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions import digits_only, first_word
from sightline.operators.audit import audit_join_keys
from sightline.operators.envelopes import hospital_elements, homepage_entries, id_values, root_elements
from sightline.operators.ranking import top_k, top_k_per_group
from sightline.sources import read_spread


def _chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "listing_chunks")


def _elements(spark: SparkSession, data_dir: str, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    return hospital_elements(_chunks(spark, data_dir), keep, fields)


def chunk_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per envelope row: listing and root record counts, NULL ids and distinct ids."""
    ids = F.transform("hospital", lambda h: h["id"])
    return _chunks(spark, data_dir).select(
        "chunk_id",
        "chunk_file",
        "arrived_at",
        F.coalesce(F.array_size("hospital"), F.lit(0)).cast("int").alias("n_hospital"),
        F.coalesce(F.array_size("root"), F.lit(0)).cast("int").alias("n_root"),
        F.coalesce(F.array_size(F.filter(ids, lambda x: x.isNull())), F.lit(0)).cast("int").alias("n_null_id"),
        F.coalesce(F.array_size(F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))), F.lit(0))
        .cast("int")
        .alias("n_distinct_ids"),
    )


def flatten_root_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per root element: the listing id it points at and its two counters."""
    return root_elements(_chunks(spark, data_dir), ["chunk_id"])


def root_listing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that occur on one side of a chunk (listings or roots) but not on the other."""
    chunks = _chunks(spark, data_dir)
    listing = hospital_elements(chunks, ["chunk_id"], ["id"])
    roots = root_elements(chunks, ["chunk_id"]).filter(F.col("root_id") != "")
    return audit_join_keys(listing, roots, "id", "root_id", ["chunk_id"], "hospital", "root")


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing field: how many elements carry a value (one scan, one global aggregate)."""
    h = _chunks(spark, data_dir).select(F.explode("hospital").alias("h"))
    fields = [dst for _, dst, _ in S.HOSPITAL_FIELDS]
    counts = h.agg(F.count(F.lit(1)).alias("n_records"), *[F.count(F.col("h")[f]).alias(f) for f in fields])
    stacked = counts.select(
        "n_records",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("n_filled")) for f in fields])).alias("s"),
    )
    return stacked.select(
        "s.field",
        F.col("n_records").cast("bigint").alias("n_records"),
        F.col("s.n_filled").cast("bigint").alias("n_filled"),
        F.try_divide(F.col("s.n_filled").cast("double"), F.col("n_records").cast("double")).alias("filled_share"),
    )


def chunk_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope files that arrived more than once, and whether all copies hold the same content."""
    c = _chunks(spark, data_dir).withColumn("_content", F.struct("chunk_id", "root", "hospital"))
    agg = c.groupBy("chunk_file").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("arrived_at").alias("n_distinct_arrivals"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.min("_content").alias("_lo"),
        F.max("_content").alias("_hi"),
    )
    return agg.filter(F.col("n_copies") >= 2).select(
        "chunk_file",
        "n_copies",
        "n_distinct_arrivals",
        "first_arrival",
        "last_arrival",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"),
    )


def blog_exposed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing id: whether any of its homepages is a blog, and its largest homepage count."""
    e = _elements(spark, data_dir, ["id", "homepages"]).filter(F.col("id").isNotNull())
    entries = homepage_entries(F.col("homepages"))
    is_blog = F.coalesce(F.exists(entries, lambda x: x["type"] == S.BLOG_TYPE), F.lit(False))
    n = F.coalesce(F.array_size(entries), F.lit(0))
    return e.groupBy("id").agg(
        F.bool_or(is_blog).alias("is_blog_exposed"), F.max(n).cast("int").alias("n_homepages")
    )


def _count_ids_per_value(pairs: DataFrame, value: str, out: str = "n_ids") -> DataFrame:
    return pairs.groupBy(value).agg(F.count(F.lit(1)).alias(out))


def payment_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings accepting each payment method."""
    pairs = id_values(_elements(spark, data_dir, ["id", "payment_info"]), F.explode_outer("payment_info"), "method")
    return _count_ids_per_value(pairs, "method")


def convenience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings offering each convenience."""
    pairs = id_values(_elements(spark, data_dir, ["id", "conveniences"]), F.explode_outer("conveniences"), "convenience")
    return _count_ids_per_value(pairs, "convenience")


def _homepage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _elements(spark, data_dir, ["id", "homepages"]).filter(F.col("id").isNotNull())
    return e.select("id", F.explode(homepage_entries(F.col("homepages"))).alias("hp")).select(
        "id", F.col("hp.url").alias("url"), F.col("hp.type").alias("type"), F.col("hp.isDeadUrl").alias("dead")
    )


def homepage_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per homepage type, and those with a dead entry of that type."""
    rows = _homepage_rows(spark, data_dir)
    per = rows.groupBy("type", "id").agg(F.bool_or(F.coalesce("dead", F.lit(False))).alias("dead"))
    return per.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_ids"), F.count_if("dead").alias("n_dead_ids")
    )


def dead_homepage_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homepage URLs flagged dead, with the listings that point at them."""
    rows = _homepage_rows(spark, data_dir).filter(F.col("url").isNotNull())
    per = rows.groupBy("url", "id").agg(F.bool_or(F.coalesce("dead", F.lit(False))).alias("dead"))
    agg = per.groupBy("url").agg(F.count(F.lit(1)).alias("n_ids"), F.count_if("dead").alias("n_dead_ids"))
    return agg.filter(F.col("n_dead_ids") > 0)


def _keyword_pairs_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_values(_elements(spark, data_dir, ["id", "keywords"]), F.explode_outer("keywords"), "keyword")


def top_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k keywords attached to the most listings."""
    counts = _count_ids_per_value(_keyword_pairs_per_id(spark, data_dir), "keyword")
    ranked = top_k(counts, [F.col("n_ids").desc(), F.col("keyword").asc()], k)
    return ranked.select("rank", "keyword", "n_ids")


def top_keywords_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every category, the k keywords attached to the most listings of that category."""
    e = _elements(spark, data_dir, ["id", "category", "keywords"])
    cats = id_values(e, F.col("category"), "category")
    kws = id_values(e, F.explode_outer("keywords"), "keyword")
    counts = cats.join(kws, "id").groupBy("category", "keyword").agg(F.count(F.lit(1)).alias("n_ids"))
    ranked = top_k_per_group(counts, ["category"], [F.col("n_ids").desc(), F.col("keyword").asc()], k)
    return ranked.select("category", "rank", "keyword", "n_ids")


def shared_contact_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers (digits only) that two or more listings use."""
    e = _elements(spark, data_dir, ["id", "phone", "virtual_phone"])
    nums = F.array(digits_only(F.col("phone")), digits_only(F.col("virtual_phone")))
    pairs = id_values(e, F.explode(F.filter(nums, lambda x: x != "")), "digits")
    agg = pairs.groupBy("digits").agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
    return agg.filter(F.col("n_ids") >= 2)


def _pairs_of(sorted_values: str):
    """All unordered pairs (a < b) of a sorted array of distinct values, as an array of structs."""
    v = F.col(sorted_values)
    idx = F.sequence(F.lit(0), F.size(v) - 1)
    return F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice(v, i + 2, F.size(v)), lambda b: F.struct(F.get(v, i).alias("a"), b.alias("b"))
            ),
        )
    )


def _id_value_sets(pairs: DataFrame, value: str) -> DataFrame:
    return pairs.groupBy("id").agg(F.sort_array(F.collect_list(value)).alias("_vals")).filter(F.size("_vals") >= 2)


def category_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of category codes held together by the same listing, with how many listings hold both."""
    pairs = id_values(_elements(spark, data_dir, ["id", "category_code_list"]), F.explode_outer("category_code_list"), "code")
    sets = _id_value_sets(pairs, "code")
    both = sets.select("id", F.explode(_pairs_of("_vals")).alias("p"))
    return both.groupBy(F.col("p.a").alias("code_a"), F.col("p.b").alias("code_b")).agg(
        F.count(F.lit(1)).alias("n_ids")
    )


def keyword_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k keyword pairs held together by the most listings."""
    sets = _id_value_sets(_keyword_pairs_per_id(spark, data_dir), "keyword")
    both = sets.select("id", F.explode(_pairs_of("_vals")).alias("p"))
    counts = both.groupBy(F.col("p.a").alias("keyword_a"), F.col("p.b").alias("keyword_b")).agg(
        F.count(F.lit(1)).alias("n_ids")
    )
    ranked = top_k(counts, [F.col("n_ids").desc(), F.col("keyword_a").asc(), F.col("keyword_b").asc()], k)
    return ranked.select("rank", "keyword_a", "keyword_b", "n_ids")


def listings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per city, the first word of the road address (NULL for a missing address)."""
    e = _elements(spark, data_dir, ["id", "road_address"]).filter(F.col("id").isNotNull())
    pairs = e.select("id", first_word(F.col("road_address")).alias("city")).distinct()
    return pairs.groupBy("city").agg(F.count(F.lit(1)).alias("n_ids"))



def category_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes that listings label with more than one category name.

    A code should name one category; a code seen with two names points at a mislabelled
    listing or a renamed category. Counts are over distinct listing ids.
    """
    e = _elements(spark, data_dir, ["id", "category_code", "category"])
    pairs = e.filter(F.col("id").isNotNull() & F.col("category_code").isNotNull() & F.col("category").isNotNull())
    pairs = pairs.select("category_code", "category", "id").distinct()
    per_name = pairs.groupBy("category_code", "category").agg(F.count(F.lit(1)).alias("n"))
    per_code = per_name.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.sort_array(F.collect_list("category")).alias("names"),
        F.sum("n").cast("bigint").alias("n_labels"),
    )
    return per_code.filter(F.col("n_names") >= 2)


HEAVY_SHARE = 0.01
#: Counters in the sketch of frequent keywords.
TRACKED = 16384


def approx_top_keywords(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Keywords that make up at least ``share`` of all keyword occurrences, with their counts.

    One pass: every task keeps a sketch of ``TRACKED`` counters, however many keywords there
    are, and the sketches merge. Counts are exact up to about that many keywords and
    otherwise too high by less than a thousandth of all occurrences.
    """
    occ = _elements(spark, data_dir, ["keywords"]).select(F.explode("keywords").alias("keyword"))
    occ = occ.filter(F.col("keyword").isNotNull())
    # No more than 1 / share keywords can have that share; estimates may add a few.
    most = math.ceil(2 / share)
    found = occ.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(keyword, {most}, {TRACKED})").alias("top"))
    counts = found.select("total", F.inline("top"))
    return counts.filter(F.col("count") >= share * F.col("total")).select(
        F.col("item").alias("keyword"), F.col("count").alias("est_count")
    )


# Reference SQL (DuckDB dialect) for the reports, used by the tests as an oracle.
_ELEMENTS = "(SELECT chunk_id, unnest(hospital) AS h FROM listing_chunks)"
_ENTRIES = "list_filter(list_prepend(h.homepages.\"repr\", coalesce(h.homepages.etc, [])), lambda x: x IS NOT NULL)"

CHUNK_INVENTORY_SQL = """
SELECT chunk_id, chunk_file, arrived_at,
       CAST(coalesce(len(hospital), 0) AS INTEGER) AS n_hospital,
       CAST(coalesce(len(root), 0) AS INTEGER) AS n_root,
       CAST(coalesce(len(list_filter(hospital, lambda x: x.id IS NULL)), 0) AS INTEGER) AS n_null_id,
       CAST(coalesce(len(list_distinct(list_filter(list_transform(hospital, lambda x: x.id), lambda i: i IS NOT NULL))), 0) AS INTEGER) AS n_distinct_ids
FROM listing_chunks
"""

FLATTEN_ROOT_COUNTERS_SQL = """
SELECT chunk_id, regexp_extract(r.hospital.base.__ref, 'HospitalBase:([A-Za-z0-9_]+)', 1) AS root_id,
       r.hospital.fsasReviews.total AS fsas_reviews_count, r.hospital.kinQna.answerCount AS kin_qna_count
FROM (SELECT chunk_id, unnest(root) AS r FROM listing_chunks)
"""

ROOT_LISTING_KEY_AUDIT_SQL = f"""
WITH hk AS (SELECT chunk_id, h.id AS key FROM {_ELEMENTS} WHERE h.id IS NOT NULL),
rk AS (SELECT chunk_id, root_id AS key FROM ({FLATTEN_ROOT_COUNTERS_SQL}) WHERE root_id IS NOT NULL AND root_id <> ''),
c AS (
    SELECT chunk_id, key, sum(nh) AS nh, sum(nr) AS nr FROM (
        SELECT chunk_id, key, 1 AS nh, 0 AS nr FROM hk UNION ALL SELECT chunk_id, key, 0, 1 FROM rk
    ) GROUP BY chunk_id, key
)
SELECT chunk_id, CASE WHEN nr = 0 THEN 'hospital' ELSE 'root' END AS side, key, CAST(greatest(nh, nr) AS BIGINT) AS n
FROM c WHERE nh = 0 OR nr = 0
"""

_FIELDS = [
    "id", "name", "category", "category_code", "category_code_list", "category_count", "description",
    "road_address", "road", "rcode", "virtual_phone", "phone", "payment_info", "conveniences", "review_setting",
    "keywords", "booking_business_id", "booking_display_name", "visitor_reviews_score", "visitor_reviews_total",
    "visitor_reviews_text_review_total", "images", "homepages", "booking_url", "talktalk_url", "coordinate",
]
FIELD_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, count(*) AS n_records, count(h.{f}) AS n_filled, "
    f"CAST(count(h.{f}) AS DOUBLE) / count(*) AS filled_share FROM {_ELEMENTS}"
    for f in _FIELDS
)

CHUNK_REDELIVERY_AUDIT_SQL = """
SELECT chunk_file, count(*) AS n_copies, count(DISTINCT arrived_at) AS n_distinct_arrivals,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(DISTINCT (chunk_id, root, hospital)) = 1 AS same_content
FROM listing_chunks GROUP BY chunk_file HAVING count(*) >= 2
"""

BLOG_EXPOSED_LISTINGS_SQL = f"""
SELECT h.id AS id,
       bool_or(coalesce(list_contains(list_transform({_ENTRIES}, lambda x: x.type), '블로그'), false)) AS is_blog_exposed,
       CAST(max(len({_ENTRIES})) AS INTEGER) AS n_homepages
FROM {_ELEMENTS} WHERE h.id IS NOT NULL GROUP BY h.id
"""

PAYMENT_METHOD_COUNTS_SQL = f"""
SELECT m AS method, count(DISTINCT id) AS n_ids
FROM (SELECT h.id AS id, unnest(h.payment_info) AS m FROM {_ELEMENTS})
WHERE id IS NOT NULL AND m IS NOT NULL GROUP BY m
"""

CONVENIENCE_COUNTS_SQL = f"""
SELECT m AS convenience, count(DISTINCT id) AS n_ids
FROM (SELECT h.id AS id, unnest(h.conveniences) AS m FROM {_ELEMENTS})
WHERE id IS NOT NULL AND m IS NOT NULL GROUP BY m
"""

_HOMEPAGE_ROWS = f"(SELECT h.id AS id, unnest({_ENTRIES}) AS x FROM {_ELEMENTS} WHERE h.id IS NOT NULL)"

HOMEPAGE_TYPE_COUNTS_SQL = f"""
SELECT x.type AS type, count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (WHERE x.isDeadUrl) AS n_dead_ids
FROM {_HOMEPAGE_ROWS} GROUP BY x.type
"""

DEAD_HOMEPAGE_URLS_SQL = f"""
SELECT x.url AS url, count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (WHERE x.isDeadUrl) AS n_dead_ids
FROM {_HOMEPAGE_ROWS} WHERE x.url IS NOT NULL GROUP BY x.url
HAVING count(DISTINCT id) FILTER (WHERE x.isDeadUrl) > 0
"""

_ID_KEYWORDS = f"""(SELECT DISTINCT id, k AS keyword FROM (SELECT h.id AS id, unnest(h.keywords) AS k FROM {_ELEMENTS})
                  WHERE id IS NOT NULL AND k IS NOT NULL)"""

TOP_KEYWORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_ids DESC, keyword) AS INTEGER) AS rank, keyword, n_ids
FROM (SELECT keyword, count(*) AS n_ids FROM {_ID_KEYWORDS} GROUP BY keyword)
ORDER BY n_ids DESC, keyword LIMIT 20
"""

TOP_KEYWORDS_PER_CATEGORY_SQL = f"""
WITH cats AS (SELECT DISTINCT h.id AS id, h.category AS category FROM {_ELEMENTS} WHERE h.id IS NOT NULL AND h.category IS NOT NULL),
counts AS (SELECT c.category, k.keyword, count(*) AS n_ids FROM cats c JOIN {_ID_KEYWORDS} k ON c.id = k.id GROUP BY 1, 2),
ranked AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY n_ids DESC, keyword) AS INTEGER) AS rank, keyword, n_ids FROM counts)
SELECT * FROM ranked WHERE rank <= 3
"""

SHARED_CONTACT_NUMBERS_SQL = f"""
WITH nums AS (
    SELECT DISTINCT id, d AS digits FROM (
        SELECT h.id AS id, regexp_replace(h.phone, '[^0-9]', '', 'g') AS d FROM {_ELEMENTS}
        UNION ALL SELECT h.id, regexp_replace(h.virtual_phone, '[^0-9]', '', 'g') FROM {_ELEMENTS}
    ) WHERE id IS NOT NULL AND d IS NOT NULL AND d <> ''
)
SELECT digits, count(*) AS n_ids, list_sort(list(id)) AS ids FROM nums GROUP BY digits HAVING count(*) >= 2
"""

_ID_CODES = f"""(SELECT DISTINCT id, c AS code FROM (SELECT h.id AS id, unnest(h.category_code_list) AS c FROM {_ELEMENTS})
               WHERE id IS NOT NULL AND c IS NOT NULL)"""

CATEGORY_CODE_PAIRS_SQL = f"""
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_ids
FROM {_ID_CODES} a JOIN {_ID_CODES} b ON a.id = b.id AND a.code < b.code GROUP BY 1, 2
"""

KEYWORD_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_ids DESC, keyword_a, keyword_b) AS INTEGER) AS rank, keyword_a, keyword_b, n_ids
FROM (SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_ids
      FROM {_ID_KEYWORDS} a JOIN {_ID_KEYWORDS} b ON a.id = b.id AND a.keyword < b.keyword GROUP BY 1, 2)
ORDER BY n_ids DESC, keyword_a, keyword_b LIMIT 20
"""

LISTINGS_PER_CITY_SQL = f"""
SELECT city, count(*) AS n_ids FROM (
    SELECT DISTINCT h.id AS id, nullif(regexp_extract(h.road_address, '^[\\s\\p{{Z}}]*([^\\s\\p{{Z}}]+)', 1), '') AS city
    FROM {_ELEMENTS} WHERE h.id IS NOT NULL
) GROUP BY city
"""

APPROX_TOP_KEYWORDS_SQL = f"""
WITH occ AS (SELECT k AS keyword FROM (SELECT unnest(h.keywords) AS k FROM {_ELEMENTS}) WHERE k IS NOT NULL),
counts AS (SELECT keyword, count(*) AS est_count FROM occ GROUP BY keyword)
SELECT keyword, est_count FROM counts WHERE est_count >= 0.01 * (SELECT count(*) FROM occ)
"""

CATEGORY_CODE_CONFLICTS_SQL = f"""
WITH p AS (SELECT DISTINCT h.category_code AS category_code, h.category AS category, h.id AS id FROM {_ELEMENTS}
           WHERE h.id IS NOT NULL AND h.category_code IS NOT NULL AND h.category IS NOT NULL),
n AS (SELECT category_code, category, count(*) AS n FROM p GROUP BY 1, 2)
SELECT category_code, count(*) AS n_names, list_sort(list(category)) AS names, CAST(sum(n) AS BIGINT) AS n_labels
FROM n GROUP BY category_code HAVING count(*) >= 2
"""
