"""Declared schemas, field renames and output column orders.

Every reader in the package uses a declared schema: inferring one per file makes
column types depend on which values happen to occur (an always-NULL struct is
inferred as a string and its paths stop resolving).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()
L = LongType()
I = IntegerType()
D = DoubleType()
B = BooleanType()
STRINGS = ArrayType(S)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# One homepage entry; nested names keep the camelCase of the source.
HOMEPAGE = _struct(("url", S), ("type", S), ("order", L), ("isDeadUrl", B))
HOMEPAGES = _struct(("repr", HOMEPAGE), ("etc", ArrayType(HOMEPAGE)))
REVIEW_SETTING = _struct(("keyword", S))
COORDINATE = _struct(("x", S), ("y", S))
REF = _struct(("__ref", S))

# Listing entity fields: (source name in the page, record name, type).
# The record names are those of the chunk envelopes; two renames are irregular
# (reviewSettings -> review_setting, naverBookingUrl -> booking_url).
HOSPITAL_FIELDS: list[tuple[str, str, object]] = [
    ("id", "id", S),
    ("name", "name", S),
    ("category", "category", S),
    ("categoryCode", "category_code", S),
    ("categoryCodeList", "category_code_list", STRINGS),
    ("categoryCount", "category_count", L),
    ("description", "description", S),
    ("roadAddress", "road_address", S),
    ("road", "road", S),
    ("rcode", "rcode", S),
    ("virtualPhone", "virtual_phone", S),
    ("phone", "phone", S),
    ("paymentInfo", "payment_info", STRINGS),
    ("conveniences", "conveniences", STRINGS),
    ("reviewSettings", "review_setting", REVIEW_SETTING),
    ("keywords", "keywords", STRINGS),
    ("bookingBusinessId", "booking_business_id", S),
    ("bookingDisplayName", "booking_display_name", S),
    ("visitorReviewsScore", "visitor_reviews_score", D),
    ("visitorReviewsTotal", "visitor_reviews_total", L),
    ("visitorReviewsTextReviewTotal", "visitor_reviews_text_review_total", L),
    ("images", "images", STRINGS),
    ("homepages", "homepages", HOMEPAGES),
    ("naverBookingUrl", "booking_url", S),
    ("talktalkUrl", "talktalk_url", S),
    ("coordinate", "coordinate", COORDINATE),
]

# The listing entity as it appears in a page payload (camelCase), plus the
# panorama link that only the profile job follows.
HOSPITAL_PAYLOAD = _struct(*[(src, t) for src, _, t in HOSPITAL_FIELDS], ("streetPanorama", REF))

# The listing record of a chunk envelope (snake case, 26 fields).
HOSPITAL_RECORD = _struct(*[(dst, t) for _, dst, t in HOSPITAL_FIELDS])

# ROOT_QUERY.hospital: the link to the page's listing and two counters.
ROOT_HOSPITAL = _struct(
    ("base", REF),
    ("fsasReviews", _struct(("total", L))),
    ("kinQna", _struct(("answerCount", L))),
)
ROOT_RECORD = _struct(("hospital", ROOT_HOSPITAL))

# A chunk envelope: {"root": [...], "hospital": [...]}.
ENVELOPE = _struct(("root", ArrayType(ROOT_RECORD)), ("hospital", ArrayType(HOSPITAL_RECORD)))

# Panorama entity: coordinates are read as text and parsed with try_cast, since
# they occur both quoted and as bare numbers.
PANORAMA_PAYLOAD = _struct(("lon", S), ("lat", S))

# Raw page table and chunk envelope table as stored in Parquet.
PLACE_PAGES = _struct(
    ("dump_file", S), ("page_pos", I), ("fetched_at", TimestampType()), ("target_id", S), ("page", S)
)
LISTING_CHUNKS = StructType(
    [
        StructField("chunk_id", L, True),
        StructField("chunk_file", S, True),
        StructField("arrived_at", TimestampType(), True),
    ]
    + ENVELOPE.fields
)

# The 41-column listing table, in order, with its types.
LISTING_COLUMNS: list[tuple[str, object]] = [
    ("id", S),
    ("name", S),
    ("category", S),
    ("category_code", S),
    ("category_code_list", S),
    ("category_count", L),
    ("description", S),
    ("road_address", S),
    ("road", S),
    ("rcode", S),
    ("virtual_phone", S),
    ("phone", S),
    ("payment_info", S),
    ("conveniences", S),
    ("review_keyword", S),
    ("booking_business_id", S),
    ("booking_display_name", S),
    ("visitor_reviews_score", D),
    ("visitor_reviews_total", L),
    ("visitor_reviews_text_review_total", L),
    ("is_rep", S),
    ("booking_url", S),
    ("talktalk_url", S),
    ("lon", S),
    ("lat", S),
    ("description_length", I),
    ("images_count", I),
    ("photo_review_ratio", D),
    ("homepages_url", S),
    ("homepages_type", S),
    ("homepages_order", I),
    ("is_smart_phone", B),
    ("is_zero_pay", B),
    ("isDeadUrl", S),
    ("keywords_1", S),
    ("keywords_2", S),
    ("keywords_3", S),
    ("keywords_4", S),
    ("keywords_5", S),
    ("fsas_reviews_count", L),
    ("kin_qna_count", L),
]
LISTING_NAMES = [n for n, _ in LISTING_COLUMNS]
LISTING = _struct(*LISTING_COLUMNS)
# As read back from CSV parts: every column is text.
LISTING_TEXT = _struct(*[(n, S) for n in LISTING_NAMES])

# The 30-column profile table. The first 20 columns are the de-duplication key.
PROFILE_COLUMNS: list[tuple[str, object]] = [
    ("id", S),
    ("name", S),
    ("keyword", S),
    ("description", S),
    ("road", S),
    ("booking_business_id", S),
    ("booking_display_name", S),
    ("category", S),
    ("category_code", S),
    ("category_code_list", S),
    ("category_count", S),
    ("rcode", S),
    ("virtual_phone", S),
    ("phone", S),
    ("naver_booking_url", S),
    ("conveniences", S),
    ("talktalk_url", S),
    ("road_address", S),
    ("keywords", S),
    ("payment_info", S),
    ("ref", S),
    ("lon", S),
    ("lat", S),
    ("is_smart_phone", B),
    ("zero_pay", B),
    ("keywords_1", S),
    ("keywords_2", S),
    ("keywords_3", S),
    ("keywords_4", S),
    ("keywords_5", S),
]
PROFILE_NAMES = [n for n, _ in PROFILE_COLUMNS]
PROFILE_KEY = PROFILE_NAMES[:20]
PROFILE = _struct(*PROFILE_COLUMNS)

# Profile fields merged per entity: (source field in the page, profile name).
# reviewSettings and streetPanorama are merged as whole structs; keyword and ref
# are read from the chosen struct.
PROFILE_SOURCE_FIELDS: list[tuple[str, str]] = [
    ("id", "id"),
    ("name", "name"),
    ("reviewSettings", "review_settings"),
    ("description", "description"),
    ("road", "road"),
    ("bookingBusinessId", "booking_business_id"),
    ("bookingDisplayName", "booking_display_name"),
    ("category", "category"),
    ("categoryCode", "category_code"),
    ("categoryCodeList", "category_code_list"),
    ("categoryCount", "category_count"),
    ("rcode", "rcode"),
    ("virtualPhone", "virtual_phone"),
    ("phone", "phone"),
    ("naverBookingUrl", "naver_booking_url"),
    ("conveniences", "conveniences"),
    ("talktalkUrl", "talktalk_url"),
    ("roadAddress", "road_address"),
    ("keywords", "keywords"),
    ("paymentInfo", "payment_info"),
    ("streetPanorama", "street_panorama"),
]

# Entity key conventions of the pages.
ROOT_KEY = "ROOT_QUERY"
HOSPITAL_TYPE = "HospitalBase"
HOSPITAL_PREFIX = "HospitalBase:"
PANORAMA_PREFIX = "Panorama:"
ROOT_MEMBER = "hospital"

# Payment method that marks the zero-fee mobile payment, and the mobile prefix.
ZERO_PAY = "제로페이"
MOBILE_PREFIX = "010"
# Homepage type that marks a blog.
BLOG_TYPE = "블로그"

CHUNK_SIZE = 1000
