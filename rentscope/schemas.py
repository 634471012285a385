"""Declared schemas of every table the jobs read or write.

Every source is read with one of these; nothing relies on schema inference.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


SEARCHES = _s(
    ("search_id", StringType()),
    ("min_rent", IntegerType()),
    ("max_rent", IntegerType()),
    ("min_area", IntegerType()),
    ("rooms", IntegerType()),
    ("state_code", StringType()),
    ("region", StringType()),
    ("max_pages", IntegerType()),
)

SEARCH_RUNS = _s(
    ("run_id", LongType()),
    ("search_id", StringType()),
    ("run_ts", TimestampNTZType()),
    ("landed_at", TimestampNTZType()),
    ("max_pages", IntegerType()),
)

RESULT_PAGES = _s(
    ("search_id", StringType()),
    ("run_id", LongType()),
    ("page_no", IntegerType()),
    ("attempt", IntegerType()),
    ("http_status", IntegerType()),
    ("html", StringType()),
    ("fetched_at", TimestampNTZType()),
)

# One row per ad sighting, as collected (fees already numeric, area/rooms/parking raw text).
LISTING_ARCHIVE = _s(
    ("run_id", LongType()),
    ("search_id", StringType()),
    ("seq", LongType()),
    ("title", StringType()),
    ("rent", DoubleType()),
    ("condo_fee", DoubleType()),
    ("property_tax", DoubleType()),
    ("total_cost", DoubleType()),
    ("neighbourhood", StringType()),
    ("city", StringType()),
    ("area", StringType()),
    ("url", StringType()),
    ("parking", StringType()),
    ("rooms", StringType()),
    ("collected_at", StringType()),
)

# Listings produced from landed pages: same fields, collection time typed.
COLLECTED_LISTINGS = _s(
    ("search_id", StringType()),
    ("run_id", LongType()),
    ("seq", LongType()),
    ("title", StringType()),
    ("rent", DoubleType()),
    ("condo_fee", DoubleType()),
    ("property_tax", DoubleType()),
    ("total_cost", DoubleType()),
    ("neighbourhood", StringType()),
    ("city", StringType()),
    ("area", StringType()),
    ("url", StringType()),
    ("parking", StringType()),
    ("rooms", StringType()),
    ("collected_at", TimestampNTZType()),
)

SEEN_STATE_RAW = _s(
    ("url", StringType()),
    ("first_seen", StringType()),
    ("last_score", DoubleType()),
)

SEEN = _s(
    ("url", StringType()),
    ("first_seen", TimestampNTZType()),
    ("last_score", DoubleType()),
)

IGNORED_URLS = _s(("url", StringType()))

RUN_LOGS = _s(
    ("log_file", StringType()),
    ("run_id", LongType()),
    ("search_id", StringType()),
    ("started_at", StringType()),
    ("status", StringType()),
    ("n_listings", LongType()),
    ("n_top", LongType()),
    ("n_alerts", LongType()),
    ("elapsed_s", DoubleType()),
    ("messages", ArrayType(StringType())),
)

ALERTS = _s(
    ("search_id", StringType()),
    ("run_id", LongType()),
    ("ranking", LongType()),
    ("score", DoubleType()),
    ("title", StringType()),
    ("neighbourhood", StringType()),
    ("total_cost", DoubleType()),
    ("url", StringType()),
    ("alert_type", StringType()),
)

TOP_REPORT = _s(
    ("search_id", StringType()),
    ("run_id", LongType()),
    ("ranking", LongType()),
    ("score", DoubleType()),
    ("title", StringType()),
    ("neighbourhood", StringType()),
    ("total_cost", DoubleType()),
    ("rent_per_m2", DoubleType()),
    ("rent", DoubleType()),
    ("area", DoubleType()),
    ("condo_fee", DoubleType()),
    ("property_tax", DoubleType()),
    ("rooms", DoubleType()),
    ("parking", DoubleType()),
    ("location_points", IntegerType()),
    ("amenity_points", IntegerType()),
    ("city", StringType()),
    ("url", StringType()),
    ("collected_at", TimestampNTZType()),
)

REJECTED_ADS = _s(
    ("search_id", StringType()),
    ("run_id", LongType()),
    ("page_no", IntegerType()),
    ("attempt", IntegerType()),
    ("position", IntegerType()),
    ("reject_reason", StringType()),
    ("ad_json", StringType()),
)

PAGE_OUTCOMES = _s(
    ("run_id", LongType()),
    ("search_id", StringType()),
    ("outcome", StringType()),
    ("n_pages", LongType()),
)

RUN_LEDGER = _s(
    ("run_id", LongType()),
    ("search_id", StringType()),
    ("run_ts", TimestampNTZType()),
    ("landed_at", TimestampNTZType()),
    ("decision", StringType()),
    ("batch_id", LongType()),
)

KEPT = BooleanType()

RUN_IDS = _s(("run_id", LongType()))

# Runs that a batch of pages collected anew, or whose alerts it changed.
PAGE_LEDGER = _s(
    ("run_id", LongType()),
    ("run_ts", TimestampNTZType()),
    ("collected", BooleanType()),
)

# The score that a run left for a url.
RUN_SCORES = _s(
    ("url", StringType()),
    ("run_id", LongType()),
    ("run_ts", TimestampNTZType()),
    ("score", DoubleType()),
)
