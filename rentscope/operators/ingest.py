"""From landed result pages to validated listings.

Each page's embedded JSON is parsed once into a VARIANT; every ad element is
then judged on its own, so a malformed ad never takes its neighbours with it.
Everything is per-row and narrow except removing copies and choosing usable
pages, which need the pages of one run together (a small group: one row per page
and attempt).  The ``html`` column is dropped right after parsing, before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import json as J
from rentscope.functions.html import script_text
from rentscope.functions.money import brl_amount
from rentscope.functions.text import strip_ws

FETCH_KEYS = ("run_id", "page_no", "attempt")
OUTCOMES = ("fetch_error", "http_error", "no_payload", "bad_json", "no_ads", "ok")
PROPERTY_NAMES = ("condominio", "iptu", "size", "rooms", "garage_spaces")
FEES = ("condominio", "iptu")
POLICIES = ("stop_on_failure", "retry_then_skip", "stop_on_empty")
RETRYABLE = ("fetch_error", "http_error", "no_payload")


def distinct_fetches(parsed: DataFrame) -> DataFrame:
    """One row per (run_id, page_no, attempt); rows sharing those are copies.
    Expects parsed pages, so that no ``html`` is shuffled.  The exchange is on
    run_id, which also serves the per-run page windows."""
    return parsed.repartition("run_id").dropDuplicates(list(FETCH_KEYS))


def extract_payload(pages: DataFrame, script_id: str = "__NEXT_DATA__") -> DataFrame:
    """Adds ``ads`` (array<variant> or null), ``outcome``, ``body_outcome`` and
    ``n_ads``, and drops ``html``.

    outcome: fetch_error (no response), http_error (status outside 2xx),
    no_payload (no script with that id outside comments), bad_json, no_ads
    (ads absent, null, not an array or empty) or ok.  For ``body_outcome`` only a
    missing body is a fetch error, and the body decides the rest.

    Of a repeated JSON key the last value counts, for which this turns on a setting of the session."""
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = pages.withColumn("_text", script_text(F.col("html"), script_id))
    # Parsed as the first of two elements, text behind the payload makes it invalid.
    df = df.withColumn("_pair", F.try_parse_json(F.concat(F.lit("["), "_text", F.lit(',"#end#"]'))))
    valid = F.coalesce(F.try_variant_get(F.col("_pair"), "$[1]", "string") == "#end#", F.lit(False))
    df = df.withColumn("_valid", valid)
    ads = F.try_variant_get(F.col("_pair"), "$[0].props.pageProps.ads", "array<variant>")
    df = df.withColumn("ads", F.when(F.col("_valid"), ads))
    body = (
        F.when(F.col("html").isNull(), "fetch_error")
        .when(F.col("_text").isNull(), "no_payload")
        .when(~F.col("_valid"), "bad_json")
        .when(F.col("ads").isNull() | (F.size("ads") == 0), "no_ads")
        .otherwise("ok")
    )
    df = df.withColumn("body_outcome", body)
    outcome = (
        F.when(F.col("http_status").isNull(), "fetch_error")
        .when((F.col("http_status") < 200) | (F.col("http_status") > 299), "http_error")
        .when(F.col("html").isNull(), "no_payload")
        .otherwise(F.col("body_outcome"))
    )
    df = df.withColumn("outcome", outcome)
    df = df.withColumn("n_ads", F.when(F.col("outcome") == "ok", F.size("ads")).otherwise(0).cast("int"))
    return df.drop("_text", "_pair", "_valid", "html")


AD_STRUCT = "struct<subject:variant, price:variant, url:variant, locationDetails:variant, properties:variant>"
LOC_STRUCT = "struct<neighbourhood:variant, municipality:variant>"
PROP_STRUCT = "array<struct<name:variant, value:variant>>"
PROP_NAMES = "array<struct<name:string>>"


def explode_ads(payloads: DataFrame, every_fetch: bool = False) -> DataFrame:
    """One row per element of the ads array of ok fetches, with ``position``
    (from 0), the element as ``ad``, its JSON ``kind`` and ``_ad``, the element
    read once as a struct of its known members (null unless an object).

    Other fetches explode an empty array instead of being filtered out: a filter
    on ``outcome`` would be pushed below the parsing projection and repeat the
    page parse inside the predicate.  With ``every_fetch``, the body alone decides
    whether a fetch has ads, and one without keeps a row whose position is null."""
    explode = F.posexplode_outer if every_fetch else F.posexplode
    ads = F.when(F.col("body_outcome" if every_fetch else "outcome") == "ok", F.col("ads"))
    keep = [c for c in payloads.columns if c != "ads"]
    out = payloads.select(*keep, explode(ads).alias("position", "ad"))
    out = out.withColumn("position", F.col("position").cast("int"))
    out = out.withColumn("_ad", F.try_variant_get(F.col("ad"), "$", AD_STRUCT))
    return out.withColumn("kind", F.when(F.col("_ad").isNotNull(), F.lit("object")).otherwise(J.kind(F.col("ad"))))


def _loc_value(loc: Column, key: str) -> Column:
    """'N/A' when locationDetails or the key is absent; null when either is JSON
    null or locationDetails is not an object; else the value if a string."""
    v = F.col("_loc")[key]
    absent = loc.isNull() | (F.col("_loc").isNotNull() & v.isNull())
    return F.when(absent, F.lit("N/A")).otherwise(J.as_string(v))


def ad_fields(ads: DataFrame) -> DataFrame:
    """Adds ``title`` (subject stripped of Unicode white space, null unless a
    string), ``price_text``, ``url`` ('' when absent, null when JSON null),
    ``neighbourhood`` and ``city`` ('N/A' when locationDetails or the key is
    absent, null when JSON null)."""
    loc = F.col("_ad.locationDetails")
    url = F.col("_ad.url")
    df = ads.withColumn("_loc", F.try_variant_get(loc, "$", LOC_STRUCT))
    return df.withColumns(
        {
            "title": strip_ws(J.as_string(F.col("_ad.subject"))),
            "price_text": J.as_string(F.col("_ad.price")),
            "url": F.when(url.isNull(), F.lit("")).otherwise(J.as_string(url)),
            "neighbourhood": _loc_value(loc, "neighbourhood"),
            "city": _loc_value(loc, "municipality"),
        }
    )


def pivot_properties(ads: DataFrame, names=PROPERTY_NAMES) -> DataFrame:
    """Adds one text column per property name: the value of the last property
    with that name (array order), when it is a JSON string; null otherwise.
    Also adds ``_props`` (the list read as name/value variants, null unless an
    array; non-object items are null) and ``<name>_v`` (the raw value).

    The last match is the first one in the reversed lists, so no per-item lambda runs."""
    props = F.col("_ad.properties")
    df = ads.withColumns(
        {
            "_props": F.try_variant_get(props, "$", PROP_STRUCT),
            "_pnames": F.try_variant_get(props, "$", PROP_NAMES).getField("name"),
        }
    )
    df = df.withColumns({"_last_names": F.reverse("_pnames"), "_last_values": F.reverse(F.col("_props").getField("value"))})
    at = lambda n: (F.array_position("_last_names", n) - 1).cast("int")  # outside the list if there is none
    df = df.withColumns({n + "_v": F.get("_last_values", at(n)) for n in names}).drop("_last_names", "_last_values")
    return df.withColumns({n: J.as_string(F.col(n + "_v")) for n in names})


def parse_money(df: DataFrame, text_col: str = "price_text", out: str = "rent") -> DataFrame:
    """Adds ``out`` (amount or null) and ``readable``."""
    df = df.withColumn(out, brl_amount(F.col(text_col)))
    return df.withColumn("readable", F.when(F.col(text_col).isNotNull(), F.col(out).isNotNull()))


def reject_reason_expr() -> Column:
    """First rule an ad element breaks, or null when it is accepted.  Needs the
    columns that ``validate_ads`` adds before it."""
    price = F.col("_ad.price")
    loc = F.col("_ad.locationDetails")
    props_raw = F.col("_ad.properties")
    props = F.col("_props")
    # Every item must be an object with both keys (a JSON null value counts).
    bad_item = F.exists(props, lambda p: p.isNull() | p["name"].isNull() | p["value"].isNull())

    def bad_fee(name: str) -> Column:
        present = F.array_contains(F.col("_pnames"), F.lit(name))
        return present & F.col(name + "_amount").isNull()

    return (
        F.when(F.col("kind") != "object", "not_object")
        .when(F.col("title").isNull() | (F.col("title") == ""), "bad_subject")
        .when(price.isNull() | F.is_variant_null(price) | (F.col("price_text") == ""), "missing_price")
        .when(loc.isNotNull() & F.col("_loc").isNull(), "bad_location")
        .when(props_raw.isNotNull() & (props.isNull() | bad_item), "bad_properties")
        .when(bad_fee(FEES[0]) | bad_fee(FEES[1]), "bad_fee")
        .when(F.col("rent").isNull(), "bad_price")
    )


def validate_ads(ads: DataFrame) -> DataFrame:
    """Full per-element view: fields, properties, money and ``reject_reason``.  ``<fee>_amount``
    is 0 for an empty text and null for one that is no money."""
    df = pivot_properties(ad_fields(ads))
    df = parse_money(df).withColumns({n + "_amount": F.when(F.col(n) == "", 0.0).otherwise(brl_amount(F.col(n))) for n in FEES})
    return df.withColumn("reject_reason", reject_reason_expr())


def _fee(name: str) -> Column:
    return F.when(F.col(name).isNull(), F.lit(0.0)).otherwise(F.col(name + "_amount"))


def _raw_text(name: str) -> Column:
    v = F.col(name + "_v")
    return F.when(v.isNull(), F.lit("0")).otherwise(F.coalesce(J.as_string(v), F.try_variant_get(v, "$", "string")))


def listing_rows(validated: DataFrame, *more: Column | str) -> DataFrame:
    """Ads as 15-field listing rows (fees absent or empty count 0,
    area/rooms/parking text '0' when absent, seq = page * 1000 + position),
    with ``more`` columns behind them."""
    rent = F.col("rent")
    fee, tax = _fee("condominio"), _fee("iptu")
    return validated.select(
        "search_id",
        "run_id",
        (F.col("page_no").cast("long") * 1000 + F.col("position")).alias("seq"),
        "title",
        rent.alias("rent"),
        fee.alias("condo_fee"),
        tax.alias("property_tax"),
        (rent + fee + tax).alias("total_cost"),
        "neighbourhood",
        "city",
        _raw_text("size").alias("area"),
        "url",
        _raw_text("garage_spaces").alias("parking"),
        _raw_text("rooms").alias("rooms"),
        F.col("fetched_at").alias("collected_at"),
        *more,
    )


def choose_attempts(payloads: DataFrame, policy: str, max_attempts: int = 3) -> DataFrame:
    """The attempt that counts for each (run_id, page_no) under ``policy``."""
    if policy != "retry_then_skip":
        return payloads.where(F.col("attempt") == 1)
    cand = payloads.where(F.col("attempt") <= max_attempts)
    settled = ~F.col("outcome").isin(*RETRYABLE)
    w = Window.partitionBy("run_id", "page_no").orderBy(
        F.when(settled, 0).otherwise(1), F.when(settled, F.col("attempt")).otherwise(-F.col("attempt"))
    )
    return cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _action(policy: str) -> Column:
    o = F.col("outcome")
    if policy == "stop_on_failure":
        return F.when(o == "ok", "keep").otherwise("stop")
    if policy == "retry_then_skip":
        return F.when(o == "ok", "keep").otherwise("skip")
    if policy == "stop_on_empty":
        return F.when(o == "ok", "keep").when(o.isin("fetch_error", "bad_json"), "skip").otherwise("stop")
    raise ValueError(f"unknown policy {policy!r}")


def mark_usable(payloads: DataFrame, policy: str = "stop_on_failure", max_attempts: int = 3) -> DataFrame:
    """Keeps the counted attempt of each page (all columns) and adds ``kept``.
    Under stop_on_empty the body alone gives a page's outcome.
    A stop drops that page and all later pages of the run; a skip drops only
    that page.  Both windows run inside one run, so they share the run_id
    partitioning and need no exchange of their own."""
    if policy == "stop_on_empty":
        payloads = payloads.withColumn("outcome", F.col("body_outcome"))
    chosen = choose_attempts(payloads, policy, max_attempts)
    act = _action(policy)
    w = Window.partitionBy("run_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stopped = F.max(F.when(act == "stop", 1).otherwise(0)).over(w)
    return chosen.withColumn("kept", (act == "keep") & (stopped == 0))


def usable_pages(fetches: DataFrame, policy: str = "stop_on_failure", max_attempts: int = 3) -> DataFrame:
    """One row per (run_id, page_no): the counted ``attempt``, its ``outcome`` and
    ``kept``.  Expects parsed fetches without copies (see ``distinct_fetches``)."""
    return mark_usable(fetches, policy, max_attempts).select(
        F.lit(policy).alias("policy"), "run_id", "page_no", "search_id", "attempt", "outcome", "kept"
    )


def fetch_elements(pages: DataFrame) -> DataFrame:
    """Every ad of every landed fetch, parsed and validated once, without a shuffle.

    Rows carry the listing columns, the fetch (``page_no``, ``attempt`` and its
    outcomes), ``position``, ``reject_reason`` and the text of a rejected ad.  A
    fetch without ads has one row without a position.  Stored, these rows give
    the listings under any page-failure policy (see ``collect_listings``)."""
    validated = validate_ads(explode_ads(extract_payload(pages), every_fetch=True))
    rejected = F.when(F.col("reject_reason").isNotNull(), F.to_json(F.col("ad"))).alias("ad_json")
    return listing_rows(validated, "page_no", "attempt", "outcome", "body_outcome", "position", "reject_reason", rejected)


def collect_listings(elements: DataFrame, policy: str = "stop_on_failure", max_attempts: int = 3):
    """Rows of ``fetch_elements`` -> (listings, rejected, page outcomes).

    ``listings`` are accepted ads of kept pages; ``rejected`` holds each rejected
    element with its reason and source fetch; ``outcomes`` counts the counted
    page attempts per run and outcome.  Copies of a fetch count once."""
    fetches = elements.where(F.coalesce("position", F.lit(0)) == 0).select("search_id", *FETCH_KEYS, "outcome", "body_outcome")
    marked = mark_usable(distinct_fetches(fetches), policy, max_attempts)
    ads = elements.where("position is not null").join(marked.where("kept").select(*FETCH_KEYS), list(FETCH_KEYS), "left_semi")
    ads = ads.dropDuplicates([*FETCH_KEYS, "position"])
    listings = ads.where("reject_reason is null").drop(
        "page_no", "attempt", "outcome", "body_outcome", "position", "reject_reason", "ad_json"
    )
    rejected = ads.where("reject_reason is not null").select(
        "search_id", *FETCH_KEYS, "position", "reject_reason", "ad_json"
    )
    outcomes = marked.groupBy("run_id", "search_id", "outcome").agg(F.count(F.lit(1)).alias("n_pages"))
    return listings, rejected, outcomes
