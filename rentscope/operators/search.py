"""Saved searches: request URLs and the predicates a search applies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators.scoring import area_m2_expr, zero_if_missing
from rentscope.functions.text import lenient_number

BASE_URL = "https://imoveis.example/"


def search_requests(searches: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """One request row per search and page 1..max_pages (none when max_pages <= 0).
    The path carries state, region and rooms; the query carries the rent range
    (ps, pe), minimum area (ss), sf=1 and the page number (o)."""
    pages = searches.where(F.col("max_pages") >= 1).withColumn(
        "page_no", F.explode(F.sequence(F.lit(1), F.col("max_pages")))
    )
    url = F.format_string(
        base_url + "%s/%s/apartamentos/%d-quartos?ps=%d&pe=%d&ss=%d&sf=1&o=%d",
        F.lower("state_code"),
        F.coalesce(F.col("region"), F.lit("")),
        F.col("rooms"),
        F.col("min_rent"),
        F.col("max_rent"),
        F.col("min_area"),
        F.col("page_no"),
    )
    return pages.select("search_id", F.col("page_no").cast("int"), url.alias("url"))


def search_filter(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Listings that satisfy their own search: min_rent <= rent <= max_rent
    (inclusive; an inverted range keeps nothing), area >= min_area and
    rooms >= rooms.  Listings of unknown searches are dropped.

    Adaptive execution picks the join by the size of the searches and splits the
    partition of a hot search."""
    s = searches.select(
        "search_id",
        F.col("min_rent").alias("_min_rent"),
        F.col("max_rent").alias("_max_rent"),
        F.col("min_area").alias("_min_area"),
        F.col("rooms").alias("_rooms"),
    )
    df = listings.withColumns(
        {
            "rent_n": zero_if_missing("rent"),
            "area_m2": area_m2_expr("area") if "area_m2" not in listings.columns else F.col("area_m2"),
            "rooms_n": lenient_number("rooms") if "rooms_n" not in listings.columns else F.col("rooms_n"),
        }
    )
    return (
        df.join(s, "search_id", "inner")
        .where(
            (F.col("rent_n") >= F.col("_min_rent"))
            & (F.col("rent_n") <= F.col("_max_rent"))
            & (F.col("area_m2") >= F.col("_min_area"))
            & (F.col("rooms_n") >= F.col("_rooms"))
        )
        .drop("_min_rent", "_max_rent", "_min_area", "_rooms")
    )
