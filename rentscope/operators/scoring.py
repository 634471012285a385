"""Cleaning and scoring of listings.

Every step here is a narrow projection (no shuffle), expressed with built-in
functions so that the whole chain compiles into one code-generated stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import lenient_number, zero_if_missing
from rentscope.profile import DEFAULT_PROFILE, ScoringProfile


def _has(df: DataFrame, name: str) -> bool:
    return name in df.columns


def _num(df: DataFrame, name: str) -> Column:
    """A money column as double with null/NaN -> 0; a missing column counts as 0."""
    return zero_if_missing(name) if _has(df, name) else F.lit(0.0)


def _text_num(df: DataFrame, name: str) -> Column:
    """A count-like column read leniently from text; a missing column counts as 0."""
    return lenient_number(name) if _has(df, name) else F.lit(0.0)


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Adds ``rent_n``, ``condo_fee_n``, ``property_tax_n`` (null/NaN -> 0) and
    ``rooms_n``, ``parking_n`` (plain decimal text, else 0)."""
    return df.withColumns(
        {
            "rent_n": _num(df, "rent"),
            "condo_fee_n": _num(df, "condo_fee"),
            "property_tax_n": _num(df, "property_tax"),
            "rooms_n": _text_num(df, "rooms"),
            "parking_n": _text_num(df, "parking"),
        }
    )


def area_m2_expr(c: Column | str = "area") -> Column:
    """Area text without every literal 'm²', read as a plain decimal, else 0."""
    col = F.col(c) if isinstance(c, str) else c
    return lenient_number(F.replace(col.cast("string"), F.lit("m²"), F.lit("")))


def clean_area(df: DataFrame) -> DataFrame:
    """Adds ``area_m2``: '92m²' -> 92, '92' -> 92, '92 m2' -> 0, '92,5' -> 0, null -> 0."""
    return df.withColumn("area_m2", area_m2_expr("area") if _has(df, "area") else F.lit(0.0))


def total_cost_expr(df: DataFrame) -> Column:
    """rent + condo_fee + property_tax, added in that order, nulls as 0."""
    return _num(df, "rent") + _num(df, "condo_fee") + _num(df, "property_tax")


def with_total_cost(df: DataFrame) -> DataFrame:
    """Recomputes ``total_cost``; a stored value is ignored."""
    return df.withColumn("total_cost", total_cost_expr(df))


def _bands_le(value: Column, bands, otherwise: int) -> Column:
    expr = None
    for bound, pts in bands:
        expr = (F.when(value <= bound, F.lit(pts)) if expr is None else expr.when(value <= bound, F.lit(pts)))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def _bands_ge(value: Column, bands, otherwise: int) -> Column:
    expr = None
    for bound, pts in bands:
        expr = (F.when(value >= bound, F.lit(pts)) if expr is None else expr.when(value >= bound, F.lit(pts)))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def cost_points_expr(total: Column, profile: ScoringProfile = DEFAULT_PROFILE) -> Column:
    return _bands_le(total, profile.cost_bands, profile.cost_else).cast("int")


def area_points_expr(area: Column, profile: ScoringProfile = DEFAULT_PROFILE) -> Column:
    return _bands_ge(area, profile.area_bands, profile.area_else).cast("int")


def room_points_expr(rooms: Column, profile: ScoringProfile = DEFAULT_PROFILE) -> Column:
    return (
        F.when(rooms >= profile.room_many, F.lit(profile.room_many_points))
        .when(rooms == profile.room_one, F.lit(profile.room_one_points))
        .otherwise(F.lit(profile.room_else))
        .cast("int")
    )


def location_points_expr(text: Column, profile: ScoringProfile = DEFAULT_PROFILE) -> Column:
    """First tier with a keyword in the lower-cased text; null text gets the default."""
    low = F.lower(text)
    expr = None
    for words, pts in profile.location_tiers:
        cond = reduce(lambda a, b: a | b, [low.contains(w) for w in words])
        expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
    base = expr.otherwise(F.lit(profile.location_else)) if expr is not None else F.lit(profile.location_else)
    return F.coalesce(base, F.lit(profile.location_else)).cast("int")


def amenity_points_expr(text: Column, profile: ScoringProfile = DEFAULT_PROFILE) -> Column:
    """Each keyword group found in the lower-cased text adds once; capped; null text 0."""
    low = F.coalesce(F.lower(text), F.lit(""))
    parts = [
        F.when(reduce(lambda a, b: a | b, [low.contains(w) for w in words]), F.lit(pts)).otherwise(F.lit(0))
        for words, pts in profile.amenity_groups
    ]
    total = reduce(lambda a, b: a + b, parts) if parts else F.lit(0)
    return F.least(total, F.lit(profile.amenity_cap)).cast("int")


def cost_points(df: DataFrame, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    df = with_total_cost(df)
    return df.withColumn("cost_points", cost_points_expr(F.col("total_cost"), profile))


def area_points(df: DataFrame, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    df = df if _has(df, "area_m2") else clean_area(df)
    return df.withColumn("area_points", area_points_expr(F.col("area_m2"), profile))


def room_points(df: DataFrame, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    df = df if _has(df, "rooms_n") else df.withColumn("rooms_n", _text_num(df, "rooms"))
    return df.withColumn("room_points", room_points_expr(F.col("rooms_n"), profile))


def location_points(df: DataFrame, profile: ScoringProfile = DEFAULT_PROFILE, source: str = "title") -> DataFrame:
    return df.withColumn("location_points", location_points_expr(F.col(source), profile))


def amenity_points(df: DataFrame, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    return df.withColumn("amenity_points", amenity_points_expr(F.col("title"), profile))


def score_listings(listings: DataFrame, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    """Adds the cleaned numbers, the five components and ``score`` (a whole number
    stored as double).  Keeps every row and every input column; ``total_cost`` is
    recomputed.  One projection, no shuffle."""
    df = listings
    rent, fee, tax = _num(df, "rent"), _num(df, "condo_fee"), _num(df, "property_tax")
    rooms = _text_num(df, "rooms")
    parking = _text_num(df, "parking")
    area = area_m2_expr("area") if _has(df, "area") else F.lit(0.0)
    df = df.withColumns(
        {
            "rent_n": rent,
            "condo_fee_n": fee,
            "property_tax_n": tax,
            "total_cost": rent + fee + tax,
            "area_m2": area,
            "rooms_n": rooms,
            "parking_n": parking,
        }
    )
    title = F.col("title") if _has(df, "title") else F.lit(None).cast("string")
    df = df.withColumns(
        {
            "cost_points": cost_points_expr(F.col("total_cost"), profile),
            "area_points": area_points_expr(F.col("area_m2"), profile),
            "room_points": room_points_expr(F.col("rooms_n"), profile),
            "location_points": location_points_expr(title, profile),
            "amenity_points": amenity_points_expr(title, profile),
        }
    )
    return df.withColumn(
        "score",
        (
            F.col("cost_points")
            + F.col("area_points")
            + F.col("room_points")
            + F.col("location_points")
            + F.col("amenity_points")
        ).cast("double"),
    )


REPORT_ORDER = (
    "ranking",
    "score",
    "title",
    "neighbourhood",
    "total_cost",
    "rent_per_m2",
    "rent",
    "area",
    "condo_fee",
    "property_tax",
    "rooms",
    "parking",
    "location_points",
    "amenity_points",
    "city",
    "url",
    "collected_at",
)


def report_columns(ranked: DataFrame, keys: tuple = ()) -> DataFrame:
    """Report projection: the standard report columns that are present, in
    report order, after any grouping ``keys``.  Cleaned numbers replace the raw
    text columns (area, rooms, parking, money) when they exist."""
    cleaned = {
        "rent": "rent_n",
        "condo_fee": "condo_fee_n",
        "property_tax": "property_tax_n",
        "area": "area_m2",
        "rooms": "rooms_n",
        "parking": "parking_n",
    }
    cols = [F.col(k) for k in keys]
    for name in REPORT_ORDER:
        if name in cleaned and cleaned[name] in ranked.columns:
            cols.append(F.col(cleaned[name]).alias(name))
        elif name in ranked.columns:
            cols.append(F.col(name))
    return ranked.select(*cols)
