"""The staging model (typed listings) and the mart (listings with area names)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.functions import clean


def clean_listings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """One typed row per raw sighting; repeats kept, nothing filtered.

    The detail phrases are joined with a space once and the room count, size
    and amenity flags are all read from that text, so a phrase split over two
    elements still matches.  ``strict=True`` fails the job on a price, room
    count or size that is present but unreadable.
    """
    d = clean.detail_text("detail")
    return raw.select(
        F.col("id").alias("listing_id"),
        clean.price("price", strict).alias("price"),
        clean.rooms(d, strict).alias("rooms"),
        clean.sqm(d, strict).alias("sqm"),
        clean.has_garage(d).alias("has_garage"),
        clean.is_cave(d).alias("is_cave"),
        clean.has_lift(d).alias("has_lift"),
        F.col("freguesia"),
        clean.listing_year("scraped_at").alias("listing_year"),
        clean.listing_month("scraped_at").alias("listing_month"),
    )


def area_names(area_map: DataFrame) -> DataFrame:
    """The dimension as ``(slug, geojson_name)``, for joins on the slug."""
    return area_map.select("slug", F.col("geoJSON").alias("geojson_name"))


def build_mart(staging: DataFrame, area_map: DataFrame) -> DataFrame:
    """Inner join of cleaned listings to the area map on the exact slug.

    Unknown and NULL slugs drop out, a repeated slug multiplies its rows, and
    the slug is replaced by the display name.  The dimension is broadcast
    when its measured size allows it; the fact table is never shuffled then.
    """
    names = area_names(area_map)
    joined = staging.join(names, staging["freguesia"] == names["slug"], "inner")
    return joined.select(
        "listing_id",
        "price",
        "rooms",
        "sqm",
        "has_garage",
        "is_cave",
        "has_lift",
        "listing_year",
        "listing_month",
        "geojson_name",
    )


def unmapped_rows(raw: DataFrame, area_map: DataFrame) -> DataFrame:
    """Raw rows whose slug equals no area-map slug (what the mart drops)."""
    slugs = area_map.select("slug").where(F.col("slug").isNotNull())
    return raw.join(slugs, raw["freguesia"] == slugs["slug"], "left_anti")


def unparseable_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose price, rooms or size cleans to NULL, with the reason."""
    typed = raw.select(
        "id",
        "scraped_at",
        "price",
        clean.price("price").isNull().alias("bad_price"),
        clean.rooms(clean.detail_text()).isNull().alias("bad_rooms"),
        clean.sqm(clean.detail_text()).isNull().alias("bad_sqm"),
    )
    return typed.where("bad_price or bad_rooms or bad_sqm")
