"""Per-area measures over the listing mart and the listings' latest state.

Every measure is one aggregation keyed by area (and month where relevant),
with partial aggregation before the shuffle, so a hot area costs no more
than a cold one after the map side.  Windows only run over small results
(areas of one month, room counts of one area).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casaflow.operators.staging import area_names

# Accuracy of approximate quantiles: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Theta sketches keep 2^14 hashes: exact below that many distinct ids, and
# a relative standard error of about 0.8 % above it.
THETA_LG_NOMINAL_ENTRIES = 14


def median_rent(mart: DataFrame) -> DataFrame:
    """Exact quartiles of rent per area over all sightings with a price.

    Linear interpolation between order statistics at position (n - 1) * q.
    Spark's exact percentile keeps one counter per distinct price, so its
    memory is bounded by the distinct rents of an area, not by its rows.
    """
    q = F.percentile("price", [0.25, 0.5, 0.75])
    return (
        mart.where(F.col("price").isNotNull())
        .groupBy("geojson_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "geojson_name",
            "n",
            F.col("q")[0].cast("double").alias("p25"),
            F.col("q")[1].cast("double").alias("median"),
            F.col("q")[2].cast("double").alias("p75"),
        )
    )


def approx_rent_quantiles(mart: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of rent per area in bounded memory.

    Each quartile is a price present in the area, with rank error at most
    n / accuracy; ``n`` is exact.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        mart.where(F.col("price").isNotNull())
        .groupBy("geojson_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "geojson_name",
            "n",
            F.col("q")[0].cast("int").alias("p25"),
            F.col("q")[1].cast("int").alias("p50"),
            F.col("q")[2].cast("int").alias("p75"),
        )
    )


def approx_distinct_listings(mart: DataFrame, lg_k: int = THETA_LG_NOMINAL_ENTRIES) -> DataFrame:
    """Estimated distinct listings per area from a mergeable theta sketch.

    Exact while an area has fewer than 2^lg_k distinct ids.
    """
    return mart.groupBy("geojson_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("listing_id", lg_k)).cast("bigint").alias("est_listings")
    )


def distinct_listings(mart: DataFrame) -> DataFrame:
    """Distinct listings against sightings per area."""
    g = mart.groupBy("geojson_name").agg(
        F.countDistinct("listing_id").alias("n_listings"), F.count(F.lit(1)).alias("n_sightings")
    )
    return g.withColumn(
        "sightings_per_listing", (F.col("n_sightings") / F.nullif("n_listings", F.lit(0))).cast("double")
    )


def amenity_shares(mart: DataFrame) -> DataFrame:
    """Share of sightings with garage, lift and basement per area (over
    rows where that flag is known)."""

    def share(flag: str):
        known = F.count(flag)
        return (F.count(F.when(F.col(flag), 1)) / F.nullif(known, F.lit(0))).cast("double")

    return mart.groupBy("geojson_name").agg(
        share("has_garage").alias("garage_share"),
        share("has_lift").alias("lift_share"),
        share("is_cave").alias("cave_share"),
        F.count(
            F.when(
                F.col("has_garage").isNotNull() & F.col("has_lift").isNotNull() & F.col("is_cave").isNotNull(), 1
            )
        ).alias("n_flagged"),
    )


def month_trend(mart: DataFrame) -> DataFrame:
    """Average rent and size, sightings and distinct listings per area and
    collection month."""
    return mart.groupBy("geojson_name", "listing_year", "listing_month").agg(
        F.avg("price").cast("double").alias("avg_price"),
        F.avg("sqm").cast("double").alias("avg_sqm"),
        F.count(F.lit(1)).alias("n_sightings"),
        F.countDistinct("listing_id").alias("n_listings"),
    )


def rank_by_rent_month(trend: DataFrame) -> DataFrame:
    """Areas ranked by average rent within each month (ties share a rank)."""
    t = trend.where(F.col("avg_price").isNotNull())
    month = Window.partitionBy("listing_year", "listing_month")
    return t.select(
        "listing_year",
        "listing_month",
        "geojson_name",
        "avg_price",
        F.rank().over(month.orderBy(F.col("avg_price").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(month).alias("n_areas"),
    )


def rent_change_mom(trend: DataFrame) -> DataFrame:
    """Change of average rent against the same area's previous calendar
    month; no value when that month is absent.

    A lag over each area's months (a few dozen rows per area), instead of a
    self-join that would compute the trend twice.
    """
    idx = F.col("listing_year") * 12 + F.col("listing_month")
    w = Window.partitionBy("geojson_name").orderBy(idx)
    prev = F.when(F.lag(idx).over(w) == idx - 1, F.lag("avg_price").over(w))
    with_prev = trend.select("geojson_name", "listing_year", "listing_month", "avg_price", prev.alias("prev_avg_price"))
    change = F.when(
        F.col("prev_avg_price") != 0,
        100 * (F.col("avg_price") - F.col("prev_avg_price")) / F.col("prev_avg_price"),
    )
    return with_prev.select(
        "geojson_name",
        "listing_year",
        "listing_month",
        "avg_price",
        "prev_avg_price",
        change.cast("double").alias("change_pct"),
    )


def rent_per_sqm(mart: DataFrame) -> DataFrame:
    """Mean rent per square metre per area, over rows with price and size."""
    rows = mart.where(F.col("price").isNotNull() & (F.col("sqm") > 0))
    return rows.groupBy("geojson_name").agg(
        F.avg(F.col("price") / F.col("sqm")).cast("double").alias("avg_price_per_sqm"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def rooms_mix(mart: DataFrame) -> DataFrame:
    """Sightings per area and room count (NULL its own group) and their share."""
    g = mart.groupBy("geojson_name", "rooms").agg(F.count(F.lit(1)).alias("n_sightings"))
    area = Window.partitionBy("geojson_name")
    return g.withColumn(
        "share", (F.col("n_sightings") / F.sum("n_sightings").over(area)).cast("double")
    )


def current_summary(latest: DataFrame, area_map: DataFrame) -> DataFrame:
    """Area averages counting each listing once, from its latest sighting."""
    names = area_names(area_map)
    j = latest.join(names, latest["freguesia"] == names["slug"], "inner")
    return j.groupBy("geojson_name").agg(
        F.avg("price").cast("double").alias("avg_price"),
        F.avg("sqm").cast("double").alias("avg_sqm"),
        F.count(F.lit(1)).alias("n_listings"),
    ).select("avg_price", "avg_sqm", "n_listings", F.col("geojson_name").alias("freguesia"))


def top_rents(latest: DataFrame, area_map: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most expensive current listings per area.

    Ranked by price descending, then id ascending.  The filter on the row
    number lets the optimizer keep only ``k`` rows per area in every task
    before the shuffle (a window group limit), so a hot area sends ``k``
    rows per task, not all its listings.
    """
    slugs = area_names(area_map)
    known = latest.where(F.col("price").isNotNull()).join(
        slugs.select("slug").distinct(), latest["freguesia"] == F.col("slug"), "left_semi"
    )
    w = Window.partitionBy("freguesia").orderBy(F.col("price").desc(), F.col("id").asc())
    ranked = known.select("freguesia", "id", "price", F.row_number().over(w).alias("rank")).where(
        F.col("rank") <= k
    )
    j = ranked.join(slugs, ranked["freguesia"] == slugs["slug"], "inner")
    return j.select("geojson_name", F.col("rank").cast("int").alias("rank"), "id", "price")
