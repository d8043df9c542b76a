"""Analytical jobs over the raw log and the mart: listing history, area
measures, sketches, the rent model and repost groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.operators import (
    areas,
    combinations,
    comparables,
    history,
    model,
    neighbours,
    rents,
    reposts,
    shifts,
    sketches,
)
from casaflow.plans import common


# Listing history -----------------------------------------------------------


def listing_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each listing: cleaned values of its latest sighting."""
    return history.latest_state(common.raw(spark, data_dir))


def listing_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of sightings with the same rent, features and area."""
    return history.versions(common.raw(spark, data_dir))


def listing_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price fell between their last two sightings."""
    return rents.price_drops(common.raw(spark, data_dir))


def matched_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rent index from listings priced in two months running."""
    return rents.matched_index(common.raw(spark, data_dir))


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting, sightings, months and areas of each listing."""
    return history.lifetime(common.raw(spark, data_dir))


def new_listings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings appearing for the first time, per area and month."""
    return history.new_per_month(common.raw(spark, data_dir))


def delisted_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings last seen before the latest collected month, per area and month."""
    return history.delisted_per_month(common.raw(spark, data_dir))


def time_on_market_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average months on the market per area of the last sighting."""
    return history.time_on_market(common.raw(spark, data_dir))


def listing_survival_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings still on offer after each month, per area."""
    return history.survival(common.raw(spark, data_dir))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month rent changes of each listing."""
    return history.price_changes(common.raw(spark, data_dir))


def duplicate_sightings_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings recorded more than once in one collection month."""
    return history.duplicates_in_month(common.raw(spark, data_dir))


def raw_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows stored more than once with identical values in every column."""
    return history.exact_duplicates(common.raw(spark, data_dir))


def listing_area_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings recorded under more than one area slug."""
    return history.area_moves(common.raw(spark, data_dir))


def tag_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each badge appears, per area."""
    return history.tag_counts(common.raw(spark, data_dir))


def detail_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every feature phrase across the raw log."""
    return history.detail_phrase_counts(common.raw(spark, data_dir))


# Area measures ---------------------------------------------------------------


def area_median_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and quartiles of rent per area over all sightings."""
    return areas.median_rent(common.mart_of(spark, data_dir))


def approx_rent_quantiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of rent per area within a small rank error."""
    return areas.approx_rent_quantiles(common.mart_of(spark, data_dir))


def approx_distinct_listings_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listings per area from theta sketches."""
    return areas.approx_distinct_listings(common.mart_of(spark, data_dir))


def distinct_listings_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings against sightings per area."""
    return areas.distinct_listings(common.mart_of(spark, data_dir))


def amenity_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sightings with garage, lift and basement per area."""
    return areas.amenity_shares(common.mart_of(spark, data_dir))


def area_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rent, size, sightings and distinct listings per area and month."""
    return areas.month_trend(common.mart_of(spark, data_dir))


def area_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas that border each other, to compare thin areas with those around."""
    return neighbours.neighbours(common.area_shapes(spark, data_dir))


def area_rank_by_rent_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas ranked by average rent within each collection month."""
    return areas.rank_by_rent_month(area_month_trend(spark, data_dir))


def area_rent_change_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of average rent per area."""
    return areas.rent_change_mom(area_month_trend(spark, data_dir))


def rent_shift_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of steady rent per area, and the change between them."""
    return shifts.rent_shifts(common.mart_of(spark, data_dir))


def rent_per_sqm_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rent per square metre per area."""
    return areas.rent_per_sqm(common.mart_of(spark, data_dir))


def rooms_mix_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sightings of each area split by number of rooms."""
    return areas.rooms_mix(common.mart_of(spark, data_dir))


def area_summary_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area averages counting each listing once, from its latest sighting."""
    return areas.current_summary(
        history.latest_state(common.raw(spark, data_dir)), common.area_map(spark, data_dir)
    )


def top_rents_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most expensive current listings of each area."""
    return areas.top_rents(history.latest_state(common.raw(spark, data_dir)), common.area_map(spark, data_dir))


# Sketches, model, groups ---------------------------------------------------


def approx_top_detail_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent feature phrases with estimated counts, in bounded memory."""
    return sketches.top_phrases(common.raw(spark, data_dir))


def feature_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature phrases that listings advertise together, against chance."""
    return combinations.combinations(common.raw(spark, data_dir))


def rent_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of a least-squares rent model on features and areas."""
    fitted = model.fit_rent_model(model.training_rows(common.mart_of(spark, data_dir)))
    return fitted.coefficients(spark)


def rent_estimate_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair-rent estimate for each listing seen in the latest month.

    The model is trained on the sightings of all earlier months and applied
    to each current listing's latest sighting, also to those without a price.
    ``price_ratio`` above 1 marks an offer priced above the estimate.  The
    estimate is NULL where a feature is unknown or the area is new.
    """
    fitted = model.fit_rent_model(model.training_rows(_earlier_months(spark, data_dir)))
    current = _current_listings(spark, data_dir)
    return current.withColumn("estimated_price", fitted.estimate()).select(
        "id",
        "geojson_name",
        "price",
        "estimated_price",
        (F.col("price") / F.nullif(F.col("estimated_price"), F.lit(0.0))).alias("price_ratio"),
    )


def rent_range_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range in which about 80 % of rents like each current listing's lie,
    learned from earlier months."""
    current, earlier = _current_listings(spark, data_dir), _earlier_months(spark, data_dir)
    return model.rent_ranges(current, earlier).select("id", "price", "rent_low", "rent_high")


def _earlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows from before the latest month of the log."""
    month = F.col("listing_year") * 12 + F.col("listing_month") - 1
    return common.mart_of(spark, data_dir).where(month < history.latest_month(common.raw(spark, data_dir)))


def _current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of each listing seen in the latest month, with its area's name."""
    raw = common.raw(spark, data_dir)
    state = history.latest_state(raw)
    names = common.area_map(spark, data_dir).select("slug", F.col("geoJSON").alias("geojson_name"))
    return state.where(
        (F.year("last_seen") * 12 + F.month("last_seen")) == history.latest_month(raw) + 1
    ).join(names, state["freguesia"] == names["slug"], "inner")


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar current listings of each current listing."""
    raw = common.raw(spark, data_dir)
    seen = F.year("last_seen") * 12 + F.month("last_seen") - 1
    current = history.latest_state(raw).where(seen == history.latest_month(raw))
    return comparables.comparables(current)


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids that look like reposts of one property, grouped."""
    return reposts.repost_groups(common.raw(spark, data_dir))


def area_supply_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on offer, arriving and leaving, per area slug and month."""
    return history.supply_turnover(common.raw(spark, data_dir))


def area_price_drop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings whose rent fell against their previous seen month,
    per area slug and month."""
    return history.price_drop_share(common.raw(spark, data_dir))
