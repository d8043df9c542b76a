"""Dashboard jobs over the listing mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.operators import report, staging
from casaflow.functions.clean import wall_clock
from casaflow.plans import common, ingest


def area_summary_filtered(
    spark: SparkSession,
    data_dir: str,
    garage: str = "any",
    lift: str = "any",
    cave: str = "any",
) -> DataFrame:
    """Average rent, average size and listing count per area under three
    Any/Yes/No amenity filters: the dashboard table."""
    return report.area_summary_filtered(common.mart_of(spark, data_dir), garage, lift, cave)


def amenity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area summary under all 27 amenity filter settings, labelled."""
    return report.amenity_cube(common.mart_of(spark, data_dir))


def area_metric_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three dashboard measures per area, one row per area and measure."""
    return report.area_metrics_long(area_summary_filtered(spark, data_dir))


def area_map_metric_layer(
    spark: SparkSession,
    data_dir: str,
    metric: str = "avg_price",
    garage: str = "any",
    lift: str = "any",
    cave: str = "any",
) -> DataFrame:
    """One chosen measure per area with the area's boundary, for a map, under
    the same amenity filters as the dashboard table."""
    values = report.area_metric(area_summary_filtered(spark, data_dir, garage, lift, cave), metric)
    return report.attach_boundaries(values, common.area_shapes(spark, data_dir))


def mart_filtered_by_period(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Area summary of one collection month, so monthly re-sightings of the
    same listing are not mixed across months."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + month // 12, month % 12 + 1, 1)
    # The month is a range on the stored timestamp, so it reaches the scan.
    raw = common.raw(spark, data_dir).where(
        (F.col("scraped_at") >= wall_clock(start)) & (F.col("scraped_at") < wall_clock(end))
    )
    mart = staging.build_mart(staging.clean_listings(raw), common.area_map(spark, data_dir))
    return report.area_summary_filtered(mart)


def area_boundary_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map layer as one GeoJSON FeatureCollection per dashboard measure."""
    return report.boundary_collections(area_metric_long(spark, data_dir), common.area_shapes(spark, data_dir))


def dashboard_from_stored_mart(
    spark: SparkSession,
    data_dir: str,
    garage: str = "yes",
    lift: str = "any",
    cave: str = "no",
    metric: str = "avg_sqm",
) -> DataFrame:
    """The dashboard's table with map values and boundaries, from a stored
    mart: the raw log is cleaned once, when the mart is stored."""
    mart = ingest.mart_rebuild(spark, data_dir)
    return report.dashboard(mart, common.area_shapes(spark, data_dir), metric, garage, lift, cave)
