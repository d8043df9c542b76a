"""Dashboard results: amenity filters, area summaries, the cube, map layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Settings of one amenity filter: 'any' keeps true and false (never NULL),
# 'yes' keeps true, 'no' keeps false.
FILTER_SETTINGS = ("any", "yes", "no")
_ALLOWED = {"any": (True, False), "yes": (True,), "no": (False,)}


def _flag_filter(flag: str, setting: str | None) -> Column:
    """Predicate of one filter: 'any' is ``flag IN (true, false)``, written as
    ``flag IS NOT NULL`` so the optimizer can reduce it to a null test on the
    stored column."""
    allowed = _allowed(setting)
    if allowed == (True, False):
        return F.col(flag).isNotNull()
    return F.col(flag) == F.lit(allowed[0])

# The three amenity flags of the mart, in filter order.
AMENITY_FLAGS = (("garage_filter", "has_garage"), ("lift_filter", "has_lift"), ("cave_filter", "is_cave"))

# Measures of the area summary, in the order the dashboard shows them.
MEASURES = ("avg_price", "avg_sqm", "number_of_listings")


def _allowed(setting: str | None) -> tuple[bool, ...]:
    key = "any" if setting is None else setting.lower()
    if key not in _ALLOWED:
        raise ValueError(f"amenity filter must be one of {FILTER_SETTINGS}, got {setting!r}")
    return _ALLOWED[key]


def filter_amenities(
    mart: DataFrame, garage: str = "any", lift: str = "any", cave: str = "any"
) -> DataFrame:
    """AND of three Any / Yes / No filters.

    'any' means the flag is true or false, so a NULL flag is dropped even
    when no filter is chosen; the predicate is never skipped.
    """
    cond = (
        _flag_filter("has_garage", garage)
        & _flag_filter("has_lift", lift)
        & _flag_filter("is_cave", cave)
    )
    return mart.where(cond)


def area_summary(mart: DataFrame) -> DataFrame:
    """Average rent, average size and row count per display name.

    Averages skip NULLs and are not rounded; the count counts every kept row
    (NULL prices and repeated sightings included).  An area with no row is
    absent.  One shuffle: partial aggregates per task, then the final merge.
    """
    return mart.groupBy("geojson_name").agg(
        F.avg("price").alias("avg_price"),
        F.avg("sqm").alias("avg_sqm"),
        F.count(F.lit(1)).alias("number_of_listings"),
    ).select(*MEASURES, F.col("geojson_name").alias("freguesia"))


def area_summary_filtered(
    mart: DataFrame, garage: str = "any", lift: str = "any", cave: str = "any"
) -> DataFrame:
    """The dashboard table: the area summary under three amenity filters."""
    return area_summary(filter_amenities(mart, garage, lift, cave))


def area_metric(summary: DataFrame, metric: str = "avg_price") -> DataFrame:
    """One measure per area as a double column ``value``."""
    if metric not in MEASURES:
        raise ValueError(f"metric must be one of {MEASURES}, got {metric!r}")
    return summary.select("freguesia", F.col(metric).cast("double").alias("value"))


def area_metrics_long(summary: DataFrame) -> DataFrame:
    """All three measures per area, one row per area and measure."""
    wide = summary.select(
        "freguesia", *[F.col(m).cast("double").alias(m) for m in MEASURES]
    )
    return wide.unpivot("freguesia", list(MEASURES), "metric", "value")


def attach_boundaries(values: DataFrame, shapes: DataFrame) -> DataFrame:
    """Pair each area's value with the boundary feature of the same name.

    No spatial test: the feature's ``properties.NOME`` must equal the area's
    display name exactly.  Areas without a shape and shapes without data drop
    out; a repeated name repeats the area.
    """
    features = shapes.select(F.col("properties.NOME").alias("NOME"), "geometry")
    return values.join(features, values["freguesia"] == features["NOME"], "inner").select(
        "freguesia", "value", "geometry"
    )


def dashboard(
    mart: DataFrame, shapes: DataFrame, metric: str, garage: str, lift: str, cave: str
) -> DataFrame:
    """The area summary under the amenity filters, with one measure as
    ``value`` and the boundary; an area without a shape keeps its row."""
    if metric not in MEASURES:
        raise ValueError(f"metric must be one of {sorted(MEASURES)}")
    summary = area_summary_filtered(mart, garage, lift, cave)
    features = shapes.select(F.col("properties.NOME").alias("NOME"), "geometry")
    return summary.join(features, summary["freguesia"] == features["NOME"], "left").select(
        "freguesia",
        "avg_price",
        "avg_sqm",
        "number_of_listings",
        F.col(metric).cast("double").alias("value"),
        "geometry",
    )


def amenity_cube(mart: DataFrame) -> DataFrame:
    """The area summary under all 27 amenity filter settings in one job.

    Rows with a NULL flag match no setting and are dropped first.  The mart is
    aggregated once per (area, garage, lift, cave) combination, which is at
    most eight rows per area, and each setting is then a sum over the
    combinations it admits.  Averages are rebuilt from sums and counts, so
    every slice equals the filtered summary of its setting exactly, and the
    expansion to 27 settings happens on the small aggregate, not on the fact
    rows.
    """
    flags = [flag for _, flag in AMENITY_FLAGS]
    cells = (
        mart.where(" and ".join(f"{f} is not null" for f in flags))
        .groupBy("geojson_name", *flags)
        .agg(
            F.sum("price").alias("sum_price"),
            F.count("price").alias("n_price"),
            F.sum("sqm").alias("sum_sqm"),
            F.count("sqm").alias("n_sqm"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    # Each cell belongs to the settings where every filter is 'any' or
    # matches the cell's flag: 2 x 2 x 2 = 8 settings per cell.
    expanded = cells
    for filter_name, flag in AMENITY_FLAGS:
        expanded = expanded.withColumn(
            filter_name,
            F.explode(
                F.array(F.lit("any"), F.when(F.col(flag), F.lit("yes")).otherwise(F.lit("no")))
            ),
        )
    filters = [name for name, _ in AMENITY_FLAGS]
    totals = expanded.groupBy(*filters, "geojson_name").agg(
        F.sum("sum_price").alias("sum_price"),
        F.sum("n_price").alias("n_price"),
        F.sum("sum_sqm").alias("sum_sqm"),
        F.sum("n_sqm").alias("n_sqm"),
        F.sum("n_rows").alias("number_of_listings"),
    )
    return totals.select(
        *filters,
        F.col("geojson_name").alias("freguesia"),
        (F.col("sum_price") / F.nullif(F.col("n_price"), F.lit(0))).cast("double").alias("avg_price"),
        (F.col("sum_sqm") / F.nullif(F.col("n_sqm"), F.lit(0))).cast("double").alias("avg_sqm"),
        F.col("number_of_listings").cast("bigint"),
    )


def boundary_collections(values_long: DataFrame, shapes: DataFrame) -> DataFrame:
    """One GeoJSON FeatureCollection per measure, for map tools that read files.

    Each feature is an area's boundary with ``NOME``, ``CODIGO`` and the
    measure's ``value`` as properties.  Features are gathered per measure,
    so a collection holds at most one feature per boundary shape (the area
    dimension), never data rows.
    """
    features = shapes.select("properties", "geometry", "feature_id")
    joined = values_long.join(features, values_long["freguesia"] == features["properties.NOME"], "inner")
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(
            F.struct(
                F.col("properties.NOME").alias("NOME"),
                F.col("properties.CODIGO").alias("CODIGO"),
                F.col("value"),
            )
        ),
        F.lit(',"geometry":'),
        F.coalesce(F.col("geometry"), F.lit("null")),
        F.lit("}"),
    )
    grouped = joined.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("feature_id", feature.alias("f")))), lambda x: x["f"]),
            ",",
        ).alias("features"),
    )
    return grouped.select(
        "metric",
        "n_features",
        F.concat(F.lit('{"type":"FeatureCollection","features":['), F.col("features"), F.lit("]}")).alias("geojson"),
    )
