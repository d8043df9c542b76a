"""Fixed schemas of every table the jobs read or write.

Inputs are always read with these schemas, never inferred, so a column of an
unexpected type fails the read instead of silently changing a result.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per sighting of a listing on a result page (append-only log).
RAW_LISTINGS = StructType(
    [
        StructField("id", StringType()),
        StructField("price", StringType()),
        StructField("title", StringType()),
        StructField("detail", ArrayType(StringType())),
        StructField("tags", ArrayType(StringType())),
        StructField("freguesia", StringType()),
        StructField("scraped_at", TimestampNTZType()),
    ]
)

# One row per URL processed by an ingest run (append-only log).
SCRAPE_JOBS = StructType(
    [
        StructField("parent_url", StringType()),
        StructField("url", StringType()),
        StructField("status", StringType()),
        StructField("page_count", IntegerType()),
        StructField("scraped_at", TimestampNTZType()),
    ]
)

# One row per fetch attempt of a result page.
PAGE_SNAPSHOTS = StructType(
    [
        StructField("url", StringType()),
        StructField("attempt", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("html", StringType()),
    ]
)

# Area dimension: URL slug to display name.  The display-name column keeps
# the name it has in the hand-kept CSV, although it is not geometry.
AREA_MAP = StructType(
    [
        StructField("slug", StringType()),
        StructField("geoJSON", StringType()),
    ]
)

# Area boundaries, one GeoJSON feature per row, geometry kept as JSON text.
AREA_SHAPES = StructType(
    [
        StructField("feature_id", LongType()),
        StructField(
            "properties",
            StructType(
                [
                    StructField("NOME", StringType()),
                    StructField("CODIGO", StringType()),
                ]
            ),
        ),
        StructField("geometry", StringType()),
    ]
)

# Cleaned listings (the staging table).
STAGING = StructType(
    [
        StructField("listing_id", StringType()),
        StructField("price", IntegerType()),
        StructField("rooms", IntegerType()),
        StructField("sqm", IntegerType()),
        StructField("has_garage", BooleanType()),
        StructField("is_cave", BooleanType()),
        StructField("has_lift", BooleanType()),
        StructField("freguesia", StringType()),
        StructField("listing_year", LongType()),
        StructField("listing_month", LongType()),
    ]
)

# Cleaned listings joined to the area dimension (the mart).
MART = StructType(
    [f for f in STAGING.fields if f.name != "freguesia"]
    + [StructField("geojson_name", StringType())]
)

# Items the page scanner extracts from one listing article.
PAGE_ITEM = StructType(
    [
        StructField("position", IntegerType()),
        StructField("id", StringType()),
        StructField("price", StringType()),
        StructField("title", StringType()),
        StructField("detail", ArrayType(StringType())),
        StructField("tags", ArrayType(StringType())),
    ]
)

# Output of one scanner pass over page snapshots.
SCANNED_PAGE = StructType(
    [
        StructField("url", StringType()),
        StructField("attempt", IntegerType()),
        StructField("is_timeout", BooleanType()),
        StructField("count_texts", ArrayType(StringType())),
        StructField("has_article", BooleanType()),
        StructField("has_detail", BooleanType()),
        StructField("has_container", BooleanType()),
        StructField("n_articles", IntegerType()),
        StructField("items", ArrayType(PAGE_ITEM)),
    ]
)

# Name of the month partition column the stored logs carry.
MONTH_PARTITION = "scrape_month"
