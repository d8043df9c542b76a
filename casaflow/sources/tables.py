"""Readers for the stored tables, always with an explicit schema.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder).  Readers take that folder, or a
direct path, and never infer types: a column stored with another type makes
the read fail.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from casaflow import schemas

TABLE_SCHEMAS = {
    "raw_listings": schemas.RAW_LISTINGS,
    "scrape_jobs": schemas.SCRAPE_JOBS,
    "page_snapshots": schemas.PAGE_SNAPSHOTS,
    "area_map": schemas.AREA_MAP,
    "area_shapes": schemas.AREA_SHAPES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of tables with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Captured result pages ``(url, attempt, fetched_at, html)``.

    ``fmt='parquet'`` reads a snapshot table.  ``fmt='files'`` reads a folder
    holding ``pages/`` (one UTF-8 HTML file per capture) and ``manifest.csv``
    (header ``file_name,url,attempt,fetched_at``); each manifest row gets the
    whole text of its file as ``html``, and a row whose file is missing gets
    NULL, like a timed-out fetch.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.PAGE_SNAPSHOTS).parquet(path)
    if fmt != "files":
        raise ValueError(f"unknown page format {fmt!r}")
    from pyspark.sql import functions as F

    manifest = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .schema("file_name string, url string, attempt int, fetched_at timestamp_ntz")
        .csv(os.path.join(path, "manifest.csv"))
    )
    files = (
        spark.read.option("pathGlobFilter", "*.html")
        .text(os.path.join(path, "pages"), wholetext=True)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("value").alias("html"),
        )
    )
    return manifest.join(files, "file_name", "left").select("url", "attempt", "fetched_at", "html")


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """The raw listing log, all months, without the storage partition column."""
    return spark.read.schema(schemas.RAW_LISTINGS).parquet(path).drop(
        schemas.MONTH_PARTITION
    )


def read_jobs(spark: SparkSession, path: str) -> DataFrame:
    """The job log, all months, without the storage partition column."""
    return spark.read.schema(schemas.SCRAPE_JOBS).parquet(path).drop(
        schemas.MONTH_PARTITION
    )


def read_area_map(spark: SparkSession, path: str) -> DataFrame:
    """The area dimension, from Parquet or from a UTF-8 CSV with a header."""
    if path.endswith(".csv"):
        return (
            spark.read.schema(schemas.AREA_MAP)
            .option("header", True)
            .option("encoding", "UTF-8")
            .csv(path)
        )
    return spark.read.schema(schemas.AREA_MAP).parquet(path)


def read_area_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Area boundaries: one row per feature, from Parquet or GeoJSON.

    The result has ``(feature_id, properties, geometry)`` with the geometry
    object kept as JSON text.  A ``.geojsonl`` path holds one feature with an
    ``id`` per line and is read in parallel; a ``.geojson`` or ``.json`` file
    is one FeatureCollection, whose features are numbered from 1.
    """
    if path.endswith(".geojsonl"):
        lines = spark.read.schema(
            "id bigint, properties struct<NOME: string, CODIGO: string>, geometry string"
        ).json(path)
        return lines.withColumnRenamed("id", "feature_id")
    if path.endswith(".geojson") or path.endswith(".json"):
        from pyspark.sql import functions as F

        collection = spark.read.option("multiLine", True).schema(
            "features array<struct<properties: struct<NOME: string, CODIGO: string>,"
            " geometry: string>>"
        ).json(path)
        return collection.select(
            F.posexplode("features").alias("pos", "feature")
        ).select(
            (F.col("pos") + 1).cast("bigint").alias("feature_id"),
            F.col("feature.properties").alias("properties"),
            F.col("feature.geometry").alias("geometry"),
        )
    return spark.read.schema(schemas.AREA_SHAPES).parquet(path)
