"""Shared inputs of the jobs: the tables of a folder and the models over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casaflow import session
from casaflow.operators import staging
from casaflow.sources import tables

# The portal's search pages and the municipality the areas belong to.
PORTAL_BASE_URL = "https://www.arrendar-casa.example/arrendar-casas"
MUNICIPALITY = "vila-de-sarrel"

# Run date of the current monthly capture: its calendar month decides which
# job-log rows count as done, and new log rows carry it as their time.
RUN_AS_OF = dt.datetime(2025, 1, 15, 0, 0, 0)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "raw_listings")


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "scrape_jobs")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "page_snapshots")


def area_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "area_map")


def area_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "area_shapes")


def staging_of(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Cleaned listings of the folder's raw log (computed, not stored)."""
    return staging.clean_listings(raw(spark, data_dir), strict=strict)


def mart_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing mart of the folder's raw log and area map (computed, not stored)."""
    return staging.build_mart(staging_of(spark, data_dir), area_map(spark, data_dir))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the tables one job run writes (see ``casaflow.session``)."""
    return session.new_work_dir(spark, name)
