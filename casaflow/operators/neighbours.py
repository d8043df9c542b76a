"""Which shapes border each other: a spatial join.

Every shape gets grid cells about as large as itself, so it lies in four at
most, and the cells of every coarser grid that a larger shape uses.  Shapes in
one cell whose bounds touch are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.functions import polygons
from casaflow.session import ship_by_value

BOUNDS = ("west", "south", "east", "north")


def with_bounds(shapes: DataFrame) -> DataFrame:
    """(feature_id, name, geometry) and the bounds of every readable shape."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["geometry"].map(polygons.polygons_of)
            batch, found = batch[found.notna()], found[found.notna()]
            ends = pd.DataFrame([polygons.bounds(p) for p in found], batch.index, BOUNDS, float)
            yield pd.concat([batch, ends], axis=1)

    named = shapes.select("feature_id", F.col("properties.NOME").alias("name"), "geometry")
    fields = "feature_id bigint, name string, geometry string, "
    return named.mapInPandas(run, fields + ", ".join(f"{b} double" for b in BOUNDS))


def with_cells(placed: DataFrame) -> DataFrame:
    """Each shape once for every grid cell it lies in: own grid and coarser ones."""
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    # Points get the finest grid.
    own = F.when(extent > 0, F.ceil(F.log2(extent))).otherwise(-1000).cast("int")
    graded = placed.withColumn("own_grid", F.greatest(own, F.lit(-40)))
    grids = graded.select(F.col("own_grid").alias("grid")).distinct()
    # There are no more grids than powers of two between the smallest and largest shape.
    spread = graded.join(F.broadcast(grids), F.col("grid") >= F.col("own_grid"))

    def cells(low: str, high: str) -> F.Column:
        size = F.pow(F.lit(2.0), "grid")
        return F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))

    return spread.withColumn("column", cells("west", "east")).withColumn("row", cells("south", "north"))


def neighbours(shapes: DataFrame) -> DataFrame:
    """Pairs of shapes that share at least one point, each pair once.

    Shapes that are null, unreadable or no polygons have no neighbours.
    """
    ship_by_value()
    placed = with_cells(with_bounds(shapes))
    cell = ["grid", "column", "row"]
    names = ["feature_id", "name", "geometry", "own_grid", *BOUNDS]
    left = placed.select(*cell, *[F.col(n).alias(f"a_{n}") for n in names])
    right = placed.select(*cell, *[F.col(n).alias(f"b_{n}") for n in names])
    close = (
        (F.col("a_feature_id") < F.col("b_feature_id"))
        & (F.greatest("a_own_grid", "b_own_grid") == F.col("grid"))
        & (F.col("a_west") <= F.col("b_east"))
        & (F.col("b_west") <= F.col("a_east"))
        & (F.col("a_south") <= F.col("b_north"))
        & (F.col("b_south") <= F.col("a_north"))
    )
    pairs = left.join(right, cell).where(close)
    pairs = pairs.select(
        F.col("a_feature_id").alias("feature_id"),
        F.col("b_feature_id").alias("neighbour_id"),
        F.col("a_name").alias("name"),
        F.col("b_name").alias("neighbour_name"),
        "a_geometry",
        "b_geometry",
    ).dropDuplicates(["feature_id", "neighbour_id"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shapes = zip(batch["a_geometry"], batch["b_geometry"], strict=True)
            near = [polygons.touch(*map(polygons.polygons_of, both)) for both in shapes]
            yield batch.loc[near, ["feature_id", "neighbour_id", "name", "neighbour_name"]]

    return pairs.mapInPandas(
        run, "feature_id bigint, neighbour_id bigint, name string, neighbour_name string"
    )
