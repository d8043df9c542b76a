"""Months in which an area's rent level changed.

A series of monthly medians is cut into stretches of steady rent, where a
further stretch must explain more than the usual change from month to month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How much a further stretch must explain, in usual monthly changes.
STRENGTH = 3.0
# Costs closer than this are equal.
EQUAL = 1e-12


def stretch_starts(y: np.ndarray, strength: float = STRENGTH) -> tuple[int, ...]:
    """Where the stretches of the cheapest split begin.

    A split costs the squared distances from each stretch's mean, plus a penalty
    per stretch.  Of equal splits the one with fewer stretches wins, then the
    one with earlier changes.
    """
    y = y - y[0]
    penalty = strength * np.log(len(y)) * np.mean(np.diff(y) ** 2) if len(y) > 1 else 0.0
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y, y**2))
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for end in range(1, len(y) + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (end - start)
        costs = np.array([cost for cost, _ in best]) + np.maximum(spread, 0) + penalty
        near = np.flatnonzero(costs <= costs.min() + EQUAL)
        splits = [(*best[i][1], int(i)) for i in near]
        best.append((float(costs.min()), min(splits, key=lambda s: (len(s), s))))
    return best[-1][1]


def rent_shifts(mart: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """One row per area and stretch of steady rent, with its first month, its
    level and the change from the stretch before.

    Months without a price above 0 are skipped.  A task holds one area's monthly
    medians, whose number depends on the calendar only.
    """
    medians = (
        mart.where("price > 0")
        .groupBy("geojson_name", "listing_year", "listing_month")
        .agg(F.log(F.percentile("price", 0.5)).alias("y"))
    )

    def split(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values(["listing_year", "listing_month"], ignore_index=True)
        starts = list(stretch_starts(months["y"].to_numpy(), strength))
        found = months.loc[starts, ["geojson_name", "listing_year", "listing_month"]]
        ends = [*starts[1:], len(months)]
        found["stretch"] = range(1, len(starts) + 1)
        found["n_months"] = np.subtract(ends, starts)
        found["level"] = [months["y"][a:b].mean() for a, b in zip(starts, ends)]
        return found

    columns = "geojson_name string, listing_year long, listing_month long, stretch int, n_months long, level double"
    stretches = medians.groupBy("geojson_name").applyInPandas(split, columns)
    before = F.lag("level").over(Window.partitionBy("geojson_name").orderBy("stretch"))
    return stretches.select(
        "geojson_name",
        "stretch",
        F.col("listing_year").alias("start_year"),
        F.col("listing_month").alias("start_month"),
        "n_months",
        F.exp("level").alias("rent_level"),
        (100 * (F.exp(F.col("level") - before) - 1)).alias("change_pct"),
    )
