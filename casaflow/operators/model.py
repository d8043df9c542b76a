"""A linear rent model: fit on listing features and areas, predict rents.

Training runs on Spark ML's normal-equation solver, which sums the
feature cross-products over the partitions (one pass, a vector of size
O(features^2) per task) and solves the small system on the driver; no row
leaves the executors.  Areas enter as indicator columns, with the area
first in code-point order as the baseline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUMERIC_TERMS = ("sqm", "rooms", "has_garage", "has_lift", "is_cave")


def training_rows(mart: DataFrame) -> DataFrame:
    """Sightings with price, rooms, size and all three flags known, flags as 0/1."""
    known = mart.where(
        " and ".join(f"{c} is not null" for c in ("price", "rooms", "sqm", "has_garage", "has_lift", "is_cave"))
    )
    return known.select(
        "geojson_name",
        F.col("price").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_TERMS],
    )


@dataclass
class RentModel:
    """A fitted model, or none where there were no rows to learn from."""

    fitted: PipelineModel | None
    areas: list[str]
    n_train: int

    @property
    def area_labels(self) -> list[str]:
        # Areas are in descending code-point order and the last one (the first
        # area in code-point order) is the dropped baseline.
        return self.areas[:-1]

    def coefficients(self, spark: SparkSession) -> DataFrame:
        if self.fitted is None:
            return spark.createDataFrame([], "term string, coef double, n_train bigint")
        lr = self.fitted.stages[-1]
        coefs = [float(x) for x in lr.coefficients]
        names = list(NUMERIC_TERMS) + [f"area:{a}" for a in self.area_labels]
        rows = [("intercept", float(lr.intercept))] + list(zip(names, coefs))
        return spark.createDataFrame(rows, "term string, coef double").withColumn(
            "n_train", F.lit(self.n_train).cast("bigint")
        )

    def estimate(self, any_area: bool = False) -> Column:
        """The estimated rent, from columns named like the model's inputs;
        NULL where one of them is.  An area the model has not seen gives NULL
        too, or with ``any_area`` counts as an average one."""
        if self.fitted is None:
            return F.lit(None).cast("double")
        found = self.fitted.stages[-1]
        weights = [float(x) for x in found.coefficients]
        total = F.lit(float(found.intercept))
        for name, weight in zip(NUMERIC_TERMS, weights):
            total = total + F.col(name).cast("double") * weight
        shifts = weights[len(NUMERIC_TERMS) :] + [0.0]
        by_area = F.create_map(*[F.lit(x) for pair in zip(self.areas, shifts) for x in pair])
        shift = F.try_element_at(by_area, F.col("geojson_name"))
        if any_area:
            shift = F.coalesce(shift, F.lit(sum(shifts) / len(shifts)))
        return total + shift


def fit_rent_model(train: DataFrame) -> RentModel:
    """Least-squares fit without regularisation.

    Rows with equal features count as one with their mean price, weighted by
    their number: the same coefficients from far fewer rows.  A single area
    needs no indicator column.
    """
    train = train.groupBy("geojson_name", *NUMERIC_TERMS).agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("n_rows")
    )
    # One row per area, at most.
    areas = [r[0] for r in train.select("geojson_name").distinct().collect()]
    areas = sorted((a for a in areas if a is not None), reverse=True)
    if not areas:
        return RentModel(None, [], 0)
    indexer = StringIndexer(
        inputCol="geojson_name", outputCol="area_idx", stringOrderType="alphabetDesc", handleInvalid="skip"
    )
    encoder = OneHotEncoder(inputCols=["area_idx"], outputCols=["area_vec"], dropLast=True)
    by_area = [indexer, encoder] if len(areas) > 1 else []
    inputs = [*NUMERIC_TERMS, *(["area_vec"] if by_area else [])]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="n_rows",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )
    # The fit reads its input several times (area labels, cross-products,
    # row count); keep the rows only for the duration of the fit.
    train = train.persist()
    try:
        fitted = Pipeline(stages=[*by_area, assembler, lr]).fit(train)
        n_train = int(train.agg(F.sum("n_rows")).first()[0])
    finally:
        train.unpersist()
    if by_area:
        areas = list(fitted.stages[0].labelsArray[0])
    return RentModel(fitted, areas, n_train)


def rent_ranges(listings: DataFrame, earlier: DataFrame, share: float = 0.8) -> DataFrame:
    """``listings`` with ``rent_low`` and ``rent_high``, between which about
    ``share`` of the rents of such homes lie.

    The model learns the logarithm of the rents in ``earlier`` (mart rows), so a
    misread price weighs little.  The range then spans the middle ``share`` of
    what rents in the area deviate from it, or of all deviations where the area is
    new.  NULL where a feature is unknown or there is nothing to learn from.
    """
    train = training_rows(earlier).where("label > 0").withColumn("label", F.log("label"))
    fitted = fit_rent_model(train)
    tails = [(1 - share) / 2, (1 + share) / 2]
    deviation = F.percentile_approx(F.col("label") - fitted.estimate(), tails, 10000)
    by_area = train.groupBy(F.col("geojson_name").alias("area")).agg(deviation.alias("own"))
    usual = F.coalesce("own", train.select(deviation).scalar())
    level = fitted.estimate(any_area=True)
    return (
        listings.join(by_area, F.col("geojson_name") == F.col("area"), "left")
        .withColumn("rent_low", F.exp(level + usual[0]))
        .withColumn("rent_high", F.exp(level + usual[1]))
        .drop("area", "own")
    )
