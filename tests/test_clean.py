"""Cleaning rules on rows built here, including strict mode."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from casaflow import schemas
from casaflow.operators import report, staging

T = dt.datetime(2024, 12, 3, 10, 0)


def raw_df(spark, rows):
    full = [(r.get("id", "1"), r.get("price"), r.get("title"), r.get("detail"), r.get("tags", []), r.get("freguesia", "a"), r.get("scraped_at", T)) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_LISTINGS)


def clean_one(spark, strict=False, **row):
    return staging.clean_listings(raw_df(spark, [row]), strict=strict).collect()[0]


@pytest.mark.parametrize(
    "text,value",
    [("1.200 €", 1200), ("950 €/mês", 950), ("1.200,50 €", 120050), ("1.530€1.450€/mês", 15301450),
     ("Sob consulta", None), ("", None), (None, None), ("99999999999", None)],
)
def test_price(spark, text, value):
    assert clean_one(spark, price=text, detail=[]).price == value


def test_rooms_and_size(spark):
    r = clean_one(spark, price="1", detail=["T0", "1.200 m²"])
    assert (r.rooms, r.sqm) == (0, 200)
    r = clean_one(spark, price="1", detail=["T2", "80 m² área bruta"])
    assert (r.rooms, r.sqm) == (2, None)
    r = clean_one(spark, price="1", detail=["Tx", "Tipo T3", "75 m²"])
    assert (r.rooms, r.sqm) == (3, 75)


def test_flags_on_joined_text(spark):
    r = clean_one(spark, price="1", detail=["Garagem opcional", "Sub-cave", "sem elevador"])
    assert (r.has_garage, r.is_cave, r.has_lift) == (True, False, False)
    r = clean_one(spark, price="1", detail=["com", "elevador", "Cave"])
    assert (r.has_lift, r.is_cave) == (True, True)
    r = clean_one(spark, price="1", detail=None)
    assert (r.has_garage, r.is_cave, r.has_lift, r.rooms, r.sqm) == (None, None, None, None, None)
    r = clean_one(spark, price="1", detail=[])
    assert (r.has_garage, r.rooms) == (False, None)


def test_collection_month_is_bigint(spark):
    r = clean_one(spark, price="1", detail=[], scraped_at=dt.datetime(2023, 2, 28, 23, 59))
    assert (r.listing_year, r.listing_month) == (2023, 2)
    df = staging.clean_listings(raw_df(spark, [{"price": "1", "detail": []}]))
    assert dict(df.dtypes)["listing_year"] == "bigint"


@pytest.mark.parametrize("row", [{"price": "Sob consulta", "detail": ["T1", "50 m²"]},
                                 {"price": "1", "detail": ["50 m²"]},
                                 {"price": "1", "detail": ["T1"]},
                                 {"price": "99999999999", "detail": ["T1", "50 m²"]}])
def test_strict_mode_fails_on_unreadable_values(spark, row):
    with pytest.raises((Py4JJavaError, PySparkException)):
        clean_one(spark, strict=True, **row)


def test_strict_mode_keeps_nulls_and_good_rows(spark):
    r = clean_one(spark, strict=True, price=None, detail=None)
    assert r.price is None and r.rooms is None
    r = clean_one(spark, strict=True, price="1.450€/mês", detail=["T3", "46 m² área bruta"])
    assert (r.price, r.rooms, r.sqm) == (1450, 3, 46)


def test_mart_drops_unknown_slugs_and_keeps_accents(spark):
    raw = raw_df(spark, [{"freguesia": "known", "price": "1", "detail": []},
                         {"freguesia": "unknown", "price": "2", "detail": []},
                         {"freguesia": None, "price": "3", "detail": []}])
    areas = spark.createDataFrame([("known", "São Vicente")], schemas.AREA_MAP)
    mart = staging.build_mart(staging.clean_listings(raw), areas).collect()
    assert [(m.price, m.geojson_name) for m in mart] == [(1, "São Vicente")]
    unmapped = staging.unmapped_rows(raw, areas).collect()
    assert sorted((u.freguesia or "") for u in unmapped) == ["", "unknown"]


def test_any_filter_drops_null_flags_and_counts_null_prices(spark):
    raw = raw_df(spark, [{"price": "1000", "detail": ["T1"]}, {"price": None, "detail": ["T1"]},
                         {"price": "5", "detail": None}])
    areas = spark.createDataFrame([("a", "A")], schemas.AREA_MAP)
    mart = staging.build_mart(staging.clean_listings(raw), areas)
    assert mart.count() == 3
    row = report.area_summary_filtered(mart).collect()[0]
    assert (row.avg_price, row.number_of_listings) == (1000.0, 2)
    with pytest.raises(ValueError):
        report.filter_amenities(mart, garage="maybe")


def test_wall_clock_literal_is_zone_free(spark):
    from casaflow.functions.clean import wall_clock

    # Session zone far from the process zone; the literal must keep its wall-clock value.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        row = spark.range(1).select(wall_clock(dt.datetime(2025, 1, 1, 0, 0)).alias("t")).collect()[0]
        assert row.t == dt.datetime(2025, 1, 1, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
