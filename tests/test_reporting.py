"""Staging, mart and dashboard against plain Python, and the map layer."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from casaflow.plans import common, reporting
from casaflow.sources import tables


def whole(text):
    """Digits as a 32-bit number, None if there are none or too many."""
    return int(text) if text and int(text) < 2**31 else None


def cleaned(row):
    """A raw row's staging columns."""
    text = None if row.detail is None else " ".join(x for x in row.detail if x is not None)
    price = None if row.price is None else whole(re.sub("[^0-9]", "", row.price))
    if text is None:
        features = (None,) * 5
    else:
        numbers = [re.search(p, text) for p in ("T([0-9]+)", "([0-9]+) m²")]
        words = [w in text for w in ("Garagem", "Cave", "com elevador")]
        features = (*[whole(n and n[1]) for n in numbers], *words)
    return (row.id, price, *features, row.freguesia, row.scraped_at.year, row.scraped_at.month)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_staging_mart_and_summary_equal_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [cleaned(r) for r in common.raw(spark, data_dir).collect()]
    assert Counter(map(tuple, common.staging_of(spark, data_dir).collect())) == Counter(rows)

    names = defaultdict(list)
    for r in common.area_map(spark, data_dir).collect():
        names[r.slug].append(r.geoJSON)
    mart = [(*r[:7], *r[8:], name) for r in rows for name in names.get(r[7], [])]
    assert Counter(map(tuple, common.mart_of(spark, data_dir).collect())) == Counter(mart)

    # Rows with unknown amenities don't count, even when no filter is set.
    mart = [r for r in mart if None not in r[4:7]]
    found = {r.freguesia: r for r in reporting.area_summary_filtered(spark, data_dir).collect()}
    assert found.keys() == {r[-1] for r in mart}
    for name, row in found.items():
        own = [r for r in mart if r[-1] == name]
        assert row.number_of_listings == len(own)
        assert row.avg_price == pytest.approx(fmean(r[1] for r in own if r[1] is not None))
        assert row.avg_sqm == pytest.approx(fmean(r[3] for r in own if r[3] is not None))


def test_boundary_collections_hold_the_map_layer(spark, sf001):
    import json

    layer = {}
    for r in reporting.area_metric_long(spark, sf001).collect():
        layer[(r.metric, r.freguesia)] = r.value
    shapes = {r.properties.NOME: r.geometry for r in common.area_shapes(spark, sf001).collect()}
    out = {r.metric: r for r in reporting.area_boundary_geojson(spark, sf001).collect()}
    assert set(out) == {"avg_price", "avg_sqm", "number_of_listings"}
    for metric, row in out.items():
        doc = json.loads(row.geojson)
        assert doc["type"] == "FeatureCollection"
        feats = doc["features"]
        assert len(feats) == row.n_features
        want = {k[1] for k in layer if k[0] == metric and k[1] in shapes}
        assert {f["properties"]["NOME"] for f in feats} == want
        for f in feats:
            name = f["properties"]["NOME"]
            assert f["properties"]["value"] == layer[(metric, name)]
            assert f["geometry"] == json.loads(shapes[name])


def test_boundaries_read_from_a_collection_and_from_lines(spark, scratch):
    features = [
        '{"type": "Feature", "id": %d, "properties": {"NOME": "%s", "CODIGO": "%d"}, '
        '"geometry": {"type":"Point","coordinates":[%d,0]}}' % (i, name, i, i)
        for i, name in enumerate(["Sé", "Foz"], 1)
    ]
    files = {
        "areas.geojson": '{"type": "FeatureCollection", "features": [\n%s]}' % ",\n".join(features),
        "areas.geojsonl": "\n".join(features),
    }
    for name, text in files.items():
        path = os.path.join(scratch, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        found = tables.read_area_shapes(spark, path).orderBy("feature_id").collect()
        assert [(r.feature_id, r.properties.NOME) for r in found] == [(1, "Sé"), (2, "Foz")]
        assert found[1].geometry == '{"type":"Point","coordinates":[2,0]}'
