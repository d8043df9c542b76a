"""Rents, versions and log upkeep on rows made up for the tests, and the laws
that these jobs keep on the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from casaflow import __main__ as cli
from casaflow import schemas
from casaflow.operators import history, rents, upkeep
from casaflow.plans import common
from casaflow.plans import upkeep as jobs
from casaflow.sources import logs as logstore
from tests.conftest import data_root


def day(month: int, number: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, number)


def raw_rows(spark, rows):
    """Rows of (id, price, detail, area, time)."""
    full = [(i, p, "t", d, [], a, at) for i, p, d, a, at in rows]
    return spark.createDataFrame(full, schemas.RAW_LISTINGS)


def test_versions_drops_and_index(spark):
    flat = ["T2", "75 m²"]
    rows = [
        ("1", "1.000 €", flat, "a", day(1)),
        ("1", "1.000 €", flat, "a", day(1)),
        ("1", "900 €", flat, "a", day(2)),
        ("1", "1.000 €", flat, "a", day(3)),
        ("1", "1.000 €", flat, "a", day(3, 9)),
        ("2", "500 €", None, "a", day(3)),
        ("2", None, None, "a", day(4)),
        ("3", "800 €", flat, "a", day(1)),
        ("3", "600 €", flat, "b", day(2)),
        ("4", "700 €", flat, "a", day(5)),
    ]
    raw = raw_rows(spark, rows)
    found = sorted(history.versions(raw).where("id = '1'").collect(), key=lambda r: r["version"])
    assert [(r["version"], r["price"], r["n_sightings"]) for r in found] == [(1, 1000, 1), (2, 900, 1), (3, 1000, 2)]
    assert [r["valid_to"] for r in found] == [day(2), day(3), None]

    drops = rents.price_drops(raw).collect()
    assert [(r["id"], r["freguesia"], r["drop_eur"], r["drop_pct"], r["suspect"]) for r in drops] == [
        ("3", "b", 200, 25.0, False)
    ]

    index = sorted(rents.matched_index(raw).collect(), key=lambda r: r["index_month"])
    february = math.sqrt(900 / 1000 * 600 / 800)
    assert [r["n_matched"] for r in index] == [0, 2, 1, 0, 0]
    assert index[0]["rent_change"] is None and index[3]["rent_change"] is None
    assert index[1]["rent_index"] == pytest.approx(100 * february)
    assert index[4]["rent_index"] == pytest.approx(100 * february * 1000 / 900)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outliers_lie_beyond_the_fences(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    raw = common.raw(spark, data_dir).select("id", "price", "freguesia").collect()
    prices = defaultdict(list)
    for r in raw:
        digits = "".join(c for c in r["price"] or "" if c in "0123456789")
        if digits and int(digits) < 2**31:
            prices[r["freguesia"]].append((int(digits), r["id"]))
    expected = []
    for area, some in prices.items():
        low, high = np.percentile([p for p, _ in some], [25, 75])
        reach = 3 * (high - low)
        expected += [(area, i, p) for p, i in some if p < low - reach or p > high + reach]
    found = jobs.rent_outlier_rows(spark, data_dir).collect()
    key = str
    assert sorted([(r["freguesia"], r["id"], r["price"]) for r in found], key=key) == sorted(expected, key=key)


def test_reconciliation_verdicts(spark):
    url = "https://x.example/rent/town/{}/"
    raw = raw_rows(spark, [(str(i), None, None, "a", day(1)) for i in range(31)])
    rows = [(url.format(s), url.format(s), status, 1, day(1)) for s, status in (("a", "success"), ("b", "success"), ("c", "failure"))]
    log = spark.createDataFrame(rows, schemas.SCRAPE_JOBS)
    found = {r["slug"]: (r["n_listing_rows"], r["n_success_urls"], r["verdict"]) for r in upkeep.reconciled(raw, log).collect()}
    assert found == {"a": (31, 1, "unlogged_listings"), "b": (0, 1, "lost_listings"), "c": (0, 0, "ok")}


def test_repair_keeps_one_row_and_the_old_log(spark, scratch):
    rows = [
        ("1", "2", ["b", None], "a", day(1, 5)),
        ("1", "2", ["b"], "a", day(1, 5)),
        ("1", None, ["a"], "a", day(1, 5)),
        ("1", "1", ["a"], "a", day(1, 4)),
        ("1", "1", ["a"], "b", day(1, 4)),
        ("1", "1", ["a"], "a", day(2)),
    ]
    logs = logstore.LogTables.under(scratch)
    logstore.init_tables(spark, logs)
    logstore.append_listings(raw_rows(spark, rows), logs)
    for _ in range(2):  # repairing a repaired log changes nothing
        old = logstore.replace_listings(upkeep.one_per_month(logstore.read_listings(spark, logs)), logs)
        found = logstore.read_listings(spark, logs).collect()
        assert sorted((r["freguesia"], r["scraped_at"], r["detail"]) for r in found) == [
            ("a", day(1, 5), ["b"]), ("a", day(2), ["a"]), ("b", day(1, 4), ["a"])
        ]
        assert spark.read.parquet(old).count() in (len(rows), 3)


def test_strict_rebuild_stops_at_unreadable_texts(spark, sf0001, scratch):
    models = logstore.ModelTables.under(scratch)
    area_map = common.area_map(spark, sf0001)
    slug = area_map.first()["slug"]
    good = [("1", "900 €", ["T2", "75 m²"], slug, day(1)), ("2", None, None, slug, day(1))]
    for name, rows in (("good", good), ("bad", [*good, ("3", "ask", ["T1"], slug, day(1))])):
        folder = os.path.join(scratch, name)
        raw_rows(spark, rows).write.parquet(os.path.join(folder, "raw_listings.parquet"))
        area_map.write.parquet(os.path.join(folder, "area_map.parquet"))
        found = {tuple(r) for r in jobs.strict_mart_rebuild(spark, folder, models).collect()}
        assert found == (set() if name == "good" else {("price", "ask", 1, 1), ("sqm", "T1", 1, 1)})
        assert spark.read.parquet(models.mart_path).count() == 2


def test_month_from_the_command_line(spark, sf0001, scratch, capsys):
    args = ["month", sf0001, "--as-of", "2025-02-03T06:00", "--portal", common.PORTAL_BASE_URL]
    args += ["--municipality", common.MUNICIPALITY, "--logs", scratch]
    cli.main(args)
    assert "n_open" in capsys.readouterr().out
    logs = logstore.LogTables.under(scratch)
    listings = logstore.read_listings(spark, logs).count()
    report = jobs.scheduled_monthly_run(spark, sf0001, logs_dir=scratch).collect()
    assert listings == sum(r["n_listings"] for r in report) == logstore.read_listings(spark, logs).count()
    assert len(report) == common.area_map(spark, sf0001).count()
    assert all(r["n_open"] >= 0 and r["n_urls"] >= 1 for r in report)
