"""The page scanner and the page jobs on small pages built here.

All markup below is made up for the tests; it follows the portal's
result-page structure (count elements, a listing container, articles).
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from casaflow import schemas, session
from casaflow.functions import htmlscan
from casaflow.operators import pages as pg

ARTICLE = """
<article data-element-id="{id}">
  <a class="item-link" title="{title}">ver</a><br>
  <span class="item-price h2-simulated">{price}<span>€/mês</span></span>
  <div class="item-detail-char">{details}</div>
  {tags}
</article>"""


def page(counts=("4.310", "62"), articles="", container="section class=\"items-container\"", extra=""):
    spans = "".join(f'<span class="breadcrumb-navigation-element-info">{c}</span>' for c in counts)
    tag = container.split()[0]
    return f"<html><body>{spans}{extra}<{container}>{articles}</{tag}></body></html>"


def article(id="3", title="Casa 3 &amp; terraço", price="1.450", details=("T3", "46 m² área bruta"), tags=None):
    d = "".join(f'<span class="item-detail">{x}</span>' for x in details)
    t = ""
    if tags is not None:
        t = '<div class="listing-tags-container">' + "".join(
            f'<span class="listing-tags">{x}</span>' for x in tags
        ) + "</div>"
    return ARTICLE.format(id=id, title=title, price=price, details=d, tags=t)


def test_sample_result_page():
    html = page(articles=article(details=("T3", "46 m² área bruta", "2º andar com elevador"), tags=["Novo"]))
    out = htmlscan.scan(html)
    assert out["count_texts"] == ["4310", "62"]
    assert out["has_article"] and out["has_detail"] and out["has_container"]
    assert out["n_articles"] == 1
    item = out["items"][0]
    assert item == {
        "position": 1,
        "id": "3",
        "price": "1.450€/mês",
        "title": "Casa 3 & terraço",
        "detail": ["T3", "46 m² área bruta", "2º andar com elevador"],
        "tags": ["Novo"],
    }


def test_text_nodes_are_stripped_and_joined_without_separator():
    html = page(articles=article(details=("2º andar <small>com elevador</small>", " T2 ")))
    assert htmlscan.scan(html)["items"][0]["detail"] == ["2º andarcom elevador", "T2"]


def test_comment_inside_price_splits_text():
    html = page(articles=article(price="1.450 <!-- old --> "))
    assert htmlscan.scan(html)["items"][0]["price"] == "1.450€/mês"


def test_missing_detail_and_tag_boxes_give_empty_lists():
    art = '<article data-element-id="9"><a class="item-link" title="t">x</a><span class="item-price h2-simulated">1</span></article>'
    item = htmlscan.scan(page(articles=art))["items"][0]
    assert item["detail"] == [] and item["tags"] == []


def test_swapped_price_classes_do_not_match():
    art = '<article data-element-id="9"><a class="item-link" title="t">x</a><span class="h2-simulated item-price">1</span></article>'
    assert htmlscan.scan(page(articles=art))["items"][0]["price"] is None


def test_extra_detail_class_token_matches_but_detail_char_does_not():
    art = (
        '<article data-element-id="9"><div class="item-detail-char">'
        '<span class="big item-detail">T1</span><span class="item-detail-char">no</span></div></article>'
    )
    out = htmlscan.scan(page(articles=art))
    assert out["items"][0]["detail"] == ["T1"]


def test_missing_title_attribute_is_none_and_title_is_not_stripped():
    art = '<article data-element-id="1"><a class="item-link">x</a></article>'
    assert htmlscan.scan(page(articles=art))["items"][0]["title"] is None
    art = '<article data-element-id="1"><a class="item-link" title=" padded\n">x</a></article>'
    assert htmlscan.scan(page(articles=art))["items"][0]["title"] == " padded\n"


def test_articles_outside_the_first_container_are_not_items():
    outside = article(id="ad")
    html = page(articles=article(id="1"), extra=outside)
    out = htmlscan.scan(html)
    assert [i["id"] for i in out["items"]] == ["1"]
    assert out["has_article"]


def test_container_class_may_sit_on_any_tag_and_nested_articles_count():
    nested = '<article data-element-id="a"><article data-element-id="b"></article></article>'
    out = htmlscan.scan(page(articles=nested, container='div class="x items-container"'))
    assert out["n_articles"] == 2
    assert [i["position"] for i in out["items"]] == [1, 2]


def test_unmatched_end_tag_is_ignored_and_void_elements_hold_nothing():
    art = article(id="7").replace("<br>", "<br></p></br><img src=x>")
    out = htmlscan.scan(page(articles=art))
    assert out["items"][0]["price"] == "1.450€/mês"


def test_script_text_is_not_page_text():
    html = page(counts=["<script>9</script>12"])
    assert htmlscan.scan(html)["count_texts"] == ["12"]


def test_null_and_empty_pages():
    assert htmlscan.scan(None)["count_texts"] is None
    out = htmlscan.scan("<html><body></body></html>")
    assert out["count_texts"] == [] and not out["has_article"] and not out["has_container"]
    assert out["items"] is None and out["n_articles"] is None


def _pages_df(spark, htmls):
    rows = [(f"https://h/a/b/c/area-{i}/", a, dt.datetime(2025, 1, 14, 6, 0, i), h) for i, (a, h) in enumerate(htmls)]
    return spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS)


@pytest.mark.parametrize(
    "counts,ok,pages",
    [
        (["30"], True, 1),
        (["31"], True, 2),
        (["1.234"], True, 42),
        (["0"], True, 0),
        (["4.310", "62"], True, 3),
        ([" 62 "], True, 3),
        (["62", "n/a"], False, None),
        ([], False, None),
        ([""], False, None),
    ],
)
def test_page_counts(spark, counts, ok, pages):
    df = pg.page_counts(pg.scan_pages(_pages_df(spark, [(1, page(counts=counts))])))
    row = df.collect()[0]
    assert row.count_ok is ok
    assert row.page_count == pages


def test_first_good_attempt_ignores_attempts_after_three(spark):
    good = page(articles=article())
    bad = "<html><body></body></html>"
    rows = [
        ("u1", 1, dt.datetime(2025, 1, 14), None),
        ("u1", 2, dt.datetime(2025, 1, 14), good),
        ("u2", 1, dt.datetime(2025, 1, 14), bad),
        ("u2", 2, dt.datetime(2025, 1, 14), bad),
        ("u2", 3, dt.datetime(2025, 1, 14), bad),
        ("u2", 4, dt.datetime(2025, 1, 14), good),
    ]
    df = spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS)
    got = {r.url: (r.chosen_attempt, r.page_count, r.good) for r in pg.first_good_attempt(pg.scan_pages(df)).collect()}
    assert got == {"u1": (2, 3, True), "u2": (None, None, False)}
    stats = {r.url: r.late_good for r in pg.attempt_stats(pg.scan_pages(df.withColumnRenamed("html", "html"))).collect()}
    assert stats == {"u1": False, "u2": True}


def _strip_tags(x):
    import html as H
    import re

    x = re.sub(r"<!--.*?-->", "\x00", x, flags=re.S)
    return "".join(H.unescape(p).strip() for p in re.split(r"<[^>]+>|\x00", x))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scanner_agrees_with_pattern_extraction_on_captured_pages(folder):
    """On the captured pages, whose markup is regular, a pattern-based
    extraction of the container's articles gives the scanner's fields."""
    import html as H
    import os
    import re

    import pyarrow.parquet as pq

    from tests.conftest import data_root

    path = os.path.join(data_root(), folder, "page_snapshots.parquet")
    checked = 0
    for r in pq.read_table(path).to_pylist():
        h = r["html"]
        if not h:
            continue
        s = htmlscan.scan(h)
        m = re.search(r'<section[^>]*class="[^"]*\bitems-container\b[^"]*"[^>]*>(.*?)</section>', h, flags=re.S)
        if not m:
            assert not s["has_container"]
            continue
        want = []
        for a in re.split(r"(?=<article[^>]*data-element-id)", m.group(1))[1:]:
            lid = re.search(r'data-element-id="([^"]*)"', a).group(1)
            pm = re.search(r'<span class="item-price h2-simulated">(.*?)</span></div>', a, flags=re.S)
            tm = re.search(r'<a class="item-link"[^>]*?title="([^"]*)"', a)
            dm = re.search(r'<div class="item-detail-char">(.*?)</div>', a, flags=re.S)
            det = (
                [_strip_tags(x) for x in re.findall(r'<span class="item-detail">(.*?)</span>(?=<span class="item-detail">|$)', dm.group(1), flags=re.S)]
                if dm
                else []
            )
            gm = re.search(r'<div class="listing-tags-container">(.*?)</div>', a, flags=re.S)
            tags = [_strip_tags(x) for x in re.findall(r'<span class="listing-tags">(.*?)</span>', gm.group(1), flags=re.S)] if gm else []
            want.append((lid, _strip_tags(pm.group(1)) if pm else None, H.unescape(tm.group(1)) if tm else None, det, tags))
        got = [(i["id"], i["price"], i["title"], i["detail"], i["tags"]) for i in s["items"]]
        assert got == want, r["url"]
        checked += len(want)
    assert checked > 0


def test_workers_get_large_pages_in_small_batches(spark):
    spark.conf.unset(session.BATCH_LIMIT)
    pages = spark.range(45, numPartitions=1).selectExpr(
        "concat('u', id) url", "1 attempt", "repeat('x', 1000000) html"
    )
    pg.scan_pages(pages)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [r[0] for r in pages.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) > 45_000_000
    assert max(found) < session.BATCH_BYTES + 2_000_000


def test_page_batches_stay_small_and_leave_other_limits_alone(spark):
    spark.conf.unset(session.BATCH_LIMIT)
    pages = spark.range(60, numPartitions=1).selectExpr(
        "concat('u', id) url", "1 attempt", "repeat('x', 100000) html"
    )
    pg.scan_pages(pages)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [r[0] for r in pages.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) > 6_000_000
    assert max(found) < 1_500_000
    session.bound_batches(spark)
    assert spark.conf.get(session.BATCH_LIMIT) == str(session.BATCH_BYTES)
    spark.conf.set(session.BATCH_LIMIT, "5000000")
    pg.scan_pages(pages)
    assert spark.conf.get(session.BATCH_LIMIT) == "5000000"
    spark.conf.unset(session.BATCH_LIMIT)


def test_a_large_batch_of_pages_comes_out_in_small_parts():
    pages = [page(articles=article(id=str(i))) if i % 7 else None for i in range(120)]
    batch = pa.RecordBatch.from_pydict({"url": [str(i) for i in range(120)], "html": pages})
    parts = list(pg._scanner(["url"])(iter([batch])))
    assert max(p.num_rows for p in parts) <= pg.PAGES_AT_ONCE < 120
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["url"] for r in rows] == batch.column("url").to_pylist()
    assert [r["items"] and r["items"][0]["id"] for r in rows] == [str(i) if i % 7 else None for i in range(120)]
    assert [r["is_timeout"] for r in rows] == [i % 7 == 0 for i in range(120)]
