"""Jobs over captured result pages: one scanner pass, then native columns.

``scan_pages`` is the only step that runs Python on rows: it parses each
page once inside ``mapInArrow`` and emits small typed columns, dropping the
HTML.  Everything after it (counts, validity, the choice of attempt, the
listing rows) is Spark expressions over those columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casaflow import schemas
from casaflow.functions.htmlscan import scan
from casaflow.functions.urls import area_of
from casaflow.session import SMALL_BATCH_BYTES, bound_batches, materialize, ship_by_value

# The portal shows this many listings per result page.
PAGE_SIZE = 30

# Attempts per URL that count; later attempts are ignored even when good.
MAX_ATTEMPTS = 3

# Pages whose results a worker holds at once.
PAGES_AT_ONCE = 50

_ITEM_TYPE = pa.struct(
    [
        ("position", pa.int32()),
        ("id", pa.string()),
        ("price", pa.string()),
        ("title", pa.string()),
        ("detail", pa.list_(pa.string())),
        ("tags", pa.list_(pa.string())),
    ]
)
_SCAN_FIELDS = [
    ("is_timeout", pa.bool_()),
    ("count_texts", pa.list_(pa.string())),
    ("has_article", pa.bool_()),
    ("has_detail", pa.bool_()),
    ("has_container", pa.bool_()),
    ("n_articles", pa.int32()),
    ("items", pa.list_(_ITEM_TYPE)),
]


def _scanner(keep: list[str]):
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(start, PAGES_AT_ONCE)
                found = {name: [] for name, _ in _SCAN_FIELDS}
                for html in batch.column("html"):
                    page = scan(html.as_py())
                    found["is_timeout"].append(not html.is_valid)
                    for name, _ in _SCAN_FIELDS[1:]:
                        found[name].append(page[name])
                arrays = [batch.column(k) for k in keep]
                arrays += [pa.array(found[name], type=t) for name, t in _SCAN_FIELDS]
                yield pa.RecordBatch.from_arrays(arrays, names=keep + [n for n, _ in _SCAN_FIELDS])

    return scan_batches


def scan_pages(pages: DataFrame) -> DataFrame:
    """Parse every snapshot once.

    Keeps every input column except ``html`` and adds ``is_timeout``,
    ``count_texts``, ``has_article``, ``has_detail``, ``has_container``,
    ``n_articles`` and ``items``.  Select the needed columns first: the
    optimizer cannot prune through the Python step.  Arrow batches are
    bounded in bytes, so many or large pages do not blow up a worker.  The
    scan is narrow: it keeps the input partitioning and adds no shuffle.
    """
    keep = [c for c in pages.columns if c != "html"]
    out_schema = StructType(
        [f for f in pages.schema.fields if f.name != "html"]
        + [f for f in schemas.SCANNED_PAGE.fields if f.name not in ("url", "attempt")]
    )
    ship_by_value()
    bound_batches(pages.sparkSession, SMALL_BATCH_BYTES)
    return pages.mapInArrow(_scanner(keep), out_schema)


def with_page_counts(scanned: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``count_ok``, ``min_count`` and ``page_count`` to scanned pages.

    A page's count is readable when it has at least one count element and
    every element's text (dots removed, stripped) is a non-empty run of
    ASCII digits; one bad element spoils the page.  The page count is the
    smallest number divided by the page size, rounded up; 0 gives 0.  A count too large for an integer gives no page count.
    """
    texts = F.col("count_texts")
    ok = (
        texts.isNotNull()
        & (F.size(texts) > 0)
        & F.forall(texts, lambda t: t.rlike(r"^[0-9]+$"))
    )
    min_count = F.array_min(F.transform(texts, lambda t: t.try_cast("bigint")))
    return (
        scanned.withColumn("count_ok", F.coalesce(ok, F.lit(False)))
        .withColumn("min_count", F.when(F.col("count_ok"), min_count))
        .withColumn(
            "page_count",
            F.when(
                F.col("count_ok"),
                F.ceil(F.col("min_count") / F.lit(page_size)).try_cast("int"),
            ),
        )
    )


def with_goodness(scanned: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add counts, ``valid`` (an article and a detail span anywhere) and
    ``good`` (loaded, readable count and valid)."""
    counted = with_page_counts(scanned, page_size)
    return counted.withColumn("valid", F.col("has_article") & F.col("has_detail")).withColumn(
        "good", F.col("count_ok") & F.col("valid")
    )


def page_counts(scanned: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages announced by each snapshot: ``(url, attempt, count_ok, min_count, page_count)``."""
    return with_page_counts(scanned, page_size).select(
        "url", "attempt", "count_ok", "min_count", "page_count"
    )


def validity(scanned: DataFrame) -> DataFrame:
    """Whether each snapshot looks like a real result page."""
    return scanned.select(
        "url",
        "attempt",
        "has_article",
        "has_detail",
        (F.col("has_article") & F.col("has_detail")).alias("valid"),
    )


def container_found(scanned: DataFrame) -> DataFrame:
    """Whether each snapshot has a listing container and how many articles it holds."""
    return scanned.select("url", "attempt", "has_container", "n_articles")


def extract_listings(scanned: DataFrame, strict: bool = False) -> DataFrame:
    """One row per listing article inside the container of each snapshot.

    ``strict=True`` fails the job on an article without a price span, item
    link or title.
    """
    rows = scanned.select("url", "attempt", F.inline("items")).select(
        "url",
        "attempt",
        "position",
        "id",
        "price",
        "title",
        "detail",
        "tags",
        area_of("url").alias("freguesia"),
    )
    if strict:
        rows = rows.withColumn(
            "price",
            F.when(
                F.col("price").isNull() | F.col("title").isNull(),
                F.raise_error(F.concat(F.lit("incomplete listing article on "), F.col("url"))),
            ).otherwise(F.col("price")),
        )
    return rows


def items_complete(items: str = "items") -> F.Column:
    """True when a container holds at least one article and every article
    has a price span, an item link and a title."""
    arr = F.col(items)
    return (
        arr.isNotNull()
        & (F.size(arr) > 0)
        & F.forall(arr, lambda it: it["price"].isNotNull() & it["title"].isNotNull())
    )


def first_good_attempt(
    scanned: DataFrame, retries: int = MAX_ATTEMPTS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Per URL, the first of at most ``retries`` attempts that is good.

    Output ``(url, chosen_attempt, page_count, good)``; a URL without a good
    attempt has NULLs and ``good`` false.  One aggregation on ``url``: the
    minimum of ``(attempt, page_count)`` over good attempts, so no attempt
    row is joined back.
    """
    good = with_goodness(scanned, page_size)
    chosen = good.groupBy("url").agg(
        F.min(
            F.when(
                F.col("good") & (F.col("attempt") >= 1) & (F.col("attempt") <= retries),
                F.struct("attempt", "page_count"),
            )
        ).alias("c")
    )
    return chosen.select(
        "url",
        F.col("c.attempt").alias("chosen_attempt"),
        F.col("c.page_count").alias("page_count"),
        F.col("c").isNotNull().alias("good"),
    )


def chosen_pages(
    scanned: DataFrame, retries: int = MAX_ATTEMPTS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """The chosen attempt of every URL with everything the ingest needs:
    ``(url, attempt, page_count, has_container, items)``.

    The minimum is taken over a struct whose first field is the attempt, so
    the whole chosen row comes out of one aggregation without a join back.
    """
    good = with_goodness(scanned, page_size).where(
        F.col("good") & (F.col("attempt") >= 1) & (F.col("attempt") <= retries)
    )
    chosen = good.groupBy("url").agg(
        F.min(F.struct("attempt", "page_count", "has_container", "items")).alias("c")
    )
    return chosen.select("url", "c.*")


def attempt_stats(scanned_with_time: DataFrame, retries: int = MAX_ATTEMPTS) -> DataFrame:
    """Capture health per URL: attempts, timeouts, fetch-time span, chosen
    attempt and whether only a later attempt was good."""
    good = with_goodness(scanned_with_time)
    in_range = (F.col("attempt") >= 1) & (F.col("attempt") <= retries)
    return good.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(F.col("is_timeout"), 1)).alias("n_timeouts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(F.when(F.col("good") & in_range, F.col("attempt"))).alias("chosen_attempt"),
        (
            ~F.max(F.col("good") & in_range) & F.max(F.col("good") & (F.col("attempt") > retries))
        ).alias("late_good"),
    )


def listing_count_check(scanned: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Chosen pages with a container that hold fewer listings than a full
    page although they are not their area's last page.

    Each page is compared with its seed's chosen page, so the chosen pages
    are used twice; they are stored once (without their items) to run the
    HTML pass a single time.
    """
    from casaflow.functions.urls import page_number_of, seed_of

    chosen = materialize(
        chosen_pages(scanned, page_size=page_size).select(
            "url", "page_count", "has_container", F.size("items").cast("int").alias("n_articles")
        ),
        "chosen-pages",
    )
    seeds = chosen.select(
        F.col("url").alias("seed_url"), F.col("page_count").alias("area_pages")
    )
    pages = chosen.where("has_container").select(
        "url",
        page_number_of("url").alias("page_number"),
        "n_articles",
        seed_of("url").alias("seed_url"),
    )
    joined = pages.join(seeds, "seed_url", "left")
    return joined.select(
        "url",
        "page_number",
        "n_articles",
        "area_pages",
        (
            (F.col("n_articles") < page_size)
            & F.col("area_pages").isNotNull()
            & (F.col("page_number") < F.col("area_pages"))
        ).alias("short"),
    )
