"""Listing history over the raw log: latest state, lifetimes, arrivals,
departures, price changes, duplicates and area moves.

Per-listing results are aggregations keyed by ``id`` with partial
aggregation before the shuffle; "the row with the latest time, ties broken
by ..." is a ``min_by`` over an ordering struct, so no listing's rows are
ever gathered in one place.  Windows are used only over a listing's months,
which are few per listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casaflow.functions import clean


def _neg_time(ts: str = "scraped_at") -> Column:
    """Descending order of a wall-clock timestamp as an ascending interval
    (a number of hours would depend on the session time zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return -(F.col(ts) - epoch)


def _nulls_last(c: Column) -> Column:
    """Ascending order with NULL after every value."""
    return F.struct(c.isNull(), c)


def _month_index(ts: str = "scraped_at") -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def cleaned_sightings(raw: DataFrame) -> DataFrame:
    """Raw rows with the cleaned fields beside the stored ones."""
    d = clean.detail_text("detail")
    return raw.select(
        "id",
        "price",
        "title",
        "freguesia",
        "scraped_at",
        clean.price("price").alias("price_c"),
        clean.rooms(d).alias("rooms"),
        clean.sqm(d).alias("sqm"),
        clean.has_garage(d).alias("has_garage"),
        clean.is_cave(d).alias("is_cave"),
        clean.has_lift(d).alias("has_lift"),
    )


def latest_state(raw: DataFrame) -> DataFrame:
    """Each listing's most recent sighting, cleaned.

    Latest ``scraped_at`` first; among ties the smallest cleaned price (NULL
    last), then the smallest title (NULL last).
    """
    s = cleaned_sightings(raw)
    order = F.struct(_neg_time(), _nulls_last(F.col("price_c")), _nulls_last(F.col("title")))
    payload = F.struct(
        F.col("scraped_at").alias("last_seen"),
        F.col("price_c").alias("price"),
        "rooms",
        "sqm",
        "has_garage",
        "is_cave",
        "has_lift",
        "freguesia",
    )
    return s.groupBy("id").agg(F.min_by(payload, order).alias("s")).select("id", "s.*")


def versions(raw: DataFrame) -> DataFrame:
    """Every unbroken stretch of a listing's sightings with the same rent,
    features and area, with the time it holds for.

    Rows of one listing and time are one sighting with the smallest value of
    each attribute.  A return to earlier values is a new version.
    """
    attributes = ["price", "rooms", "sqm", "has_garage", "is_cave", "has_lift", "freguesia"]
    rows = cleaned_sightings(raw).withColumn("price", F.col("price_c"))
    sightings = rows.groupBy("id", "scraped_at").agg(*[F.min(a).alias(a) for a in attributes])
    sightings = sightings.select("id", "scraped_at", F.struct(*attributes).alias("state"))
    in_time = Window.partitionBy("id").orderBy("scraped_at")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    numbered = sightings.withColumn("changed", changed.cast("int")).withColumn(
        "version", F.sum("changed").over(in_time).cast("int")
    )
    stretches = numbered.groupBy("id", "version", "state").agg(
        F.min("scraped_at").alias("valid_from"), F.count("*").alias("n_sightings")
    )
    next_one = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return stretches.select(
        "id", "version", "valid_from", next_one.alias("valid_to"), "n_sightings", "state.*"
    )


def lifetime(raw: DataFrame) -> DataFrame:
    """First and last sighting, sightings, months seen, months spanned and
    areas of every listing."""
    return raw.groupBy("id").agg(
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_sightings"),
        F.countDistinct(_month_index()).alias("n_months"),
        (F.max(_month_index()) - F.min(_month_index()) + 1).cast("bigint").alias("months_spanned"),
        F.countDistinct("freguesia").alias("n_areas"),
    )


def first_sightings(raw: DataFrame) -> DataFrame:
    """Each listing's first sighting: smallest time, then smallest area."""
    first = raw.groupBy("id").agg(F.min(F.struct("scraped_at", "freguesia")).alias("f"))
    return first.select("id", "f.scraped_at", "f.freguesia")


def last_sightings(raw: DataFrame) -> DataFrame:
    """Each listing's last sighting: largest time, then smallest area."""
    last = raw.groupBy("id").agg(
        F.min_by(F.struct("scraped_at", "freguesia"), F.struct(_neg_time(), "freguesia")).alias("l")
    )
    return last.select("id", "l.scraped_at", "l.freguesia")


def _per_area_month(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(
        "freguesia",
        clean.listing_year("scraped_at").alias("listing_year"),
        clean.listing_month("scraped_at").alias("listing_month"),
    ).agg(F.count(F.lit(1)).alias(name))


def latest_month(raw: DataFrame) -> Column:
    """Index (year * 12 + month - 1) of the latest calendar month in the
    log, as a scalar subquery evaluated once."""
    return raw.select(F.max(_month_index())).scalar()


def new_per_month(raw: DataFrame) -> DataFrame:
    """Listings seen for the first time, per area and month."""
    return _per_area_month(first_sightings(raw), "n_new")


def delisted_per_month(raw: DataFrame) -> DataFrame:
    """Listings whose last sighting lies in a month before the latest
    collected month, per area and month of that last sighting."""
    last = last_sightings(raw).where(_month_index() < latest_month(raw))
    return _per_area_month(last, "n_gone")


def time_on_market(raw: DataFrame) -> DataFrame:
    """Per area of the last sighting: listings, mean months spanned and
    listings still seen in the latest collected month."""
    life = raw.groupBy("id").agg(
        (F.max(_month_index()) - F.min(_month_index()) + 1).alias("months_spanned"),
        F.min_by(F.struct("scraped_at", "freguesia"), F.struct(_neg_time(), "freguesia")).alias("l"),
    )
    latest = latest_month(raw)
    return life.groupBy(F.col("l.freguesia").alias("freguesia")).agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.avg("months_spanned").cast("double").alias("avg_months"),
        F.count(F.when(_month_index("l.scraped_at") == latest, 1)).alias("still_listed"),
    )


def month_prices(raw: DataFrame) -> DataFrame:
    """Per listing and month seen: the cleaned price of its latest sighting
    that month (the smallest non-null price on equal times)."""
    s = raw.select("id", "scraped_at", clean.price("price").alias("price_c"))
    return s.groupBy(
        "id",
        clean.listing_year("scraped_at").alias("listing_year"),
        clean.listing_month("scraped_at").alias("listing_month"),
    ).agg(F.min_by("price_c", F.struct(_neg_time(), _nulls_last(F.col("price_c")))).alias("month_price"))


def price_changes(raw: DataFrame) -> DataFrame:
    """Month-to-month rent changes: each seen month against the listing's
    previous seen month, where both prices are known and differ."""
    m = month_prices(raw)
    w = Window.partitionBy("id").orderBy("listing_year", "listing_month")
    with_prev = m.withColumn("old_price", F.lag("month_price").over(w))
    return with_prev.where(
        F.col("old_price").isNotNull()
        & F.col("month_price").isNotNull()
        & (F.col("old_price") != F.col("month_price"))
    ).select(
        "id",
        "listing_year",
        "listing_month",
        F.col("old_price").cast("int").alias("old_price"),
        F.col("month_price").cast("int").alias("new_price"),
    )


def duplicates_in_month(raw: DataFrame) -> DataFrame:
    """Listings recorded more than once in one collection month."""
    g = raw.groupBy(
        "id",
        clean.listing_year("scraped_at").alias("listing_year"),
        clean.listing_month("scraped_at").alias("listing_month"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("freguesia").alias("n_areas"),
        F.min("scraped_at").alias("first_at"),
        F.max("scraped_at").alias("last_at"),
    )
    return g.where(F.col("n_rows") >= 2)


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Rows stored more than once, equal in every column (NULL equals NULL,
    arrays element by element)."""
    g = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("id", "freguesia", "scraped_at", "copies")


def area_moves(raw: DataFrame) -> DataFrame:
    """Listings recorded under more than one area slug, with those slugs.

    The slugs of one listing are de-duplicated per (id, slug) first, so the
    set gathered per listing is bounded by the number of areas.
    """
    pairs = raw.where(F.col("freguesia").isNotNull()).select("id", "freguesia").distinct()
    g = pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_areas"), F.array_sort(F.collect_list("freguesia")).alias("areas")
    )
    return g.where(F.col("n_areas") >= 2)


def tag_counts(raw: DataFrame) -> DataFrame:
    """Badge occurrences and distinct listings per area and badge."""
    e = raw.select("freguesia", "id", F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    return e.groupBy("freguesia", "tag").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("n_ids")
    )


def detail_phrase_counts(raw: DataFrame) -> DataFrame:
    """Occurrences and distinct listings of every feature phrase."""
    e = raw.select("id", F.explode("detail").alias("phrase")).where(F.col("phrase").isNotNull())
    return e.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("n_ids"))


def run_changes(run_rows: DataFrame, last_month: DataFrame) -> DataFrame:
    """New, gone and repriced listings per area between a run's extracted
    rows and last month's sightings.

    A listing's run price is its smallest non-null run price; its last-month
    price the cleaned price of its latest row (smallest non-null on ties).
    New and repriced count under the run row's area, gone under last
    month's area.  One aggregation per listing gathers both sides (the area
    sets it keeps are bounded by the number of areas), then one per area.
    """
    run = run_rows.select(
        "id", "freguesia", clean.price("price").alias("price_c"),
        F.lit(None).cast("timestamp_ntz").alias("scraped_at"), F.lit(True).alias("is_run"),
    )
    prev = last_month.select(
        "id", "freguesia", clean.price("price").alias("price_c"), "scraped_at", F.lit(False).alias("is_run")
    )
    per_id = run.unionByName(prev).groupBy("id").agg(
        F.min(F.when(F.col("is_run"), F.col("price_c"))).alias("run_price"),
        F.min_by(
            F.when(~F.col("is_run"), F.col("price_c")),
            # Last month's rows first (is_run false), then latest, then cheapest.
            F.struct(F.col("is_run"), _neg_time(), _nulls_last(F.col("price_c"))),
        ).alias("prev_price"),
        F.max(F.col("is_run").cast("int")).alias("has_run"),
        F.max((~F.col("is_run")).cast("int")).alias("has_prev"),
        F.collect_set(F.when(F.col("is_run"), F.col("freguesia"))).alias("run_areas"),
        F.collect_set(F.when(~F.col("is_run"), F.col("freguesia"))).alias("prev_areas"),
    )
    repriced = (
        F.col("run_price").isNotNull()
        & F.col("prev_price").isNotNull()
        & (F.col("run_price") != F.col("prev_price"))
    )
    run_side = per_id.select(
        F.explode("run_areas").alias("freguesia"),
        (F.col("has_prev") == 0).cast("int").alias("n_new"),
        F.lit(0).alias("n_gone"),
        ((F.col("has_prev") == 1) & repriced).cast("int").alias("n_repriced"),
    )
    prev_side = per_id.select(
        F.explode("prev_areas").alias("freguesia"),
        F.lit(0).alias("n_new"),
        (F.col("has_run") == 0).cast("int").alias("n_gone"),
        F.lit(0).alias("n_repriced"),
    )
    return run_side.unionByName(prev_side).groupBy("freguesia").agg(
        F.sum("n_new").cast("bigint").alias("n_new"),
        F.sum("n_gone").cast("bigint").alias("n_gone"),
        F.sum("n_repriced").cast("bigint").alias("n_repriced"),
    )


def supply_turnover(raw: DataFrame) -> DataFrame:
    """Per area slug and month: listings seen, listings seen for the first
    time, and listings seen for the last time (before the latest month).

    Arrivals and departures use the same first and last sightings as the
    new and delisted counts; both come from one aggregation per listing.
    """
    month_cols = [
        clean.listing_year("scraped_at").alias("listing_year"),
        clean.listing_month("scraped_at").alias("listing_month"),
    ]
    keys = ["freguesia", "listing_year", "listing_month"]
    seen = raw.groupBy("freguesia", *month_cols).agg(F.countDistinct("id").alias("n_listed"))
    ends = raw.groupBy("id").agg(
        F.min(F.struct("scraped_at", "freguesia")).alias("f"),
        F.min_by(F.struct("scraped_at", "freguesia"), F.struct(_neg_time(), "freguesia")).alias("l"),
    )
    latest = latest_month(raw)
    events = ends.select(
        F.explode(
            F.array(
                F.struct(F.col("f.scraped_at").alias("scraped_at"), F.col("f.freguesia").alias("freguesia"), F.lit("new").alias("kind")),
                F.struct(F.col("l.scraped_at").alias("scraped_at"), F.col("l.freguesia").alias("freguesia"), F.lit("gone").alias("kind")),
            )
        ).alias("e")
    ).select("e.*").where((F.col("kind") == "new") | (_month_index() < latest))
    moves = events.groupBy("freguesia", *month_cols).agg(
        F.count(F.when(F.col("kind") == "new", 1)).alias("n_new"),
        F.count(F.when(F.col("kind") == "gone", 1)).alias("n_gone"),
    )
    out = seen.join(moves, keys, "left")
    return out.select(
        *keys,
        "n_listed",
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
        F.coalesce("n_gone", F.lit(0)).cast("bigint").alias("n_gone"),
    )


def price_drop_share(raw: DataFrame) -> DataFrame:
    """Per area slug and month: listings with a known price in both that
    month and their previous seen month, and how many of them got cheaper.

    The area is the one of the listing's latest sighting in the month.
    """
    s = raw.select("id", "freguesia", "scraped_at", clean.price("price").alias("price_c"))
    months = s.groupBy(
        "id",
        clean.listing_year("scraped_at").alias("listing_year"),
        clean.listing_month("scraped_at").alias("listing_month"),
    ).agg(
        F.min_by(
            F.struct(F.col("price_c").alias("month_price"), "freguesia"),
            F.struct(_neg_time(), _nulls_last(F.col("price_c")), F.col("freguesia")),
        ).alias("m")
    )
    w = Window.partitionBy("id").orderBy("listing_year", "listing_month")
    paired = months.select(
        "id",
        "listing_year",
        "listing_month",
        F.col("m.freguesia").alias("freguesia"),
        F.col("m.month_price").alias("price"),
        F.lag("m.month_price").over(w).alias("prev_price"),
    ).where(F.col("price").isNotNull() & F.col("prev_price").isNotNull())
    g = paired.groupBy("freguesia", "listing_year", "listing_month").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count(F.when(F.col("price") < F.col("prev_price"), 1)).alias("n_dropped"),
    )
    return g.withColumn("drop_share", (F.col("n_dropped") / F.col("n_compared")).cast("double"))


def survival(raw: DataFrame) -> DataFrame:
    """Share of listings still on offer after each month, per area.

    The product-limit estimate: a listing seen in the latest month counts as on
    offer for as long as it is known, then drops out without counting as gone.
    Areas are those of the last sighting, as stored.
    """
    life = raw.groupBy("id").agg(
        (F.max(_month_index()) - F.min(_month_index()) + 1).cast("bigint").alias("months"),
        F.min_by(F.struct("scraped_at", "freguesia"), F.struct(_neg_time(), "freguesia")).alias("l"),
    )
    gone = _month_index("l.scraped_at") < latest_month(raw)
    ended = life.groupBy(F.col("l.freguesia").alias("freguesia"), "months").agg(
        F.count_if(gone).alias("n_gone"), F.count_if(~gone).alias("n_open")
    )
    # From here on, one row per area and month.
    longest = ended.groupBy("freguesia").agg(F.max("months").alias("longest"))
    months = longest.select(
        F.col("freguesia").alias("area"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), "longest")).alias("months_listed"),
    )
    same = F.col("area").eqNullSafe(F.col("freguesia")) & (F.col("months_listed") == F.col("months"))
    filled = months.join(ended, same, "left").na.fill(0, ["n_gone", "n_open"])
    in_order = Window.partitionBy("area").orderBy("months_listed")
    onward = in_order.rowsBetween(0, Window.unboundedFollowing)
    at_risk = filled.withColumn("n_at_risk", F.sum(F.col("n_gone") + F.col("n_open")).over(onward))
    stay = 1 - F.col("n_gone") / F.col("n_at_risk")
    # Once nobody is left the share is 0; a logarithm has no value there.
    shares = at_risk.withColumn("stay", stay).withColumn(
        "share_listed",
        F.when(F.min("stay").over(in_order) <= 0, 0.0).otherwise(
            F.exp(F.sum(F.when(F.col("stay") > 0, F.ln("stay"))).over(in_order))
        ),
    )
    return shares.select(
        F.col("area").alias("freguesia"), "months_listed", "n_at_risk", "n_gone", "n_open", "share_listed"
    )
