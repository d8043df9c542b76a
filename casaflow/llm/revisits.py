"""Web captures that only say "not modified", completed from earlier ones.

A crawler that finds a page unchanged stores a revisit record: a 304 answer
without a body.  This job finds, for each revisit, the latest full response of
the same canonical URL before it, checks that the validators agree and merges
the headers that a 304 may update into the stored ones.

The as-of join runs in two steps, so that a URL with very many captures isn't
one task's work: within each hour of a URL, and over the last response of each
of its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer may update (RFC 9110, section 15.4.5).
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
HOUR = 3_600_000_000
TRACKING = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host and path in one form: without scheme, ``www.``, default port,
    fragment, closing slash and tracking parameters; other parameters sorted."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i:[a-z][a-z0-9+.-]*)://", "")
    address = F.regexp_extract(bare, r"^([^?]*)", 1)
    host = F.lower(F.regexp_extract(address, r"^([^/]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(address, r"^[^/]*(.*)$", 1), r"/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike(TRACKING)))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&")))
    return F.concat(host, path, F.coalesce(tail, F.lit("")))


def header(headers: Column, name: str) -> Column:
    """A header's value from (name, value) entries with lower-case names."""
    same = F.filter(headers, lambda h: h["key"] == name)
    return F.get(same, F.lit(0))["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: its base response, the outcome and the result.

    ``records`` has record_id, url, captured_at (timestamp), kind (``response``
    or ``revisit``), status, headers (map) and body.  A base is a response
    with status 200, captured strictly earlier; of several at one time, the
    one with the largest record_id.  ``outcome`` is

    * ``resolved``: the ETags agree (weak marks aside) or, where one lacks an
      ETag, the Last-Modified dates do;
    * ``changed``: they differ;
    * ``unchecked``: there is no validator to compare;
    * ``missing``: there is no base; so for a null URL or time.

    Unless it is missing or changed, ``headers`` has the base's headers with
    the permitted ones of the revisit, and body_sha256 and body_length describe
    the base's body.
    """
    entries = F.transform(
        F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>"))),
        lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")),
    )
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    rows = records.select(
        canonical_url(F.col("url")).alias("page"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("time"),
        "record_id",
        (F.col("kind") == "revisit").alias("revisit"),
        F.array_sort(entries).alias("entries"),
        full.alias("full"),
        F.when(full, F.sha2(F.col("body").cast("binary"), 256)).alias("sha256"),
        F.when(full, F.length("body")).alias("length"),
    ).withColumns(
        {
            "hour": F.floor(F.col("time") / HOUR),
            "base": F.when(
                F.col("full"), F.struct("time", "record_id", "entries", "sha256", "length")
            ),
        }
    )
    usable = rows.where("page IS NOT NULL AND time IS NOT NULL AND (full OR revisit)")
    by_hour = Window.partitionBy("page").orderBy("hour")
    hours = usable.groupBy("page", "hour").agg(F.max("base").alias("last"))
    hours = hours.select(
        "page",
        "hour",
        F.last("last", ignorenulls=True)
        .over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
    )
    by_time = Window.partitionBy("page", "hour").orderBy("time")
    earlier = F.max("base").over(by_time.rangeBetween(Window.unboundedPreceding, -1))
    found = (
        usable.withColumn("within", earlier)
        .where("revisit")
        .join(hours, ["page", "hour"], "left")
        .withColumn("base", F.coalesce("within", "before"))
    )
    lost = rows.where("revisit AND (page IS NULL OR time IS NULL)")
    fields = ["record_id", "page", "entries", "base"]
    return merged(found.select(fields).unionByName(lost.select(fields)))


def merged(found: DataFrame) -> DataFrame:
    """Validator check and merged headers of revisits with their bases."""
    old = F.col("base.entries")

    def agree(name: str) -> Column:
        a, b = (F.regexp_replace(header(h, name), "^W/", "") for h in (old, F.col("entries")))
        return a == b

    same = F.coalesce(agree("etag"), agree("last-modified"))
    outcome = (
        F.when(F.col("base").isNull(), "missing")
        .when(same, "resolved")
        .when(~same, "changed")
        .otherwise("unchecked")
    )
    new = F.filter("entries", lambda h: h["key"].isin(PERMITTED))
    names = F.transform(new, lambda h: h["key"])
    kept = F.filter(old, lambda h: ~F.array_contains(names, h["key"]))
    done = F.col("outcome").isin("resolved", "unchecked")
    return found.withColumn("outcome", outcome).select(
        "record_id",
        F.col("page").alias("canonical_url"),
        "outcome",
        F.col("base.record_id").alias("base_id"),
        F.when(done, F.array_sort(F.concat(kept, new))).alias("headers"),
        F.when(done, F.col("base.sha256")).alias("body_sha256"),
        F.when(done, F.col("base.length")).cast("long").alias("body_length"),
    )
