"""Structured Streaming versions of the incremental jobs.

The ``run_*`` functions process what has arrived and stop
(``available_now=True``), or start the query on a ten-second trigger and
return at once (``available_now=False``); it then runs until stopped
through ``spark.streams``.  ``read_sink`` and ``read_result`` give what has
been written by the time they are called.

Each job reads a folder of Parquet files as a stream, keeps its progress
(and, for aggregations and de-duplication, its state) in a checkpoint
folder, and writes to a sink folder.  Restarting with the same checkpoint
resumes after the last committed batch: file sinks commit each batch once.
Aggregates write their whole result with every batch, each to a new folder
in the sink, and readers take the latest finished one.  So a result stays
readable while the next is written, and a batch replayed after a failure
gives the same table.  Older results are left for the store's own clean-up.

No job sets a watermark: the logs promise nothing about lateness, so late
rows must still update (or pass) rather than be dropped.  Aggregation
state is bounded by the number of result keys (areas x months, URLs of one
month, hours); de-duplication state holds one entry per distinct row.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casaflow import schemas
from casaflow.functions import clean, urls
from casaflow.operators import frontier, history, pages as pg, staging
from casaflow.session import materialize


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and writes its output."""

    checkpoint: str
    sink: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(os.path.join(root, "checkpoint"), os.path.join(root, "sink"))


def _located(spark: SparkSession, path: str):
    """The store that ``path`` lies in, and its place there."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), location


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it lies."""
    store, location = _located(spark, path)
    return store.getFileStatus(location).isDirectory()


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A folder of Parquet files as a stream, with a fixed schema.

    ``glob`` limits the files to a name pattern; ``files_per_batch`` caps how
    many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(writer, available_now: bool) -> None:
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        # Keeps running in the background; stop it through spark.streams.
        writer.trigger(processingTime="10 seconds").start()


def _run_append(df: DataFrame, paths: StreamPaths, available_now: bool = True) -> None:
    writer = (
        df.writeStream.format("parquet")
        .option("path", paths.sink)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    _start(writer, available_now)


def _run_complete(
    df: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run an aggregation in complete mode; every batch writes the whole
    current result to a new folder in the sink.  ``finish`` turns the stored
    aggregate into the result and may read it more than once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"result-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        if finish is not None:
            batch = finish(materialize(batch, "aggregate"))
        batch.write.parquet(os.path.join(paths.sink, name))

    writer = (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("complete")
    )
    _start(writer, available_now)


def read_sink(spark: SparkSession, paths: StreamPaths, schema: StructType) -> DataFrame:
    """The sink folder as a batch table (empty when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(paths.sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_result(spark: SparkSession, paths: StreamPaths, schema: StructType) -> DataFrame:
    """An aggregate's latest finished result (empty before the first one)."""
    store, finished = _located(spark, os.path.join(paths.sink, "result-*", "_SUCCESS"))
    folders = [f.getPath().getParent().toString() for f in store.globStatus(finished) or []]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(max(folders))


# Transformations (stream or batch) -------------------------------------------


def snapshot_listings(snapshots: DataFrame) -> DataFrame:
    """Listing rows of every captured page, as in the batch extraction."""
    scanned = pg.scan_pages(snapshots.select("url", "attempt", "html"))
    return pg.extract_listings(scanned)


def area_month_counts(raw: DataFrame) -> DataFrame:
    """Sightings and average cleaned rent per area slug and month."""
    return raw.groupBy(
        "freguesia",
        clean.listing_year("scraped_at").alias("listing_year"),
        clean.listing_month("scraped_at").alias("listing_month"),
    ).agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.avg(clean.price("price")).cast("double").alias("avg_price"),
    )


def capture_health_hourly(snapshots: DataFrame) -> DataFrame:
    """Attempts, timeouts and not-good pages per hour of fetch time."""
    scanned = pg.with_goodness(pg.scan_pages(snapshots.select("url", "attempt", "fetched_at", "html")))
    hourly = scanned.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(F.col("is_timeout"), 1)).alias("n_timeouts"),
        F.count(F.when(~F.col("good"), 1)).alias("n_not_good"),
    )
    return hourly.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "n_attempts",
        "n_timeouts",
        "n_not_good",
    )


def distinct_sightings(raw: DataFrame) -> DataFrame:
    """Each distinct raw row once (all seven columns compared)."""
    return raw.dropDuplicates([f.name for f in schemas.RAW_LISTINGS.fields])


def failure_bursts(jobs: DataFrame) -> DataFrame:
    """Runs of failed pages per area slug: a failure less than ten minutes after
    another belongs to the same burst, whatever succeeded in between."""
    failed = jobs.where(F.col("status") == frontier.FAILURE)
    # A session also takes in what comes exactly at its end.
    session = F.session_window("scraped_at", "9 minutes 59 seconds 999 milliseconds 999 microseconds")
    bursts = failed.groupBy(urls.area_of("url").alias("slug"), session.alias("w")).agg(
        F.min("scraped_at").alias("burst_start"),
        F.max("scraped_at").alias("burst_end"),
        F.count("*").alias("n_failures"),
        F.size(F.collect_set("url")).cast("bigint").alias("n_urls"),
    )
    return bursts.drop("w")


def logged_pages(pages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every captured page with the first job row for its URL in the 24 hours
    after it, or NULLs where no run has logged the page (yet).

    Both streams are grouped by URL together, so it doesn't matter which of the
    two rows comes first or how late the other one is.  The state holds the
    attempts and job times of each URL.
    """
    page = F.struct("attempt", "fetched_at")
    job = F.struct("scraped_at", (F.col("status") != frontier.SUCCESS).alias("failed"))
    no_page = F.lit(None).cast("struct<attempt:int,fetched_at:timestamp_ntz>")
    no_job = F.lit(None).cast("struct<scraped_at:timestamp_ntz,failed:boolean>")
    both = pages.select("url", page.alias("page"), no_job.alias("job")).union(
        jobs.select("url", no_page.alias("page"), job.alias("job"))
    )
    by_url = both.groupBy("url").agg(F.collect_set("page").alias("pages"), F.collect_set("job").alias("jobs"))
    each = by_url.select("url", F.explode("pages").alias("page"), "jobs")
    fetched = F.col("page.fetched_at")
    end = fetched + F.expr("INTERVAL 24 HOURS")
    own = F.filter("jobs", lambda j: (j["scraped_at"] >= fetched) & (j["scraped_at"] <= end))
    # Of rows with one time, a success comes first.
    first = each.withColumn("first", F.array_min(own))
    status = F.when(F.col("first.failed"), frontier.FAILURE).when(~F.col("first.failed"), frontier.SUCCESS)
    return first.select(
        "url", "page.attempt", "page.fetched_at", F.col("first.scraped_at").alias("logged_at"), status.alias("status")
    )


def delisted(last_seen: DataFrame, days: int = 45) -> DataFrame:
    """Listings not seen for ``days`` before the latest sighting of any listing,
    from each listing's last sighting."""
    # One row, so the join is a filter.
    present = last_seen.agg(F.max("scraped_at").alias("present"))
    alert_at = F.col("scraped_at") + F.make_dt_interval(days=F.lit(days))
    return (
        last_seen.join(F.broadcast(present), alert_at <= F.col("present"))
        .select("id", "freguesia", F.col("scraped_at").alias("last_seen"), alert_at.alias("alert_at"))
    )


# Jobs --------------------------------------------------------------------------


def run_snapshot_listings(spark: SparkSession, source: DataFrame, paths: StreamPaths, available_now: bool = True) -> DataFrame:
    """Extract listings as pages arrive; append them to the sink table."""
    _run_append(snapshot_listings(source), paths, available_now)
    return read_sink(spark, paths, _extract_schema())


def _extract_schema() -> StructType:
    return StructType(
        [
            schemas.PAGE_SNAPSHOTS["url"],
            schemas.PAGE_SNAPSHOTS["attempt"],
            *[f for f in schemas.PAGE_ITEM.fields],
            schemas.RAW_LISTINGS["freguesia"],
        ]
    )


def run_area_month_counts(spark: SparkSession, source: DataFrame, paths: StreamPaths, available_now: bool = True) -> DataFrame:
    _run_complete(area_month_counts(source), paths, available_now)
    return read_result(
        spark,
        paths,
        StructType.fromDDL(
            "freguesia string, listing_year bigint, listing_month bigint, n_sightings bigint, avg_price double"
        ),
    )


def run_done_set(
    spark: SparkSession, source: DataFrame, paths: StreamPaths, as_of, available_now: bool = True
) -> DataFrame:
    _run_complete(frontier.done_set(source, as_of), paths, available_now)
    return read_result(spark, paths, StructType.fromDDL("url string, page_count int"))


def run_capture_health(spark: SparkSession, source: DataFrame, paths: StreamPaths, available_now: bool = True) -> DataFrame:
    _run_complete(capture_health_hourly(source), paths, available_now)
    return read_result(
        spark,
        paths,
        StructType.fromDDL(
            "window_start timestamp_ntz, window_end timestamp_ntz, n_attempts bigint, n_timeouts bigint, n_not_good bigint"
        ),
    )


def run_failure_bursts(spark: SparkSession, source: DataFrame, paths: StreamPaths, available_now: bool = True) -> DataFrame:
    """Bursts of failures as the job log grows; late rows can join two bursts."""
    _run_complete(failure_bursts(source), paths, available_now)
    return read_result(
        spark,
        paths,
        StructType.fromDDL(
            "slug string, burst_start timestamp_ntz, burst_end timestamp_ntz, n_failures bigint, n_urls bigint"
        ),
    )


def run_logged_pages(
    spark: SparkSession, pages: DataFrame, jobs: DataFrame, paths: StreamPaths, available_now: bool = True
) -> DataFrame:
    """Captured pages and their job rows, paired as both streams grow."""
    _run_complete(logged_pages(pages, jobs), paths, available_now)
    return read_result(
        spark,
        paths,
        StructType.fromDDL(
            "url string, attempt int, fetched_at timestamp_ntz, logged_at timestamp_ntz, status string"
        ),
    )


def run_delisting_alerts(
    spark: SparkSession, source: DataFrame, paths: StreamPaths, available_now: bool = True
) -> DataFrame:
    """Alerts that stand after each batch, also for listings without new rows;
    a listing that returns has none in the next result."""
    _run_complete(history.last_sightings(source), paths, available_now, finish=delisted)
    return read_result(
        spark,
        paths,
        StructType.fromDDL("id string, freguesia string, last_seen timestamp_ntz, alert_at timestamp_ntz"),
    )


def run_sighting_dedup(spark: SparkSession, source: DataFrame, paths: StreamPaths, available_now: bool = True) -> DataFrame:
    _run_append(distinct_sightings(source), paths, available_now)
    return read_sink(spark, paths, schemas.RAW_LISTINGS)


def run_mart_append(
    spark: SparkSession, source: DataFrame, area_map: DataFrame, paths: StreamPaths, available_now: bool = True
) -> DataFrame:
    """Clean raw rows as they arrive, join them to the (static) area map and
    append them to the mart table."""
    mart = staging.build_mart(staging.clean_listings(source), area_map)
    _run_append(mart, paths, available_now)
    return read_sink(spark, paths, schemas.MART)
