"""The two append-only logs and the rebuilt model tables.

Logs are Parquet datasets partitioned by ``scrape_month`` (the first day of
``scraped_at``'s month), so a read of one month prunes every other month's
files.  Appends only add files; nothing is de-duplicated or rewritten, and
a crash between the listings append and the job-log append repeats that
page on the next run (at-least-once, listings first).

A ``LogTables`` may name a read-only ``history`` folder of earlier months
(``raw_listings.parquet`` and ``scrape_jobs.parquet``), which reads include.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import DateType, StructField, StructType

from casaflow import schemas
from casaflow.functions.clean import calendar_date, month_start, wall_clock
from casaflow.sources import tables


@dataclass(frozen=True)
class LogTables:
    listings_path: str
    jobs_path: str
    history: str | None = None

    @classmethod
    def under(cls, root: str, history: str | None = None) -> "LogTables":
        """Both logs in one folder: ``root/raw_listings`` and ``root/scrape_jobs``."""
        return cls(os.path.join(root, "raw_listings"), os.path.join(root, "scrape_jobs"), history)


def exists(spark: SparkSession, schema, path: str) -> bool:
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def _no_rows(spark: SparkSession, schema) -> DataFrame:
    """An empty table made by Spark itself: ``createDataFrame`` would start a
    Python worker per core, which stays beside those of the steps that follow."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _create_empty(spark: SparkSession, schema, path: str) -> None:
    empty = _no_rows(spark, schema).withColumn(schemas.MONTH_PARTITION, F.lit(None).cast("date"))
    empty.write.mode("errorifexists").partitionBy(schemas.MONTH_PARTITION).parquet(path)


def init_tables(spark: SparkSession, logs: LogTables) -> list[str]:
    """Create each log that is absent, empty and with its fixed schema.

    An existing log is left exactly as it is: no row is removed, rewritten or
    de-duplicated.  Returns the paths that were created.
    """
    created = []
    for schema, path in ((schemas.RAW_LISTINGS, logs.listings_path), (schemas.SCRAPE_JOBS, logs.jobs_path)):
        if not exists(spark, schema, path):
            _create_empty(spark, schema, path)
            created.append(path)
    return created


def _read(
    spark: SparkSession, schema, path: str, history: str | None, name: str, month: dt.date | None
) -> DataFrame:
    # The partition column is declared so that it exists even before the
    # first append has created a month folder.
    stored = StructType(schema.fields + [StructField(schemas.MONTH_PARTITION, DateType())])
    live = spark.read.schema(stored).parquet(path)
    if month is not None:
        # A filter on the partition column: only that month's folder is listed and read.
        live = live.where(F.col(schemas.MONTH_PARTITION) == calendar_date(month))
    live = live.drop(schemas.MONTH_PARTITION)
    if history is None:
        return live
    old = tables.read_table(spark, history, name)
    if month is not None:
        start = dt.datetime(month.year, month.month, 1)
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        old = old.where((F.col("scraped_at") >= wall_clock(start)) & (F.col("scraped_at") < wall_clock(end)))
    return old.unionByName(live)


def read_listings(spark: SparkSession, logs: LogTables, month: dt.date | None = None) -> DataFrame:
    """The raw listing log (history included); one calendar month if ``month``
    is given, read from that month's partition only."""
    return _read(spark, schemas.RAW_LISTINGS, logs.listings_path, logs.history, "raw_listings", month)


def read_jobs(spark: SparkSession, logs: LogTables, month: dt.date | None = None) -> DataFrame:
    """The job log (history included); one calendar month if ``month`` is
    given, read from that month's partition only."""
    return _read(spark, schemas.SCRAPE_JOBS, logs.jobs_path, logs.history, "scrape_jobs", month)


def _stamp(df: DataFrame, schema, as_of: dt.datetime | None) -> DataFrame:
    if as_of is not None:
        df = df.withColumn("scraped_at", wall_clock(as_of))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols).withColumn(schemas.MONTH_PARTITION, month_start("scraped_at"))


def _append(df: DataFrame, path: str) -> None:
    # Rebalanced by month: a task writes files of few months, and a month too
    # large for one task is split by size, even if all its rows have one time.
    df.hint("rebalance", schemas.MONTH_PARTITION).write.mode("append").partitionBy(
        schemas.MONTH_PARTITION
    ).parquet(path)


def append_listings(df: DataFrame, logs: LogTables, as_of: dt.datetime | None = None) -> None:
    """Append listing rows, stamped with ``as_of`` when given; arrays stay arrays."""
    _append(_stamp(df, schemas.RAW_LISTINGS, as_of), logs.listings_path)


def append_jobs(df: DataFrame, logs: LogTables, as_of: dt.datetime | None = None) -> None:
    """Append job-log rows, stamped with ``as_of`` when given."""
    _append(_stamp(df, schemas.SCRAPE_JOBS, as_of), logs.jobs_path)


def swap_in(spark: SparkSession, new: str, path: str, old: str | None = None) -> str | None:
    """Put the finished table ``new`` in the place of ``path``, by renames only.
    Returns the folder where the table from before now lies, if there was one:
    ``old``, or a new name beside ``path``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    stored = hadoop.Path(path)
    files = stored.getFileSystem(spark._jsc.hadoopConfiguration())
    moves = [(hadoop.Path(new), stored)]
    if files.exists(stored):
        old = old or f"{path}-old-{uuid.uuid4().hex[:12]}"
        moves.insert(0, (stored, hadoop.Path(old)))
    else:
        old = None
    for source, target in moves:
        files.mkdirs(target.getParent())
        if not files.rename(source, target):
            raise OSError(f"could not rename {source.toString()} to {target.toString()}")
    return old


def replace_listings(df: DataFrame, logs: LogTables) -> str:
    """Replace the stored listing log by ``df``, which may be read from it.

    The new log is written in full beside the old one; two renames then swap
    them, so a job that dies while writing leaves the old log untouched.
    Returns the folder where the old log now lies.
    """
    spark = df.sparkSession
    new = f"{logs.listings_path}-new-{uuid.uuid4().hex[:12]}"
    _create_empty(spark, schemas.RAW_LISTINGS, new)
    _append(_stamp(df, schemas.RAW_LISTINGS, None), new)
    return swap_in(spark, new, logs.listings_path)


@dataclass(frozen=True)
class ModelTables:
    staging_path: str
    mart_path: str

    @classmethod
    def under(cls, root: str) -> "ModelTables":
        return cls(os.path.join(root, "stg_cleaned_listings"), os.path.join(root, "mart_listings"))


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` in full and return it read back.

    The new table is written beside the old one and takes its place when it is
    complete, so a write that fails leaves the old table readable.  The old
    table stays in a folder beside it, named ``...-old-...``.
    """
    new = f"{path}-new-{uuid.uuid4().hex[:12]}"
    df.write.parquet(new)
    swap_in(df.sparkSession, new, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_mart(mart: DataFrame, path: str) -> DataFrame:
    """Copy the whole mart to a Parquet folder for reporting; a later export
    replaces the earlier one.  Returns the folder read back."""
    return overwrite(mart.select(*[f.name for f in schemas.MART.fields]), path)
