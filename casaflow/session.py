"""Session settings the jobs rely on: shared folders and recommended confs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 16_000_000
# For steps that read one row at a time and gain nothing from large batches.
SMALL_BATCH_BYTES = 1_000_000
# Settings for large runs: adaptive execution re-plans joins and partition
# counts from measured shuffle sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    BATCH_LIMIT: str(BATCH_BYTES),
}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def apply_recommended(spark: SparkSession) -> None:
    """Set ``RECOMMENDED_CONF`` on a running session (SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state (seen rows, running aggregates) on the executors'
    disks, backed up to the checkpoint, instead of on the JVM heap."""
    spark.conf.set(STATE_STORE, DISK_STATE)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, which must be shared storage.

    Read from ``spark.checkpoint.dir``.  A local session without one gets a
    new folder under the system's temporary directory; a cluster session
    without one is refused, since a machine-local folder would lose data
    when an executor goes away.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="casaflow-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def bound_batches(spark: SparkSession, limit: int = BATCH_BYTES) -> None:
    """Send rows to Python workers in batches of about ``limit`` bytes at most.

    A worker holds several copies of its batch, and as many workers run as an
    executor has cores.  A limit that the session sets itself stays; one set
    here for an earlier step is replaced.
    """
    if spark.conf.getAll.get(BATCH_LIMIT) in (None, str(BATCH_BYTES), str(SMALL_BATCH_BYTES)):
        spark.conf.set(BATCH_LIMIT, str(limit))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared directory for one run's tables."""
    return os.path.join(shared_dir(spark), f"casaflow-{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and
    return the table read back.  Tables with very large rows take few
    ``rows_per_file``, as Spark holds thousands of a file's rows at once.

    This cuts the lineage like a reliable checkpoint, but computes ``df``
    only once (a checkpoint of an unpersisted DataFrame computes it twice),
    and the stored table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.options(**{"maxRecordsPerFile": rows_per_file} if rows_per_file else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_by_value() -> None:
    """Send the package's row-level Python to the workers inside the task.

    Functions that run in Python workers (the page scanner, the phrase
    summaries) are pickled by value together with what they use from this
    package, so executors need only PySpark, pyarrow and pandas installed,
    not this package.
    """
    from pyspark import cloudpickle

    from casaflow.functions import htmlscan, polygons
    from casaflow.operators import neighbours, pages, shifts, sketches

    for module in (htmlscan, polygons, neighbours, pages, shifts, sketches):
        cloudpickle.register_pickle_by_value(module)
