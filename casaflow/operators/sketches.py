"""Heavy hitters in bounded memory: the most frequent feature phrases.

Each task summarises its phrases with a Misra-Gries counter set of at most
``k`` entries, fed one Arrow batch at a time: a batch's phrase counts are
added to the counters, and whenever more than ``k`` counters exist the
(k+1)-th largest value is subtracted from all of them and the non-positive
ones are dropped.  Every subtraction removes at least (k+1) times its size
from the counter total, so a counter underestimates its phrase by at most
N_task / (k+1).  The task summaries are then summed per phrase by one
aggregation, which gives, for every phrase p with true count c(p) in N
phrases overall::

    c(p) - N / (k+1)  <=  est(p)  <=  c(p)

and every phrase with c(p) > N / (k+1) keeps a positive estimate.  Memory
is O(k) per task and O(k * tasks) for the merge, whatever N is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.session import materialize, ship_by_value

# Counters per task.
DEFAULT_COUNTERS = 5000

# A listed phrase's estimate exceeds this share of all phrases.
MIN_SHARE_DIVISOR = 500


def _misra_gries(k: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import heapq

        import pyarrow.compute as pc

        counters: dict[str, int] = {}
        total = 0
        for batch in batches:
            counts = pc.value_counts(batch.column("phrase")).to_pylist()
            for entry in counts:
                phrase, n = entry["values"], entry["counts"]
                counters[phrase] = counters.get(phrase, 0) + n
                total += n
            if len(counters) > k:
                cut = heapq.nlargest(k + 1, counters.values())[-1]
                counters = {p: c - cut for p, c in counters.items() if c > cut}
        phrases = list(counters)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(phrases + [None], type=pa.string()),
                pa.array([counters[p] for p in phrases] + [0], type=pa.int64()),
                pa.array([0] * len(phrases) + [total], type=pa.int64()),
            ],
            names=["phrase", "est", "n_total"],
        )

    return summarise


def top_phrases(
    raw: DataFrame,
    limit: int = 50,
    counters: int = DEFAULT_COUNTERS,
    min_share_divisor: int = MIN_SHARE_DIVISOR,
) -> DataFrame:
    """The most frequent detail phrases with estimated counts.

    Returns at most ``limit`` phrases whose estimate exceeds
    N / min_share_divisor, largest estimate first.  With the defaults every
    listed phrase occurs more than N / 500 times (estimates never exceed
    true counts), each estimate is within N / 5001 below its true count, and
    every phrase occurring more than N / 50 times is listed: its estimate
    exceeds N / 50 - N / 5001, which fewer than 50.5 phrases can reach.
    """
    phrases = raw.select(F.explode("detail").alias("phrase")).where(F.col("phrase").isNotNull())
    ship_by_value()
    summaries = phrases.mapInArrow(_misra_gries(counters), "phrase string, est long, n_total long")
    # At most counters x tasks rows; stored once because both the total and
    # the estimates read it, and the Python stage is not shared between them.
    merged = materialize(
        summaries.groupBy("phrase").agg(F.sum("est").alias("est_n"), F.sum("n_total").alias("n_total")),
        "phrase-summaries",
    )
    total = merged.where(F.col("phrase").isNull()).select(F.sum("n_total")).scalar()
    kept = merged.where(
        F.col("phrase").isNotNull() & (F.col("est_n") * F.lit(min_share_divisor) > total)
    )
    return kept.orderBy(F.col("est_n").desc(), F.col("phrase")).limit(limit).select(
        "phrase", F.col("est_n").cast("bigint").alias("est_n")
    )
