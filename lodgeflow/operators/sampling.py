"""Sampling and approximate per-group statistics.

The sample is decided by a hash of each line's position and the seed, so it is
the same for the same seed and input however the data is partitioned, and every
position is in or out independently with the requested probability.
Approximate statistics use mergeable sketches (HyperLogLog++ for distinct
counts, a quantile summary for percentiles), combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.analytics import known_dcx
from lodgeflow.operators.routing import POSITION, relevant_lines

_BUCKETS = 1 << 20


def sample_relevant_lines(log: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """Each relevant line position is kept with probability ``fraction``, decided by its hash."""
    bucket = F.pmod(F.xxhash64(F.col("log_file"), F.col("line_no"), F.lit(int(seed))), F.lit(_BUCKETS))
    threshold = int(round(fraction * _BUCKETS))
    return (
        relevant_lines(log)
        .where(bucket < F.lit(threshold))
        .select(*POSITION, "line")
        .dropDuplicates(POSITION)
    )


def approx_sessions_by_office(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct conversations sending availability requests, per office."""
    return (
        known_dcx(parsed.where(F.col("is_request")))
        .groupBy("office_id")
        .agg(F.approx_count_distinct("dcx_id", rsd).cast("double").alias("est_sessions"))
    )


def approx_room_quantiles_by_chain(single_room_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of room offers per single response line, per chain.

    ``single_room_lines`` has one row per response position with ``rooms`` and
    the line-level ``chain_code``.  The rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("rooms", [0.5, 0.9, 0.99], accuracy)
    agg = single_room_lines.groupBy("chain_code").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "chain_code",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
