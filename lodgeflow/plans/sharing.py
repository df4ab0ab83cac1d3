"""Logs and booking files of a warehouse folder in a form that others may read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators.sharing import shareable_lines
from lodgeflow.sources import tables


def shareable_logs(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """Every line once, with stand-ins for offices, signs, conversations and confirmation numbers.

    Files shared at different times match if they were made with the same ``secret``.
    """
    return shareable_lines(tables.distinct_log_lines(spark, folder), tables.distinct_booking_blobs(spark, folder), secret)
