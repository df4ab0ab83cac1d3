"""Booking jobs over a warehouse folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import bookings as B
from lodgeflow.plans.availability import parsed
from lodgeflow.sources import tables
from lodgeflow.sources.scratch import quarantine_dir


def booking_events(spark: SparkSession, folder: str) -> DataFrame:
    return B.booking_events(parsed(spark, folder))


def booking_records(spark: SparkSession, folder: str) -> DataFrame:
    return B.booking_records(tables.booking_blobs(spark, folder))


def sell_records(spark: SparkSession, folder: str) -> DataFrame:
    return B.sell_records(booking_records(spark, folder))


def blob_quarantine(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write the unreadable booking-file lines to a quarantine table and return it.

    Good lines are left to ``booking_records``.  ``quarantine`` defaults to this
    run's part of ``quarantine/booking_lines`` under the checkpoint root.
    """
    target = quarantine or quarantine_dir(spark, "booking_lines")
    B.blob_quarantine(tables.booking_blobs(spark, folder)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def reservations(spark: SparkSession, folder: str) -> DataFrame:
    return B.reservations_table(booking_events(spark, folder), booking_records(spark, folder))


def unmatched_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return B.unmatched_bookings(booking_events(spark, folder), booking_records(spark, folder))


def chain_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return B.chain_mismatches(booking_events(spark, folder), booking_records(spark, folder))


def transactions_by_property(spark: SparkSession, folder: str) -> DataFrame:
    return B.transactions_by_property(booking_records(spark, folder))


def booking_status_of_all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The booking status table computed in one pass over every booking line."""
    return B.booking_status(booking_records(spark, folder))
