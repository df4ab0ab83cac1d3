"""Readers for the stored input tables.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``:
``fe_log_lines`` (log_file, line_no, line), ``booking_blobs`` (blob_file, line_no,
line) and the catalogs ``hotel_properties`` and ``travel_offices``.  Readers return
lazy DataFrames; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.sources.scratch import stored

LOG_LINES = "fe_log_lines"
BOOKING_BLOBS = "booking_blobs"
HOTEL_PROPERTIES = "hotel_properties"
TRAVEL_OFFICES = "travel_offices"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_LINES).select("log_file", "line_no", "line")


def booking_blobs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BOOKING_BLOBS).select("blob_file", "line_no", "line")


def _one_row_each(spark: SparkSession, folder: str, name: str, file_col: str) -> DataFrame:
    """A table of lines with one row for each position, without moving the text to find copies.

    Positions that occur more than once are found from their two columns and written with the
    place of the row that stays.  Spark sends that table to all tasks if it is small enough, and
    joins it by position if it is not.
    """
    place = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
    rows = read_table(spark, folder, name).select(file_col, "line_no", "line", place.alias("place"))
    repeated = stored(
        rows.groupBy(F.col(file_col).alias("file"), F.col("line_no").alias("no"))
        .agg(F.min("place").alias("stays"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "repeated-lines",
    )
    same = F.col(file_col).eqNullSafe(F.col("file")) & F.col("line_no").eqNullSafe(F.col("no"))
    joined = rows.join(repeated, same, "left")
    return joined.where(F.col("stays").isNull() | (F.col("stays") == F.col("place"))).select(file_col, "line_no", "line")


def distinct_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log with one row for each position."""
    return _one_row_each(spark, folder, LOG_LINES, "log_file")


def distinct_booking_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """The booking files with one row for each position."""
    return _one_row_each(spark, folder, BOOKING_BLOBS, "blob_file")


def hotel_properties(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOTEL_PROPERTIES)


def travel_offices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRAVEL_OFFICES)
