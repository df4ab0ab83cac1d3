"""Audit jobs over a warehouse folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import audits as AU
from lodgeflow.sources import tables
from lodgeflow.sources.scratch import quarantine_dir


def duplicate_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    return AU.duplicate_line_audit(tables.log_lines(spark, folder))


def late_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    return AU.late_line_audit(tables.log_lines(spark, folder))


def log_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return AU.log_coverage_gaps(tables.log_lines(spark, folder))


def line_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return AU.line_size_stats(tables.log_lines(spark, folder))


def log_line_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write the problem rows of the folder's log to a quarantine table and return it.

    ``quarantine`` defaults to this run's part of ``quarantine/log_line_problems`` under
    the checkpoint root.
    """
    target = quarantine or quarantine_dir(spark, "log_line_problems")
    AU.log_line_validation(tables.log_lines(spark, folder)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
