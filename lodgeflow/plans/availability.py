"""Availability jobs over a warehouse folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import availability as A
from lodgeflow.operators import parse as P
from lodgeflow.operators import routing as R
from lodgeflow.operators.routing import POSITION
from lodgeflow.sources import tables


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_log(tables.log_lines(spark, folder))


def routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return R.routed_messages(tables.log_lines(spark, folder))


def request_classes(spark: SparkSession, folder: str) -> DataFrame:
    return R.request_classes(tables.log_lines(spark, folder))


def correlation_keys(spark: SparkSession, folder: str) -> DataFrame:
    return P.correlation_keys(tables.log_lines(spark, folder))


def parsed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.parsed_log_lines(tables.log_lines(spark, folder))


def message_meta(spark: SparkSession, folder: str) -> DataFrame:
    return P.message_meta(tables.log_lines(spark, folder))


def single_request_keys(spark: SparkSession, folder: str) -> DataFrame:
    return A.single_request_keys(parsed(spark, folder))


def response_classes(spark: SparkSession, folder: str) -> DataFrame:
    return A.response_classes(parsed(spark, folder))


def room_fragments(spark: SparkSession, folder: str) -> DataFrame:
    return A.room_fragments(parsed(spark, folder))


def hotel_fragments(spark: SparkSession, folder: str) -> DataFrame:
    return A.hotel_fragments(parsed(spark, folder))


def rooms_per_response(spark: SparkSession, folder: str) -> DataFrame:
    return A.rooms_per_response(parsed(spark, folder))


def single_avail_requests(spark: SparkSession, folder: str) -> DataFrame:
    return A.request_table(A.classified_requests(parsed(spark, folder)), single=True)


def multi_avail_requests(spark: SparkSession, folder: str) -> DataFrame:
    return A.request_table(A.classified_requests(parsed(spark, folder)), single=False)


def single_avail_responses(spark: SparkSession, folder: str) -> DataFrame:
    return A.single_avail_responses_table(parsed(spark, folder))


def multi_avail_responses(spark: SparkSession, folder: str) -> DataFrame:
    return A.multi_avail_responses_table(parsed(spark, folder))


def single_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Positions and keys of single-hotel request lines."""
    return (
        parsed(spark, folder).where(F.col("is_single")).select(*POSITION, *A.KEY)
        .dropDuplicates(POSITION)
    )
