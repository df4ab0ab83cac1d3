"""Relevance filter, message routing and request classification.

A log table has columns ``log_file``, ``line_no`` and ``line``.  Rows that share
(log_file, line_no) are copies of one line.  Row counts that depend on lines are
made on distinct positions; deduplication runs after the fields are extracted,
on narrow rows, so the raw text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.functions.text import count_matches

POSITION = ["log_file", "line_no"]


def is_request_line(line: Column) -> Column:
    return line.contains(FS.REQUEST_MARKER)


def is_response_line(line: Column) -> Column:
    return line.contains(FS.RESPONSE_MARKER)


def is_booking_line(line: Column) -> Column:
    return line.contains(FS.BOOKING_MARKER)


def is_relevant_line(line: Column) -> Column:
    """A booking reply, or an RQ/RS line of the multi-single availability service.

    Responses hold most of the text, so their marker comes before that of requests, which
    would be searched to the end of such a line.
    """
    availability = (is_response_line(line) | is_request_line(line)) & (
        line.contains(FS.SERVICE_ID_MARKER) & line.contains(FS.ECHO_TOKEN_MARKER)
    )
    return is_booking_line(line) | availability


def relevant_lines(log: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep relevant lines and tag each with its message kinds (kinds may overlap)."""
    line = F.col(line_col)
    return log.where(is_relevant_line(line)).select(
        "*",
        is_request_line(line).alias("is_request"),
        is_response_line(line).alias("is_response"),
        is_booking_line(line).alias("is_booking"),
    )


def routed_messages(log: DataFrame) -> DataFrame:
    """One row per relevant line position with its three kind flags."""
    return (
        relevant_lines(log)
        .select(*POSITION, "is_request", "is_response", "is_booking")
        .dropDuplicates(POSITION)
    )


def hotel_ref_count(line: Column) -> Column:
    return count_matches(line, "<HotelRef")


def hotel_code_count(line: Column) -> Column:
    return count_matches(line, "HotelCode=")


def is_single_request(line: Column) -> Column:
    """Exactly one ``<HotelRef`` (a ``<HotelRefs>`` wrapper counts) and one ``HotelCode=``."""
    return (hotel_ref_count(line) == 1) & (hotel_code_count(line) == 1)


def request_lines(log: DataFrame) -> DataFrame:
    """Relevant request lines (all positions, copies included)."""
    return relevant_lines(log).where(F.col("is_request"))


def response_lines(log: DataFrame) -> DataFrame:
    return relevant_lines(log).where(F.col("is_response"))


def booking_lines(log: DataFrame) -> DataFrame:
    return relevant_lines(log).where(F.col("is_booking"))


def request_classes(log: DataFrame) -> DataFrame:
    """Hotel reference and code counts of each request line, and its single/multi class."""
    line = F.col("line")
    return (
        request_lines(log)
        .select(
            *POSITION,
            hotel_ref_count(line).cast("int").alias("hotel_ref_count"),
            hotel_code_count(line).cast("int").alias("hotel_code_count"),
        )
        .withColumn(
            "is_single", (F.col("hotel_ref_count") == 1) & (F.col("hotel_code_count") == 1)
        )
        .dropDuplicates(POSITION)
    )
