"""Parse relevant log lines once into typed, narrow rows.

``parse_log`` reads every line-level field of a relevant line and, for
availability responses, the fields of each room or hotel fragment, kept as
arrays of structs.  The raw text is dropped afterwards, so every later job
(joins, deduplication, aggregation) moves narrow rows only.  Columns a job does
not use are pruned by the optimizer, so a job that needs three fields does not
run the other searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.functions.correlation import correlation_columns, pfx_tag
from lodgeflow.functions.text import (
    drop_last_unless,
    each_first_or,
    first_group,
    fragments,
    whole_or,
)
from lodgeflow.operators.routing import POSITION, is_single_request, relevant_lines

# Output column orders of the four availability tables.
REQUEST_COLUMNS = [
    "dcx_id", "seq_nb", "guest_count", "office_id", "organization", "country",
    "sap_name", "sap_type", "sap_product", "sign_value", "generate_time",
]
ROOM_OFFER_COLUMNS = [
    "dcx_id", "seq_nb", "office_id", "organization", "country", "city_code", "property_id",
    "chain_code", "checkin_date", "checkin_dow", "checkout_date", "checkout_dow", "sap_name",
    "sap_type", "sap_product", "sign_value", "booking_code", "room_type", "room_type_code",
    "rate_code", "generate_time",
]
HOTEL_OFFER_COLUMNS = [
    "dcx_id", "seq_nb", "office_id", "organization", "country", "city_code", "property_id",
    "chain_code", "checkin_date", "checkin_dow", "checkout_date", "checkout_dow", "sap_name",
    "sap_type", "sap_product", "sign_value", "generate_time",
]
LINE_FIELD_COLUMNS = [
    "dcx_id", "seq_nb", "generate_time", "office_id", "organization", "country",
    "sap_name", "sap_type", "sap_product", "sign_value", "guest_count",
    "checkin_date", "checkin_dow", "checkout_date", "checkout_dow",
    "city_code", "property_id", "chain_code", "booking_chain", "confirmation_number",
]
PARSED_LINE_COLUMNS = POSITION + ["is_request", "is_response", "is_booking"] + LINE_FIELD_COLUMNS

ROOM_LITERAL_KEEP = r"<\/RoomStay>"
FOR_SALE = 'AvailabilityStatus="AvailableForSale"'


def room_gate(line: Column) -> Column:
    """The line lists room stays and at least one room is for sale."""
    return line.contains("<RoomStays") & line.contains(FOR_SALE)


def hotel_gate(line: Column) -> Column:
    """The hotel list is complete: it opens, closes and has a time span."""
    return line.contains("<HotelStay") & line.contains("</HotelStays>") & line.contains("TimeSpan")


def visibly_cut(line: Column) -> Column:
    """A room or hotel list opens in the line and does not close."""
    return (line.contains("<RoomStays") & ~line.contains("</RoomStays>")) | (
        line.contains("<HotelStays") & ~line.contains("</HotelStays>")
    )


def room_pieces(line: Column) -> Column:
    """Text after the first ``<RoomStays`` up to the next one or the end, split on
    ``</RoomStay>`` after trailing runs of it are removed."""
    section = F.split_part(line, F.lit("<RoomStays"), F.lit(2))
    return fragments(section, "</RoomStay>")


def room_fragment_texts(pieces: Column) -> Column:
    """Room fragments: the last piece is dropped unless it holds ``<\\/RoomStay>``."""
    return drop_last_unless(pieces, ROOM_LITERAL_KEEP)


def hotel_fragment_texts(line: Column) -> Column:
    """Hotel fragments: text before the first ``</HotelStays>`` split on ``</HotelStay>``;
    every piece is kept, so the first includes the line header."""
    return fragments(F.substring_index(line, "</HotelStays>", 1), "</HotelStay>")


def _fragment_fields(texts: Column, fields: tuple[FS.Field, ...]) -> Column:
    return each_first_or(texts, {f.name: (f.pattern, f.miss) for f in fields})


def parse_log(log: DataFrame) -> DataFrame:
    """One narrow row per relevant line row (copies included) with every parsed field.

    Columns: position, kind flags, the line fields of ``LINE_FIELD_COLUMNS``,
    ``is_single`` (single-hotel request), ``room_gate``, ``hotel_gate``, ``is_cut``
    (a response whose list does not close), ``rooms``
    and ``hotels`` (arrays of fragment structs, null where the gate fails).

    Values used by several fields (the correlation tag, the SAP tag and the
    fragment pieces) are computed once per line in a first projection.  Spark searches
    the fields of booking replies in every line, so other lines have no text for them.
    """
    line = F.col("line")
    is_response = F.col("is_response")
    base = relevant_lines(log).select(
        *POSITION,
        "is_request",
        "is_response",
        "is_booking",
        "line",
        pfx_tag(line).alias("_pfx_tag"),
        F.regexp_substr(line, F.lit(FS.SAP_TAG)).alias("_sap_tag"),
        F.when(F.col("is_booking"), line).alias("_booking_text"),
        (is_response & room_gate(line)).alias("room_gate"),
        (is_response & hotel_gate(line)).alias("hotel_gate"),
    )
    pieces = base.select(
        "*",
        F.when(F.col("room_gate"), room_pieces(line)).alias("_room_pieces"),
        F.when(F.col("hotel_gate"), hotel_fragment_texts(line)).alias("_hotel_pieces"),
    )
    sap_tag = F.coalesce(F.col("_sap_tag"), F.lit(""))
    booking = F.col("is_booking")
    return pieces.select(
        *POSITION,
        "is_request",
        "is_response",
        "is_booking",
        *correlation_columns(line, tag=F.col("_pfx_tag")),
        FS.generate_time(line),
        *[FS.field_column(line, f) for f in FS.CALLER_FIELDS],
        *[FS.field_column(sap_tag, f) for f in FS.SAP_FIELDS],
        FS.field_column(line, FS.SIGN_VALUE),
        FS.field_column(line, FS.GUEST_COUNT),
        *[FS.field_column(line, f) for f in FS.STAY_FIELDS],
        *[FS.field_column(line, f) for f in FS.PROPERTY_FIELDS],
        *[F.when(booking, FS.field_column(F.col("_booking_text"), f)).alias(f.name) for f in FS.BOOKING_FIELDS],
        (F.col("is_request") & is_single_request(line)).alias("is_single"),
        "room_gate",
        "hotel_gate",
        (F.col("is_response") & visibly_cut(line)).alias("is_cut"),
        _fragment_fields(room_fragment_texts(F.col("_room_pieces")), FS.ROOM_FIELDS).alias("rooms"),
        _fragment_fields(F.col("_hotel_pieces"), FS.PROPERTY_FIELDS).alias("hotels"),
    )


def parsed_log_lines(log: DataFrame) -> DataFrame:
    """One typed row per relevant line position."""
    return parse_log(log).select(*PARSED_LINE_COLUMNS).distinct()


def correlation_keys(log: DataFrame) -> DataFrame:
    """The correlation tag of every relevant line, read into its parts."""
    return (
        relevant_lines(log)
        .select(*POSITION, *correlation_columns(F.col("line"), with_tag=True))
        .dropDuplicates(POSITION)
    )


def message_meta(log: DataFrame) -> DataFrame:
    """Declared length, service name, service id and echo token as whole matched markup.

    The length is 0 without ``Len=`` and null when no digits follow it or the
    digits exceed a 32-bit integer.
    """
    line = F.col("line")
    digits = F.col("_digits")
    length = F.when(digits.isNull(), F.lit(0)).otherwise(digits.try_cast("int"))
    return (
        relevant_lines(log)
        .select(*POSITION, first_group(line, FS.MESSAGE_LENGTH).alias("_digits"), line)
        .select(
            *POSITION,
            length.alias("message_length"),
            whole_or(line, FS.SERVICE_NAME.pattern, FS.SERVICE_NAME.miss).alias("service_name"),
            whole_or(line, FS.SERVICE_ID.pattern, FS.SERVICE_ID.miss).alias("service_id"),
            whole_or(line, FS.ECHO_TOKEN.pattern, FS.ECHO_TOKEN.miss).alias("echo_token"),
        )
        .dropDuplicates(POSITION)
    )
