"""Each step of the log and booking processing as a job over a warehouse folder.

The availability and reservation tables are built from these steps: the
relevance filter and routing, the single-request test, the field extractions,
the fragment generators, the key semi and anti joins and the booking join.  Each
job takes (spark, folder) and returns the step's rows over the whole tables, so
a step can be inspected or reused on its own.  Line-level steps return one row
per distinct line position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.functions.correlation import correlation_columns
from lodgeflow.operators import availability as A
from lodgeflow.operators import bookings as B
from lodgeflow.operators import parse as P
from lodgeflow.operators import routing as R
from lodgeflow.operators.routing import POSITION
from lodgeflow.plans.log_tables import rendered_tables
from lodgeflow.sources import tables
from lodgeflow.sources.files import write_delimited
from lodgeflow.sources.scratch import scratch_dir, stored


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.log_lines(spark, folder)


def _distinct_log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.distinct_log_lines(spark, folder)


def _line_fields(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return P.parse_log(_log(spark, folder)).select(*POSITION, *columns).distinct()


# Filters and routing -------------------------------------------------------------------------

def filter_relevant(spark: SparkSession, folder: str) -> DataFrame:
    """Relevant lines: booking replies and multi-single availability requests and responses."""
    return R.relevant_lines(_distinct_log(spark, folder)).select(*POSITION, "line")


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each relevant line with its request, response and booking flags."""
    return R.routed_messages(_log(spark, folder))


def filter_single_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request lines naming exactly one hotel reference and one hotel code."""
    requests = R.request_lines(_distinct_log(spark, folder))
    return requests.where(R.is_single_request(F.col("line"))).select(*POSITION, "line")


def _classified_response_lines(spark: SparkSession, folder: str, single: bool, gate: Column) -> DataFrame:
    """Responses that pass ``gate`` and do or don't answer a single request.

    The requests' keys are written first, so that Spark knows their size and moves
    lines only if the keys are too many to send to all tasks.
    """
    keys = stored(A.single_request_keys(P.parse_log(_log(spark, folder))), "single-request-keys")
    responses = R.response_lines(_distinct_log(spark, folder)).where(gate)
    keyed = responses.select(*POSITION, "line", *correlation_columns(F.col("line")))
    return A.key_join(keyed, keys, "left_semi" if single else "left_anti").select(*POSITION, "line")


def filter_sellable_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses answering a single request that list room stays with one for sale."""
    return _classified_response_lines(spark, folder, True, P.room_gate(F.col("line")))


def filter_complete_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses answering no single request whose hotel list is complete."""
    return _classified_response_lines(spark, folder, False, P.hotel_gate(F.col("line")))


def filter_sell_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Booking records whose transaction code is exactly the padded sell code."""
    return B.sell_records(B.booking_records(tables.booking_blobs(spark, folder)))


# Projections --------------------------------------------------------------------------------

def unescape_blob_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Booking-file lines with every doubled quote turned into one."""
    blobs = tables.distinct_booking_blobs(spark, folder)
    return blobs.select(*B.BLOB_POSITION, B.repair_quotes(F.col("line")).alias("line"))


def flatten_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The nine booking paths of every record as text columns."""
    return B.booking_records(tables.booking_blobs(spark, folder))


def project_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """The reservations table's thirteen columns from the booking join."""
    parsed = P.parse_log(_log(spark, folder))
    return B.reservations_table(B.booking_events(parsed), B.booking_records(tables.booking_blobs(spark, folder)))


# Field extraction ---------------------------------------------------------------------------

def extract_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return P.correlation_keys(_log(spark, folder))


def extract_log_time(spark: SparkSession, folder: str) -> DataFrame:
    return _line_fields(spark, folder, ["generate_time"])


def extract_caller(spark: SparkSession, folder: str) -> DataFrame:
    return _line_fields(spark, folder, ["office_id", "organization", "country"])


def extract_sap_sign(spark: SparkSession, folder: str) -> DataFrame:
    return _line_fields(spark, folder, ["sap_name", "sap_type", "sap_product", "sign_value"])


def extract_stay_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _line_fields(spark, folder, ["checkin_date", "checkin_dow", "checkout_date", "checkout_dow"])


def extract_property(spark: SparkSession, folder: str) -> DataFrame:
    return _line_fields(spark, folder, ["city_code", "property_id", "chain_code"])


def extract_guest_count(spark: SparkSession, folder: str) -> DataFrame:
    return _line_fields(spark, folder, ["guest_count"])


def extract_booking_ref(spark: SparkSession, folder: str) -> DataFrame:
    """Chain code and confirmation number of each booking line's RCI+ segment."""
    return (
        P.parse_log(_log(spark, folder))
        .where(F.col("is_booking"))
        .select(*POSITION, F.col("booking_chain").alias("chain_code"), "confirmation_number")
        .dropDuplicates(POSITION)
    )


def extract_room(spark: SparkSession, folder: str) -> DataFrame:
    """Room fields of every kept room fragment of single-hotel responses."""
    return A.room_fragments(P.parse_log(_log(spark, folder)))


def extract_message_meta(spark: SparkSession, folder: str) -> DataFrame:
    return P.message_meta(_log(spark, folder))


def count_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of ``<HotelRef`` and ``HotelCode=`` in each relevant line."""
    line = F.col("line")
    return (
        R.relevant_lines(_log(spark, folder))
        .select(
            *POSITION,
            R.hotel_ref_count(line).cast("int").alias("hotel_ref_count"),
            R.hotel_code_count(line).cast("int").alias("hotel_code_count"),
        )
        .dropDuplicates(POSITION)
    )


# Generators ---------------------------------------------------------------------------------

def explode_hotel_stays(spark: SparkSession, folder: str) -> DataFrame:
    return A.hotel_fragments(P.parse_log(_log(spark, folder)))


def explode_room_stays(spark: SparkSession, folder: str) -> DataFrame:
    return A.room_fragments(P.parse_log(_log(spark, folder)))


# Joins and set operations -------------------------------------------------------------------

def _response_keys(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    parsed = P.parse_log(_log(spark, folder))
    responses = parsed.where(F.col("is_response")).select(*POSITION, *A.KEY).dropDuplicates(POSITION)
    return A.key_join(responses, A.single_request_keys(parsed), kind).select(*POSITION, *A.KEY)


def semi_join_single_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Response lines whose correlation key is the key of a single-hotel request."""
    return _response_keys(spark, folder, "left_semi")


def anti_join_multi_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Response lines whose key no single-hotel request has, keys without requests included."""
    return _response_keys(spark, folder, "left_anti")


def except_multi_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request lines that are not single-hotel requests."""
    parsed = P.parse_log(_log(spark, folder))
    return (
        parsed.where(F.col("is_request") & ~F.col("is_single"))
        .select(*POSITION, *A.KEY)
        .dropDuplicates(POSITION)
    )


JOINED_BOOKING_COLUMNS = [
    "confirmation_number", "record_chain_code", "property_city", "property_code", "office_id",
    "transaction_type", "booking_code", "product_code", "rate_code", "dcx_id", "chain_code",
    "sap_name", "sap_type", "sap_product", "sign_value", "generate_time",
]


def join_bookings_to_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Every booking record paired with every booking event of the same confirmation number,
    before the sell filter.  Events without a confirmation number share one value, which is split."""
    records = B.booking_records(tables.booking_blobs(spark, folder)).withColumnRenamed(
        "chain_code", "record_chain_code"
    )
    events = B.booking_events(P.parse_log(_log(spark, folder)))
    missing = F.col("confirmation_number") == F.lit(FS.CONFIRMATION_NUMBER.miss)
    joined = A.split_join(events, records, ["confirmation_number"], missing, "inner")
    return joined.select(*JOINED_BOOKING_COLUMNS)


# Aggregations and outputs -------------------------------------------------------------------

def distinct_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct room offers and hotel offers, as (table, line)."""
    parsed = stored(P.parse_log(_log(spark, folder)), "parsed-log")
    keys = A.single_request_keys(parsed)
    return rendered_tables({
        "singleAvailRS": A.single_avail_responses_table(parsed, keys),
        "multiSingleRS": A.multi_avail_responses_table(parsed, keys),
    })


def distinct_booking_events(spark: SparkSession, folder: str) -> DataFrame:
    return B.booking_events(P.parse_log(_log(spark, folder)))


def write_delimited_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The five output tables written as delimited text to a scratch folder and read back."""
    parsed = stored(P.parse_log(_log(spark, folder)), "parsed-log")
    records = B.booking_records(tables.booking_blobs(spark, folder))
    out = scratch_dir(spark, "delimited")
    outputs = A.availability_tables(parsed)
    outputs["df_reserv"] = B.reservations_table(B.booking_events(parsed), records)
    for name, df in outputs.items():
        write_delimited(df, f"{out}/{name}")
    return spark.read.text([f"{out}/{n}" for n in outputs]).select(
        F.element_at(F.split(F.input_file_name(), "/"), -2).alias("table"),
        F.col("value").alias("line"),
    )
