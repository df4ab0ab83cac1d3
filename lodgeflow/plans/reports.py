"""Report jobs over a warehouse folder: each takes (spark, folder) and returns a DataFrame.

Each report builds its inputs from one parsed-log definition.  Reports that
need both response tables read them in one pass: ``offer_projection`` for
distinct projections, ``response_offer_rows`` for counts of rows; the others
build the tables they need from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import analytics as AN
from lodgeflow.operators import availability as A
from lodgeflow.operators import bookings as B
from lodgeflow.operators import prices as P
from lodgeflow.operators import sampling as S
from lodgeflow.operators.audits import line_digest
from lodgeflow.operators.parse import PARSED_LINE_COLUMNS
from lodgeflow.operators.routing import POSITION, request_lines
from lodgeflow.functions.correlation import correlation_columns
from lodgeflow.plans.availability import parsed
from lodgeflow.sources import tables
from lodgeflow.sources.scratch import stored


def _requests(p: DataFrame) -> tuple[DataFrame, DataFrame]:
    c = A.classified_requests(p)
    return A.request_table(c, True), A.request_table(c, False)


def _reservations(spark: SparkSession, folder: str, p: DataFrame) -> DataFrame:
    return B.reservations_table(B.booking_events(p), B.booking_records(tables.booking_blobs(spark, folder)))


def _parsed_lines(p: DataFrame) -> DataFrame:
    return p.select(*PARSED_LINE_COLUMNS).dropDuplicates(POSITION)


def _offers(p: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``columns`` of both response tables, from one pass over the log."""
    return A.offer_projection(p, columns)


def _shopped_and_booked(spark: SparkSession, folder: str, column: str) -> tuple[DataFrame, DataFrame]:
    """Distinct (``column``, key) of all offers, and the reservations.

    What both need of the log is parsed and written once, instead of once for offers,
    request keys and booking replies each.
    """
    needed = [
        "is_single", "is_booking", "room_gate", "hotel_gate", "rooms", "hotels", *A.PROPERTY_COLUMNS, *A.KEY,
        "booking_chain", "confirmation_number", "sap_name", "sap_type", "sap_product", "sign_value", "generate_time",
    ]
    rows = parsed(spark, folder).where("is_single or is_booking or room_gate or hotel_gate").select(*needed)
    p = stored(rows, "offers-and-bookings")
    return _offers(p, [column, *A.KEY]), _reservations(spark, folder, p)


def look_to_book_by_chain(spark: SparkSession, folder: str) -> DataFrame:
    return AN.look_to_book_by_chain(*_shopped_and_booked(spark, folder, "chain_code"))


def look_to_book_by_property(spark: SparkSession, folder: str) -> DataFrame:
    offers, reservations = _shopped_and_booked(spark, folder, "property_id")
    return AN.look_to_book_by_property(offers, reservations, tables.hotel_properties(spark, folder))


def request_volume_by_office_hour(spark: SparkSession, folder: str) -> DataFrame:
    return AN.request_volume_by_office_hour(*_requests(parsed(spark, folder)))


def requests_by_office_kind(spark: SparkSession, folder: str) -> DataFrame:
    s, m = _requests(parsed(spark, folder))
    return AN.requests_by_office_kind(s, m, tables.travel_offices(spark, folder))


def guest_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return AN.guest_count_distribution(*_requests(parsed(spark, folder)))


def response_completeness_by_day(spark: SparkSession, folder: str) -> DataFrame:
    classes = A.response_classes(parsed(spark, folder), carry=["generate_time"])
    return AN.response_completeness_by_day(classes)


def truncation_by_host_hour(spark: SparkSession, folder: str) -> DataFrame:
    classes = A.response_classes(parsed(spark, folder), carry=["is_cut"])
    return AN.truncation_by_host_hour(classes)


def offers_per_property(spark: SparkSession, folder: str) -> DataFrame:
    return AN.offers_per_property(A.single_avail_responses_table(parsed(spark, folder)))


def rate_code_mix_by_chain(spark: SparkSession, folder: str) -> DataFrame:
    return AN.rate_code_mix_by_chain(A.single_avail_responses_table(parsed(spark, folder)))


def stay_length_by_city(spark: SparkSession, folder: str) -> DataFrame:
    cols = [*A.KEY, "city_code", "checkin_date", "checkout_date"]
    return AN.stay_length_by_city(_offers(parsed(spark, folder), cols))


def stay_night_demand(spark: SparkSession, folder: str) -> DataFrame:
    cols = [*A.KEY, "city_code", "checkin_date", "checkout_date"]
    return AN.stay_night_demand(_offers(parsed(spark, folder), cols))


def booking_window_by_city(spark: SparkSession, folder: str) -> DataFrame:
    cols = [*A.KEY, "city_code", "checkin_date", "generate_time"]
    return AN.booking_window_by_city(_offers(parsed(spark, folder), cols))


def weekday_consistency(spark: SparkSession, folder: str) -> DataFrame:
    cols = [*A.KEY, "checkin_date", "checkin_dow", "checkout_date", "checkout_dow"]
    return AN.weekday_consistency(_offers(parsed(spark, folder), cols))


def top_properties_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return AN.top_properties_by_city(A.multi_avail_responses_table(parsed(spark, folder)))


def unknown_properties(spark: SparkSession, folder: str) -> DataFrame:
    offers = A.response_offer_rows(parsed(spark, folder))
    return AN.unknown_properties(offers, tables.hotel_properties(spark, folder))


def approx_properties_by_office(spark: SparkSession, folder: str) -> DataFrame:
    return AN.approx_properties_by_office(_offers(parsed(spark, folder), ["office_id", "property_id"]))


def approx_heavy_properties(spark: SparkSession, folder: str) -> DataFrame:
    return AN.approx_heavy_properties(A.multi_avail_responses_table(parsed(spark, folder)))


def approx_sessions_by_office(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_sessions_by_office(parsed(spark, folder))


def approx_room_quantiles_by_chain(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed(spark, folder)
    lines = (
        p.where(F.col("room_gate"))
        .select(*POSITION, *A.KEY, "chain_code", F.size("rooms").cast("int").alias("rooms"))
        .dropDuplicates(POSITION)
    )
    return S.approx_room_quantiles_by_chain(A.key_join(lines, A.single_request_keys(p), "left_semi"))


def sample_relevant_lines(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return S.sample_relevant_lines(tables.log_lines(spark, folder), seed)


def session_activity(spark: SparkSession, folder: str) -> DataFrame:
    return AN.session_activity(_parsed_lines(parsed(spark, folder)))


def office_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return AN.office_funnel(_parsed_lines(parsed(spark, folder)))


def request_response_latency(spark: SparkSession, folder: str) -> DataFrame:
    return AN.request_response_latency(_parsed_lines(parsed(spark, folder)))


def searches_before_booking(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed(spark, folder)
    responses = p.where(F.col("is_response")).select(*A.KEY, "generate_time")
    return AN.searches_before_booking(B.booking_events(p), responses)


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed(spark, folder)
    single = p.where(F.col("is_single")).select(*POSITION, *A.KEY).dropDuplicates(POSITION)
    response_keys = p.where(F.col("is_response")).select(*A.KEY)
    return AN.unanswered_requests(single, response_keys)


def repeated_request_keys(spark: SparkSession, folder: str) -> DataFrame:
    rows = request_lines(tables.log_lines(spark, folder)).select(
        *POSITION, *correlation_columns(F.col("line")), line_digest().alias("line_digest")
    )
    return AN.repeated_request_keys(rows)


def reservations_by_office(spark: SparkSession, folder: str) -> DataFrame:
    return AN.reservations_by_office(_reservations(spark, folder, parsed(spark, folder)))


def unknown_offices(spark: SparkSession, folder: str) -> DataFrame:
    s, m = _requests(parsed(spark, folder))
    return AN.unknown_offices(s, m, tables.travel_offices(spark, folder))


def property_catalog_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    offers = A.response_offer_rows(parsed(spark, folder))
    return AN.property_catalog_mismatches(offers, tables.hotel_properties(spark, folder))


def search_to_book_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return AN.search_to_book_conversion(parsed(spark, folder))


def price_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return P.price_by_city(P.hotel_price_fragments(tables.log_lines(spark, folder)))
