"""Jobs on shopping conversations over a warehouse folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import availability as A
from lodgeflow.operators import bookings as B
from lodgeflow.operators import likelihood as L
from lodgeflow.operators import prices as P
from lodgeflow.operators import repairs as R
from lodgeflow.operators import shopping as S
from lodgeflow.functions import fields as FS
from lodgeflow.plans.availability import parsed, parsed_log_lines
from lodgeflow.plans.bookings import booking_records
from lodgeflow.sources import tables
from lodgeflow.sources.scratch import scratch_dir, stored


def competing_hotels(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed(spark, folder)
    return S.competing_hotels(p, A.single_request_keys(p))


def list_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed(spark, folder)
    return S.list_follow_ups(p, A.single_request_keys(p))


def booking_choice_sets(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed(spark, folder)
    bookings = S.sold_bookings(B.booking_events(p), booking_records(spark, folder), tables.hotel_properties(spark, folder))
    return S.booking_choice_sets(A.single_avail_responses_table(p), bookings)


def booking_likelihood(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The chance that each past conversation had to book, and a stored model for new ones.

    The model of all conversations is written to ``model_path``, by default a new folder
    under the checkpoint root; ``score_new_conversations`` applies it.
    """
    evidence = stored(L.conversation_evidence(parsed(spark, folder)), "conversation-evidence")
    L.fit_likelihood(evidence).write().save(model_path or scratch_dir(spark, "booking-model"))
    return L.cross_scored(evidence)


def score_new_conversations(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """The chance to book of the conversations in ``folder`` by a stored model."""
    evidence = L.conversation_evidence(parsed(spark, folder))
    return L.score_likelihood(evidence, PipelineModel.load(model_path)).drop("booked")


def availability_cache(spark: SparkSession, folder: str) -> DataFrame:
    return P.availability_cache(tables.log_lines(spark, folder))


def search_paths(spark: SparkSession, folder: str) -> DataFrame:
    return S.search_paths(A.single_avail_responses_table(parsed(spark, folder)))


def automated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return S.automated_conversations(parsed(spark, folder))


def code_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggestions for the hotel and office codes of logs and booking records that the catalogs lack."""
    records = booking_records(spark, folder)
    codes = {
        "hotel": [
            A.response_offer_rows(parsed(spark, folder)).select("property_id"),
            records.select(F.concat("chain_code", "property_city", "property_code")),
        ],
        "office": [parsed_log_lines(spark, folder).select("office_id"), records.select("office_id")],
    }
    rows = [df.toDF("code").select(F.lit(kind).alias("kind"), "code") for kind, parts in codes.items() for df in parts]
    used = rows[0].union(rows[1]).union(rows[2]).union(rows[3])
    used = used.where(~F.col("code").isin("", FS.PROPERTY_ID.miss, FS.OFFICE_ID.miss))
    hotels = tables.hotel_properties(spark, folder).select(F.lit("hotel").alias("kind"), F.col("property_id").alias("code"))
    offices = tables.travel_offices(spark, folder).select(F.lit("office").alias("kind"), F.col("office_id").alias("code"))
    return R.code_repairs(used.groupBy("kind", "code").agg(F.count("*").alias("uses")), hotels.union(offices).distinct())


def line_templates(spark: SparkSession, folder: str) -> DataFrame:
    return R.line_templates(tables.log_lines(spark, folder))
