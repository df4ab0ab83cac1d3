"""Booking replies, booking records and the reservations table.

Booking replies are log lines holding ``HBTLCR``; each carries a chain code and
a confirmation number in an ``RCI+<chain>:<confirmation>:`` segment.  Booking
records come from a file of JSON documents, one per line, in which quotes are
usually doubled.  Reservations pair every sell record with every booking event
of the same confirmation number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import fields as FS

BLOB_POSITION = ["blob_file", "line_no"]
EVENT_COLUMNS = [
    "dcx_id", "chain_code", "confirmation_number", "sap_name", "sap_type", "sap_product",
    "sign_value", "generate_time",
]
RECORD_COLUMNS = [
    "chain_code", "confirmation_number", "property_city", "property_code", "office_id",
    "transaction_type", "booking_code", "product_code", "rate_code",
]
RESERVATION_COLUMNS = [
    "dcx_id", "chain_code", "property_city", "property_code", "office_id", "booking_code",
    "product_code", "rate_code", "sap_name", "sap_type", "sap_product", "sign_value",
    "generate_time",
]

# Transaction codes are right-padded to seven characters in the booking file.
SELL = "sell   "
CANCEL = "cancel "
MODIFY = "modify "

_S = T.StringType()
BOOKING_RECORD_SCHEMA = T.StructType([
    T.StructField("chain_code", _S),
    T.StructField("property_city", _S),
    T.StructField("property_code", _S),
    T.StructField("image", T.StructType([
        T.StructField("confirmation_number", _S),
        T.StructField("originator", T.StructType([T.StructField("amadeus_office_id", _S)])),
        T.StructField("distrib_history_status", T.StructType([
            T.StructField("transaction_type", _S)])),
        T.StructField("roomstay", T.StructType([
            T.StructField("booking_code", _S),
            T.StructField("product", T.StructType([T.StructField("code", _S)])),
            T.StructField("rate_plan", T.StructType([T.StructField("code", _S)])),
        ])),
    ])),
])

# JSON path of each record column.
RECORD_PATHS = {
    "chain_code": "chain_code",
    "confirmation_number": "image.confirmation_number",
    "property_city": "property_city",
    "property_code": "property_code",
    "office_id": "image.originator.amadeus_office_id",
    "transaction_type": "image.distrib_history_status.transaction_type",
    "booking_code": "image.roomstay.booking_code",
    "product_code": "image.roomstay.product.code",
    "rate_code": "image.roomstay.rate_plan.code",
}


def booking_events(parsed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct booking replies, for each value of the columns ``scope``; the sequence number is not part of the row.

    Both reference columns are set on every booking line; the coalesce only
    tells the optimizer they are never null.
    """
    return (
        parsed.where(F.col("is_booking"))
        .select(
            *scope,
            "dcx_id",
            F.coalesce("booking_chain", F.lit("")).alias("chain_code"),
            F.coalesce("confirmation_number", F.lit("")).alias("confirmation_number"),
            "sap_name",
            "sap_type",
            "sap_product",
            "sign_value",
            "generate_time",
        )
        .distinct()
    )


def confirmed_events(events: DataFrame) -> DataFrame:
    """Booking events that carry a confirmation number; the others share one miss value."""
    return events.where(F.col("confirmation_number") != F.lit(FS.CONFIRMATION_NUMBER.miss))


def repair_quotes(line: Column) -> Column:
    """Turn every doubled quote into one; outer quotes are left alone."""
    return F.replace(line, F.lit('""'), F.lit('"'))


#: A JSON number with all before it, strings as a whole, that follows the number before.
_NEXT_NUMBER = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)


def quote_numbers(json: Column) -> Column:
    """The JSON text with quotes around its numbers, so that reading them as text keeps every digit."""
    return F.regexp_replace(json, _NEXT_NUMBER, '$1"$2"')


def _json_records(text: Column) -> Column:
    """The records of one JSON object or an array of objects; null for anything else.

    An object is read as the only element of an array, so text after it, a second
    object or single quotes make the text bad.
    """
    lists = T.ArrayType(T.ArrayType(BOOKING_RECORD_SCHEMA))
    objects = T.ArrayType(BOOKING_RECORD_SCHEMA)
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    strict = {"allowSingleQuotes": "false"}
    read_list = F.from_json(wrapped, lists, strict)
    read_object = F.from_json(wrapped, objects, strict)
    records = F.when(text.rlike("^[ \\t\\n\\r]*\\["), F.when(F.size(read_list) == 1, F.get(read_list, F.lit(0)))).otherwise(
        F.when(F.size(read_object) == 1, read_object)
    )
    return F.when(~F.exists(records, lambda record: record.isNull()), records)


def line_records(line: Column) -> Column:
    """The records of a booking-file line, null for a bad one.

    A line may hold one JSON object or an array of objects.  Whether it does is judged
    by the line as written; values are read as text, so numbers keep their digits.
    """
    text = repair_quotes(line)
    return F.when(_json_records(text).isNotNull(), _json_records(quote_numbers(text)))


def parsed_blob_lines(blobs: DataFrame) -> DataFrame:
    """Each booking-file row with its records parsed: null ``records`` marks a bad line."""
    return blobs.select(*BLOB_POSITION, "line", line_records(F.col("line")).alias("records"))


def booking_records(blobs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per JSON record of each distinct booking-file position: ``scope``, if named, and nine text columns."""
    exploded = (
        parsed_blob_lines(blobs)
        .where(F.col("records").isNotNull())
        .select(*BLOB_POSITION, F.posexplode("records").alias("record_no", "r"))
    )
    return exploded.select(
        *BLOB_POSITION,
        "record_no",
        *[F.col("r." + path).alias(name) for name, path in RECORD_PATHS.items()],
    ).dropDuplicates(BLOB_POSITION + ["record_no"]).select(*scope, *RECORD_COLUMNS)


def blob_quarantine(blobs: DataFrame) -> DataFrame:
    """Booking-file lines that are not a JSON object or array of objects after the repair."""
    return (
        parsed_blob_lines(blobs)
        .where(F.col("records").isNull())
        .select(*BLOB_POSITION, "line")
        .dropDuplicates(BLOB_POSITION)
    )


def sell_records(records: DataFrame) -> DataFrame:
    """Records whose transaction code is exactly ``sell`` padded with three spaces."""
    return records.where(F.col("transaction_type") == F.lit(SELL))


def reservations_table(events: DataFrame, records: DataFrame) -> DataFrame:
    """Pair every sell record with every event of equal confirmation number.

    The chain code is not compared; the log's is written.  Events whose
    confirmation number misses give no row, whatever text a record carries.
    """
    sold = sell_records(records).select(
        "confirmation_number", "property_city", "property_code", "office_id", "booking_code",
        "product_code", "rate_code",
    )
    ev = confirmed_events(events).select(
        "dcx_id", "chain_code", "confirmation_number", "sap_name", "sap_type", "sap_product",
        "sign_value", "generate_time",
    )
    return sold.join(ev, "confirmation_number", "inner").select(*RESERVATION_COLUMNS)


def unmatched_bookings(events: DataFrame, records: DataFrame) -> DataFrame:
    """Confirmation numbers seen only in the log's replies or only in sell records."""
    ev = (
        confirmed_events(events)
        .groupBy("confirmation_number")
        .agg(F.count(F.lit(1)).alias("event_rows"))
    )
    rec = (
        sell_records(records)
        .where(F.col("confirmation_number").isNotNull())
        .groupBy("confirmation_number")
        .agg(F.count(F.lit(1)).alias("record_rows"))
    )
    both = ev.join(rec, "confirmation_number", "full_outer")
    return both.where(F.col("event_rows").isNull() | F.col("record_rows").isNull()).select(
        "confirmation_number",
        F.when(F.col("record_rows").isNull(), F.lit("log_only")).otherwise(F.lit("file_only"))
        .alias("side"),
        F.coalesce(F.col("event_rows"), F.lit(0)).cast("bigint").alias("event_rows"),
        F.coalesce(F.col("record_rows"), F.lit(0)).cast("bigint").alias("record_rows"),
    )


def chain_mismatches(events: DataFrame, records: DataFrame) -> DataFrame:
    """Sold pairs whose record chain code is null or differs from the reply's."""
    sold = sell_records(records).select(
        "confirmation_number", F.col("chain_code").alias("record_chain")
    )
    ev = confirmed_events(events).select("confirmation_number", F.col("chain_code").alias("event_chain"))
    pairs = sold.join(ev, "confirmation_number", "inner")
    return (
        pairs.where(~F.col("event_chain").eqNullSafe(F.col("record_chain")))
        .groupBy("confirmation_number", "event_chain", "record_chain")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def transactions_by_property(records: DataFrame) -> DataFrame:
    """Sales, cancellations, modifications and other codes per property as written."""
    t = F.col("transaction_type")
    return records.groupBy("chain_code", "property_city", "property_code").agg(
        _count_if(t == F.lit(SELL)).alias("sells"),
        _count_if(t == F.lit(CANCEL)).alias("cancels"),
        _count_if(t == F.lit(MODIFY)).alias("modifies"),
        _count_if(t.isNull() | ~t.isin(SELL, CANCEL, MODIFY)).alias("others"),
    )


def booking_status(records: DataFrame) -> DataFrame:
    """One status row per confirmation number: cancelled beats sold beats other."""
    t = F.col("transaction_type")
    agg = (
        records.where(F.col("confirmation_number").isNotNull())
        .groupBy("confirmation_number")
        .agg(
            _count_if(t == F.lit(SELL)).alias("sells"),
            _count_if(t == F.lit(CANCEL)).alias("cancels"),
            F.count(F.lit(1)).alias("records"),
        )
    )
    return agg.withColumn(
        "status",
        F.when(F.col("cancels") > 0, "cancelled").when(F.col("sells") > 0, "sold").otherwise("other"),
    )
