"""Offered prices, read from the hotel and room fragments of responses.

Each hotel fragment of a complete hotel list names one offered hotel and its
price tag; each room fragment names a room with its rate and price.  The fragments are read from the log text again rather than kept in
the parsed rows, so the shared parse stays narrow for the jobs that need no
prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.functions.correlation import correlation_columns
from lodgeflow.functions.text import first_group, first_or
from lodgeflow.operators import availability as A
from lodgeflow.functions.times import is_real_time, real_date
from lodgeflow.operators.parse import (
    FOR_SALE, hotel_fragment_texts, hotel_gate, parse_log, room_fragment_texts, room_gate, room_pieces,
)
from lodgeflow.operators.routing import POSITION, relevant_lines, response_lines

# Price attributes of a hotel fragment: an amount and a three-letter currency code.
AMOUNT = r'AmountAfterTax="([0-9]+(\.[0-9]+)?)"'
CURRENCY = r'CurrencyCode="([A-Z]{3})"'
NO_CURRENCY = "noCurrencyFound"


def hotel_price_fragments(log: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Every hotel fragment of multi-hotel responses with its city, currency and amount.

    One row per (position, fragment number); the amount is null where the
    fragment has no well-formed price.  ``too_large`` marks an amount that is well
    formed but has more than 22 digits before the point.  Decimals after the sixth
    are rounded.  Fragments are narrowed before copies of
    a position are dropped, so the shuffle moves no line text.
    """
    line = F.col("line")
    frags = (
        relevant_lines(log)
        .where(F.col("is_response") & hotel_gate(line))
        .select(*POSITION, *correlation_columns(line), F.posexplode(hotel_fragment_texts(line)))
        .select(
            *POSITION,
            *A.KEY,
            (F.col("pos") + 1).cast("int").alias("fragment_no"),
            FS.field_column(F.col("col"), FS.CITY_CODE),
            first_or(F.col("col"), CURRENCY, NO_CURRENCY).alias("currency_code"),
            first_group(F.col("col"), AMOUNT).alias("price"),
        )
        .withColumn("amount", F.col("price").try_cast("decimal(28,6)"))
        .withColumn("too_large", F.col("price").isNotNull() & F.col("amount").isNull())
        .drop("price")
        .dropDuplicates([*POSITION, "fragment_no"])
    )
    keys = A.single_request_keys(parse_log(log)) if keys is None else keys
    return A.key_join(frags, keys, "left_anti").drop(*A.KEY)


def price_by_city(fragments: DataFrame) -> DataFrame:
    """Per city and currency: offers, priced offers, offers whose amount is too large to add,
    and the range, total and mean amount.

    Sums stay decimal, so totals are exact; the groups combine map-side, so a
    city holding most offers still sends one partial row per task.
    """
    amount = F.col("amount")
    stats = fragments.groupBy("city_code", "currency_code").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count(amount).alias("priced"),
        F.count_if("too_large").alias("too_large"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.sum(amount).alias("total_amount"),
    )
    return stats.select(
        "*",
        F.when(F.col("priced") > 0, F.col("total_amount").cast("double") / F.col("priced"))
        .alias("avg_amount"),
    )


STAY = ["property_id", "checkin_date", "checkout_date"]


def availability_cache(log: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The rooms for sale in the latest answer for each hotel and stay, with their lowest price.

    Only responses that answer a single-hotel request count, cut ones included.  If the latest one
    sells no room, the stay gives no row, so a cache never offers what is sold out.  A response
    stays one row with its rooms in an array until the latest is known, and
    each task sends on only the latest that it has seen.
    """
    line = F.col("line")
    room = F.transform(
        F.filter(room_fragment_texts(F.col("pieces")), lambda text: text.contains(FOR_SALE)),
        lambda text: F.struct(
            FS.field_column(text, FS.ROOM_TYPE), FS.field_column(text, FS.RATE_CODE),
            first_group(text, CURRENCY).alias("currency"), first_group(text, AMOUNT).cast("double").alias("price"),
        ),
    )
    responses = response_lines(log).withColumn("pieces", F.when(room_gate(line), room_pieces(line)))
    answers = responses.select(
        *POSITION, *correlation_columns(line), FS.field_column(line, FS.PROPERTY_ID), FS.generate_time(line),
        FS.field_column(line, FS.CHECKIN_DATE), FS.field_column(line, FS.CHECKOUT_DATE),
        room.alias("rooms"),
    ).where(
        ~F.col("property_id").isin("", FS.PROPERTY_ID.miss) & is_real_time(F.col("generate_time"))
        & real_date(F.col("checkin_date")).isNotNull() & real_date(F.col("checkout_date")).isNotNull()
    )
    keys = A.single_request_keys(parse_log(log)) if keys is None else keys
    latest = A.key_join(answers, keys, "left_semi").groupBy(*STAY).agg(
        F.max(F.struct(F.col("generate_time").alias("seen_at"), *POSITION, "rooms")).alias("answer")
    )
    rooms = latest.select(*STAY, F.col("answer.seen_at").alias("seen_at"), F.inline("answer.rooms"))
    return rooms.groupBy(*STAY, "room_type", "rate_code", "currency").agg(
        F.min("price").alias("price"), F.max("seen_at").alias("seen_at")
    )
