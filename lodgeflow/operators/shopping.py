"""What conversations are shown, and what they do next.

Conversations differ a lot in size: one crawler may issue a tenth of all lines.
So each job combines its rows before they are shuffled, and the only join in
which all rows of a conversation meet splits the busy ones over many tasks.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.functions.times import epoch_seconds, is_real_time
from lodgeflow.operators.analytics import count_if, known_dcx
from lodgeflow.operators.availability import KEY, key_join
from lodgeflow.operators.bookings import confirmed_events, sell_records
from lodgeflow.operators.routing import POSITION
from lodgeflow.sources.scratch import stored

#: Hotels reported for each one as its competitors.
COMPETITORS = 10
#: Offers of one conversation that one task joins with its bookings.
PART_ROWS = 200_000


def known_hotel(property_id: Column) -> Column:
    return ~property_id.isin(FS.PROPERTY_ID.miss, "")


def competing_hotels(parsed: DataFrame, single_keys: DataFrame, most: int = COMPETITORS) -> DataFrame:
    """The hotels most often listed beside each hotel in multi-hotel responses.

    Returns property_id, rank, competitor_id and shared_lists, the response lines
    that list both hotels.  Of equal counts the smaller code ranks first.  Equal lists are
    counted before pairs are formed, and each pair is counted in one direction only.
    """
    listed = F.array_sort(F.array_distinct(F.filter(F.col("hotels.property_id"), known_hotel)))
    lines = parsed.where(F.col("hotel_gate")).select(*POSITION, *KEY, listed.alias("listed")).dropDuplicates(POSITION)
    lists = key_join(lines, single_keys, "left_anti").groupBy("listed").agg(F.count("*").alias("lists"))
    firsts = lists.select("lists", "listed", F.posexplode("listed").alias("place", "a"))
    later = F.slice("listed", F.col("place") + 2, F.size("listed"))
    pairs = firsts.select("a", F.explode(later).alias("b"), "lists").groupBy("a", "b").agg(F.sum("lists").alias("shared_lists"))
    both = F.explode(F.array(
        F.struct(F.col("a").alias("property_id"), F.col("b").alias("competitor_id")),
        F.struct(F.col("b").alias("property_id"), F.col("a").alias("competitor_id")),
    ))
    order = Window.partitionBy("property_id").orderBy(F.desc("shared_lists"), "competitor_id")
    ranked = pairs.select(both.alias("pair"), "shared_lists").select("pair.*", "shared_lists")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "property_id", "rank", "competitor_id", "shared_lists"
    )


def list_follow_ups(parsed: DataFrame, single_keys: DataFrame) -> DataFrame:
    """Per hotel, how often a conversation asks for it alone once a multi-hotel response listed it.

    A listing is a hotel under one correlation key, at its earliest time.  Some request
    follows it exactly if the conversation's latest request for the hotel does, so one time
    for each conversation and hotel is all that is joined.
    """
    timed = known_dcx(parsed).where(is_real_time(F.col("generate_time")))
    listings = (
        timed.where(F.col("hotel_gate")).select(*KEY, "generate_time", F.explode("hotels.property_id").alias("property_id"))
        .where(known_hotel(F.col("property_id")))
        .groupBy(*KEY, "property_id").agg(F.min("generate_time").alias("listed_at"))
    )
    requests = (
        timed.where(F.col("is_single") & known_hotel(F.col("property_id")))
        .groupBy("dcx_id", "property_id").agg(F.max("generate_time").alias("asked_at"))
    )
    followed = F.coalesce(F.col("asked_at") >= F.col("listed_at"), F.lit(False))
    return (
        key_join(listings, single_keys, "left_anti").join(requests, ["dcx_id", "property_id"], "left")
        .groupBy("property_id").agg(F.count("*").alias("listings"), count_if(followed).alias("followed_up"))
        .withColumn("follow_up_rate", F.col("followed_up") / F.col("listings"))
    )


OFFER = ["property_id", "checkin_date", "checkout_date", "booking_code", "room_type", "rate_code"]
BOOKING = ["dcx_id", "confirmation_number", "booking_time"]


def sold_bookings(events: DataFrame, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each sold booking of a known conversation with the hotels and rooms that its records name.

    ``hotels`` has their catalog ids, ``rooms`` (property_id, booking_code).
    """
    known = known_dcx(confirmed_events(events)).where(is_real_time(F.col("generate_time")))
    replies = known.select("dcx_id", "confirmation_number", F.col("generate_time").alias("booking_time"), "chain_code").distinct()
    sold = sell_records(records).select("confirmation_number", "property_city", "property_code", "booking_code").distinct()
    hotels = catalog.select("chain_code", F.col("city_code").alias("property_city"), "property_code", "property_id")
    pairs = replies.join(sold, "confirmation_number").join(hotels, ["chain_code", "property_city", "property_code"], "left")
    room = F.when(F.col("property_id").isNotNull() & F.col("booking_code").isNotNull(), F.struct("property_id", "booking_code"))
    return pairs.groupBy(*BOOKING).agg(F.collect_set("property_id").alias("hotels"), F.collect_set(room).alias("rooms"))


def booking_choice_sets(offers: DataFrame, bookings: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Every room offer that a conversation was shown up to each of its bookings.

    ``offers`` holds the rows of single-hotel responses and ``bookings`` those of
    ``sold_bookings``.  Returned are the booking, the offer, the last time that it was shown,
    and whether the booking is of its hotel (hotel_booked) and of its room (room_booked).

    A conversation with more than ``part_rows`` offers is joined in parts: its offers are dealt
    out by what they offer, and its bookings go to every part.
    """
    shown = known_dcx(offers).where(is_real_time(F.col("generate_time"))).select("dcx_id", *OFFER, "generate_time")
    shown = stored(shown.distinct(), "shown-offers")
    sizes = shown.groupBy("dcx_id").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    # Few conversations are this busy; stored, the table shows its size and is sent to every task if small.
    busy = stored(sizes.where("parts > 1"), "busy-conversations")
    parts = F.coalesce("parts", F.lit(1))
    dealt = shown.join(busy, "dcx_id", "left").withColumn("part", F.pmod(F.xxhash64(*OFFER), parts).cast("int")).drop("parts")
    repeated = bookings.join(busy, "dcx_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    hotel = F.array_contains("hotels", F.col("property_id"))
    room = F.array_contains("rooms", F.struct("property_id", "booking_code"))
    return (
        dealt.join(repeated.drop("parts"), ["dcx_id", "part"]).where(F.col("generate_time") <= F.col("booking_time"))
        .groupBy(*BOOKING, *OFFER)
        .agg(
            F.max("generate_time").alias("last_shown"),
            F.max(F.coalesce(hotel, F.lit(False))).alias("hotel_booked"), F.max(F.coalesce(room, F.lit(False))).alias("room_booked"),
        )
    )


def search_paths(offers: DataFrame, least_share: float = 0.01) -> DataFrame:
    """The orders of different cities in which many conversations search them.

    ``offers`` holds the rows of single-hotel responses.  Returned are path (city codes
    joined by ``>``), cities and conversations, for paths that at least two conversations and
    ``least_share`` of all follow.  Paths grow by one city at a time.  Of each conversation only the
    earliest end of a path is kept: whatever can follow a later end can follow that one.
    """
    known = known_dcx(offers).where(is_real_time(F.col("generate_time")) & (F.col("city_code") != FS.CITY_CODE.miss))
    times = stored(
        known.groupBy("dcx_id", F.col("city_code").alias("city")).agg(F.sort_array(F.collect_set("generate_time")).alias("times")),
        "search-times",
    )
    least = max(2, ceil(round(least_share * times.select("dcx_id").distinct().count(), 6)))
    ends = times.select("dcx_id", F.array("city").alias("path"), F.get("times", F.lit(0)).alias("end"))
    found = times.select(F.lit("").alias("path"), F.lit(0).alias("cities"), F.lit(0).cast("long").alias("conversations")).limit(0)
    while True:
        frequent = ends.groupBy("path").agg(F.count("*").alias("conversations")).where(F.col("conversations") >= least)
        frequent = stored(frequent, "frequent-paths")
        if frequent.isEmpty():
            return found
        longer = frequent.where(F.size("path") > 1)
        found = found.unionByName(longer.select(F.array_join("path", ">").alias("path"), F.size("path").alias("cities"), "conversations"))
        later = F.get(F.filter("times", lambda time: time > F.col("end")), F.lit(0))
        ends = ends.join(frequent, "path", "left_semi").join(times, "dcx_id").where(~F.array_contains("path", F.col("city")))
        ends = stored(
            ends.select("dcx_id", F.concat("path", F.array("city")).alias("path"), later.alias("end")).where("end is not null"),
            "path-ends",
        )


#: Robust standard scores above this mark a conversation as automated.
AUTOMATED = 3.5
#: Makes the median distance from the median comparable with a standard deviation.
NORMAL = 1.4826


def _median_gaps(moments: DataFrame) -> DataFrame:
    """dcx_id and the median time between successive requests, from their number (n) in each second."""
    order = Window.partitionBy("dcx_id").orderBy("second")
    gaps = moments.withColumn("gap", F.lead("second").over(order) - F.col("second"))
    each = F.explode(F.array(F.struct(F.lit(0).cast("long").alias("gap"), (F.col("n") - 1).alias("times")),
                             F.struct("gap", F.lit(1).cast("long").alias("times"))))
    counts = gaps.select("dcx_id", each.alias("g")).select("dcx_id", "g.*").where("gap is not null and times > 0")
    counts = counts.groupBy("dcx_id", "gap").agg(F.sum("times").alias("times"))
    up_to = F.sum("times").over(Window.partitionBy("dcx_id").orderBy("gap"))
    everything = F.sum("times").over(Window.partitionBy("dcx_id"))
    ranked = counts.select("dcx_id", "gap", up_to.alias("up_to"), everything.alias("total"))
    middle = [F.min(F.when(2 * F.col("up_to") >= F.col("total") + k, F.col("gap"))) for k in (0, 1)]
    return ranked.groupBy("dcx_id").agg(((middle[0] + middle[1]) / 2).alias("median_gap_seconds"))


def automated_conversations(parsed: DataFrame) -> DataFrame:
    """Requests of each conversation, their median gap, and whether they are far more than usual.

    The score compares the logarithm of the number of requests with its median over all
    conversations, in units of the median distance from it, so crawlers don't hide
    themselves by widening the spread.  Requests are combined by second first.
    """
    requests = known_dcx(parsed.where(F.col("is_request"))).select(*POSITION, "dcx_id", "generate_time").distinct()
    moments = requests.groupBy("dcx_id", epoch_seconds(F.col("generate_time")).alias("second")).agg(F.count("*").alias("n"))
    counts = moments.groupBy("dcx_id").agg(F.sum("n").alias("requests")).withColumn("x", F.log("requests"))
    middle = counts.agg(F.median("x")).scalar()
    away = counts.select(F.abs(F.col("x") - middle).alias("away")).agg(F.median("away")).scalar()
    scored = counts.withColumn("middle", middle).withColumn("away", away)
    score = F.when(F.col("away") > 0, (F.col("x") - F.col("middle")) / (NORMAL * F.col("away")))
    return scored.join(_median_gaps(moments.where("second is not null")), "dcx_id", "left").select(
        "dcx_id", "requests", "median_gap_seconds", score.alias("score"),
        F.coalesce(score > AUTOMATED, F.lit(False)).alias("automated"),
    )
