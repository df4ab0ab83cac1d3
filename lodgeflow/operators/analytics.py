"""Reports over the availability and reservation tables.

Every report aggregates before it joins: per-key partial counts are computed
map-side and only the aggregated rows are shuffled or matched against a
catalog, so the work that scales with the log stays in narrow, combinable
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.functions.times import epoch_seconds, is_real_time, real_date, weekday_name
from lodgeflow.operators.routing import POSITION

KEY = ["dcx_id", "seq_nb"]
MISSING_DCX = [FS.NO_DCX_ID, FS.ODD_TAG]


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def known_dcx(df: DataFrame) -> DataFrame:
    return df.where(~F.col("dcx_id").isin(*MISSING_DCX))


def _offer_union(single_rs: DataFrame, multi_rs: DataFrame, cols: list[str]) -> DataFrame:
    return single_rs.select(*cols).unionByName(multi_rs.select(*cols))


def offer_rows(single_rs: DataFrame, multi_rs: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of both response tables projected to ``cols`` (duplicates kept)."""
    return _offer_union(single_rs, multi_rs, cols)


def look_to_book_by_chain(offers: DataFrame, reservations: DataFrame) -> DataFrame:
    """Shopped exchanges (distinct keys offering the chain) against sold bookings.

    ``offers`` holds chain_code and the key for the rows of both response tables.
    """
    shopped = (
        offers.select("chain_code", *KEY)
        .distinct()
        .groupBy("chain_code")
        .agg(F.count(F.lit(1)).alias("shopped"))
    )
    booked = reservations.groupBy("chain_code").agg(F.count(F.lit(1)).alias("booked"))
    joined = shopped.join(booked, "chain_code", "full_outer").where(
        ~F.col("chain_code").isin(FS.CHAIN_CODE.miss, FS.BOOKING_CHAIN.miss)
    )
    shopped_c = F.coalesce(F.col("shopped"), F.lit(0)).cast("bigint")
    booked_c = F.coalesce(F.col("booked"), F.lit(0)).cast("bigint")
    return joined.select(
        "chain_code",
        shopped_c.alias("shopped"),
        booked_c.alias("booked"),
        F.when(booked_c > 0, shopped_c.cast("double") / booked_c).alias("look_to_book"),
    )


def look_to_book_by_property(offers: DataFrame, reservations: DataFrame,
                             properties: DataFrame) -> DataFrame:
    """Per catalog hotel: shopped exchanges against sold bookings mapped through the catalog.

    ``offers`` holds property_id and the key for the rows of both response tables.
    """
    catalog = properties.select("property_id", "chain_code", "city_code", "property_code")
    shopped = (
        offers.select("property_id", *KEY)
        .distinct()
        .groupBy("property_id")
        .agg(F.count(F.lit(1)).alias("shopped"))
    )
    booked_by_code = reservations.groupBy("chain_code", "property_city", "property_code").agg(
        F.count(F.lit(1)).alias("booked")
    )
    booked = (
        booked_by_code.join(
            catalog,
            (booked_by_code.chain_code == catalog.chain_code)
            & (booked_by_code.property_city == catalog.city_code)
            & (booked_by_code.property_code == catalog.property_code),
            "inner",
        )
        .groupBy(catalog.property_id)
        .agg(F.sum("booked").alias("booked"))
    )
    joined = (
        catalog.select("property_id")
        .join(shopped, "property_id", "left")
        .join(booked, "property_id", "left")
    )
    shopped_c = F.coalesce(F.col("shopped"), F.lit(0)).cast("bigint")
    booked_c = F.coalesce(F.col("booked"), F.lit(0)).cast("bigint")
    return joined.where((shopped_c > 0) | (booked_c > 0)).select(
        "property_id",
        shopped_c.alias("shopped"),
        booked_c.alias("booked"),
        F.when(booked_c > 0, shopped_c.cast("double") / booked_c).alias("look_to_book"),
    )


def request_volume_by_office_hour(single_rq: DataFrame, multi_rq: DataFrame) -> DataFrame:
    hour = F.concat(F.substring("generate_time", 1, 13), F.lit(":00:00"))
    rows = single_rq.select("office_id", hour.alias("hour_start"), F.lit(True).alias("s")).unionByName(
        multi_rq.select("office_id", hour.alias("hour_start"), F.lit(False).alias("s"))
    )
    return rows.groupBy("office_id", "hour_start").agg(
        count_if(F.col("s")).alias("single_requests"),
        count_if(~F.col("s")).alias("multi_requests"),
    )


def requests_by_office_kind(single_rq: DataFrame, multi_rq: DataFrame,
                            offices: DataFrame) -> DataFrame:
    """Request volume by the calling office's kind and country from the office catalog."""
    per_office = (
        single_rq.select("office_id").unionByName(multi_rq.select("office_id"))
        .groupBy("office_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    catalog = offices.select("office_id", "office_kind", "country_code", F.lit(True).alias("_listed"))
    joined = per_office.join(catalog, "office_id", "left")
    kind = F.when(F.col("_listed").isNull(), F.lit("unlisted")).otherwise(F.col("office_kind"))
    return joined.groupBy(kind.alias("office_kind"), F.col("country_code")).agg(
        F.sum("n").cast("bigint").alias("requests")
    )


def guest_count_distribution(single_rq: DataFrame, multi_rq: DataFrame) -> DataFrame:
    return (
        single_rq.select("request_class", "guest_count")
        .unionByName(multi_rq.select("request_class", "guest_count"))
        .groupBy("request_class", "guest_count")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def response_completeness_by_day(classes: DataFrame) -> DataFrame:
    """Daily single and multi responses and how many pass their usability gate."""
    single = F.col("is_single")
    return classes.groupBy(F.substring("generate_time", 1, 10).alias("day")).agg(
        count_if(single).alias("single_responses"),
        count_if(single & F.col("room_gate")).alias("single_usable"),
        count_if(~single).alias("multi_responses"),
        count_if(~single & F.col("hotel_gate")).alias("multi_usable"),
    )


def truncation_by_host_hour(classes: DataFrame) -> DataFrame:
    """Responses per log host and file hour that fail their gate, are visibly cut, or both.

    Errors and closed-out answers fail without being cut, so the cut ones show
    which hosts shorten lines.  A file name of another form is its own host.
    """
    name = r"^(.*)-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})\.log\.gz$"
    usual = F.col("log_file").rlike(name)
    failed = ~F.when(F.col("is_single"), F.col("room_gate")).otherwise(F.col("hotel_gate"))
    return classes.groupBy(
        F.when(usual, F.regexp_extract("log_file", name, 1)).otherwise(F.col("log_file")).alias("host"),
        F.when(usual, F.regexp_replace("log_file", name, "$2-$3-$4 $5:00:00")).alias("hour_start"),
    ).agg(
        F.count(F.lit(1)).alias("responses"),
        count_if(failed).alias("failed"),
        count_if(F.col("is_cut")).alias("cut"),
        count_if(failed & F.col("is_cut")).alias("failed_cut"),
    )


def offers_per_property(single_rs: DataFrame) -> DataFrame:
    return single_rs.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("offer_rows"),
        F.countDistinct("room_type").alias("room_types"),
        F.countDistinct("rate_code").alias("rate_codes"),
        count_if(F.col("booking_code") == F.lit(FS.BOOKING_CODE.miss)).alias("closed_rows"),
    )


def rate_code_mix_by_chain(single_rs: DataFrame) -> DataFrame:
    counts = single_rs.groupBy("chain_code", "rate_code").agg(F.count(F.lit(1)).alias("offer_rows"))
    per_chain = Window.partitionBy("chain_code")
    return counts.select(
        "chain_code",
        "rate_code",
        "offer_rows",
        (F.col("offer_rows") / F.sum("offer_rows").over(per_chain)).cast("double").alias("share"),
    )


def _stays(offers: DataFrame) -> DataFrame:
    """(city_code, arrival, departure) of each distinct search with two real dates and a city."""
    stays = offers.select(*KEY, "city_code", "checkin_date", "checkout_date").distinct()
    return stays.select(
        "city_code", real_date(F.col("checkin_date")).alias("arrival"), real_date(F.col("checkout_date")).alias("departure")
    ).where(F.col("arrival").isNotNull() & F.col("departure").isNotNull() & (F.col("city_code") != F.lit(FS.CITY_CODE.miss)))


def stay_length_by_city(offers: DataFrame) -> DataFrame:
    nights = F.datediff("departure", "arrival").alias("nights")
    return _stays(offers).select("city_code", nights).groupBy("city_code").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("nights").cast("double").alias("avg_nights"),
        F.min("nights").cast("int").alias("min_nights"),
        F.max("nights").cast("int").alias("max_nights"),
    )


def stay_night_demand(offers: DataFrame) -> DataFrame:
    """Searches whose stay covers a night, by city and night.

    Arrivals and departures are counted by day before they are summed up, so the
    work grows with the searches and the nights of the result, not with their product.
    """
    changes = _stays(offers).where("departure > arrival").select(
        "city_code",
        F.inline(F.array(
            F.struct(F.col("arrival").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("departure").alias("day"), F.lit(-1).alias("change")),
        )),
    )
    days = Window.partitionBy("city_code").orderBy("day")
    levels = changes.groupBy("city_code", "day").agg(F.sum("change").alias("change")).select(
        "city_code", "day", F.sum("change").over(days).alias("searches"), F.lead("day").over(days).alias("until")
    )
    nights = F.explode(F.sequence("day", F.date_sub("until", 1))).alias("night")
    return levels.where("searches > 0").select("city_code", nights, "searches")


def booking_window_by_city(offers: DataFrame) -> DataFrame:
    searches = offers.select(*KEY, "city_code", "checkin_date", "generate_time").distinct()
    ci = real_date(F.col("checkin_date"))
    gt = F.col("generate_time")
    valid = searches.where(
        ci.isNotNull() & is_real_time(gt) & (F.col("city_code") != F.lit(FS.CITY_CODE.miss))
    ).select("city_code", F.datediff(ci, F.to_date(F.substring(gt, 1, 10))).alias("lead"))
    return valid.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("searches"),
        F.avg("lead").cast("double").alias("avg_lead_days"),
        F.max("lead").cast("int").alias("max_lead_days"),
    )


def weekday_consistency(offers: DataFrame) -> DataFrame:
    stays = offers.select(
        *KEY, "checkin_date", "checkin_dow", "checkout_date", "checkout_dow"
    ).distinct()
    ci, co = real_date(F.col("checkin_date")), real_date(F.col("checkout_date"))
    ci_bad = ci.isNotNull() & (F.col("checkin_dow") != weekday_name(ci))
    co_bad = co.isNotNull() & (F.col("checkout_dow") != weekday_name(co))
    return stays.agg(
        F.count(F.lit(1)).alias("stays"),
        count_if(ci.isNull() | co.isNull()).alias("invalid_dates"),
        count_if(ci_bad).alias("checkin_mismatch"),
        count_if(co_bad).alias("checkout_mismatch"),
    )


def top_properties_by_city(multi_rs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` hotels most often offered in multi-hotel responses of each city."""
    counts = (
        multi_rs.where(
            (F.col("city_code") != F.lit(FS.CITY_CODE.miss))
            & (F.col("property_id") != F.lit(FS.PROPERTY_ID.miss))
        )
        .groupBy("city_code", "property_id")
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    order = Window.partitionBy("city_code").orderBy(F.desc("offers"), F.asc("property_id"))
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("city_code", "rank", "property_id", "offers")
    )


def unknown_properties(offers: DataFrame, properties: DataFrame) -> DataFrame:
    """Hotel codes offered in responses that the property catalog lacks.

    ``offers`` holds the rows of both response tables (duplicates kept), such
    as ``offer_rows`` of the two tables or ``response_offer_rows`` of the log.
    """
    per_key = (
        offers.select("property_id", *KEY)
        .where(F.col("property_id") != F.lit(FS.PROPERTY_ID.miss))
        .groupBy("property_id", *KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    unknown = per_key.join(properties.select("property_id"), "property_id", "left_anti")
    return unknown.groupBy("property_id").agg(
        F.sum("n").cast("bigint").alias("offer_rows"),
        F.count(F.lit(1)).alias("responses"),
    )


def approx_properties_by_office(offers: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        offers.select("office_id", "property_id")
        .where(F.col("property_id") != F.lit(FS.PROPERTY_ID.miss))
        .groupBy("office_id")
        .agg(F.approx_count_distinct("property_id", rsd).cast("double").alias("est_properties"))
    )


def approx_heavy_properties(multi_rs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Hotels taking at least ``min_share`` of all hotel offers of multi-hotel responses.

    Counts per hotel are exact and combined map-side; the total is a scalar
    subquery, so no row-level join or single-partition step is needed.
    """
    offers = multi_rs.where(F.col("property_id") != F.lit(FS.PROPERTY_ID.miss))
    counts = offers.groupBy("property_id").agg(F.count(F.lit(1)).alias("n"))
    total = offers.agg(F.count(F.lit(1)).alias("total")).scalar()
    share = (F.col("n") / total).cast("double")
    return counts.where(share >= F.lit(min_share)).select("property_id", share.alias("est_share"))


def session_activity(parsed_lines: DataFrame) -> DataFrame:
    gt = F.col("generate_time")
    timed = F.when(gt != F.lit(FS.DEFAULT_TIME), gt)
    return known_dcx(parsed_lines).groupBy("dcx_id").agg(
        count_if(F.col("is_request")).alias("requests"),
        count_if(F.col("is_response")).alias("responses"),
        count_if(F.col("is_booking")).alias("bookings"),
        F.min(timed).alias("first_time"),
        F.max(timed).alias("last_time"),
    )


def office_funnel(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.groupBy("office_id").agg(
        count_if(F.col("is_request")).alias("requests"),
        count_if(F.col("is_response")).alias("responses"),
        count_if(F.col("is_booking")).alias("bookings"),
    )


def request_response_latency(parsed_lines: DataFrame) -> DataFrame:
    gt = F.col("generate_time")
    rows = known_dcx(parsed_lines).where(is_real_time(gt))
    firsts = rows.groupBy(*KEY).agg(
        F.min(F.when(F.col("is_request"), gt)).alias("request_time"),
        F.min(F.when(F.col("is_response"), gt)).alias("response_time"),
    )
    return firsts.where(
        F.col("request_time").isNotNull() & F.col("response_time").isNotNull()
    ).select(
        *KEY,
        "request_time",
        "response_time",
        (epoch_seconds(F.col("response_time")) - epoch_seconds(F.col("request_time")))
        .cast("bigint").alias("latency_seconds"),
    )


def searches_before_booking(events: DataFrame, routed_responses: DataFrame) -> DataFrame:
    """For each booking reply, the distinct sequence numbers of its conversation's
    responses logged at or before it.

    Each sequence number counts from its first response time, so the answer is a
    running count over time within the conversation.  Rows are first reduced to
    one per (conversation, second), which bounds the work of the busiest
    conversation by the number of distinct seconds instead of its line count.
    """
    gt = F.col("generate_time")
    ev = (
        known_dcx(events)
        .where(
            (F.col("confirmation_number") != F.lit(FS.CONFIRMATION_NUMBER.miss))
            & (gt != F.lit(FS.DEFAULT_TIME))
        )
        .select("dcx_id", "confirmation_number", "generate_time")
        .distinct()
    )
    first_seen = (
        known_dcx(routed_responses)
        .where(is_real_time(gt))
        .groupBy(*KEY)
        .agg(F.min(gt).alias("t"))
        .groupBy("dcx_id", "t")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    timeline = first_seen.select(
        "dcx_id", "t", F.lit(0).alias("kind"), "n", F.lit(None).cast("string").alias("confirmation_number")
    ).unionByName(
        ev.select(
            "dcx_id", F.col("generate_time").alias("t"), F.lit(1).alias("kind"),
            F.lit(0).cast("bigint").alias("n"), "confirmation_number",
        )
    )
    running = Window.partitionBy("dcx_id").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline.withColumn("searches", F.sum("n").over(running).cast("bigint"))
        .where(F.col("kind") == 1)
        .select("dcx_id", "confirmation_number", F.col("t").alias("generate_time"), "searches")
    )


def unanswered_requests(single_request_lines: DataFrame, response_keys: DataFrame) -> DataFrame:
    """Single request positions whose key no response line carries."""
    return (
        known_dcx(single_request_lines)
        .select(*POSITION, *KEY)
        .join(response_keys.select(*KEY).distinct(), KEY, "left_anti")
        .select(*POSITION, *KEY)
    )


def repeated_request_keys(request_rows: DataFrame) -> DataFrame:
    """Keys carried by more than one request position, with their distinct line texts.

    Rows carry a SHA-256 digest of the line instead of the text itself.
    """
    per_key = request_rows.dropDuplicates(POSITION).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("request_lines"),
        F.countDistinct("line_digest").alias("distinct_texts"),
    )
    return per_key.where(F.col("request_lines") > 1)


def reservations_by_office(reservations: DataFrame) -> DataFrame:
    return reservations.groupBy("office_id", "property_city").agg(
        F.count(F.lit(1)).alias("reservations")
    )


def unknown_offices(single_rq: DataFrame, multi_rq: DataFrame, offices: DataFrame) -> DataFrame:
    """Calling offices of availability requests that the office catalog lacks."""
    per_office = (
        single_rq.select("office_id").unionByName(multi_rq.select("office_id"))
        .where(~F.col("office_id").isin(FS.OFFICE_ID.miss, ""))
        .groupBy("office_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return per_office.join(offices.select("office_id"), "office_id", "left_anti")


def property_catalog_mismatches(offers: DataFrame, properties: DataFrame) -> DataFrame:
    """Offered hotels whose chain or city code differs from the property catalog's.

    ``offers`` holds the rows of both response tables (duplicates kept).
    """
    offered = (
        offers.select("property_id", "chain_code", "city_code")
        .groupBy("property_id", "chain_code", "city_code")
        .agg(F.count(F.lit(1)).alias("offer_rows"))
    )
    catalog = properties.select(
        "property_id",
        F.col("chain_code").alias("catalog_chain"),
        F.col("city_code").alias("catalog_city"),
    )
    return offered.join(catalog, "property_id", "inner").where(
        (F.col("chain_code") != F.col("catalog_chain")) | (F.col("city_code") != F.col("catalog_city"))
    ).select("property_id", "chain_code", "catalog_chain", "city_code", "catalog_city", "offer_rows")


def search_to_book_conversion(parsed_lines: DataFrame) -> DataFrame:
    """Per office and day, conversations that searched and the share that booked.

    A conversation searched at an office on a day when it logged an
    availability request there; it booked when its conversation has a booking
    reply at or after its first such request.  Only min and max times and
    distinct conversations are used, so repeated lines need no deduplication.
    Both sides are combined to one row per (office, day, conversation) and one
    row per conversation before the join, so a busy conversation adds one row
    per office and day, not one per line.
    """
    gt = F.col("generate_time")
    rows = known_dcx(parsed_lines).where(is_real_time(gt))
    searches = (
        rows.where(F.col("is_request"))
        .groupBy("office_id", real_date(F.substring(gt, 1, 10)).alias("day"), "dcx_id")
        .agg(F.min(gt).alias("first_search"))
    )
    booked = rows.where(F.col("is_booking")).groupBy("dcx_id").agg(F.max(gt).alias("last_booking"))
    converted = F.coalesce(F.col("last_booking") >= F.col("first_search"), F.lit(False))
    return (
        searches.join(booked, "dcx_id", "left")
        .groupBy("office_id", "day")
        .agg(F.count(F.lit(1)).alias("conversations"), count_if(converted).alias("booked"))
        .select(
            "office_id", "day", "conversations", "booked",
            (F.col("booked") / F.col("conversations")).cast("double").alias("conversion"),
        )
    )
