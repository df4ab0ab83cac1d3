"""The availability tables as parts to which new log lines only add.

Whether a response answers a single-hotel request may show only when a later
request arrives.  So each batch of lines stores its request rows, its single-hotel
keys and its offers in the form of either response table, and readers let the keys
of all batches choose between the offers.  A batch neither reads nor rewrites what
earlier ones stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgeflow.operators import availability as A
from lodgeflow.operators.parse import HOTEL_OFFER_COLUMNS, ROOM_OFFER_COLUMNS
from lodgeflow.operators.routing import POSITION
from lodgeflow.plans.log_tables import (
    REQUESTS_MULTI,
    REQUESTS_SINGLE,
    RESPONSES_MULTI,
    RESPONSES_SINGLE,
)

REQUESTS, SINGLE_KEYS, ROOMS, HOTELS = "requests", "single_keys", "rooms", "hotels"
PARTS = (REQUESTS, SINGLE_KEYS, ROOMS, HOTELS)


def table_parts(parsed: DataFrame, scope: A.Scope = ()) -> dict[str, DataFrame]:
    """What parsed rows of distinct line positions add to each part, apart for each value of ``scope``."""
    return {
        REQUESTS: A.classified_requests(parsed, dedupe=False, scope=scope).drop(*POSITION),
        SINGLE_KEYS: A.single_request_keys(parsed, scope),
        ROOMS: A.room_offer_rows(parsed, scope),
        HOTELS: A.hotel_offer_rows(parsed, scope),
    }


def settled_tables(parts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four availability tables from the parts of all batches."""
    keys = parts[SINGLE_KEYS].distinct()
    single = A.key_join(parts[ROOMS].select(*ROOM_OFFER_COLUMNS).distinct(), keys, "left_semi")
    multi = A.key_join(parts[HOTELS].select(*HOTEL_OFFER_COLUMNS).distinct(), keys, "left_anti")
    return {
        REQUESTS_SINGLE: A.request_table(parts[REQUESTS], single=True),
        REQUESTS_MULTI: A.request_table(parts[REQUESTS], single=False),
        RESPONSES_SINGLE: single.select(*ROOM_OFFER_COLUMNS),
        RESPONSES_MULTI: multi.select(*HOTEL_OFFER_COLUMNS),
    }
