"""The four availability tables and the jobs that feed them.

Requests split into single-hotel and other requests.  A response answers a
single-hotel request when its correlation key (dcx_id, seq_nb) is the key of
some single request line; this is an equi semi join on the deduplicated keys,
with no time bound.  Responses whose key no single request has (including keys
no request has at all) are multi-hotel responses.

Single responses expand into one row per room offer and multi responses into
one row per hotel offer; both tables keep distinct rows.  The expansion runs
before the join on the narrow parsed rows, and the distinct step runs before
the join so that duplicates are combined map-side.  The two keys that every
untagged or malformed-tag line shares are salted in the join (``key_join``), so
no single task receives all of their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.operators.parse import (
    HOTEL_OFFER_COLUMNS,
    REQUEST_COLUMNS,
    ROOM_OFFER_COLUMNS,
)
from lodgeflow.operators.routing import POSITION

KEY = ["dcx_id", "seq_nb"]
Scope = tuple[str, ...] | list[str]

# Every line without a full correlation tag carries one of two keys, so each may
# hold a large share of all rows.
_SALT = "_salt"


def shared_miss_key() -> Column:
    """True for the two keys that untagged and malformed-tag lines share."""
    return F.col("dcx_id").isin(FS.NO_DCX_ID, FS.ODD_TAG) & (F.col("seq_nb") == F.lit(FS.NO_SEQ_NB))


def split_join(rows: DataFrame, others: DataFrame, on: list[str], hot: Column, how: str) -> DataFrame:
    """Join ``rows`` to ``others`` on the columns ``on``, splitting the keys for which ``hot`` holds.

    Rows with a hot key get a salt from a hash of the whole row (deterministic, so
    a retried task gets the same salt), one for each shuffle partition of the
    session; the other side repeats its hot rows once per salt.  All other keys
    keep salt 0, so every pair meets once and semi, anti and left joins keep their
    meaning.
    """
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        _SALT,
        F.when(hot, F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts)))
        .otherwise(F.lit(0)).cast("int"),
    )
    repeated = others.withColumn(
        _SALT,
        F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    return salted.join(repeated, [*on, _SALT], how).drop(_SALT)


def key_join(rows: DataFrame, keys: DataFrame, how: str, scope: Scope = ()) -> DataFrame:
    """Join ``rows`` to distinct ``keys`` on the correlation key, splitting the shared miss keys."""
    return split_join(rows, keys, [*scope, *KEY], shared_miss_key(), how)


SINGLE_RQ_CLASS = "isSingleRQ"
MULTI_RQ_CLASS = "isNotSingleRQ"


def classified_requests(parsed: DataFrame, dedupe: bool = True, scope: Scope = ()) -> DataFrame:
    """One row per request line position: its fields and ``is_single``.

    ``dedupe=False`` skips the position shuffle for input whose rows are known
    to be distinct positions, such as lines read from files.  ``scope`` names
    columns (such as a log day) that partition every table into independent parts.
    """
    rows = parsed.where(F.col("is_request")).select(
        *scope, *POSITION, "is_single", *REQUEST_COLUMNS
    )
    return rows.distinct() if dedupe else rows


def request_table(classified: DataFrame, single: bool, scope: Scope = ()) -> DataFrame:
    label = SINGLE_RQ_CLASS if single else MULTI_RQ_CLASS
    cond = F.col("is_single") if single else ~F.col("is_single")
    return classified.where(cond).select(
        *scope, *REQUEST_COLUMNS, F.lit(label).alias("request_class")
    )


def single_request_keys(parsed: DataFrame, scope: Scope = ()) -> DataFrame:
    """Distinct (dcx_id, seq_nb) of single-hotel request lines; miss values are keys too."""
    return parsed.where(F.col("is_single")).select(*scope, *KEY).distinct()


def response_classes(
    parsed: DataFrame, keys: DataFrame | None = None, carry: Scope = ()
) -> DataFrame:
    """One row per response line position: key, single flag and the two gates.

    ``carry`` names parsed columns to keep beside them.
    """
    keys = single_request_keys(parsed) if keys is None else keys
    responses = (
        parsed.where(F.col("is_response"))
        .select(*POSITION, *KEY, "room_gate", "hotel_gate", *carry)
        .distinct()
    )
    flagged = keys.select(*KEY, F.lit(True).alias("_single"))
    return key_join(responses, flagged, "left").select(
        *POSITION,
        *KEY,
        F.coalesce(F.col("_single"), F.lit(False)).alias("is_single"),
        "room_gate",
        "hotel_gate",
        *carry,
    )


def room_offer_rows(parsed: DataFrame, scope: Scope = ()) -> DataFrame:
    """Distinct room offers of every response passing the room gate, before the key test.

    The outer generator plus a filter on its output keeps the optimizer from
    copying the whole fragment parse into an inferred filter below the parse;
    fragment fields are never null, so the filter only drops the outer rows.
    """
    line_cols = [c for c in ROOM_OFFER_COLUMNS if c not in ("booking_code", "room_type",
                                                             "room_type_code", "rate_code")]
    return (
        parsed.where(F.col("room_gate"))
        .select(*scope, *line_cols, F.inline_outer("rooms"))
        .where(F.col("booking_code").isNotNull())
        .select(*scope, *ROOM_OFFER_COLUMNS)
        .distinct()
    )


def hotel_offer_rows(parsed: DataFrame, scope: Scope = ()) -> DataFrame:
    """Distinct hotel offers of every response passing the hotel gate, before the key test."""
    line_cols = [c for c in HOTEL_OFFER_COLUMNS if c not in ("city_code", "property_id",
                                                              "chain_code")]
    return (
        parsed.where(F.col("hotel_gate"))
        .select(*scope, *line_cols, F.inline_outer("hotels"))
        .where(F.col("city_code").isNotNull())
        .select(*scope, *HOTEL_OFFER_COLUMNS)
        .distinct()
    )


def single_avail_responses_table(parsed: DataFrame, keys: DataFrame | None = None,
                                 scope: Scope = ()) -> DataFrame:
    keys = single_request_keys(parsed, scope) if keys is None else keys
    return key_join(room_offer_rows(parsed, scope), keys, "left_semi", scope).select(
        *scope, *ROOM_OFFER_COLUMNS
    )


def multi_avail_responses_table(parsed: DataFrame, keys: DataFrame | None = None,
                                scope: Scope = ()) -> DataFrame:
    keys = single_request_keys(parsed, scope) if keys is None else keys
    return key_join(hotel_offer_rows(parsed, scope), keys, "left_anti", scope).select(
        *scope, *HOTEL_OFFER_COLUMNS
    )


def room_fragments(parsed: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Every kept room fragment of single responses, by position, before deduplication."""
    keys = single_request_keys(parsed) if keys is None else keys
    lines = key_join(
        parsed.where(F.col("room_gate")).select(*POSITION, *KEY, "rooms").dropDuplicates(POSITION),
        keys,
        "left_semi",
    )
    return lines.select(*POSITION, F.posexplode("rooms")).select(
        *POSITION,
        (F.col("pos") + 1).cast("int").alias("fragment_no"),
        "col.booking_code",
        "col.room_type",
        "col.room_type_code",
        "col.rate_code",
    )


def hotel_fragments(parsed: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Every hotel fragment of multi responses, by position, before deduplication."""
    keys = single_request_keys(parsed) if keys is None else keys
    lines = key_join(
        parsed.where(F.col("hotel_gate")).select(*POSITION, *KEY, "hotels").dropDuplicates(POSITION),
        keys,
        "left_anti",
    )
    return lines.select(*POSITION, F.posexplode("hotels")).select(
        *POSITION,
        (F.col("pos") + 1).cast("int").alias("fragment_no"),
        "col.city_code",
        "col.property_id",
        "col.chain_code",
    )


def rooms_per_response(parsed: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Distribution of the number of kept room fragments per single response line."""
    keys = single_request_keys(parsed) if keys is None else keys
    lines = (
        parsed.where(F.col("room_gate"))
        .select(*POSITION, *KEY, F.size("rooms").cast("int").alias("rooms"))
        .dropDuplicates(POSITION)
    )
    return (
        key_join(lines, keys, "left_semi")
        .groupBy("rooms")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def availability_tables(parsed: DataFrame, dedupe: bool = True,
                        scope: Scope = ()) -> dict[str, DataFrame]:
    """The four availability tables of parsed log rows, keyed by their folder names."""
    classified = classified_requests(parsed, dedupe, scope)
    keys = single_request_keys(parsed, scope)
    return {
        "singleAvailRQ": request_table(classified, True, scope),
        "multiAvailRQ": request_table(classified, False, scope),
        "singleAvailRS": single_avail_responses_table(parsed, keys, scope),
        "multiSingleRS": multi_avail_responses_table(parsed, keys, scope),
    }


PROPERTY_COLUMNS = ["city_code", "property_id", "chain_code"]


def offer_projection(parsed: DataFrame, columns: list[str], keys: DataFrame | None = None) -> DataFrame:
    """Distinct ``columns`` over the rows of both response tables, from one pass.

    Equal to the distinct union of the projections of the single and multi
    response tables when ``columns`` holds no room field.  Each response line
    yields one room offer (its line-level property, if it keeps at least one
    room) and one offer per hotel fragment; a single keyed left join then keeps
    room offers of single-hotel keys and hotel offers of the others.  The log is
    scanned and parsed once instead of once per table.
    """
    keys = single_request_keys(parsed) if keys is None else keys
    line_cols = [c for c in dict.fromkeys([*KEY, *columns]) if c not in PROPERTY_COLUMNS]
    empty = F.array().cast("array<struct<_room:boolean,city_code:string,property_id:string,chain_code:string>>")
    room = F.when(
        F.col("room_gate") & (F.size("rooms") > 0),
        F.array(F.struct(F.lit(True).alias("_room"), *[F.col(c) for c in PROPERTY_COLUMNS])),
    ).otherwise(empty)
    hotels = F.when(
        F.col("hotel_gate"),
        F.transform("hotels", lambda h: F.struct(
            F.lit(False).alias("_room"), *[h[c].alias(c) for c in PROPERTY_COLUMNS]
        )),
    ).otherwise(empty)
    offers = (
        parsed.where(F.col("room_gate") | F.col("hotel_gate"))
        .select(*line_cols, F.inline_outer(F.concat(room, hotels)))
        .where(F.col("_room").isNotNull())
        .select(*line_cols, "_room", *[c for c in PROPERTY_COLUMNS if c in columns])
        .distinct()
    )
    flagged = key_join(offers, keys.select(*KEY, F.lit(True).alias("_single")), "left")
    single = F.coalesce(F.col("_single"), F.lit(False))
    keep = (F.col("_room") & single) | (~F.col("_room") & ~single)
    return flagged.where(keep).select(*columns).distinct()


ROOM_FIELDS = ["booking_code", "room_type", "room_type_code", "rate_code"]


def response_offer_rows(parsed: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The rows of both response tables, from one pass over the log.

    Equal to the union of the single and multi response tables, each kept
    distinct, in the single table's columns: hotel offers carry nulls in the
    room fields.  Room and hotel offers come from one generator per line and
    one keyed left join picks room offers of single-hotel keys and hotel offers
    of the others, so reports that count rows of both tables parse the log once.
    """
    keys = single_request_keys(parsed) if keys is None else keys
    line_cols = [c for c in HOTEL_OFFER_COLUMNS if c not in PROPERTY_COLUMNS]
    offer_type = "array<struct<_room:boolean,{}>>".format(
        ",".join(f"{c}:string" for c in [*PROPERTY_COLUMNS, *ROOM_FIELDS])
    )
    empty = F.array().cast(offer_type)
    rooms = F.when(
        F.col("room_gate"),
        F.transform("rooms", lambda r: F.struct(
            F.lit(True).alias("_room"), *[F.col(c) for c in PROPERTY_COLUMNS],
            *[r[c].alias(c) for c in ROOM_FIELDS],
        )),
    ).otherwise(empty)
    hotels = F.when(
        F.col("hotel_gate"),
        F.transform("hotels", lambda h: F.struct(
            F.lit(False).alias("_room"), *[h[c].alias(c) for c in PROPERTY_COLUMNS],
            *[F.lit(None).cast("string").alias(c) for c in ROOM_FIELDS],
        )),
    ).otherwise(empty)
    offers = (
        parsed.where(F.col("room_gate") | F.col("hotel_gate"))
        .select(*line_cols, F.inline_outer(F.concat(rooms, hotels)))
        .where(F.col("_room").isNotNull())
        .select("_room", *ROOM_OFFER_COLUMNS)
        .distinct()
    )
    flagged = key_join(offers, keys.select(*KEY, F.lit(True).alias("_single")), "left")
    single = F.coalesce(F.col("_single"), F.lit(False))
    keep = (F.col("_room") & single) | (~F.col("_room") & ~single)
    return flagged.where(keep).select(*ROOM_OFFER_COLUMNS)
