"""Copies of logs and booking files that hide who searched and booked.

Offices, agent signs, the parts of correlation tags and confirmation numbers are
replaced by stand-ins; all other text stays.  A stand-in depends on the value and
a secret key only, so equal values stay equal in and across both files, and joins
find the same pairs.  It fits the same field patterns as its value, so a field that
was read is still read and one that was skipped is still skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.operators.bookings import BLOB_POSITION, line_records, parsed_blob_lines, repair_quotes

# Private text of a log line: a whole correlation tag, or one value without its markup.
_TAG = r"\[PFX:[^\[\]<]*\]"
_PRIVATE = "|".join([
    _TAG,
    r'(?<=<OFFICEID VALUE=")[^"]++',
    r'(?<=<SIGN VALUE=")[^"]++',
    r"(?<=RCI\+[0-9A-Z]{2,3}:)[^:]++(?=:)",
])
_TAG_PART = r"(?<=[:\s])[^:\s\]]++"

# A private field of a booking record as written, its quotes doubled or not: name, then value.
_RECORD_FIELD = (
    r'("{1,2}(?:confirmation_number|amadeus_office_id)"{1,2}\s*:\s*)'
    r'("{1,2}(?:[^"\\]|\\"{1,2}|\\[^"])*+"{1,2}|[^\s",:\[\]{}]++)'
)

# Texts that the tables write for missing values name nobody; a value that equals one keeps it.
_MISSES = [
    FS.NO_DCX_ID, FS.NO_SEQ_NB, FS.ODD_TAG, FS.OFFICE_ID.miss, FS.SIGN_VALUE.miss, FS.CONFIRMATION_NUMBER.miss,
]


def stand_in(value: Column, secret: str) -> Column:
    """The text that replaces a private value; null, empty texts and miss values stay.

    It is a keyed digest, followed by one character for each kind that makes the value
    fit some field patterns and not others.
    """
    key = F.lit(secret)
    digest = F.sha2(F.concat(key, F.sha2(F.concat(key, value).cast("binary"), 256)).cast("binary"), 256)
    marks = [
        (~value.rlike(r"\A[0-9A-Z]{8,}\z"), "x"),
        (value.contains("_"), "_"),
        (value.rlike("[$#/]"), "#"),
        (value.rlike("[^0-9A-Za-z_$#/-]"), "."),
    ]
    text = F.concat(F.upper(F.substring(digest, 1, 32)), *[F.when(found, mark).otherwise("") for found, mark in marks])
    return F.when((value == "") | value.isin(_MISSES), value).otherwise(text)


def _replace_each(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` replaced by ``new`` of it."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.zip_with(between, found, lambda b, f: F.concat(b, F.coalesce(new(f), F.lit("")))), "")


def shared_log_line(line: Column, secret: str) -> Column:
    """A log line with stand-ins for its private values."""

    def new(found: Column) -> Column:
        tag = _replace_each(found, _TAG_PART, lambda part: stand_in(part, secret))
        return F.when(found.startswith("[PFX:"), tag).otherwise(stand_in(found, secret))

    return _replace_each(line, _PRIVATE, new)


def _shared_field(found: Column, private: Column, secret: str) -> Column:
    """A field of a booking record with a stand-in for its value, if that is one of ``private``."""
    name, written = F.regexp_extract(found, _RECORD_FIELD, 1), F.regexp_extract(found, _RECORD_FIELD, 2)
    quote = F.regexp_extract(written, r'\A("{1,2})', 1)
    text = F.get_json_object(F.concat(F.lit('{"v":'), repair_quotes(written), F.lit("}")), "$.v")
    value = F.when(quote == "", written).otherwise(text)
    # A number gets quotes, since its stand-in is none; it is read as text either way.
    quote = F.when(quote == "", '"').otherwise(quote)
    return F.when(
        F.array_contains(private, value) & (value != ""), F.concat(name, quote, stand_in(value, secret), quote)
    ).otherwise(found)


def shared_booking_lines(blobs: DataFrame, secret: str) -> DataFrame:
    """Readable booking lines (blob_file, line_no, line) with stand-ins for their private values.

    Values are replaced where they stand.  The new line is then read again; if its records are
    not the old ones with stand-ins (a name written with escapes, say, or given twice), the
    line is written anew from the fields that the tables use.
    """

    def hidden(record: Column) -> Column:
        image = record["image"]
        return record.withField("image.confirmation_number", stand_in(image["confirmation_number"], secret)).withField(
            "image.originator.amadeus_office_id", stand_in(image["originator"]["amadeus_office_id"], secret)
        )

    private = F.array_compact(F.flatten(F.transform(
        "records", lambda r: F.array(r["image"]["confirmation_number"], r["image"]["originator"]["amadeus_office_id"])
    )))
    line, wanted = F.col("line"), F.col("wanted")
    rows = (
        parsed_blob_lines(blobs)
        .where(F.col("records").isNotNull())
        .select(*BLOB_POSITION, "line", F.transform("records", hidden).alias("wanted"), private.alias("private"))
        .withColumn("line", _replace_each(line, _RECORD_FIELD, lambda f: _shared_field(f, F.col("private"), secret)))
    )
    written_anew = F.replace(F.to_json(wanted), F.lit('"'), F.lit('""'))
    return rows.select(*BLOB_POSITION, F.when(line_records(line).eqNullSafe(wanted), line).otherwise(written_anew).alias("line"))


def shareable_lines(log: DataFrame, blobs: DataFrame, secret: str) -> DataFrame:
    """Both files' lines, one row for each row given, as (source, file, line_no, line).

    Unreadable booking lines are left out, since nobody can tell what they hold.  The
    secret is part of the query plan; whoever reads plans or event logs can read it.
    """
    if not secret:
        raise ValueError("stand-ins need a secret key")
    logs = log.select(
        F.lit("log").alias("source"), F.col("log_file").alias("file"), "line_no", shared_log_line(F.col("line"), secret).alias("line")
    )
    bookings = shared_booking_lines(blobs, secret)
    return logs.unionByName(bookings.select(F.lit("booking").alias("source"), F.col("blob_file").alias("file"), "line_no", "line"))
