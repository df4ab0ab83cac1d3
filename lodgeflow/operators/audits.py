"""Data-quality audits of the raw log and line validation.

Audits read all rows of the log table, relevant or not.  Where a count depends
on line texts, rows carry a SHA-256 digest of the text, so the text itself is
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.functions.correlation import correlation_columns
from lodgeflow.functions.times import epoch_seconds, is_real_time, real_date
from lodgeflow.operators.analytics import count_if
from lodgeflow.operators.routing import POSITION, is_booking_line, is_relevant_line

_FILE_HOUR = r"-([0-9]{8})-([0-9]{2})\.log\.gz$"


def line_digest(line_col: str = "line"):
    return F.sha2(F.col(line_col), 256)


def log_day(log_file: str = "log_file"):
    """The ``yyyymmdd`` of a log file name ``fe-n<host>-<yyyymmdd>-<hh>.log.gz``."""
    return F.regexp_extract(F.col(log_file), _FILE_HOUR, 1)


def file_hour_seconds(log_file: str = "log_file"):
    """Start of the hour a log file covers, in seconds of wall-clock time, from its name."""
    day = F.regexp_extract(F.col(log_file), _FILE_HOUR, 1)
    hour = F.regexp_extract(F.col(log_file), _FILE_HOUR, 2)
    text = F.concat_ws(
        "", F.substring(day, 1, 4), F.lit("-"), F.substring(day, 5, 2), F.lit("-"),
        F.substring(day, 7, 2), F.lit(" "), hour, F.lit(":00:00"),
    )
    return epoch_seconds(text)


def duplicate_line_audit(log: DataFrame) -> DataFrame:
    """Per file: rows, positions, rows shipped twice and texts repeated at other positions."""
    per_position = log.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("rows"), F.first(line_digest()).alias("digest")
    )
    per_file = per_position.groupBy("log_file").agg(
        F.sum("rows").cast("bigint").alias("table_rows"),
        F.count(F.lit(1)).alias("positions"),
        F.countDistinct("digest").alias("texts"),
    )
    return per_file.select(
        "log_file",
        "table_rows",
        "positions",
        (F.col("table_rows") - F.col("positions")).alias("reshipped_rows"),
        (F.col("positions") - F.col("texts")).alias("repeated_texts"),
    )


def late_line_audit(log: DataFrame) -> DataFrame:
    """Per file: lines whose own time lies before the file's hour, and the latest lateness."""
    gt = FS.generate_time(F.col("line"))
    rows = log.select(*POSITION, gt).dropDuplicates(POSITION)
    t = F.col("generate_time")
    line_time = F.when(is_real_time(t), epoch_seconds(t))
    lag = file_hour_seconds() - F.col("line_time")
    return (
        rows.select("log_file", line_time.alias("line_time"))
        .groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("line_time").alias("timed_lines"),
            count_if(lag > 0).alias("late_lines"),
            F.max(F.when(lag > 0, lag)).cast("bigint").alias("max_late_seconds"),
        )
    )


def line_size_stats(log: DataFrame) -> DataFrame:
    """Daily line count and size by message kind, from the file name's day."""
    line = F.col("line")
    relevant = is_relevant_line(line)
    kind = (
        F.when(is_booking_line(line), F.lit("booking"))
        .when(relevant & line.contains(FS.RESPONSE_MARKER), F.lit("response"))
        .when(relevant & line.contains(FS.REQUEST_MARKER), F.lit("request"))
        .otherwise(F.lit("other"))
    )
    rows = log.select(
        *POSITION, log_day().alias("day"), kind.alias("kind"), F.length(line).alias("chars")
    ).dropDuplicates(POSITION)
    return rows.groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("chars").cast("bigint").alias("total_chars"),
        F.max("chars").cast("int").alias("max_chars"),
    )


VALIDATION_PROBLEMS = ("no_tag", "short_tag", "bad_tag", "no_time", "no_office")


def log_line_validation(log: DataFrame) -> DataFrame:
    """One row per (relevant line, problem) found; valid lines give no row."""
    line = F.col("line")
    fields = log.where(is_relevant_line(line)).select(
        *POSITION,
        *correlation_columns(line, with_tag=True),
        FS.generate_time(line),
        FS.field_column(line, FS.OFFICE_ID),
    )
    colons, dcx = F.col("pfx_colons"), F.col("dcx_id")
    office = F.col("office_id")
    checks = [
        F.when((dcx == F.lit(FS.NO_DCX_ID)) & (colons == 0), F.lit("no_tag")),
        F.when(colons == 1, F.lit("short_tag")),
        F.when(dcx == F.lit(FS.ODD_TAG), F.lit("bad_tag")),
        F.when(F.col("generate_time") == F.lit(FS.DEFAULT_TIME), F.lit("no_time")),
        F.when(office.isin(FS.OFFICE_ID.miss, ""), F.lit("no_office")),
    ]
    problems = fields.select(*POSITION, F.explode(F.array_compact(F.array(*checks))).alias("problem"))
    return problems.dropDuplicates(POSITION + ["problem"])


def log_coverage_gaps(log: DataFrame) -> DataFrame:
    """Unbroken runs of hours for which a host has no log file.

    Every host should have a file for each hour between the earliest and the latest
    file of any host.  A missing file matters because a response whose request is
    missing counts as one to a request for many hotels.
    """
    name = r"^(.+)-([0-9]{4})([0-9]{2})([0-9]{2})-([01][0-9]|2[0-3])\.log\.gz\z"
    day = real_date(F.regexp_replace("log_file", name, "$2-$3-$4"))
    hour = F.unix_date(day) * 24 + F.regexp_replace("log_file", name, "$5").try_cast("int")
    files = log.select("log_file").distinct().where(F.col("log_file").rlike(name))
    hours = files.select(F.regexp_replace("log_file", name, "$1").alias("host"), hour.alias("hour")).dropna()
    first, last = (hours.agg(edge("hour")).scalar() for edge in (F.min, F.max))
    # One more hour after the span closes a run that lasts to its end.
    closed = hours.union(hours.select("host").distinct().select("host", last + 1))
    before = F.lag("hour").over(Window.partitionBy("host").orderBy("hour"))
    runs = closed.select("host", "hour", before.alias("before")).select(
        "host", F.coalesce(F.col("before") + 1, first).alias("start"), (F.col("hour") - 1).alias("stop")
    )

    def stamp(hour: str) -> Column:
        date = F.date_from_unix_date(F.floor(F.col(hour) / 24).cast("int")).cast("string")
        return F.concat(date, F.lit(" "), F.lpad(F.pmod(F.col(hour), F.lit(24)).cast("string"), 2, "0"), F.lit(":00:00"))

    return runs.where("start <= stop").select(
        "host", stamp("start").alias("first_missing"), stamp("stop").alias("last_missing"),
        (F.col("stop") - F.col("start") + 1).cast("long").alias("missing_hours"),
    )
