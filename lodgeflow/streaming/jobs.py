"""Structured Streaming jobs over arriving log lines and booking-file lines.

Sources are folders of Parquet files with the warehouse schemas, read with a
fixed schema.  Every job parses lines into narrow rows first, so the shuffles
behind its stateful operators move narrow rows, and keeps its progress and
state in a checkpoint folder: a stopped job restarted on the same checkpoint
continues where it stopped, without losing or doubling rows.

Rows sharing a position (log_file, line_no) are copies; jobs whose counts depend
on lines drop repeated positions with a checkpointed deduplication.  Outputs
written with ``foreachBatch`` go to a folder per micro-batch id, replaced as a
whole if a batch is re-run, so they are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgeflow.functions.times import is_real_time, time_ntz
from lodgeflow.operators import bookings as B
from lodgeflow.operators.analytics import known_dcx
from lodgeflow.operators.parse import parse_log
from lodgeflow.operators.routing import POSITION
from lodgeflow.plans.growing_tables import PARTS, settled_tables, table_parts
from lodgeflow.plans.log_tables import rendered_tables

LOG_SCHEMA = "log_file string, line_no bigint, line string"
BLOB_SCHEMA = "blob_file string, line_no bigint, line string"
BATCH = "batch_id"


def log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def blob_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BLOB_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, checkpoint: str, mode: str, available_now: bool, sink=None,
           output: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(output)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def _latest_batch_rows(spark: SparkSession, root: str, key: list[str]) -> DataFrame:
    """Rows of the latest micro-batch that wrote each key of an update log."""
    rows = spark.read.parquet(root)
    latest = rows.groupBy(*key).agg(F.max(BATCH).alias(BATCH))
    return rows.join(latest, [*key, BATCH], "left_semi").drop(BATCH)


# Distinct booking events -------------------------------------------------------------------

def start_booking_events(log: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each distinct booking event to ``output`` once; the emitted set is checkpointed."""
    events = B.booking_events(parse_log(log))
    return _start(events, checkpoint, "append", available_now, output=output)


def read_booking_events(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(
        ", ".join(f"{c} string" for c in B.EVENT_COLUMNS)
    ).parquet(output)


# Reservations ------------------------------------------------------------------------------

def start_reservations(log: DataFrame, blobs: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Join distinct booking events with sell records of distinct booking-file positions.

    Both sides keep their rows in the join state, so a record may arrive any
    time before or after its booking reply.
    """
    events = B.booking_events(parse_log(log))
    records = B.booking_records(blobs)
    return _start(B.reservations_table(events, records), checkpoint, "append", available_now,
                  output=output)


def read_reservations(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(
        ", ".join(f"{c} string" for c in B.RESERVATION_COLUMNS)
    ).parquet(output)


# Request counts in five-minute windows -----------------------------------------------------

def _request_rows(log: DataFrame) -> DataFrame:
    return (
        parse_log(log)
        .where(F.col("is_request"))
        .select(*POSITION, "office_id", "generate_time")
        .dropDuplicates(POSITION)
    )


def start_request_counts(log: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Requests per office and five-minute window of log time, updated as lines arrive.

    There is no watermark: a line arriving days late still updates its window.
    Each micro-batch writes the windows it changed; the latest value per window
    is the current count.
    """
    rows = _request_rows(log).where(is_real_time(F.col("generate_time")))
    counts = rows.groupBy(
        "office_id", F.window(time_ntz(F.col("generate_time")), "5 minutes").alias("w")
    ).agg(F.count(F.lit(1)).alias("requests"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("office_id", F.col("w.start").alias("window_start"), "requests") \
            .write.mode("overwrite").parquet(_batch_path(output, batch_id))

    return _start(counts, checkpoint, "update", available_now, sink=sink)


def read_request_counts(spark: SparkSession, output: str) -> DataFrame:
    return _latest_batch_rows(spark, output, ["office_id", "window_start"]).select(
        "office_id", "window_start", F.col("requests").cast("bigint")
    )


# Sessions ----------------------------------------------------------------------------------

# Session windows merge sessions that touch, so a gap one microsecond short of
# thirty minutes splits exactly where consecutive times are thirty minutes or
# more apart.
SESSION_GAP = "29 minutes 59 seconds 999 milliseconds 999 microseconds"


def start_sessions(log: DataFrame, output: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Sessions of each conversation: runs of lines less than thirty minutes apart.

    Session windows merge in the checkpointed state when a late line bridges two
    sessions.  With no watermark the result is kept complete; each micro-batch
    writes the whole sessions table as a new version.
    """
    rows = (
        known_dcx(parse_log(log))
        .where(is_real_time(F.col("generate_time")))
        .select(*POSITION, "dcx_id", time_ntz(F.col("generate_time")).alias("t"))
        .dropDuplicates(POSITION)
    )
    sessions = rows.groupBy("dcx_id", F.session_window("t", SESSION_GAP)).agg(
        F.min("t").alias("session_start"),
        F.max("t").alias("session_end"),
        F.count(F.lit(1)).alias("lines"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("dcx_id", "session_start", "session_end", "lines") \
            .write.mode("overwrite").parquet(_batch_path(output, batch_id))

    return _start(sessions, checkpoint, "complete", available_now, sink=sink)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    rows = spark.read.parquet(output)
    last = rows.agg(F.max(BATCH)).scalar()
    return rows.where(F.col(BATCH) == last).select(
        "dcx_id", "session_start", "session_end", F.col("lines").cast("bigint")
    )


# The four availability tables --------------------------------------------------------------

def _store(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def start_log_tables(spark: SparkSession, log: DataFrame, store: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Maintain the four availability tables incrementally under ``store``.

    Each micro-batch adds the rows of its own lines (distinct positions) to the
    stored parts of the tables and leaves earlier ones alone.  Readers match
    responses with the requests of all batches, so a response moves to the single
    table when its request arrives later.
    """
    parsed = parse_log(log).dropDuplicates(POSITION)

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = _batch_path(_store(store, "parsed"), batch_id)
        batch.write.mode("overwrite").parquet(lines)
        for part, rows in table_parts(spark.read.parquet(lines)).items():
            rows.write.mode("overwrite").parquet(_batch_path(_store(store, part), batch_id))

    return _start(parsed, checkpoint, "append", available_now, sink=sink)


def read_log_tables(spark: SparkSession, store: str) -> DataFrame:
    """The four tables over all batches, as (table, line)."""
    parts = {part: spark.read.parquet(_store(store, part)).drop(BATCH) for part in PARTS}
    return rendered_tables(settled_tables(parts))
