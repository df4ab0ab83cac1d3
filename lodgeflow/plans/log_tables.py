"""The batch entry point: five delimited output tables from log files and a booking file.

One run reads the log folder once: the relevant lines are parsed into narrow
rows that are written to a scratch table under the checkpoint folder, and the
four availability tables and the booking events are all derived from that
table.  The write makes the run independent of its lineage, so a lost executor
costs a re-read of the scratch table, not of the gzip logs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import availability as A
from lodgeflow.operators import bookings as B
from lodgeflow.operators.parse import parse_log
from lodgeflow.sources import fs
from lodgeflow.sources.files import render_delimited, scan_booking_file, scan_gzip_logs, write_delimited
from lodgeflow.sources.scratch import scratch_dir

REQUESTS_SINGLE = "singleAvailRQ"
REQUESTS_MULTI = "multiAvailRQ"
RESPONSES_SINGLE = "singleAvailRS"
RESPONSES_MULTI = "multiSingleRS"
RESERVATIONS = "df_reserv"
OUTPUT_TABLES = (REQUESTS_SINGLE, REQUESTS_MULTI, RESPONSES_SINGLE, RESPONSES_MULTI, RESERVATIONS)


def output_tables(parsed: DataFrame, records: DataFrame, dedupe: bool) -> dict[str, DataFrame]:
    """The five output tables from parsed log rows and booking records."""
    tables = A.availability_tables(parsed, dedupe=dedupe)
    tables[RESERVATIONS] = B.reservations_table(B.booking_events(parsed), records)
    return tables


def run_log_tables(spark: SparkSession, log_folder: str, output_folder: str,
                   booking_path: str, single_file: bool = False) -> None:
    """Write the five tables under ``output_folder``; refuse if any of them exists.

    ``log_folder`` is read as ``<folder>/*.gz`` (with or without a trailing
    slash) or as the glob given; ``booking_path`` is a file, folder or glob of
    JSON lines with doubled quotes.  ``single_file`` writes one part file per
    table, for small runs that want that layout.
    """
    out = output_folder.rstrip("/")
    taken = [t for t in OUTPUT_TABLES if fs.exists(spark, f"{out}/{t}")]
    if taken:
        raise FileExistsError(f"output tables already exist under {out}: {', '.join(taken)}")
    scratch = scratch_dir(spark, "parsed-log")
    try:
        parse_log(scan_gzip_logs(spark, log_folder)).write.parquet(scratch)
        parsed = spark.read.parquet(scratch)
        records = B.booking_records(scan_booking_file(spark, booking_path))
        for name, df in output_tables(parsed, records, dedupe=False).items():
            write_delimited(df, f"{out}/{name}", single_file=single_file)
    finally:
        fs.remove_own_folder(spark, scratch)


def read_log_tables(spark: SparkSession, output_folder: str) -> DataFrame:
    """The written tables read back as (table, line)."""
    out = output_folder.rstrip("/")
    paths = [f"{out}/{t}" for t in OUTPUT_TABLES]
    return spark.read.text(paths).select(
        F.element_at(F.split(F.input_file_name(), "/"), -2).alias("table"),
        F.col("value").alias("line"),
    )


def compare_log_tables(spark: SparkSession, old_folder: str, new_folder: str) -> DataFrame:
    """Lines that the output folders of two runs don't hold equally often, with their counts.

    Lines compare exactly; their order and their part files don't matter.  A table that
    one run did not write counts as empty.  Counts are combined before the shuffle.
    """
    sides = []
    for old, folder in ((True, old_folder.rstrip("/")), (False, new_folder.rstrip("/"))):
        for table in OUTPUT_TABLES:
            if fs.exists(spark, f"{folder}/{table}"):
                lines = spark.read.option("lineSep", "\n").text(f"{folder}/{table}")
                sides.append(lines.select(F.lit(table).alias("table"), F.col("value").alias("line"), F.lit(old).alias("old")))
    if not sides:
        raise FileNotFoundError(f"no output tables under {old_folder} and {new_folder}")
    counts = reduce(DataFrame.unionByName, sides).groupBy("table", "line").agg(
        F.count_if("old").alias("old_count"), F.count_if(~F.col("old")).alias("new_count")
    )
    return counts.where("old_count <> new_count")


def rendered_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Tables rendered as delimited lines and stacked as (table, line)."""
    parts = [render_delimited(df).select(F.lit(name).alias("table"), "line") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
