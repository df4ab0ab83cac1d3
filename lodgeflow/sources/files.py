"""Text-file sources and the delimited text sink.

Log folders hold gzip text files with one message per line; the booking file is
text with one JSON document per line.  Gzip is not splittable, so each log file
is read by one task; callers with few, large files can repartition after the
relevance filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.sources import fs


def _is_glob(path: str) -> bool:
    return any(ch in path for ch in "*?[")


def file_name() -> Column:
    return F.element_at(F.split(F.input_file_name(), "/"), -1)


@contextmanager
def _joint_listing(spark: SparkSession) -> Iterator[None]:
    """Let every task that looks up listed files take many of them; Spark starts one for each of up to 10,000 files."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of a file, folder, glob or list of files, as column ``value``."""
    with _joint_listing(spark):
        return spark.read.text(paths)


def file_stamps(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """(name, bytes, changed) of the files of ``folder`` that end with ``suffix``, ``changed`` in milliseconds.

    Tasks collect them, except in folders that hold anything that Spark's readers pass over, such as empty files.
    """
    schema = "name string, bytes long, changed long"
    if not fs.count_entries(spark, folder):
        return spark.createDataFrame([], schema)
    found = spark.read.format("binaryFile").load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").alias("bytes"),
        F.unix_millis("modificationTime").alias("changed"),
    )
    if found.count() != fs.count_entries(spark, folder):
        found = spark.createDataFrame(fs.list_files(spark, folder), schema)
    return found.where(F.endswith("name", F.lit(suffix)))


def scan_gzip_logs(spark: SparkSession, folder_or_glob: str | list[str]) -> DataFrame:
    """Every line of every ``*.gz`` file of a log folder (or of the listed files)
    as (log_file, line_no, line).

    Each physical line is its own position: ``line_no`` is a unique row id, not
    the line's place in its file.
    """
    if isinstance(folder_or_glob, list) or _is_glob(folder_or_glob):
        lines = read_lines(spark, folder_or_glob)
    else:
        # Listing the folder once with a file-name filter is much cheaper than
        # expanding a glob into one path per file.
        lines = spark.read.option("pathGlobFilter", "*.gz").text(folder_or_glob.rstrip("/"))
    return lines.select(
        file_name().alias("log_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def scan_booking_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of a booking file (a path, glob or list of files) as (blob_file, line_no, line)."""
    return read_lines(spark, path).select(
        file_name().alias("blob_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def render_delimited(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One text column: values joined by ``,`` in column order, null written as ``null``.

    Nothing is quoted or trimmed, so a comma inside a value shifts the fields.
    """
    columns = list(df.columns) if columns is None else columns
    return df.select(delimited_line(columns))


def delimited_line(columns: list[str]) -> Column:
    """Values of ``columns`` joined by ``,``, null written as ``null``, as column ``line``."""
    return F.concat_ws(
        ",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    ).alias("line")


def write_delimited(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` rendered as delimited text; an existing folder is an error.

    By default every task writes its own part file.  ``single_file`` gathers the
    rendered lines into one part file after all the parsing has run in
    parallel; that suits small outputs only, since one task writes everything.
    """
    out = render_delimited(df)
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").text(path)
