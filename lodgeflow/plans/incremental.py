"""Restartable batch runs that keep stored tables current as new files arrive.

Three jobs share one pattern: each run writes its new data under a folder named
for the run, then writes a small commit file naming the run and what it
consumed.  Readers only see committed runs, so a run that fails midway leaves
nothing visible and is simply run again; input already consumed by a committed
run is skipped, so a repeated batch changes nothing.

* ``IncrementalLogTables`` parses only log and booking files that are new or were
  changed, and adds their rows to the stored parts of the five output tables.
  Readers match responses with the requests of all committed runs, so a response
  whose request arrives in a later batch moves to the single-hotel table.  A file sent
  again with other contents takes back what it had added.  ``compact`` merges the parts
  of many runs.
* ``write_day_partitions`` stores the four availability tables per log day in
  day partitions; rewriting a day replaces only that day's partition.
* ``BookingStatusStore`` upserts per-confirmation counts from each batch of
  booking-file lines; counts add up, so the table depends only on the set of
  lines applied.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lodgeflow.operators import availability as A
from lodgeflow.operators import bookings as B
from lodgeflow.operators.parse import parse_log
from lodgeflow.plans.growing_tables import PARTS, settled_tables, table_parts
from lodgeflow.plans.log_tables import RESERVATIONS, rendered_tables
from lodgeflow.sources import fs, tables
from lodgeflow.sources.files import delimited_line, file_name, file_stamps, read_lines, scan_booking_file, scan_gzip_logs
from lodgeflow.sources.scratch import scratch_dir, stored

RUN = "run"
#: The column of a stored row that names its file.
FILE = "source_file"
#: Files received, with what tells whether one has changed and the run that stored it.
FILES = "name string, bytes long, changed long, lines long, digest string, delivered int"
#: Compaction writes one file for each so many bytes.
FILE_BYTES = 64 * 2**20


class CommitLog:
    """Commit files ``<store>/commits/run-<n>.json``, written last and atomically by rename."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.folder = f"{store.rstrip('/')}/commits"

    def runs(self) -> dict[int, dict]:
        out = {}
        for name in fs.list_names(self.spark, self.folder):
            if name.startswith("run-") and name.endswith(".json"):
                out[int(name[4:-5])] = json.loads(fs.read_text_file(self.spark, f"{self.folder}/{name}"))
        return out

    def commit(self, run: int, manifest: dict) -> None:
        fs.make_dirs(self.spark, self.folder)
        tmp = f"{self.folder}/.run-{run}.json.tmp"
        fs.write_text_file(self.spark, tmp, json.dumps(manifest, sort_keys=True))
        target = f"{self.folder}/run-{run}.json"
        if fs.exists(self.spark, target) or not fs.rename(self.spark, tmp, target):
            raise RuntimeError(f"run {run} could not be committed: {target}")


class IncrementalLogTables:
    """The five output tables over the latest contents of all log and booking files received so far.

    Every stored row names the file that it comes from.  A file that is delivered again with
    other contents is stored as a whole by the new run, and readers leave out rows of files that a later
    run delivered.  So a run only ever adds folders, and its commit file makes all of them
    count at once.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")
        self.commits = CommitLog(spark, store)
        self._written: list[str] = []

    def _path(self, part: str, run: int) -> str:
        return f"{self.store}/{part}/{RUN}={run}"

    def _write(self, rows: DataFrame, part: str, run: int) -> None:
        path = self._path(part, run)
        rows.write.mode("overwrite").parquet(path)
        self._written.append(path)

    def _current_runs(self) -> dict[int, dict]:
        """The committed runs whose parts are read, with their manifests."""
        runs = self.commits.runs()
        merged = {r for manifest in runs.values() for r in manifest["replaces"]}
        return {r: manifest for r, manifest in runs.items() if r not in merged}

    def run(self, log_folder: str, booking_folder: str, log_suffix: str = ".gz",
            booking_suffix: str = ".json") -> int | None:
        """Process the files of both folders that are new or have other contents than before.

        A file is known by its name, whatever folder it comes in.  Returns the
        committed run number, or None when there was nothing to process.
        """
        current = self._current_runs()
        known = self._read("files", current)
        logs, new_logs = self._changed_files(log_folder, log_suffix, known)
        blobs, new_blobs = self._changed_files(booking_folder, booking_suffix, known)
        if not new_logs and not new_blobs:
            return None
        run = max(current, default=0) + 1
        spark = self.spark
        if new_logs:
            scratch = scratch_dir(spark, "parsed-log")
            try:
                parse_log(scan_gzip_logs(spark, new_logs)).write.parquet(scratch)
                for part, rows in _log_parts(spark.read.parquet(scratch)).items():
                    self._write(rows, part, run)
            finally:
                fs.remove_own_folder(spark, scratch)
        if new_blobs:
            self._write(_file_records(scan_booking_file(spark, new_blobs)), "records", run)
        files = logs.unionByName(blobs)
        self._write(files.withColumn("delivered", F.lit(run)), "files", run)
        corrects = not known.join(files, "name", "left_semi").isEmpty()
        self.commits.commit(run, {
            "run": run, "logs": bool(new_logs), "bookings": bool(new_blobs), "corrects": corrects, "replaces": [],
        })
        return run

    def _changed_files(self, folder: str, suffix: str, known: DataFrame) -> tuple[DataFrame, list[str]]:
        """The new and changed files of ``folder``, as rows of the files table and as paths.

        Files with the size and time of an earlier delivery are not opened.  Others are
        compared by the number of their lines and a sum over the lines' hashes.
        """
        spark, folder = self.spark, folder.rstrip("/")
        stamps = file_stamps(spark, folder, suffix)
        opened = stored(stamps.join(known, ["name", "bytes", "changed"], "left_anti"), "arrived-files")
        paths = [f"{folder}/{row.name}" for row in opened.collect()]
        if not paths:
            return known.drop("delivered").limit(0), []
        lines = read_lines(spark, paths).select(file_name().alias("name"), "value")
        prints = lines.groupBy("name").agg(
            F.count("*").alias("lines"), F.sum(F.xxhash64("value").cast("decimal(38,0)")).cast("string").alias("digest")
        )
        found = opened.join(prints, "name", "left").select(
            *stamps.columns, F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("digest", F.lit("0")).alias("digest")
        )
        latest = Window.partitionBy("name").orderBy(F.desc("delivered"))
        last = known.withColumn("age", F.row_number().over(latest)).where("age = 1").select("name", "lines", "digest")
        changed = stored(found.join(last, ["name", "lines", "digest"], "left_anti").select(*found.columns), "changed-files")
        return changed, sorted(f"{folder}/{row.name}" for row in changed.select("name").collect())

    def _read(self, part: str, runs: dict[int, dict]) -> DataFrame:
        """The rows of ``part`` that ``runs`` stored and no later run of them replaced."""
        kind = "bookings" if part == "records" else "logs"
        numbers = sorted(r for r, manifest in runs.items() if part == "files" or manifest[kind])
        schema = self._schemas[part]
        if not numbers:
            return self.spark.createDataFrame([], schema)
        paths = [self._path(part, r) for r in numbers]
        if part == "files" or not any(manifest["corrects"] for manifest in runs.values()):
            return self.spark.read.schema(schema).parquet(*paths)
        files = self._read("files", runs)
        again = files.groupBy(F.col("name").alias(FILE)).agg(F.max("delivered").alias("last"), F.count("*").alias("times"))
        again = again.where("times > 1").select(FILE, "last")
        with_run = StructType([*schema.fields, StructField(RUN, IntegerType())])
        rows = self.spark.read.schema(with_run).option("basePath", f"{self.store}/{part}").parquet(*paths)
        rows = rows.join(again, FILE, "left").where(F.col("last").isNull() | (F.col(RUN) >= F.col("last")))
        return rows.select(*schema.names)

    @cached_property
    def _schemas(self) -> dict[str, StructType]:
        nothing = parse_log(self.spark.createDataFrame([], "log_file string, line_no bigint, line string"))
        no_blobs = self.spark.createDataFrame([], "blob_file string, line_no bigint, line string")
        return {part: rows.schema for part, rows in _log_parts(nothing).items()} | {
            "records": _file_records(no_blobs).schema, "files": StructType.fromDDL(FILES),
        }

    def tables(self) -> dict[str, DataFrame]:
        """The five tables by name, over the latest contents of all files."""
        runs = self._current_runs()
        parts = {part: self._read(part, runs) for part in self._schemas if part != "files"}
        out = settled_tables({part: parts[part].drop(FILE) for part in PARTS})
        out[RESERVATIONS] = B.reservations_table(parts["events"].drop(FILE).distinct(), parts["records"])
        return out

    def read(self) -> DataFrame:
        """The five tables as (table, line)."""
        return rendered_tables(self.tables())

    def compact(self) -> int | None:
        """Merge the parts of all runs into few files; None when there is only one run.

        The merged parts are a run of their own, whose commit file names the runs that it
        replaces.  Until that file exists readers see the old parts, afterwards the new ones.
        Replaced parts that this object wrote itself are removed; ``unused_folders`` lists the rest.
        """
        runs = self._current_runs()
        if len(runs) < 2:
            return None
        run = max(runs) + 1
        for part in self._schemas:
            rows = self._read(part, runs)
            if part == "files":
                latest = Window.partitionBy("name").orderBy(F.desc("delivered"))
                rows = rows.withColumn("age", F.row_number().over(latest)).where("age = 1").drop("age")
            size = sum(fs.folder_bytes(self.spark, self._path(part, r)) for r in runs)
            self._write(rows.repartition(1 + size // FILE_BYTES), part, run)
        self.commits.commit(run, {
            "run": run, "logs": True, "bookings": True, "corrects": False, "replaces": sorted(self.commits.runs()),
        })
        for path in set(self.unused_folders()) & set(self._written):
            fs.remove_own_folder(self.spark, path)
        return run

    def unused_folders(self) -> list[str]:
        """Folders of parts that a compaction replaced, once nothing reads them any more free to be deleted."""
        current = self._current_runs()
        replaced = [r for r in self.commits.runs() if r not in current]
        paths = [self._path(part, r) for part in self._schemas for r in replaced]
        return [path for path in paths if fs.exists(self.spark, path)]


def _log_parts(parsed: DataFrame) -> dict[str, DataFrame]:
    named = parsed.withColumn(FILE, F.col("log_file"))
    return {**table_parts(named, (FILE,)), "events": B.booking_events(named, (FILE,))}


def _file_records(blobs: DataFrame) -> DataFrame:
    return B.booking_records(blobs, ("blob_file",)).withColumnRenamed("blob_file", FILE)


# Day partitions ----------------------------------------------------------------------------

LOG_DATE = "log_date"


def log_date(log_file: str = "log_file"):
    day = F.regexp_extract(F.col(log_file), r"-([0-9]{8})-[0-9]{2}\.log\.gz$", 1)
    return F.to_date(day, "yyyyMMdd")


def day_tables(log: DataFrame) -> DataFrame:
    """The four availability tables computed within each log day, as (log_date, table, line).

    The parsed lines are written first, so that the tables don't parse the log once each.
    """
    parsed = stored(parse_log(log).withColumn(LOG_DATE, log_date()), "parsed-log")
    scope = (LOG_DATE,)
    parts = []
    for name, df in A.availability_tables(parsed, dedupe=True, scope=scope).items():
        cols = [c for c in df.columns if c != LOG_DATE]
        parts.append(df.select(LOG_DATE, F.lit(name).alias("table"), delimited_line(cols)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_day_partitions(log: DataFrame, target: str, days: list[str] | None = None) -> None:
    """Write day partitions of ``target``; only the days present in the input are replaced.

    ``days`` (``yyyy-MM-dd``) limits the run to those days' log files and replaces
    all of them: a day left without rows keeps one row without a table, which
    readers leave out.
    """
    rows = day_tables(log if days is None else log.where(log_date().cast("string").isin(*days)))
    if days is not None:
        emptied = log.sparkSession.createDataFrame([(day, None, None) for day in days], "day string, table string, line string")
        rows = rows.unionByName(emptied.select(F.to_date("day").alias(LOG_DATE), "table", "line"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOG_DATE)
        .parquet(target)
    )


def read_day_partitions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).where("table is not null").select(
        F.col(LOG_DATE).cast("date").alias(LOG_DATE), "table", "line"
    )


def daily_log_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Day partitions of a warehouse folder's log, written to a scratch folder and read back."""
    target = scratch_dir(spark, "day-partitions")
    write_day_partitions(tables.log_lines(spark, folder), target)
    return read_day_partitions(spark, target)


# Booking status ----------------------------------------------------------------------------

class BookingStatusStore:
    """A status table keyed by confirmation number, upserted from batches of booking lines.

    The store keeps the positions applied by each committed batch; a batch's new
    lines are those whose position no committed batch applied.  Each batch
    writes the merged per-confirmation counts as a new version.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")
        self.commits = CommitLog(spark, store)

    def _path(self, part: str, run: int) -> str:
        return f"{self.store}/{part}/{RUN}={run}"

    def apply(self, blobs: DataFrame) -> int | None:
        committed = sorted(self.commits.runs())
        batch = blobs.select(*B.BLOB_POSITION, "line").dropDuplicates(B.BLOB_POSITION)
        if committed:
            applied = self.spark.read.parquet(*[self._path("applied", r) for r in committed])
            batch = batch.join(applied, B.BLOB_POSITION, "left_anti")
        run = committed[-1] + 1 if committed else 1
        batch.select(*B.BLOB_POSITION).write.mode("overwrite").parquet(self._path("applied", run))
        new_positions = self.spark.read.parquet(self._path("applied", run))
        if new_positions.isEmpty():
            return None
        new_counts = B.booking_status(
            B.booking_records(blobs.join(new_positions, B.BLOB_POSITION, "left_semi"))
        ).select("confirmation_number", "sells", "cancels", "records")
        if committed:
            old = self.spark.read.parquet(self._path("status", committed[-1])).select(
                "confirmation_number", "sells", "cancels", "records"
            )
            new_counts = old.unionByName(new_counts).groupBy("confirmation_number").agg(
                F.sum("sells").alias("sells"), F.sum("cancels").alias("cancels"),
                F.sum("records").alias("records"),
            )
        status = F.when(F.col("cancels") > 0, "cancelled").when(F.col("sells") > 0, "sold").otherwise("other")
        new_counts.select(
            "confirmation_number",
            F.col("sells").cast("bigint"),
            F.col("cancels").cast("bigint"),
            F.col("records").cast("bigint"),
            status.alias("status"),
        ).write.mode("overwrite").parquet(self._path("status", run))
        self.commits.commit(run, {"run": run})
        return run

    def read(self) -> DataFrame:
        runs = self.commits.runs()
        if not runs:
            return self.spark.createDataFrame(
                [], "confirmation_number string, sells bigint, cancels bigint, records bigint, status string"
            )
        return self.spark.read.parquet(self._path("status", max(runs)))
