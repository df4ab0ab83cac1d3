import os
import tempfile
from collections import Counter

import pytest

from lodgeflow.plans import audits
from lodgeflow.plans.incremental import BookingStatusStore, IncrementalLogTables, read_day_partitions, write_day_partitions
from lodgeflow.plans.log_tables import compare_log_tables, read_log_tables, run_log_tables
from lodgeflow.operators import bookings as B
from lodgeflow.sources import fs
from lodgeflow.sources.files import file_stamps
from lodgeflow.sources.scratch import checkpoint_root

from files import write_gzip_log, write_text
from golden import BLOB_LINES, EXPECTED, LOG_LINES, blob_frame, log_frame


def expected_lines():
    return Counter((t, line) for t, lines in EXPECTED.items() for line in lines)


def test_batch_run_writes_five_tables_from_gzip_files(spark):
    root = tempfile.mkdtemp(prefix="run-")
    logs = os.path.join(root, "logs")
    write_gzip_log(logs, "fe-n1-20240105-10.log.gz", LOG_LINES[:9])
    write_gzip_log(logs, "fe-n1-20240105-11.log.gz", LOG_LINES[9:])
    write_text(logs, "notes.txt", LOG_LINES)
    blobs = write_text(os.path.join(root, "blobs"), "blob-20240105-s0.json", BLOB_LINES)
    out = os.path.join(root, "out")
    run_log_tables(spark, logs + "/", out, blobs, single_file=True)
    assert Counter((r.table, r.line) for r in read_log_tables(spark, out).collect()) == expected_lines()
    for table in EXPECTED:
        parts = [f for f in os.listdir(os.path.join(out, table)) if f.startswith("part-")]
        assert len(parts) == 1
    with pytest.raises(FileExistsError):
        run_log_tables(spark, logs, out, blobs)


def test_incremental_runs_equal_one_run(spark):
    root = tempfile.mkdtemp(prefix="incr-")
    logs, blobs = os.path.join(root, "logs"), os.path.join(root, "blobs")
    store = IncrementalLogTables(spark, os.path.join(root, "store"))
    # The single-hotel requests arrive after their responses.
    write_gzip_log(logs, "fe-n1-20240105-11.log.gz", LOG_LINES[5:])
    write_text(blobs, "blob-1.json", BLOB_LINES[:3])
    assert store.run(logs, blobs) == 1
    assert store.run(logs, blobs) is None
    write_gzip_log(logs, "fe-n1-20240105-10.log.gz", LOG_LINES[:5])
    write_text(blobs, "blob-2.json", BLOB_LINES[3:])
    assert store.run(logs, blobs) == 2
    # The second run holds requests only, so it stores no offers again.
    assert spark.read.parquet(os.path.join(root, "store", "rooms", "run=2")).count() == 0
    assert Counter((r.table, r.line) for r in store.read().collect()) == expected_lines()


def stored_lines(store):
    return Counter((r.table, r.line) for r in store.read().collect())


def fresh_lines(spark, root, logs, blobs):
    """The tables over files with these lines, from one run of a new store."""
    folder = tempfile.mkdtemp(prefix="fresh-", dir=root)
    for name, lines in logs.items():
        write_gzip_log(f"{folder}/logs", name, lines)
    for name, lines in blobs.items():
        write_text(f"{folder}/blobs", name, lines)
    store = IncrementalLogTables(spark, f"{folder}/store")
    store.run(f"{folder}/logs", f"{folder}/blobs")
    return stored_lines(store)


def test_corrected_files_take_back_what_they_added(spark):
    root = tempfile.mkdtemp(prefix="corrected-")
    store = IncrementalLogTables(spark, f"{root}/store")
    logs = {"a.log.gz": LOG_LINES[:9], "b.log.gz": LOG_LINES[5:], "c.log.gz": LOG_LINES[:2]}
    blobs = {"one.json": BLOB_LINES[:4], "two.json": BLOB_LINES[4:]}

    def deliver(number, changed_logs, changed_blobs):
        logs.update(changed_logs)
        blobs.update(changed_blobs)
        for name, lines in changed_logs.items():
            write_gzip_log(f"{root}/logs-{number}", name, lines)
        for name, lines in changed_blobs.items():
            write_text(f"{root}/blobs-{number}", name, lines)
        return store.run(f"{root}/logs-{number}", f"{root}/blobs-{number}")

    assert deliver(1, dict(logs), dict(blobs)) == 1
    # The single-hotel requests of one file go, those of another stay; a booking file shrinks.
    assert deliver(2, {"a.log.gz": LOG_LINES[3:9]}, {"one.json": BLOB_LINES[2:4]}) == 2
    assert stored_lines(store) == fresh_lines(spark, root, logs, blobs)
    assert deliver(3, {"a.log.gz": LOG_LINES[3:9]}, {}) is None
    assert store.compact() == 3
    # An empty file takes back everything; another returns to what it was at first.
    assert deliver(4, {"b.log.gz": []}, {"one.json": BLOB_LINES[:4]}) == 4
    expected = fresh_lines(spark, root, logs, blobs)
    assert stored_lines(store) == expected
    assert store.compact() == 5
    assert stored_lines(store) == expected


def test_compaction_keeps_contents_and_opens_few_files(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    store = IncrementalLogTables(spark, f"{root}/store")
    for k in range(5):
        write_gzip_log(f"{root}/logs", f"{k}.log.gz", LOG_LINES[4 * k : 4 * k + 4])
        write_text(f"{root}/blobs", f"{k}.json", BLOB_LINES[2 * k : 2 * k + 2])
        store.run(f"{root}/logs", f"{root}/blobs")
    assert stored_lines(store) == expected_lines()

    class Stopped(Exception):
        pass

    def stop(*args):
        raise Stopped

    # A compaction that stops before its commit leaves the tables as they were.
    commit, store.commits.commit = store.commits.commit, stop
    with pytest.raises(Stopped):
        store.compact()
    store.commits.commit = commit
    assert stored_lines(store) == expected_lines()
    assert store.compact() == 6
    assert stored_lines(store) == expected_lines()
    assert all(len(table.inputFiles()) <= 10 for table in store.tables().values())
    assert store.unused_folders() == []
    # Another object did not write the parts, so it removes none of them.
    write_gzip_log(f"{root}/logs", "5.log.gz", LOG_LINES[:2])
    other = IncrementalLogTables(spark, f"{root}/store")
    assert other.run(f"{root}/logs", f"{root}/blobs") == 7
    before = stored_lines(other)
    assert other.compact() == 8
    assert stored_lines(store) == before
    assert other.unused_folders()


def test_runs_look_up_files_in_tasks(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="listing-")
    for k in range(40):
        write_gzip_log(f"{root}/logs", f"{k}.log.gz", LOG_LINES[k % 5 : k % 5 + 2])
    write_text(f"{root}/blobs", "one.json", BLOB_LINES)
    write_text(f"{root}/blobs", "other.txt", BLOB_LINES)
    stamps = {tuple(row) for row in file_stamps(spark, f"{root}/blobs", ".json").collect()}
    assert stamps == {stamp for stamp in fs.list_files(spark, f"{root}/blobs") if stamp[0] == "one.json"}
    assert file_stamps(spark, f"{root}/none", ".json").count() == 0

    def refuse(*args):
        raise AssertionError("the driver looks up every file")

    monkeypatch.setattr(fs, "list_files", refuse)
    store = IncrementalLogTables(spark, f"{root}/store")
    assert store.run(f"{root}/logs", f"{root}/blobs") == 1
    assert store.run(f"{root}/logs", f"{root}/blobs") is None
    monkeypatch.undo()
    # An empty file is found as well.
    write_text(f"{root}/blobs", "empty.json", [])
    assert ("empty.json", 0) in {tuple(row)[:2] for row in file_stamps(spark, f"{root}/blobs", ".json").collect()}


def test_day_partitions_rewrite_one_day(spark):
    root = tempfile.mkdtemp(prefix="days-")
    day1 = log_frame(spark, LOG_LINES, "fe-n1-20240105-10.log.gz")
    day2 = log_frame(spark, LOG_LINES[:5], "fe-n1-20240106-10.log.gz")
    target = os.path.join(root, "days")
    write_day_partitions(day1.unionByName(day2), target)
    before = Counter((str(r.log_date), r.table, r.line) for r in read_day_partitions(spark, target).collect())
    assert sum(n for (d, _, _), n in before.items() if d == "2024-01-06") == 5
    write_day_partitions(day2.limit(1), target, days=["2024-01-06"])
    after = Counter((str(r.log_date), r.table, r.line) for r in read_day_partitions(spark, target).collect())
    assert {k: v for k, v in after.items() if k[0] == "2024-01-05"} == {
        k: v for k, v in before.items() if k[0] == "2024-01-05"
    }
    assert sum(n for (d, _, _), n in after.items() if d == "2024-01-06") == 1
    write_day_partitions(day2.limit(0), target, days=["2024-01-06"])
    emptied = Counter((str(r.log_date), r.table, r.line) for r in read_day_partitions(spark, target).collect())
    assert emptied == {k: v for k, v in before.items() if k[0] == "2024-01-05"}


def test_files_sent_again_from_another_folder_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="again-")
    store = IncrementalLogTables(spark, os.path.join(root, "store"))
    for number, folder in enumerate(("first", "second")):
        logs, blobs = os.path.join(root, folder, "logs"), os.path.join(root, folder, "blobs")
        write_gzip_log(logs, "fe-n1-20240105-10.log.gz", LOG_LINES)
        write_text(blobs, "blob-1.json", BLOB_LINES)
        assert store.run(logs, blobs) == (1 if number == 0 else None)
    with pytest.raises(RuntimeError):
        store.commits.commit(1, {})


# Booking-file lines made up to be good or broken JSON.
@pytest.mark.parametrize("line, records", [
    ('{"chain_code": "AA"}', 1), (' [{"chain_code": "AA"}, {"chain_code": "BB"}] ', 2), ('{"chain_code": "AA"} trailing', None),
    ('{"chain_code": "AA"}{"chain_code": "BB"}', None), ('{"chain_code": "AA"},{"chain_code": "BB"}', None),
    ("{'chain_code': 'AA'}", None), ('[{"chain_code": "AA"}], [{"chain_code": "BB"}]', None), ("", None), ("[]", 0),
    ("null", None), ("[null]", None), ('[{"chain_code": "AA"}, null]', None), ("5", None), ('\t[{"chain_code": "AA"}]', 1),
    ('{"chain_code": 007}', None),
])
def test_only_whole_json_documents_are_read(spark, line, records):
    blobs = spark.createDataFrame([("b", 1, line)], "blob_file string, line_no bigint, line string")
    assert B.booking_records(blobs).count() == (records or 0)
    assert B.blob_quarantine(blobs).count() == (records is None)


def test_numbers_in_booking_lines_keep_their_digits(spark):
    lines = [
        '{"chain_code": 1.10, "property_city": -1e5, "property_code": 12345678901234567890}',
        '{"chain_code": "no 1.0, \\" 2.0", "property_city": "%s", "property_code": 3.10}' % ("5\\n" * 50000),
    ]
    read = {tuple(row)[0]: tuple(row)[2:4] for row in B.booking_records(blob_frame(spark, lines)).collect()}
    assert read == {"1.10": ("-1e5", "12345678901234567890"), 'no 1.0, " 2.0': ("5\n" * 50000, "3.10")}


def test_events_without_a_confirmation_number_give_no_reservation(spark):
    miss = "NoConfirmationNumberFound"
    events = spark.createDataFrame([tuple(miss if c == "confirmation_number" else "x" for c in B.EVENT_COLUMNS)], B.EVENT_COLUMNS)
    value = {"confirmation_number": miss, "transaction_type": B.SELL}
    records = spark.createDataFrame([tuple(value.get(c, "y") for c in B.RECORD_COLUMNS)], B.RECORD_COLUMNS)
    assert B.reservations_table(events, records).count() == 0
    assert B.chain_mismatches(events, records).count() == 0


def test_booking_status_ignores_repeated_batches(spark):
    root = tempfile.mkdtemp(prefix="status-")
    store = BookingStatusStore(spark, os.path.join(root, "store"))
    blobs = blob_frame(spark)
    store.apply(blobs.where("line_no <= 3"))
    store.apply(blobs.where("line_no <= 3"))
    store.apply(blobs)
    got = {r.confirmation_number: tuple(r)[1:] for r in store.read().collect()}
    once = {r.confirmation_number: tuple(r)[1:] for r in B.booking_status(B.booking_records(blobs)).collect()}
    assert got == once
    assert got["12345678"] == (2, 1, 3, "cancelled")


def test_quarantine_keeps_the_rows_of_every_run(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = [audits.log_line_validation(spark, folder).count() for _ in range(2)]
    runs = spark.read.parquet(f"{checkpoint_root(spark)}/quarantine/log_line_problems").groupBy("run").count().collect()
    assert rows[0] == rows[1] > 0
    assert [r["count"] for r in runs].count(rows[0]) >= 2


def test_compared_folders(spark, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    write_text(f"{old}/singleAvailRQ", "part-0", ["a,b", "a,b", "A,b", " x ", ""])
    write_text(f"{new}/singleAvailRQ", "part-7", ["", "a,b"])
    write_text(f"{new}/singleAvailRQ", "part-8", ["A,b", "x"])
    write_text(f"{new}/df_reserv", "part-0", ["r", "r"])
    expected = {("singleAvailRQ", "a,b", 2, 1), ("singleAvailRQ", " x ", 1, 0), ("singleAvailRQ", "x", 0, 1), ("df_reserv", "r", 0, 2)}
    assert set(map(tuple, compare_log_tables(spark, old, new).collect())) == expected
    assert {(t, v, m, n) for t, v, n, m in expected} == set(map(tuple, compare_log_tables(spark, new, old).collect()))
    assert compare_log_tables(spark, old, old + "/").count() == 0
    with pytest.raises(FileNotFoundError):
        compare_log_tables(spark, f"{old}/none", f"{new}/none")
