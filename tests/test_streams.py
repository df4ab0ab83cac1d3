"""Streaming jobs over made-up lines arriving in two parts, with a restart in between."""

import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lodgeflow.streaming import jobs as J

from golden import BLOB_LINES, EXPECTED, LOG_LINES, blob_frame, log_frame


def run_in_two_parts(spark, start, parts):
    """``parts`` maps a source folder to (first frame, second frame)."""
    for folder, (first, _) in parts.items():
        first.write.mode("append").parquet(folder)
    start().awaitTermination()
    for folder, (_, second) in parts.items():
        second.write.mode("append").parquet(folder)
    start().awaitTermination()


def folders(*names):
    root = tempfile.mkdtemp(prefix="stream-")
    return [os.path.join(root, n) for n in names]


def test_stream_reservations_match_batch(spark):
    logs_src, blobs_src, out, ck = folders("logs", "blobs", "out", "ck")
    logs = log_frame(spark)
    blobs = blob_frame(spark)
    # Records arrive before the booking replies; one reply is shipped twice.
    parts = {
        logs_src: (logs.where("line_no < 14"), logs.where("line_no >= 14").unionByName(logs.where("line_no = 14"))),
        blobs_src: (blobs, blobs.limit(0)),
    }
    run_in_two_parts(
        spark,
        lambda: J.start_reservations(J.log_stream(spark, logs_src), J.blob_stream(spark, blobs_src), out, ck),
        parts,
    )
    got = Counter(",".join("null" if v is None else v for v in r) for r in J.read_reservations(spark, out).collect())
    assert got == Counter(EXPECTED["df_reserv"])


def test_stream_log_tables_move_late_answered_responses(spark):
    src, store, ck = folders("src", "store", "ck")
    logs = log_frame(spark)
    # Responses first, then the requests that make some of them single-hotel.
    parts = {src: (logs.where("line_no > 5"), logs.where("line_no <= 5").unionByName(logs.where("line_no = 1")))}
    run_in_two_parts(spark, lambda: J.start_log_tables(spark, J.log_stream(spark, src), store, ck), parts)
    got = Counter((r.table, r.line) for r in J.read_log_tables(spark, store).collect())
    expected = Counter((t, line) for t, lines in EXPECTED.items() if t != "df_reserv" for line in lines)
    assert got == expected


def test_stream_booking_events_emit_each_event_once(spark):
    src, out, ck = folders("src", "out", "ck")
    logs = log_frame(spark)
    parts = {src: (logs.where("line_no = 14"), logs)}
    run_in_two_parts(spark, lambda: J.start_booking_events(J.log_stream(spark, src), out, ck), parts)
    assert J.read_booking_events(spark, out).count() == 3


def session_line(dcx, t, n):
    # Made-up booking reply lines of one conversation.
    return f"{t:%Y/%m/%d %H:%M:%S} [PFX: a:{dcx}:{n}-1] HBTLCR RCI+AA:1234567{n % 10}:2"


def brute_force_sessions(times_by_dcx):
    out = set()
    for dcx, times in times_by_dcx.items():
        times = sorted(times)
        start = prev = times[0]
        count = 0
        for t in times:
            if t - prev >= timedelta(minutes=30):
                out.add((dcx, start, prev, count))
                start, count = t, 0
            prev = t
            count += 1
        out.add((dcx, start, prev, count))
    return out


def test_stream_sessions_merge_when_a_late_line_bridges_them(spark):
    src, out, ck = folders("src", "out", "ck")
    t0 = datetime(2024, 1, 5, 10, 0, 0)
    # D2 has a gap of exactly thirty minutes, which splits.
    offsets = {"D1": [0, 10, 25, 79, 95], "D2": [0, 0, 29, 59]}
    late = {"D1": [50]}  # 25 -> 50 -> 79 joins the two D1 sessions.
    first, second, times = [], [], {}
    n = 0
    for dcx, mins in offsets.items():
        for m in mins:
            n += 1
            first.append(session_line(dcx, t0 + timedelta(minutes=m), n))
            times.setdefault(dcx, []).append(t0 + timedelta(minutes=m))
    for dcx, mins in late.items():
        for m in mins:
            n += 1
            second.append(session_line(dcx, t0 + timedelta(minutes=m), n))
            times[dcx].append(t0 + timedelta(minutes=m))
    lines = first + second
    frame = log_frame(spark, lines)
    parts = {src: (frame.where(F.col("line_no") <= len(first)), frame.where(F.col("line_no") > len(first)))}
    run_in_two_parts(spark, lambda: J.start_sessions(J.log_stream(spark, src), out, ck), parts)
    got = {(r.dcx_id, r.session_start, r.session_end, r.lines) for r in J.read_sessions(spark, out).collect()}
    assert got == brute_force_sessions(times)
    assert len([s for s in got if s[0] == "D1"]) == 1
    assert len([s for s in got if s[0] == "D2"]) == 2


def test_stream_request_counts_count_late_lines(spark):
    src, out, ck = folders("src", "out", "ck")
    logs = log_frame(spark)
    parts = {src: (logs.where("line_no = 3"), logs)}
    run_in_two_parts(spark, lambda: J.start_request_counts(J.log_stream(spark, src), out, ck), parts)
    got = {(r.office_id, str(r.window_start), r.requests) for r in J.read_request_counts(spark, out).collect()}
    # Lines 1, 2, 3 and 5 fall in 10:00; line 16 (a booking reply with the request marker) in 10:05.
    assert got == {("OFF1", "2024-01-05 10:00:00", 4), ("OFF1", "2024-01-05 10:05:00", 1)}
