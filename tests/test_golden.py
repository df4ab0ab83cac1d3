from collections import Counter

from lodgeflow.operators import availability as A
from lodgeflow.operators import bookings as B
from lodgeflow.operators.parse import parse_log
from lodgeflow.sources.files import render_delimited

from golden import EXPECTED, blob_frame, log_frame


def rendered(df):
    return Counter(r.line for r in render_delimited(df).collect())


def test_availability_tables_match_golden_rows(spark):
    parsed = parse_log(log_frame(spark))
    tables = A.availability_tables(parsed)
    for name, df in tables.items():
        assert rendered(df) == Counter(EXPECTED[name]), name


def test_reservations_match_golden_rows(spark):
    parsed = parse_log(log_frame(spark))
    events = B.booking_events(parsed)
    records = B.booking_records(blob_frame(spark))
    assert rendered(B.reservations_table(events, records)) == Counter(EXPECTED["df_reserv"])


def test_booking_events_collapse_resent_replies(spark):
    events = B.booking_events(parse_log(log_frame(spark))).collect()
    confirmations = Counter(r.confirmation_number for r in events)
    assert confirmations == {"12345678": 1, "ABCD12345": 1, "NoConfirmationNumberFound": 1}


def test_copies_of_a_position_count_once(spark):
    lines = log_frame(spark)
    doubled = lines.unionAll(lines)
    tables = A.availability_tables(parse_log(doubled))
    for name, df in tables.items():
        assert rendered(df) == Counter(EXPECTED[name]), name


def test_requests_and_responses_partition(spark):
    parsed = parse_log(log_frame(spark))
    classes = A.response_classes(parsed).collect()
    assert len(classes) == 8
    single = {(r.log_file, r.line_no) for r in classes if r.is_single}
    # Lines 6-10 answer the single request D1/1-1 or share the untagged key of line 4.
    assert {n for _, n in single} == {6, 7, 8, 9, 10}
