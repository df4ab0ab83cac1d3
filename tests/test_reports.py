"""Reports on made-up log lines, with expected rows worked out by hand."""

from lodgeflow.operators import analytics as AN
from lodgeflow.operators import audits as AU
from lodgeflow.operators import bookings as B
from lodgeflow.operators.audits import late_line_audit
from lodgeflow.operators.parse import parse_log

from golden import LOG_LINES, log_frame


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latency_runs_from_the_first_request_to_the_first_response(spark):
    assert rows(AN.request_response_latency(parse_log(log_frame(spark)))) == [
        ("D1", "1-1", "2024-01-05 10:00:00", "2024-01-05 10:00:01", 1),
        ("D2", "1-1", "2024-01-05 10:01:00", "2024-01-05 10:01:01", 1),
    ]


def test_searches_count_each_sequence_number_once_up_to_the_booking(spark):
    parsed = parse_log(log_frame(spark))
    responses = parsed.where("is_response").select("dcx_id", "seq_nb", "generate_time")
    assert rows(AN.searches_before_booking(B.booking_events(parsed), responses)) == [
        ("D1", "12345678", "2024-01-05 10:05:00", 2),
        ("D2", "ABCD12345", "2024-01-05 10:06:00", 1),
    ]


def test_lines_older_than_their_file_are_late(spark):
    # Two lines of the hour before the file's, and one without a time.
    log = log_frame(spark, [LOG_LINES[0], LOG_LINES[2], LOG_LINES[3]], "fe-n1-20240105-11.log.gz")
    assert rows(late_line_audit(log)) == [("fe-n1-20240105-11.log.gz", 3, 2, 2, 3600)]


def test_repeated_keys_count_positions_and_texts(spark):
    requests = spark.createDataFrame(
        [("f", 1, "D1", "1-1", "a"), ("f", 1, "D1", "1-1", "a"), ("f", 2, "D1", "1-1", "a"),
         ("f", 3, "D1", "1-1", "b"), ("f", 4, "D2", "1-1", "a")],
        "log_file string, line_no long, dcx_id string, seq_nb string, line_digest string",
    )
    assert rows(AN.repeated_request_keys(requests)) == [("D1", "1-1", 3, 2)]


def test_log_coverage_gaps_on_made_up_file_names(spark):
    names = [
        "fe-n1-20240228-22.log.gz", "fe-n1-20240229-01.log.gz", "fe-n1-20240229-01.log.gz", "fe-n2-20240228-23.log.gz",
        "fe-n3-20240230-01.log.gz", "fe-n3-20240229-24.log.gz", "notes.txt", None,
    ]
    names += [f"fe-n4-{day}.log.gz" for day in ("20240228-22", "20240228-23", "20240229-00", "20240229-01")]
    log = spark.createDataFrame([(name,) for name in names], "log_file string")
    assert {tuple(r) for r in AU.log_coverage_gaps(log).collect()} == {
        ("fe-n1", "2024-02-28 23:00:00", "2024-02-29 00:00:00", 2),
        ("fe-n2", "2024-02-28 22:00:00", "2024-02-28 22:00:00", 1),
        ("fe-n2", "2024-02-29 00:00:00", "2024-02-29 01:00:00", 2),
    }
    assert AU.log_coverage_gaps(log.where("log_file is null")).count() == 0


def test_night_demand_of_made_up_stays(spark):
    rows = [
        ("a", "1", "PAR", "2024-02-28", "2024-03-01"), ("a", "1", "PAR", "2024-02-28", "2024-03-01"),
        ("b", "1", "PAR", "2024-02-29", "2024-03-02"), ("c", "1", "PAR", "2024-03-05", "2024-03-06"),
        ("d", "1", "PAR", "2024-03-05", "2024-03-05"), ("e", "1", "ROM", "2024-02-30", "2024-03-05"),
    ]
    offers = spark.createDataFrame(rows, "dcx_id string, seq_nb string, city_code string, checkin_date string, checkout_date string")
    found = {(r.city_code, str(r.night), r.searches) for r in AN.stay_night_demand(offers).collect()}
    assert found == {("PAR", "2024-02-28", 1), ("PAR", "2024-02-29", 2), ("PAR", "2024-03-01", 1), ("PAR", "2024-03-05", 1)}
