"""Physical plans stay on built-in expressions and read only what they need."""

import os

import pytest

from lodgeflow.functions.fields import PROPERTY_FIELDS, ROOM_FIELDS
from lodgeflow.operators.parse import parse_log
from lodgeflow.plans import audits, availability, bookings, reports, steps

JOBS = [
    availability.single_avail_requests,
    availability.single_avail_responses,
    availability.multi_avail_responses,
    bookings.reservations,
    reports.look_to_book_by_chain,
    reports.searches_before_booking,
    reports.approx_heavy_properties,
    audits.duplicate_line_audit,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_or_cartesian_product(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_relevance_filter_and_pruning_reach_the_scan(spark, data_dir):
    df = availability.single_avail_requests(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(line), Or(StringContains(line,HBTLCR)" in text
    assert "ReadSchema: struct<log_file:string,line_no:bigint,line:string>" in text
    events = bookings.booking_events(spark, os.path.join(data_dir, "sf0.001"))
    assert "ReadSchema: struct<line:string>" in plan_text(events)


@pytest.mark.parametrize("job", [
    availability.parsed_log_lines, availability.single_avail_requests, availability.multi_avail_requests,
], ids=lambda j: j.__name__)
def test_copies_of_lines_are_dropped_by_hashing(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "HashAggregate" in text and "SortAggregate" not in text


@pytest.mark.parametrize("job", [
    steps.filter_relevant, steps.filter_single_requests, steps.filter_sellable_responses,
    steps.filter_complete_responses, steps.unescape_blob_quotes,
], ids=lambda j: j.__name__)
def test_line_filters_leave_text_in_its_task(spark, data_dir, job):
    assert "Exchange hashpartitioning" not in plan_text(job(spark, os.path.join(data_dir, "sf0.001")))


def test_each_field_of_a_fragment_is_searched_once(spark):
    log = spark.createDataFrame([], "log_file string, line_no bigint, line string")
    plan = parse_log(log).select("rooms", "hotels")._jdf.queryExecution().optimizedPlan().toString()
    for field in (*ROOM_FIELDS, *PROPERTY_FIELDS):
        assert plan.count(f"{field.pattern}, 0)") == 1, field.name
