"""Invariants that hold for any log: partitions of the line kinds, doubling, layout."""

import os
from collections import Counter

from pyspark.sql import functions as F

from lodgeflow.operators import availability as A
from lodgeflow.operators import bookings as B
from lodgeflow.operators.parse import parse_log
from lodgeflow.operators.routing import POSITION
from lodgeflow.sources import tables
from lodgeflow.sources.files import render_delimited


def rows(df):
    return Counter(r.line for r in render_delimited(df).collect())


def five(log, blobs):
    parsed = parse_log(log)
    out = A.availability_tables(parsed)
    out["df_reserv"] = B.reservations_table(B.booking_events(parsed), B.booking_records(blobs))
    return {k: rows(v) for k, v in out.items()}


def test_request_and_response_classes_partition_the_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    parsed = parse_log(tables.log_lines(spark, folder))
    requests = parsed.where("is_request").select(*POSITION).distinct().count()
    classified = A.classified_requests(parsed)
    assert classified.where("is_single").count() + classified.where("not is_single").count() == requests
    classes = A.response_classes(parsed)
    responses = parsed.where("is_response").select(*POSITION).distinct().count()
    assert classes.count() == responses
    assert classes.where("is_single").count() + classes.where("not is_single").count() == responses


def test_relogging_every_line_doubles_requests_only(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    log = tables.log_lines(spark, folder)
    blobs = tables.booking_blobs(spark, folder)
    again = log.withColumn("log_file", F.concat(F.col("log_file"), F.lit(".again")))
    once, twice = five(log, blobs), five(log.unionByName(again), blobs)
    for name in ("singleAvailRQ", "multiAvailRQ"):
        assert twice[name] == once[name] + once[name]
    for name in ("singleAvailRS", "multiSingleRS", "df_reserv"):
        assert twice[name] == once[name]


def test_layout_does_not_change_results(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    log = tables.log_lines(spark, folder)
    blobs = tables.booking_blobs(spark, folder)
    shuffled = log.repartition(7, F.xxhash64("line")).sortWithinPartitions(F.desc("line_no"))
    assert five(log, blobs) == five(shuffled, blobs.repartition(3))



def test_one_pass_offer_rows_equal_both_response_tables(spark, data_dir):
    for folder in (os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")):
        parsed = parse_log(tables.log_lines(spark, folder))
        keys = A.single_request_keys(parsed)
        single = A.single_avail_responses_table(parsed, keys)
        multi = A.multi_avail_responses_table(parsed, keys)
        multi = multi.select(*[
            F.col(c) if c in multi.columns else F.lit(None).cast("string").alias(c)
            for c in single.columns
        ])
        both = Counter(tuple(r) for r in single.unionByName(multi).collect())
        assert both
        assert Counter(tuple(r) for r in A.response_offer_rows(parsed).collect()) == both
