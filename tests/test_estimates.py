"""Approximate and sampled jobs checked against exact answers computed by brute force."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators.routing import POSITION
from lodgeflow.plans import availability, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_sessions_within_ten_percent(spark, folder):
    parsed = availability.parsed(spark, folder).where("is_request")
    exact = defaultdict(set)
    for r in parsed.select("office_id", "dcx_id").collect():
        if r.dcx_id not in ("noDCXid", "not0_1_3"):
            exact[r.office_id].add(r.dcx_id)
    got = {r.office_id: r.est_sessions for r in reports.approx_sessions_by_office(spark, folder).collect()}
    assert set(got) == set(exact)
    for office, ids in exact.items():
        assert abs(got[office] - len(ids)) <= 0.1 * len(ids)


def test_approx_properties_within_ten_percent(spark, folder):
    s = availability.single_avail_responses(spark, folder).select("office_id", "property_id")
    m = availability.multi_avail_responses(spark, folder).select("office_id", "property_id")
    exact = defaultdict(set)
    for r in s.unionByName(m).collect():
        if r.property_id != "noPropertyIdFound":
            exact[r.office_id].add(r.property_id)
    got = {r.office_id: r.est_properties for r in reports.approx_properties_by_office(spark, folder).collect()}
    assert set(got) == set(exact)
    for office, ids in exact.items():
        assert abs(got[office] - len(ids)) <= 0.1 * len(ids)


def test_heavy_properties_cover_every_heavy_hotel(spark, folder):
    rows = [r.property_id for r in availability.multi_avail_responses(spark, folder).collect()
            if r.property_id != "noPropertyIdFound"]
    counts, total = Counter(rows), len(rows)
    got = {r.property_id: r.est_share for r in reports.approx_heavy_properties(spark, folder).collect()}
    for prop, n in counts.items():
        if n / total >= 0.01:
            assert prop in got
    for prop, share in got.items():
        true = counts[prop] / total
        assert true >= 0.009
        assert abs(share - true) <= 0.1 * true


def test_room_quantiles_within_rank_tolerance(spark, folder):
    parsed = availability.parsed(spark, folder)
    keys = availability.single_request_keys(spark, folder)
    lines = (
        parsed.where("room_gate").select(*POSITION, "dcx_id", "seq_nb", "chain_code", F.size("rooms").alias("rooms"))
        .dropDuplicates(POSITION).join(keys, ["dcx_id", "seq_nb"], "left_semi").collect()
    )
    per_chain = defaultdict(list)
    for r in lines:
        per_chain[r.chain_code].append(r.rooms)
    got = {r.chain_code: r for r in reports.approx_room_quantiles_by_chain(spark, folder).collect()}
    assert set(got) == set(per_chain)
    for chain, values in per_chain.items():
        values.sort()
        n = len(values)
        row = got[chain]
        assert row.n == n and row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (chain, q)


def test_sample_is_reproducible_and_bounded(spark, folder):
    first = reports.sample_relevant_lines(spark, folder, seed=5)
    again = reports.sample_relevant_lines(spark, folder, seed=5)
    keys = [(r.log_file, r.line_no) for r in first.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(keys) == sorted((r.log_file, r.line_no) for r in again.collect())
    relevant = availability.routed_messages(spark, folder)
    n = relevant.count()
    assert first.join(relevant, POSITION, "left_anti").count() == 0
    assert abs(len(keys) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 5
    other = {(r.log_file, r.line_no) for r in reports.sample_relevant_lines(spark, folder, seed=6).collect()}
    assert other != set(keys) or not keys
