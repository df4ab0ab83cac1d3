"""Shopping jobs on hand-written log lines and made-up conversations."""

import os
import random
from itertools import permutations
from math import log
from statistics import median

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lodgeflow.operators import availability as A
from lodgeflow.operators import likelihood as L
from lodgeflow.operators import repairs as R
from lodgeflow.operators import shopping as S
from lodgeflow.operators.parse import parse_log
from lodgeflow.plans import shopping
from lodgeflow.sources.scratch import scratch_dir

from golden import MACROS, log_frame

RQ, RS, SPAN = MACROS["RQ"], MACROS["RS"], MACROS["SPAN"]


def at(second, session, seq, text):
    return f"2024/01/05 10:00:{second:02d} [PFX: a:{session}:{seq}] {text}"


def listed(*hotels):
    stays = "".join(f'<HotelStay><Info HotelCode="{h}"/></HotelStay>' for h in hotels[:-1])
    # The text behind the last closed stay would be one more fragment.
    return f'{RS}{SPAN}<HotelStays>{stays}<HotelStay><Info HotelCode="{hotels[-1]}"/></HotelStay></HotelStays>'


def asked(hotel):
    return f'{RQ}<HotelRef HotelCode="{hotel}"/>'


def report(spark, job, lines):
    parsed = parse_log(log_frame(spark, lines))
    return [tuple(row) for row in job(parsed, A.single_request_keys(parsed)).collect()]


def test_competitors_are_ranked_by_shared_lists_then_code(spark):
    lists = [("A1", "B1", "A1"), ("A1", "B1"), ("A1", "C1"), ("A1", "D1", ""), ("E1",)]
    lines = [at(k, "D1", f"{k}-1", listed(*hotels)) for k, hotels in enumerate(lists)]
    found = report(spark, S.competing_hotels, lines)
    assert sorted(found) == [
        ("A1", 1, "B1", 2), ("A1", 2, "C1", 1), ("A1", 3, "D1", 1), ("B1", 1, "A1", 2), ("C1", 1, "A1", 1), ("D1", 1, "A1", 1),
    ]


def test_only_later_requests_of_the_same_conversation_follow_a_list(spark):
    lines = [
        at(1, "D1", "1-1", asked("A1")), at(5, "D1", "2-1", listed("A1", "B1")), at(5, "D1", "3-1", asked("B1")),
        at(9, "D1", "4-1", listed("B1")), at(9, "D2", "5-1", listed("A1")), at(10, "D3", "6-1", asked("A1")),
        at(11, "D2", "7-1", asked("A1")), at(12, "D2", "8-1", asked("A1")),
    ]
    assert sorted(report(spark, S.list_follow_ups, lines)) == [("A1", 2, 1, 0.5), ("B1", 2, 1, 0.5)]


def test_parts_of_a_busy_conversation_give_the_same_choice_sets(spark):
    rng = random.Random(4)
    offers = [("D1" if k % 3 else "D2", *rng.choices(["x", "y", "z"], k=6), f"2024-01-05 10:{rng.randrange(60):02d}:00") for k in range(300)]
    bookings = [("D1", "C1", "2024-01-05 10:30:00", ["x"], [("x", "y")]), ("D1", "C2", "2024-01-05 10:50:00", [], []), ("D3", "C3", "2024-01-05 10:50:00", [], [])]
    shown = spark.createDataFrame(offers, ["dcx_id", *S.OFFER, "generate_time"])
    sold = spark.createDataFrame(
        bookings, "dcx_id string, confirmation_number string, booking_time string, hotels array<string>, "
        "rooms array<struct<property_id:string,booking_code:string>>",
    )
    expected = {}
    for session, *offer, time in offers:
        for dcx_id, number, booked, hotels, rooms in bookings:
            if session == dcx_id and time <= booked:
                key = (dcx_id, number, booked, *offer)
                last = max(time, expected.get(key, ("",))[0])
                expected[key] = (last, offer[0] in hotels, (offer[0], offer[3]) in rooms)
    for part_rows in (10, 1_000_000):
        found = S.booking_choice_sets(shown, sold, part_rows).collect()
        assert {tuple(row)[:9]: tuple(row)[9:] for row in found} == expected
        assert len(found) == len(expected)


def conversations(spark, n, booked_share=0.5):
    """Made-up evidence: the more a conversation asks, the likelier it books."""
    rng = random.Random(n)
    rows = []
    for k in range(n):
        asks = rng.randint(1, 20)
        rows.append((f"D{k}", rng.random() < booked_share * asks / 20, log(asks), log(asks), rng.random() * 5, rng.random()))
    return spark.createDataFrame(rows, "dcx_id string, booked boolean, " + ", ".join(f"{name} double" for name in L.FEATURES))


def log_loss(rows):
    return -sum(log(r.probability if r.booked else 1 - r.probability) for r in rows) / len(rows)


def test_scores_beat_the_overall_share_and_each_fold_is_unseen(spark):
    evidence = conversations(spark, 1500)
    rows = L.cross_scored(evidence).collect()
    assert len(rows) == 1500
    share = sum(r.booked for r in rows) / len(rows)
    assert log_loss(rows) < -(share * log(share) + (1 - share) * log(1 - share))
    # Turning one conversation's outcome around must not change its own score.
    one = rows[0].dcx_id
    turned = L.cross_scored(evidence.withColumn("booked", F.col("booked") != (F.col("dcx_id") == one)))
    assert turned.where(F.col("dcx_id") == one).first().probability == pytest.approx(rows[0].probability, abs=1e-9)


@pytest.mark.parametrize("n, share", [(0, 0), (1, 0), (30, 0), (30, 1e9)])
def test_every_conversation_gets_a_probability(spark, n, share):
    rows = L.cross_scored(conversations(spark, n, share)).collect()
    assert len(rows) == n
    assert all(0 < r.probability < 1 for r in rows)


def test_stored_model_scores_new_conversations(spark, data_dir):
    folder, path = os.path.join(data_dir, "sf0.01"), scratch_dir(spark, "test-model")
    past = {r.dcx_id: r for r in shopping.booking_likelihood(spark, folder, path).collect()}
    assert isinstance(PipelineModel.load(path), PipelineModel)
    new = shopping.score_new_conversations(spark, folder, path).collect()
    assert {r.dcx_id for r in new} == set(past)
    assert median(abs(r.probability - past[r.dcx_id].probability) for r in new) < 0.05


def test_paths_equal_those_of_a_search_through_all_orders(spark):
    rng = random.Random(9)
    rows = [(f"D{rng.randrange(12)}", rng.choice("ABCD"), f"2024-01-05 10:00:{rng.randrange(30):02d}") for _ in range(150)]
    rows += [("noDCXid", "A", "2024-01-05 10:00:00"), ("D1", "noCityCodeFound", "2024-01-05 10:00:00"), ("D1", "A", "1970-01-01 12:00:00")]
    searches = {}
    for session, city, time in rows[:150]:
        searches.setdefault(session, set()).add((time, city))

    def follows(session, path):
        last = ""
        for city in path:
            last = min((time for time, c in searches[session] if c == city and time > last), default=None)
            if last is None:
                return False
        return True

    expected = set()
    for n in (2, 3, 4):
        for path in permutations("ABCD", n):
            count = sum(follows(session, path) for session in searches)
            if count >= 4:
                expected.add((">".join(path), n, count))
    offers = spark.createDataFrame(rows, "dcx_id string, city_code string, generate_time string")
    assert {tuple(row) for row in S.search_paths(offers, 4 / len(searches)).collect()} == expected
    assert S.search_paths(offers.limit(0)).count() == 0


# Log lines made up for the test, with the template of each.
@pytest.mark.parametrize("line, template", [
    ('2024/01/05 10:00:00.123 fe-n01 INFO [gc] Len=12 pause 3ms', '#/#/# #:#:#.# fe-# INFO [gc] Len=# pause #'),
    ('[PFX: a:b1:2] <X id="A1" EchoToken="M2" v="3" w="">n1', '[PFX] <X id="A1" EchoToken="M2" v="" w="">#'),
    ('a="1" b="2', 'a="" b="#'), ('x id="1 2" "3" é4', 'x id="1 2" "" é#'), ("", ""), ("[PFX: open 1", "[PFX: open #"),
])
def test_templates_keep_the_fixed_words(spark, line, template):
    log = log_frame(spark, [line, line])
    assert [tuple(row) for row in R.line_templates(log.union(log)).collect()] == [(template, 2, line)]
