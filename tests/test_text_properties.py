"""Property tests: the Spark expressions agree with plain Python on generated texts."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.functions.text import drop_last_unless, first_or, fragments

from test_text_rules import java_split

TOKENS = ["</RoomStay>", "<RoomStay>", 'BookingCode="bk.1"', 'RoomType="A* "', "x", " ", "<\\/RoomStay>", '"']
texts = st.lists(st.sampled_from(TOKENS), max_size=12).map("".join)


def room_fragments_in_python(text: str) -> list[str]:
    pieces = java_split(text, "</RoomStay>") or [""]
    return pieces if pieces[-1].find("<\\/RoomStay>") >= 0 else pieces[:-1]


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_room_fragments_agree_with_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "v string")
    got = df.select(drop_last_unless(fragments(F.col("v"), "</RoomStay>"), r"<\/RoomStay>").alias("f")).collect()
    assert [r.f for r in got] == [room_fragments_in_python(t) for t in batch]


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_first_match_agrees_with_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "v string")
    for field in (FS.BOOKING_CODE, FS.ROOM_TYPE):
        got = [r.x for r in df.select(first_or(F.col("v"), field.pattern, field.miss).alias("x")).collect()]
        expected = [(m.group(1) if (m := re.search(field.pattern, t)) else field.miss) for t in batch]
        assert got == expected
