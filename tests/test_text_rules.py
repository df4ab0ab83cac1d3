"""Unit tests of the text rules: first match or miss, fragment splitting, tag parsing."""

import re

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions.correlation import correlation_columns
from lodgeflow.functions.text import drop_last_unless, each_first_or, first_or, fragments
from lodgeflow.operators.parse import message_meta

from golden import log_frame


def java_split(text: str, sep: str) -> list[str]:
    """String.split on a literal: trailing empty pieces are dropped."""
    parts = text.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


CASES = ["", "a", "a<t>", "a<t>b", "a<t>b<t><t>", "<t>a", "<t><t>", "<t>", "a<t><t>b", " <t> "]


def test_fragments_match_split_without_trailing_empties(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "v string")
    got = {r.v: r.f for r in df.select("v", fragments(F.col("v"), "<t>").alias("f")).collect()}
    for c in CASES:
        expected = java_split(c, "<t>")
        # An all-separator text gives no piece there; here it gives one empty piece.
        assert got[c] == (expected if expected else [""]), c


def test_drop_last_unless_keeps_marked_last_piece(spark):
    df = spark.createDataFrame([(["a", "b"],), (["a", r"x<\/RoomStay>"],), ([""],), ([],)], "p array<string>")
    got = [r.k for r in df.select(drop_last_unless(F.col("p"), r"<\/RoomStay>").alias("k")).collect()]
    assert got == [["a"], ["a", r"x<\/RoomStay>"], [], []]


def test_first_or_keeps_empty_capture_and_skips_bad_values(spark):
    df = spark.createDataFrame(
        [('<X V=""/>',), ("none",), ('<X V="a.b"/><X V="ok"/>',)], "v string"
    )
    got = [r.x for r in df.select(first_or(F.col("v"), r'<X V="([a-z]*)"', "miss").alias("x")).collect()]
    assert got == ["", "miss", "ok"]


def test_each_first_or_reads_every_text_as_first_or_does(spark):
    texts = ['a="x" b="1"', 'a="" a="y"', 'b="?" b="2"', ""]
    fields = {"a": (r'a="([a-z]*)"', "no a"), "b": (r'b="([0-9])"', "no b")}
    df = spark.createDataFrame([(texts,), (None,)], "v array<string>").coalesce(1)
    got = [r.x for r in df.select(each_first_or(F.col("v"), fields).alias("x")).collect()]
    assert got == [[("x", "1"), ("", "no b"), ("no a", "2"), ("no a", "no b")], None]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("no tag here", ("NoDCXFound", 0, "noSimpleInfo", "noDCXid", "NoSeqNbFound")),
        ("x [PFX: a] y", ("[PFX: a]", 1, "a", "noDCXid", "NoSeqNbFound")),
        ("[PFX: a:D1:7-1]", ("[PFX: a:D1:7-1]", 3, "a", "D1", "7-1")),
        ("[PFX: a:D1]", ("[PFX: a:D1]", 2, "not0_1_3", "not0_1_3", "NoSeqNbFound")),
        ("[PFX: a:b:c:d]", ("[PFX: a:b:c:d]", 4, "not0_1_3", "not0_1_3", "NoSeqNbFound")),
        ("[PFX: a b:c:d] [PFX: z:D9:1-1]", ("[PFX: z:D9:1-1]", 3, "z", "D9", "1-1")),
        ("[PFX: ::]", ("[PFX: ::]", 3, "", "", "")),
        ("[PFX:\ta:D1:2-1]", ("[PFX:\ta:D1:2-1]", 3, "a", "D1", "2-1")),
    ],
)
def test_correlation_decision_table(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(*correlation_columns(F.col("line"), with_tag=True)).first()
    assert tuple(row) == expected


def test_message_meta_of_a_request_line(spark):
    row = message_meta(log_frame(spark)).where("line_no = 1").first()
    assert row.message_length == 120
    assert row.service_name == "<name>OTA_HotelAvailRQ</name></Service>"
    assert row.service_id == ' id="OTA2011B_APD"><name>'
    assert row.echo_token == ' EchoToken="MultiSingle" '


def test_message_length_misses(spark):
    rq = '<Service id="OTA2011B_APD"><name>OTA_HotelAvailRQ</name></Service><Msg EchoToken="MultiSingle" V="1">'
    lines = ["Len= " + rq, "Len=99999999999 " + rq, rq]
    got = sorted(
        (r.line_no, r.message_length) for r in message_meta(log_frame(spark, lines)).collect()
    )
    assert got == [(1, None), (2, None), (3, 0)]


def test_regex_helpers_agree_with_python_re(spark):
    texts = ['a Count="7"/> b Count="12"/>', 'Count="123"/>', 'RoomCount="3"/>', "x"]
    pattern = r'Count="([0-9]{1,2})"/>'
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.g for r in df.select(first_or(F.col("v"), pattern, "-1").alias("g")).collect()]
    expected = [(m.group(1) if (m := re.search(pattern, t)) else "-1") for t in texts]
    assert got == expected
