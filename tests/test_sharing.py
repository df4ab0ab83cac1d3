"""Shareable copies of logs and booking files; all names, codes and keys are made up for the test."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import bookings as B
from lodgeflow.operators.parse import parse_log
from lodgeflow.operators.sharing import shareable_lines, stand_in
from lodgeflow.plans.log_tables import output_tables
from lodgeflow.plans.sharing import shareable_logs
from lodgeflow.sources import tables

from golden import BLOB_LINES, LOG_LINES, blob_frame, log_frame

KEY = "made-up key"
PRIVATE = {"dcx_id", "seq_nb", "office_id", "sign_value"}

ODD_LOG_LINES = [
    '[PFX: a b:D1:1-1] <OFFICEID VALUE="off 1.x"/><SIGN VALUE="S_1"/> HBTLCR RCI+AA:12345678:2 RCI+AA:short:1',
    '[PFX: a:D$1/#:1-1] [PFX: a:D1] <SIGN VALUE="S1"/> HBTLCR <OFFICEID VALUE="OFF1',
    "",
    "nothing private: [PFX:] RCI+AA:12345678",
]
ODD_BOOKING_LINES = [
    '{""image"":{""confirmation_number"":12345678,""originator"":{""amadeus_office_id"":null}}, ""amount"": 1.10}',
    '[{"image":{"confirmation_number":"A\\u0042C","originator":{"amadeus_office_id":"é"}}},{"image":null}]',
    '{"image":{"confirmation_number":"first","confirmation_number":"last","originator":{"amadeus_office_id":"OFF1"}}}',
    '{"image":{"confirmation\\u005fnumber":"12345678"}, "remarks":"12345678"}',
    "not json",
]


def tables_of(log, blobs, secret=None):
    """Rows of the five output tables, their private values replaced if a secret is given."""
    out = {}
    for name, df in output_tables(parse_log(log), B.booking_records(blobs), dedupe=True).items():
        if secret:
            df = df.select(*[stand_in(F.col(c), secret).alias(c) if c in PRIVATE else c for c in df.columns])
        out[name] = Counter(map(tuple, df.collect()))
    return out


def shared(spark, df):
    df = df.persist()
    log = df.where("source = 'log'").select(F.col("file").alias("log_file"), "line_no", "line")
    return log, df.where("source = 'booking'").select(F.col("file").alias("blob_file"), "line_no", "line")


def test_tables_of_shared_lines_have_stand_ins_only(spark):
    log, blobs = log_frame(spark, LOG_LINES + ODD_LOG_LINES), blob_frame(spark, BLOB_LINES + ODD_BOOKING_LINES)
    new_log, new_blobs = shared(spark, shareable_lines(log, blobs, KEY))
    assert tables_of(new_log, new_blobs) == tables_of(log, blobs, KEY)
    assert new_blobs.count() == blobs.count() - B.blob_quarantine(blobs).count()
    old, new = (B.booking_records(df).select(*B.RECORD_COLUMNS) for df in (blobs, new_blobs))
    hidden = [stand_in(F.col(c), KEY).alias(c) if c in ("confirmation_number", "office_id") else c for c in old.columns]
    assert Counter(map(tuple, new.collect())) == Counter(map(tuple, old.select(*hidden).collect()))


def test_other_text_of_lines_stays(spark):
    log = log_frame(spark, ODD_LOG_LINES)
    blobs = blob_frame(spark, ODD_BOOKING_LINES[:1])
    lines = {(r.source, r.line_no): r.line for r in shareable_lines(log, blobs, KEY).collect()}
    code = r"[0-9A-F]{32}[x_#.]*"
    first = rf'\[PFX: {code} {code}:{code}:{code}\] <OFFICEID VALUE="{code}"/><SIGN VALUE="{code}"/> HBTLCR RCI\+AA:{code}:2 RCI\+AA:{code}:1'
    assert re.fullmatch(first, lines["log", 1])
    assert re.fullmatch(rf'\[PFX: {code}:{code}:{code}\] \[PFX: {code}:{code}\] <SIGN VALUE="{code}"/> HBTLCR <OFFICEID VALUE="{code}', lines["log", 2])
    assert [lines["log", 3], lines["log", 4]] == ODD_LOG_LINES[2:]
    booking = ODD_BOOKING_LINES[0].replace("12345678", "NEW")
    assert re.sub(f'"{code}"', "NEW", lines["booking", 1]) == booking


def test_another_key_gives_other_stand_ins(spark):
    log, blobs = log_frame(spark), blob_frame(spark)
    first, again, other = (
        {r.line for r in shareable_lines(log, blobs, key).collect()} for key in (KEY, KEY, "another made-up key")
    )
    assert first == again and not first & other
    with pytest.raises(ValueError):
        shareable_lines(log, blobs, "")


def test_stored_logs_give_the_same_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    new_log, new_blobs = shared(spark, shareable_logs(spark, folder, KEY))
    assert tables_of(new_log, new_blobs) == tables_of(tables.log_lines(spark, folder), tables.booking_blobs(spark, folder), KEY)
