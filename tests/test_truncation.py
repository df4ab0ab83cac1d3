"""Cut and whole responses by log host and hour (all lines are made up for the test)."""

from lodgeflow.operators import analytics as AN
from lodgeflow.operators import availability as A
from lodgeflow.operators.parse import parse_log

HEAD = (
    '2024/01/05 10:00:00 [PFX: a:D1:1-1] <Service id="OTA2011B_APD"><name>OTA_HotelAvailRS</name></Service>'
    '<Msg EchoToken="MultiSingle" V="1"><TimeSpan/>'
)
WHOLE = HEAD + "<HotelStays><HotelStay></HotelStay></HotelStays>"
CUT = HEAD + "<HotelStays><HotelStay></HotelSt"
ERROR = HEAD + "<Errors/>"
CUT_ROOMS = HEAD + "<HotelStays><HotelStay></HotelStay></HotelStays><RoomStays>"


def test_cut_and_failed_responses(spark):
    first, second = "fe-n1-20240105-10.log.gz", "fe-n2-20240105-11.log.gz"
    rows = [(first, 1, WHOLE), (first, 2, CUT), (first, 2, CUT), (first, 3, ERROR), (second, 1, CUT_ROOMS), ("other", 1, WHOLE)]
    log = spark.createDataFrame(rows, "log_file string, line_no bigint, line string")
    found = AN.truncation_by_host_hour(A.response_classes(parse_log(log), carry=["is_cut"]))
    assert {tuple(r) for r in found.collect()} == {
        ("fe-n1", "2024-01-05 10:00:00", 3, 2, 1, 1), ("fe-n2", "2024-01-05 11:00:00", 1, 0, 1, 0), ("other", None, 1, 0, 0, 0),
    }
