"""Hand-written log lines and booking-file lines with the outputs they must give.

All values are made up for the tests.  Each line exercises one or more edge
cases of the parsing rules: duplicate requests, wrapped hotels, truncated
responses, miss values shared as keys, doubled quotes in the booking file, and
so on.
"""

from __future__ import annotations

MACROS = {
    "CTX": '<OFFICEID VALUE="OFF1"/><ORGANIZATION VALUE="ORG"/><COUNTRY VALUE="FR"/>'
    '<SAP NAME="N1" TYPE="T1" PRODUCT="P1"/><SIGN VALUE="S1"/>',
    "RQ": '<Service id="OTA2011B_APD"><name>OTA_HotelAvailRQ</name></Service>'
    '<Msg EchoToken="MultiSingle" V="1">',
    "RS": '<Service id="OTA2011B_APD"><name>OTA_HotelAvailRS</name></Service>'
    '<Msg EchoToken="MultiSingle" V="1">',
    "SPAN": '<TimeSpan Start="2024-03-01" End="2024-03-03"><StartDateWindow DOW="Fri"/>'
    '<EndDateWindow DOW="Sun"/></TimeSpan>',
    "PAR": '<Info ChainCode="AA" HotelCode="AAPAR001" HotelCityCode="PAR"/>',
    "LON": '<Info ChainCode="BB" HotelCode="BBLON002" HotelCityCode="LON"/>',
    "ROOM1": '<RoomStay AvailabilityStatus="AvailableForSale"><R BookingCode="bk.1" '
    'RoomType="A1K" RoomTypeCode="A1" RatePlanCode="RAC"/></RoomStay>',
    "ROOM2": '<RoomStay AvailabilityStatus="AvailableForSale"><R BookingCode="bk.2" '
    'RoomType="C2T" RoomTypeCode="C2" RatePlanCode="COR"/></RoomStay>',
    "CLOSED": '<RoomStay AvailabilityStatus="ClosedOut"><R RoomType="B* "/></RoomStay>',
}

RAW_LINES = [
    '2024/01/05 10:00:00 Len=120 [PFX: a:D1:1-1] {CTX}{RQ}<HotelRef HotelCode="AAPAR001"/><GuestCount Count="2"/>',
    '2024/01/05 10:00:00 Len=120 [PFX: a:D1:1-1] {CTX}{RQ}<HotelRef HotelCode="AAPAR001"/><GuestCount Count="2"/>',
    '2024/01/05 10:01:00 [PFX: a:D2:1-1] {CTX}{RQ}<HotelRef HotelCode="AAPAR001"/><HotelRef HotelCode="BBLON002"/><GuestCount Count="100"/>',
    '[PFX: a] {RQ}<OFFICEID VALUE=""/><SAP NAME="n.1" TYPE="T1"/><HotelRef HotelCode="CCROM003"/><Q RoomCount="3"/><GuestCount Count="2"/>',
    '2024/01/05 10:02:00 [PFX: a:D3] {CTX}{RQ}<HotelRefs><HotelRef HotelCode="AAPAR001"/></HotelRefs><GuestCount Count="1"/>',
    '2024/01/05 10:00:01 [PFX: a:D1:1-1] {CTX}{RS}{PAR}{SPAN}<RoomStays>{ROOM1}{CLOSED}{ROOM1}</RoomStays>',
    '2024/01/05 10:00:02 {CTX}{RS}{PAR}{SPAN}<RoomStays>{ROOM1}<RoomStay Avail',
    '2024/01/05 10:00:03 [PFX: a:D1:1-1] {CTX}{RS}{PAR}{SPAN}<RoomStays>{ROOM1}{ROOM2}',
    '2024/01/05 10:00:04 [PFX: a:D1:1-1] {CTX}{RS}{PAR}{SPAN}<RoomStays>{CLOSED}</RoomStays>',
    '2024/01/05 10:00:05 [PFX: a:D1:1-1] {CTX}{RS}{PAR}{SPAN}<RoomStays><RoomStay AvailabilityStatus="AvailableForSale" BookingCode="bk.3"><\\/RoomStay>',
    '2024/01/05 10:01:01 [PFX: a:D2:1-1] {CTX}{RS}<HotelStays><HotelStay>{PAR}</HotelStay><HotelStay>{LON}</HotelStay></HotelStays>{SPAN}',
    '2024/01/05 10:03:00 [PFX: a:D1:2-1] {CTX}{RS}<Ref ChainCode="ZZ"/><HotelStays><HotelStay>{LON}</HotelStay> </HotelStays>{SPAN}',
    '2024/01/05 10:01:02 [PFX: a:D2:1-1] {CTX}{RS}{SPAN}<HotelStays><HotelStay>{PAR}</HotelStay><HotelSt',
    '2024/01/05 10:05:00 [PFX: a:D1:3-1] {CTX} HBTLCR RCI+AA:12345678:2',
    '2024/01/05 10:05:00 [PFX: a:D1:4-1] {CTX} HBTLCR RCI+AA:12345678:2',
    '2024/01/05 10:06:00 [PFX: a:D2:3-1] {CTX} HBTLCR RCI+BB:ABCD12345:2 <name>OTA_HotelAvailRQ</name>',
    '2024/01/05 10:07:00 [PFX: a:D4:1-1] {CTX} HBTLCR RCI+AA:1234567:2',
    '2024/01/05 10:08:00 [PFX: a:D5:1-1] {CTX}<Service id="OTA2011B_APD"><name>OTA_HotelAvailRQ</name></Service><Msg EchoToken="Pricing" V="1"><HotelRef HotelCode="AAPAR001"/>',
]


def expand(line: str) -> str:
    for name, text in MACROS.items():
        line = line.replace("{" + name + "}", text)
    return line


LOG_LINES = [expand(line) for line in RAW_LINES]

BLOB_LINES = [
    '{""chain_code"":""ZZ"",""property_city"":""PAR"",""property_code"":""001"",""image"":{""confirmation_number"":""12345678"",""originator"":{""amadeus_office_id"":""OFF9""},""distrib_history_status"":{""transaction_type"":""sell   ""},""roomstay"":{""booking_code"":""bk.1"",""product"":{""code"":""A1K""},""rate_plan"":{""code"":""RAC""}}}}',
    '{"chain_code":"ZZ","property_city":"PAR","property_code":"001","image":{"confirmation_number":"12345678","originator":{"amadeus_office_id":"OFF9"},"distrib_history_status":{"transaction_type":"sell   "},"roomstay":{"booking_code":"bk.1","product":{"code":"A1K"},"rate_plan":{"code":"RAC"}}}}',
    '{"chain_code":"BB","property_city":"LON,UK","property_code":"002","image":{"confirmation_number":"ABCD12345","originator":{"amadeus_office_id":"OFF8"},"distrib_history_status":{"transaction_type":"sell   "},"roomstay":{"booking_code":"bk.2","product":{"code":"C2T"}}}}',
    '{"image":{"confirmation_number":"12345678","distrib_history_status":{"transaction_type":"cancel "}}}',
    '{"image":{"confirmation_number":"ABCD12345","distrib_history_status":{"transaction_type":"sell"}}}',
    '{"property_city":"","image":{"confirmation_number":"ABCD12345","distrib_history_status":{"transaction_type":"sell   "}}}',
    '{"image":{"confirmation_number":"1234567","distrib_history_status":{"transaction_type":"sell   "}}}',
]

EXPECTED = {
    "singleAvailRQ": [
        "D1,1-1,2,OFF1,ORG,FR,N1,T1,P1,S1,2024-01-05 10:00:00,isSingleRQ",
        "D1,1-1,2,OFF1,ORG,FR,N1,T1,P1,S1,2024-01-05 10:00:00,isSingleRQ",
        "noDCXid,NoSeqNbFound,3,,noOrganizationFound,noCountryFound,noSAPNameFound,noSAPTypeFound,noSAPProductFound,noSignValueFound,1970-01-01 12:00:00,isSingleRQ",
    ],
    "multiAvailRQ": [
        "D2,1-1,-1,OFF1,ORG,FR,N1,T1,P1,S1,2024-01-05 10:01:00,isNotSingleRQ",
        "not0_1_3,NoSeqNbFound,1,OFF1,ORG,FR,N1,T1,P1,S1,2024-01-05 10:02:00,isNotSingleRQ",
        "D2,3-1,-1,OFF1,ORG,FR,N1,T1,P1,S1,2024-01-05 10:06:00,isNotSingleRQ",
    ],
    "singleAvailRS": [
        "D1,1-1,OFF1,ORG,FR,PAR,AAPAR001,AA,2024-03-01,Fri,2024-03-03,Sun,N1,T1,P1,S1,bk.1,A1K,A1,RAC,2024-01-05 10:00:01",
        "D1,1-1,OFF1,ORG,FR,PAR,AAPAR001,AA,2024-03-01,Fri,2024-03-03,Sun,N1,T1,P1,S1,noBookingCodeFound,B* ,noRoomTypeFound,noRateCodeFound,2024-01-05 10:00:01",
        "noDCXid,NoSeqNbFound,OFF1,ORG,FR,PAR,AAPAR001,AA,2024-03-01,Fri,2024-03-03,Sun,N1,T1,P1,S1,bk.1,A1K,A1,RAC,2024-01-05 10:00:02",
        "D1,1-1,OFF1,ORG,FR,PAR,AAPAR001,AA,2024-03-01,Fri,2024-03-03,Sun,N1,T1,P1,S1,bk.1,A1K,A1,RAC,2024-01-05 10:00:03",
        "D1,1-1,OFF1,ORG,FR,PAR,AAPAR001,AA,2024-03-01,Fri,2024-03-03,Sun,N1,T1,P1,S1,bk.3,noRoomTypeFound,noRoomTypeFound,noRateCodeFound,2024-01-05 10:00:05",
    ],
    "multiSingleRS": [
        "D2,1-1,OFF1,ORG,FR,PAR,AAPAR001,AA,2024-03-01,Fri,2024-03-03,Sun,N1,T1,P1,S1,2024-01-05 10:01:01",
        "D2,1-1,OFF1,ORG,FR,LON,BBLON002,BB,2024-03-01,Fri,2024-03-03,Sun,N1,T1,P1,S1,2024-01-05 10:01:01",
        "D1,2-1,OFF1,ORG,FR,LON,BBLON002,ZZ,2024-03-01,Fri,2024-03-03,Sun,N1,T1,P1,S1,2024-01-05 10:03:00",
        "D1,2-1,OFF1,ORG,FR,noCityCodeFound,noPropertyIdFound,noChainCodeFound,2024-03-01,Fri,2024-03-03,Sun,N1,T1,P1,S1,2024-01-05 10:03:00",
    ],
    "df_reserv": [
        "D1,AA,PAR,001,OFF9,bk.1,A1K,RAC,N1,T1,P1,S1,2024-01-05 10:05:00",
        "D1,AA,PAR,001,OFF9,bk.1,A1K,RAC,N1,T1,P1,S1,2024-01-05 10:05:00",
        "D2,BB,LON,UK,002,OFF8,bk.2,C2T,null,N1,T1,P1,S1,2024-01-05 10:06:00",
    ],
}


def log_frame(spark, lines=LOG_LINES, file_name="fe-n0001-20240105-10.log.gz"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def blob_frame(spark, lines=BLOB_LINES, file_name="blob-20240105-s0.json"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "blob_file string, line_no bigint, line string")
