"""Field specification of the front-end message log, kept as data.

Each field is a regex with one capture group and the text written when the
pattern does not match.  The patterns and miss values are part of the log
format's conventions and of the output tables' layout, so they are stated
verbatim.  ``extract`` turns any subset of them into columns of a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.text import first_or


@dataclass(frozen=True)
class Field:
    name: str
    pattern: str
    miss: str


# Message markers: literal, case-sensitive substrings.
REQUEST_MARKER = "<name>OTA_HotelAvailRQ</name>"
RESPONSE_MARKER = "<name>OTA_HotelAvailRS</name>"
BOOKING_MARKER = "HBTLCR"
SERVICE_ID_MARKER = 'id="OTA2011B_APD"'
ECHO_TOKEN_MARKER = 'EchoToken="MultiSingle"'

# Correlation tag and its miss values.
PFX_TAG = r"\[PFX:\s[0-9A-Za-z#$:/-]*\]"
PFX_BODY = r"\[PFX:\s([0-9A-Za-z#$:/-]*)\]"
NO_TAG = "NoDCXFound"
NO_SIMPLE_INFO = "noSimpleInfo"
NO_DCX_ID = "noDCXid"
NO_SEQ_NB = "NoSeqNbFound"
ODD_TAG = "not0_1_3"

# Log time and its default: noon on 1970-01-01.
GENERATE_TIME = Field(
    "generate_time",
    r"([0-9]{4}/[0-9]{2}/[0-9]{2}\s[0-9]{2}:[0-9]{2}:[0-9]{2})",
    "1970-01-01 12:00:00",
)
DEFAULT_TIME = GENERATE_TIME.miss

# Caller header.
OFFICE_ID = Field("office_id", r'<OFFICEID VALUE="([A-Za-z0-9-]*)"', "noOfficeIdFound")
ORGANIZATION = Field("organization", r'<ORGANIZATION VALUE="([A-Za-z0-9-]*)"', "noOrganizationFound")
COUNTRY = Field("country", r'<COUNTRY VALUE="([A-Za-z0-9-]*)"', "noCountryFound")

# SAP fields are read inside the first well-formed SAP tag.  Its pattern begins with plain
# text, not with a group, so that the regex engine can skip to it.
SAP_TAG = r'<SAP\s[A-Za-z0-9\s"=_$#/-]*/>'
SAP_NAME = Field("sap_name", r'NAME="([A-Za-z0-9_$#/-]*)"', "noSAPNameFound")
SAP_TYPE = Field("sap_type", r'TYPE="([A-Za-z0-9_$#/-]*)"', "noSAPTypeFound")
SAP_PRODUCT = Field("sap_product", r'PRODUCT="([A-Za-z0-9_$#/-]*)"', "noSAPProductFound")
SIGN_VALUE = Field("sign_value", r'<SIGN VALUE="([A-Za-z0-9_$#/-]*)"/>', "noSignValueFound")

# Stay dates and the weekdays written beside them.
CHECKIN_DATE = Field("checkin_date", r'Start="([0-9]{4}-[0-9]{2}-[0-9]{2})"', "noCheckinDateFound")
CHECKIN_DOW = Field("checkin_dow", r'StartDateWindow DOW="([A-Za-z]{3})"', "noCheckinDayFound")
CHECKOUT_DATE = Field("checkout_date", r'End="([0-9]{4}-[0-9]{2}-[0-9]{2})"', "noCheckoutDateFound")
CHECKOUT_DOW = Field("checkout_dow", r'EndDateWindow DOW="([A-Za-z]{3})"', "noCheckoutDayFound")

# Property, read from the whole line or from one hotel fragment.
CITY_CODE = Field("city_code", r'HotelCityCode="([A-Z]{3})"', "noCityCodeFound")
PROPERTY_ID = Field("property_id", r'HotelCode="([A-Z0-9]*)"', "noPropertyIdFound")
CHAIN_CODE = Field("chain_code", r'ChainCode="([A-Z]{2})"', "noChainCodeFound")

# Room fields, read from one room fragment.  A missing room type code reuses the
# room type's miss value.
RATE_CODE = Field("rate_code", r'RatePlanCode="([A-Z0-9]*)"', "noRateCodeFound")
BOOKING_CODE = Field("booking_code", r'BookingCode="([A-Za-z0-9.#*:]*)"', "noBookingCodeFound")
ROOM_TYPE = Field("room_type", r'RoomType="([A-Z0-9*\s]*)"', "noRoomTypeFound")
ROOM_TYPE_CODE = Field("room_type_code", r'RoomTypeCode="([A-Z0-9*]*)"', "noRoomTypeFound")

# Guest count: a one- or two-digit Count that closes its tag; -1 when none.
GUEST_COUNT = Field("guest_count", r'Count="([0-9]{1,2})"/>', "-1")

# Booking reply reference: chain and confirmation number of one RCI+ segment.
BOOKING_CHAIN = Field("booking_chain", r"RCI\+([0-9A-Z]{2,3}):[0-9A-Z]{8,}:", "NoCCFound")
CONFIRMATION_NUMBER = Field(
    "confirmation_number", r"RCI\+[0-9A-Z]{2,3}:([0-9A-Z]{8,}):", "NoConfirmationNumberFound"
)

# Message metadata, returned as whole matches.
MESSAGE_LENGTH = r"Len=([0-9]*)"
SERVICE_NAME = Field("service_name", r"<name>[A-Za-z0-9_]*</name></Service>", "noServiceNameFound")
SERVICE_ID = Field("service_id", r'\sid="[A-Z0-9_]*"><name>', "noServiceIdFound")
ECHO_TOKEN = Field("echo_token", r'\sEchoToken="[A-Za-z0-9_]*"\s', "noEchoTokenFound")

CALLER_FIELDS = (OFFICE_ID, ORGANIZATION, COUNTRY)
SAP_FIELDS = (SAP_NAME, SAP_TYPE, SAP_PRODUCT)
STAY_FIELDS = (CHECKIN_DATE, CHECKIN_DOW, CHECKOUT_DATE, CHECKOUT_DOW)
PROPERTY_FIELDS = (CITY_CODE, PROPERTY_ID, CHAIN_CODE)
BOOKING_FIELDS = (BOOKING_CHAIN, CONFIRMATION_NUMBER)
ROOM_FIELDS = (BOOKING_CODE, ROOM_TYPE, ROOM_TYPE_CODE, RATE_CODE)


def field_column(text: Column, field: Field) -> Column:
    return first_or(text, field.pattern, field.miss).alias(field.name)


def generate_time(text: Column) -> Column:
    """First ``yyyy/MM/dd HH:mm:ss`` of the text with ``/`` turned to ``-``."""
    return F.translate(first_or(text, GENERATE_TIME.pattern, DEFAULT_TIME), "/", "-").alias(
        GENERATE_TIME.name
    )


def extract(df: DataFrame, text_col: str, fields: tuple[Field, ...] | list[Field]) -> DataFrame:
    """Add one column per field, searched in ``text_col``."""
    text = F.col(text_col)
    return df.select("*", *[field_column(text, f) for f in fields])
