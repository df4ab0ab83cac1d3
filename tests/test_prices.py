"""Offered prices read from hand-written hotel lists (all values are made up for the test)."""

from decimal import Decimal

from lodgeflow.operators import prices as P

HEAD = (
    '<Service id="OTA2011B_APD"><name>OTA_HotelAvailRS</name></Service>'
    '<Msg EchoToken="MultiSingle" V="1"><TimeSpan Start="2024-03-01" End="2024-03-03"/>'
)


def stay(city, price):
    return f'<HotelStay><Info ChainCode="AA" HotelCode="AA{city}1" HotelCityCode="{city}"/>{price}</HotelStay>'


LINES = [
    # Two priced offers, one in each city; the line is logged twice at one position below.
    "2024/01/05 10:00:00 [PFX: a:D1:1-1] " + HEAD + "<HotelStays>"
    + stay("PAR", '<Price AmountAfterTax="100.50" CurrencyCode="EUR"/>')
    + stay("LON", '<Price AmountAfterTax="80" CurrencyCode="GBP"/>') + "</HotelStays>",
    # No price, a three-decimal amount, a large one, one too large to add, and a missing currency.
    "2024/01/05 10:01:00 [PFX: a:D2:1-1] " + HEAD + "<HotelStays>"
    + stay("PAR", "")
    + stay("PAR", '<Price AmountAfterTax="99.999" CurrencyCode="EUR"/>')
    + stay("PAR", '<Price AmountAfterTax="1234567890.00" CurrencyCode="EUR"/>')
    + stay("PAR", f'<Price AmountAfterTax="{"9" * 30}" CurrencyCode="EUR"/>')
    + stay("PAR", '<Price AmountAfterTax="20.25"/>') + "</HotelStays>",
]


def test_prices_per_city_and_currency(spark):
    rows = [("f1", 1, LINES[0]), ("f1", 1, LINES[0]), ("f1", 2, LINES[1])]
    log = spark.createDataFrame(rows, "log_file string, line_no bigint, line string")
    got = {
        (r.city_code, r.currency_code): (r.offers, r.priced, r.too_large, r.min_amount, r.max_amount,
                                         r.total_amount, r.avg_amount)
        for r in P.price_by_city(P.hotel_price_fragments(log)).collect()
    }
    assert got == {
        ("PAR", "EUR"): (4, 3, 1, Decimal("99.999"), Decimal("1234567890"), Decimal("1234568090.499"), 1234568090.499 / 3),
        ("LON", "GBP"): (1, 1, 0, Decimal("80.00"), Decimal("80.00"), Decimal("80.00"), 80.0),
        ("PAR", "noCurrencyFound"): (2, 1, 0, Decimal("20.25"), Decimal("20.25"), Decimal("20.25"), 20.25),
    }
