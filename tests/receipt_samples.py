"""Made-up receipt lines for the tests."""

import datetime as dt
from decimal import Decimal

COLA = "Cola 0,5 L"


def line(shop, receipt, time, product, value="1.00", month="2025-01", received=None,
         source="f.csv"):
    return (shop, receipt, time, product, None, None,
            None if value is None else Decimal(value), month,
            received or dt.datetime(2025, 1, 2, 10, 0, 0), source)
