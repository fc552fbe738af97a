"""Money arithmetic.  Money stays ``double``, as the contracts declare it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price; NULL when either side is NULL."""
    return quantity * unit_price


def round_money(value: Column) -> Column:
    """Round half away from zero to two decimals (``round``, not banker's ``bround``)."""
    return F.round(value, 2)
