"""Contract casts: text -> typed value, with every unparseable value becoming NULL.

Spark 4 runs with ANSI mode on, where a plain ``cast`` throws on bad input, and
``try_cast`` alone is stricter than the legacy cast for integers (``'1.0'`` -> NULL).
Each cast here takes out the text that has exactly the accepted form, which is empty
otherwise, and converts that, so the result does not depend on the session's ANSI setting.
Feeds hold many values, so each is matched against its pattern once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: $ would also match before a final line separator.
# Integer text: optional sign, digits, optional fraction that is truncated ('7.9' -> 7).
INT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent.  '1,234.50', '$12.50', 'NaN' and '1d' do not match.
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Calendar date: year-month-day, one- or two-digit month and day, optionally followed
# by a time of day.
DATE_PATTERN = (
    r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
    r"([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"
)
# Instant: 'yyyy-mm-dd', or 'yyyy-mm-dd hh:mm:ss' with ' ' or 'T', optionally followed
# by 'Z' or a '+hh:mm' / '-hh:mm' offset of up to 18 hours.  Without an offset the time is UTC.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|([+-])(0[0-9]|1[0-8]):([0-5][0-9]))?)?\z"
)


def to_int(text: Column) -> Column:
    """32-bit integer; a value beyond 32 bits, or any other text, gives NULL."""
    return F.regexp_extract(text, INT_PATTERN, 1).try_cast("int")


def to_double(text: Column) -> Column:
    """Double from decimal text (optional sign, fraction, exponent); other text gives NULL."""
    return F.regexp_extract(text, DOUBLE_PATTERN, 0).try_cast("double")


def to_date(text: Column) -> Column:
    """Impossible dates such as 2024-02-30 give NULL."""
    return F.regexp_extract(text, DATE_PATTERN, 1).try_cast("date")


def to_timestamp_utc(text: Column) -> Column:
    """Instant independent of the session time zone: wall time is read as UTC and an
    explicit offset is subtracted ('10:00:00+05:30' is 04:30 UTC)."""

    def number(at: int) -> Column:
        """The two digits at a place of the fixed form; 0 where the text has ended."""
        return F.coalesce(F.substring(text, at, 2).try_cast("int"), F.lit(0))

    day = F.substring(text, 1, 10).try_cast("date")
    hour, minute, second = number(12), number(15), number(18)
    sign = F.when(F.substring(text, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (number(21) * 3600 + number(24) * 60)
    valid = (
        text.rlike(TIMESTAMP_PATTERN)
        & day.isNotNull()
        & (hour < 24)
        & (minute < 60)
        & (second < 60)
    )
    seconds = (
        F.unix_date(day).cast("long") * 86400 + hour * 3600 + minute * 60 + second - offset
    )
    return F.when(valid, F.timestamp_seconds(seconds))


def to_string(text: Column) -> Column:
    """Text as text; gives a backfilled NULL its string type."""
    return text.cast("string")


CASTS = {
    "int": to_int,
    "double": to_double,
    "date": to_date,
    "timestamp": to_timestamp_utc,
    "string": to_string,
}


def cast_to(text: Column, data_type: str) -> Column:
    """Cast cleansed text to a contract type name (``int``, ``double``, ``date``,
    ``timestamp`` or ``string``)."""
    try:
        return CASTS[data_type](text)
    except KeyError:
        raise ValueError(f"unsupported contract type {data_type!r}") from None


def format_money(value: Column) -> Column:
    """Double -> text with exactly two decimals and no exponent (NULL stays NULL)."""
    exact = F.round(value, 2).try_cast("decimal(38,2)").cast("string")
    return F.when(value.isNotNull(), F.coalesce(exact, F.format_string("%.2f", value)))
