"""Header normalisation, cleansing and contract casts, value by value."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedline.functions.casts import cast_to, format_money
from feedline.operators.profile import utc_text
from feedline.functions.text import cleanse, normalize_header, normalize_name, normalize_name_py, strip_controls, trim_spaces


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("  Order ID!! ", "order_id"),
        ("Unit Price!!", "unit_price"),
        ("Created@At", "created_at"),
        ("OrderID", "orderid"),
        ("!!!", "col"),
        ("Größe", "gr_e"),
        ("2nd col", "2nd_col"),
        ("a.b", "a_b"),
        ("﻿ORDER_ID", "order_id"),
        (" unit price", "unit_price"),
        ("E-mail", "e_mail"),
        ("notes!", "notes"),
    ],
)
def test_normalize_name(spark, raw, expected):
    assert one(spark, normalize_name, raw) == expected
    assert normalize_name_py(raw) == expected


def test_normalize_header_keeps_positions(spark):
    df = spark.createDataFrame([(["Notes", "notes!", "A b"],)], "h array<string>")
    assert df.select(normalize_header(F.col("h"))).first()[0] == ["notes", "notes", "a_b"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("ab\x00c\x1f", "abc"),
        ("  hi  ", "hi"),
        ("a\tb", "ab"),
        ("\x00 a", "a"),
        ("   ", ""),
        (" x ", " x "),
        ("a​b", "a​b"),
        ("\x7f x \x01", "x"),
        (None, None),
    ],
)
def test_cleanse(spark, raw, expected):
    assert one(spark, cleanse, raw) == expected


def test_strip_then_trim_order(spark):
    assert one(spark, strip_controls, " \x01 a") == "  a"
    assert one(spark, trim_spaces, "  a\x01 ") == "a\x01"


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1", 1), ("1.0", 1), ("1.9", 1), ("-1.9", -1), ("+7", 7), ("007", 7), ("7.", 7),
        ("1e2", None), ("abc", None), ("", None), ("2147483648", None), ("2147483647", 2147483647),
        ("-2147483648", -2147483648), ("n/a", None), ("#N/A", None), (" 7 ", None), (None, None),
    ],
)
def test_cast_int(spark, raw, expected):
    assert one(spark, lambda c: cast_to(c, "int"), raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1", 1.0), ("1.00", 1.0), ("1e2", 100.0), ("-5.25", -5.25), (".5", 0.5), ("12.", 12.0),
        ("1d", None), ("NaN", None), ("1,000.5", None), ("$5", None), ("€12.50", None), ("12,50", None),
        ("free", None), ("", None),
    ],
)
def test_cast_double(spark, raw, expected):
    assert one(spark, lambda c: cast_to(c, "double"), raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2024-01-01", dt.date(2024, 1, 1)), ("2024-1-2", dt.date(2024, 1, 2)), ("2024-3-5", dt.date(2024, 3, 5)),
        ("2024-01-02 10:00:00", dt.date(2024, 1, 2)), ("2024/01/02", None), ("2024-02-30", None),
        ("2024-13-01", None), ("05-03-2024", None), ("2024", None), ("", None),
    ],
)
def test_cast_date(spark, raw, expected):
    assert one(spark, lambda c: cast_to(c, "date"), raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, 0)),
        ("2024-01-02", dt.datetime(2024, 1, 2, 0, 0)),
        ("2024-01-02T10:00:00+05:30", dt.datetime(2024, 1, 2, 4, 30)),
        ("2024-01-02T10:00:00Z", dt.datetime(2024, 1, 2, 10, 0)),
        ("2024-01-02T01:00:00-02:00", dt.datetime(2024, 1, 2, 3, 0)),
        ("05/03/2024 10:22", None),
        ("2024-02-30 10:00:00", None),
        ("2024-01-01 25:00:00", None),
        ("2024-01-01 10:00:00+99:99", None),
        ("2024-01-01 10:00:00+05:60", None),
    ],
)
def test_cast_timestamp_is_utc(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "v string").select(utc_text(cast_to(F.col("v"), "timestamp"))).first()[0]
    assert got == (expected.strftime("%Y-%m-%d %H:%M:%S") if expected else None)


def test_cast_does_not_depend_on_ansi(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert one(spark, lambda c: cast_to(c, "int"), "x1") is None
            assert one(spark, lambda c: cast_to(c, "int"), "99999999999") is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_format_money(spark):
    df = spark.createDataFrame([(1.0,), (1234567.891,), (-5.255,), (None,)], "v double")
    assert [r[0] for r in df.select(format_money(F.col("v"))).collect()] == ["1.00", "1234567.89", "-5.26", None]


def test_unknown_type_rejected():
    with pytest.raises(ValueError):
        cast_to(F.col("v"), "decimal")
