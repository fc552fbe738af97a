"""Contract casts agree with a plain-Python statement of each rule on random text."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedline.functions.casts import cast_to

NUMBERISH = st.text(alphabet="0123456789+-.eE ,$a", max_size=14)
DATEISH = st.text(alphabet="0123456789-/: T", max_size=20)


def python_int(v):
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", v)
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2**31) <= n < 2**31 else None


def python_double(v):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return None
    return float(v)


def python_date(v):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?", v)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def spark_values(spark, values, data_type):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", cast_to(F.col("v"), data_type).alias("r")).orderBy("i").collect()
    return [r.r for r in rows]


@settings(max_examples=8, deadline=None)
@given(st.lists(NUMBERISH, min_size=1, max_size=200))
def test_int_rule(spark, values):
    assert spark_values(spark, values, "int") == [python_int(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(NUMBERISH, min_size=1, max_size=200))
def test_double_rule(spark, values):
    got = spark_values(spark, values, "double")
    for g, v in zip(got, values):
        want = python_double(v)
        assert (g is None and want is None) or (g is not None and want is not None and (g == want or (math.isinf(g) and math.isinf(want))))


@settings(max_examples=8, deadline=None)
@given(st.lists(DATEISH, min_size=1, max_size=200))
def test_date_rule(spark, values):
    assert spark_values(spark, values, "date") == [python_date(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.builds(lambda y, m, d: f"{y:04d}-{m}-{d}", st.integers(1, 9999), st.integers(0, 14), st.integers(0, 33)), min_size=1, max_size=200))
def test_date_rule_on_near_valid_dates(spark, values):
    assert spark_values(spark, values, "date") == [python_date(v) for v in values]
