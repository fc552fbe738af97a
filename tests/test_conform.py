"""Conforming text rows to a contract: alignment, cleansing, casting, keys, dedupe."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from feedline.contracts import CUSTOMERS, ORDERS, PAYMENTS, contracts_from_table
from feedline.operators.conform import align, cleanse_selected, conform, keep_first_per_key, normalize_columns
from feedline.operators.silver import silver
from feedline.plans.retail import silver_rows

# A made-up order as its sender writes it; each test changes the fields it is about.
ORDER = {
    "order_id": "8841", "customer_id": "310", "order_date": "2024-09-17", "product": "oak shelf 80 cm",
    "quantity": "3", "unit_price": "74.25", "status": "SHIPPED",
}
BASE_COLS = list(ORDER)


def rows(spark, cols, values):
    return spark.createDataFrame([tuple(v) for v in values], ", ".join(f"`{c}` string" for c in cols))


def conformed(spark, **changes):
    """The made-up order after ``changes``, conformed; a field set to ``...`` isn't sent."""
    sent = {name: value for name, value in (ORDER | changes).items() if value is not ...}
    return conform(rows(spark, list(sent), [sent.values()]), ORDERS).collect()


@pytest.mark.parametrize(
    "field, sent, expected",
    [
        ("quantity", "3.9", 3), ("quantity", "3\u2028", None), ("quantity", "three", None), ("unit_price", "7425e-2", 74.25),
        ("unit_price", "74,25", None), ("order_date", "2024-9-7 23:59", dt.date(2024, 9, 7)), ("order_date", "2024-09-17 99:99", None),
        ("order_date", "2024-09-31", None), ("product", "\x7foak\x01 shelf ", "oak shelf"), ("product", " ", ""), ("status", ..., None),
        ("currency", "SEK", "SEK"),
    ],
)
def test_value_of_one_field(spark, field, sent, expected):
    assert [r[field] for r in conformed(spark, **{field: sent})] == [expected]


def test_columns_are_those_of_the_contract(spark):
    extra = conformed(spark, **{"shelf no.": "B7", "quantity": ..., " QUANTITY ": "12"})[0]
    assert list(extra.asDict()) == ORDERS.names and extra.quantity == 12


def test_instants_and_keys_of_other_feeds(spark):
    # made-up payment and customer
    paid = rows(spark, ["paid at", "payment_id", "amount"], [["2024-02-29T23:30:00-01:00", " 0052 ", ".5"]])
    got = conform(paid, PAYMENTS).select("payment_id", "amount", F.unix_timestamp("paid_at")).first()
    assert tuple(got) == (52, 0.5, 1_709_253_000)
    person = rows(spark, ["customer_id", "signup_date"], [["-6", "2022-12-1"]])
    assert conform(person, CUSTOMERS).first()[-1] == dt.date(2022, 12, 1)


def test_key_spellings_are_one_key_and_unusable_keys_go(spark):
    data = [[key, *list(ORDER.values())[1:]] for key in ("8841", "008841.0", "\t8841", "+8841", "", "A-8841", "99999999999", None)]
    assert [r.order_id for r in conform(rows(spark, BASE_COLS, data), ORDERS).collect()] == [8841]


def test_null_key_kept_once_for_customers(spark):
    data = [[None, "A", "a@x", "IN", "2023-01-01"], ["", "B", "b@x", "US", "2023-01-01"], ["zz", "C", None, "DE", None]]
    out = conform(rows(spark, CUSTOMERS.names, data), CUSTOMERS).collect()
    assert len(out) == 1 and out[0].customer_id is None and out[0].name == "A"


def test_survivor_is_first_by_other_columns_nulls_last(spark):
    data = [
        ["9", "5", "2024-01-02", "B", "1", "3", "PAID"],
        ["9", "5", "2024-01-01", None, "1", "3", "PAID"],
        ["9", None, "2024-01-01", "A", "1", "3", "PAID"],
        ["9", "5", "2024-01-01", "C", "1", "3", "PAID"],
    ]
    expected = Row(order_id=9, customer_id=5, order_date=dt.date(2024, 1, 1), product="C", quantity=1, unit_price=3.0, status="PAID", currency=None)
    for parts in (1, 3, 7):
        df = rows(spark, BASE_COLS, data).repartition(parts)
        assert conform(df, ORDERS).collect() == [expected]


def test_keep_first_per_key_groups_nulls(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), (1, None), (1, 5)], "k int, v int")
    assert sorted(keep_first_per_key(df, "k", ["v"]).collect(), key=repr) == sorted([Row(k=None, v=1), Row(k=1, v=5)], key=repr)


def test_header_collision_raises_naming_both(spark):
    df = spark.createDataFrame([("1", "2")], "`a b` string, `a-b` string")
    with pytest.raises(ValueError, match="a b.*a-b"):
        normalize_columns(df)


def test_case_only_mismatch_keeps_values(spark):
    df = rows(spark, ["order_id", "Status"], [["1", "PAID"]])
    assert align(df, ORDERS).first().status == "PAID"


def test_cleanse_selected(spark):
    df = spark.createDataFrame([(" a\t", 5, " b ")], "x string, n int, y string")
    assert cleanse_selected(df, []).first() == df.first()
    assert cleanse_selected(df).first() == Row(x="a", n=5, y="b")
    assert cleanse_selected(df, ["n"]).first().n == "5"


def test_silver_is_idempotent_and_ignores_column_order(spark, tables_dir):
    first = silver_rows(spark, tables_dir, ORDERS)
    again = conform(first.select(*reversed(first.columns)).select(*[F.col(c).cast("string") for c in ORDERS.names]), ORDERS, normalize=False)
    assertDataFrameEqual(again, first)


def test_contracts_from_declaration_match_built_in(spark, tables_dir):
    declared = contracts_from_table(spark.read.parquet(f"{tables_dir}/feed_columns.parquet"))
    assert declared["orders"] == ORDERS
    assert declared["customers"] == CUSTOMERS
    assert declared["payments"] == PAYMENTS


def test_silver_plan_has_one_shuffle_and_no_python(spark, tables_dir):
    files = spark.read.parquet(f"{tables_dir}/feed_files.parquet").where("feed = 'orders'")
    records = spark.read.parquet(f"{tables_dir}/order_rows.parquet")
    plan = silver(files, records, ORDERS)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # one shuffle for the per-key dedupe; the file register is broadcast
    assert plan.count("Exchange hashpartitioning") == 1
