"""Format drift, drift injection and the export round trip, checked directly."""

import datetime as dt

from pyspark.sql import functions as F

from feedline.contracts import ORDERS
from feedline.operators import insight, synthetic
from feedline.plans import retail
from feedline.plans import synthetic as synthetic_jobs


def test_format_drift_flags_a_file_with_new_formats(spark):
    # made-up landed values: four past files use yyyy-mm-dd, the last file half dd/mm/yyyy
    files = spark.createDataFrame(
        [(i, "orders", dt.datetime(2024, 1, 1) + dt.timedelta(days=10 * i)) for i in range(1, 6)],
        "file_id long, feed string, landed_at timestamp",
    )
    rows = [(i, "order_date", "2024-01-05") for i in range(1, 5) for _ in range(40)]
    rows += [(5, "order_date", "2024-02-01")] * 10 + [(5, "order_date", "01/02/2024")] * 10
    values = spark.createDataFrame(rows, "file_id long, column_name string, value string")
    got = insight.format_drift(values, files).collect()
    assert len(got) == 1
    row = got[0]
    assert (row.file_id, row.values, row.novel_values, row.top_novel_shape, row.drifted) == (5, 20, 10, "9/9/9", True)
    assert row.novel_share == 0.5


def test_long_values_are_shaped_whole(spark):
    long_text = "a1" * 5000
    df = spark.createDataFrame([(long_text,)], "v string")
    assert df.select(insight.value_shape(F.col("v"))).first()[0] == "a9" * 5000


def test_inject_drift_changes_only_the_first_row(spark, tables_dir):
    silver = retail.silver_rows(spark, tables_dir, ORDERS)
    clean = {r._order_id: r for r in synthetic.silver_as_text(silver).collect()}
    drifted = synthetic.inject_drift(silver).collect()
    first = min(clean)
    assert len(drifted) == len(clean)
    for row in drifted:
        source = clean[int(row.order_id)]
        assert row.notes == synthetic.DRIFT_NOTE
        if int(row.order_id) == first:
            assert row.unit_price_raw == "1" and row.product == source.product + "\x00\x1f"
        else:
            assert row.unit_price_raw == source.unit_price and row.product == source.product
        assert (row.customer_id, row.order_date, row.quantity, row.currency) == (
            source.customer_id, source.order_date, source.quantity, source.currency)


def test_drift_is_absorbed_except_the_changed_price(spark, tables_dir):
    rows = synthetic_jobs.drift_absorption_check(spark, tables_dir).collect()
    assert [(r.column_name, r.actual) for r in rows] == [("unit_price", "1.00")]


def test_exported_revenue_casts_back_to_gold(spark, tables_dir):
    back = retail.export_revenue_csv(spark, tables_dir).select(
        F.col("customer_id").cast("int"), F.col("total_revenue").cast("double"), F.col("order_count").cast("bigint")
    )
    gold = retail.revenue_by_customer(spark, tables_dir)
    assert sorted(back.collect(), key=repr) == sorted(gold.collect(), key=repr)
