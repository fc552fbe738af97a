"""Jobs that replace several stored tables together, on feeds worked out by hand."""

import datetime as dt
import os

import pytest

from feedline.plans import mart, retail
from tests.feeds import HEADERS, write_feeds


def order(order_id, customer_id="", quantity=2, price=1.5, currency="EUR"):
    return [order_id, customer_id, "2024-01-05", "pen", quantity, price, "PAID", currency]


def person(country, customer_id=7):
    return [customer_id, "A", "", country, ""]


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


def test_facts_take_the_version_of_their_time(spark, scratch):
    """Customer 7 moves from IN (day 5) to US (day 40) to FR (day 80); orders land before, between and after."""
    landed = [(1, "customers", 5, [person("IN")]), (2, "customers", 40, [person("US")]), (3, "customers", 80, [person("FR"), person("DE", 8)])]
    days = {1: 2, 2: 5, 3: 39, 4: 40, 5: 79, 6: 200}
    landed += [(10 + i, "orders", day, [order(i, 7)]) for i, day in days.items()]
    landed += [(20, "orders", 100, [order(7, 99), order(8), order(9, 8, quantity="x")]), (30, "payments", 1, [[1, 2, 1.25, "card", ""], [2, 2, "", "card", ""], [3, 2, 1.5, "card", ""], [4, "", 5, "card", ""], [5, 3, "", "", ""]])]
    got = {r.order_id: (r.customer_version, r.country, r.order_value, r.payments, r.paid) for r in mart.sales_mart_refresh(spark, write_feeds(scratch, landed)).collect()}
    assert got == {
        1: (1, "IN", 3.0, 0, None), 2: (1, "IN", 3.0, 3, 2.75), 3: (1, "IN", 3.0, 1, None), 4: (2, "US", 3.0, 0, None),
        5: (2, "US", 3.0, 0, None), 6: (3, "FR", 3.0, 0, None), 7: (None, None, 3.0, 0, None), 8: (None, None, 3.0, 0, None), 9: (1, "DE", None, 0, None),
    }


def test_stored_silver_is_replaced(spark, scratch):
    output = os.path.join(scratch, "silver")
    for n in (3, 1):
        tables = write_feeds(os.path.join(scratch, str(n)), [(1, "orders", 1, [order(i) for i in range(n)])])
        assert retail.orders_silver(spark, tables, output).count() == n
        assert retail.revenue_by_customer(spark, tables, output).first().order_count == n


def test_reports_agree_with_their_queries(spark, tables_dir):
    reports = mart.retail_reports_refresh(spark, tables_dir)
    totals = {r.report: r.n for r in reports.groupBy("report").agg({"orders": "sum"}).withColumnRenamed("sum(orders)", "n").collect()}
    assert len(totals) == 5 and set(totals.values()) == {retail.silver_rows(spark, tables_dir, mart.ORDERS).count()}
    months = reports.where("report = 'revenue_by_month'").select("month", "currency", "total_revenue", "orders")
    assert rows(months) == rows(retail.revenue_by_month(spark, tables_dir))


def test_published_releases_differ_by_the_new_column(spark, tables_dir):
    found = {(r.release, r.table_name, r.column_name): (r.col_no, r.data_type, r.table_rows) for r in mart.publish_silver_release(spark, tables_dir).collect()}
    first, second = ({k[1:]: v for k, v in found.items() if k[0] == n} for n in (1, 2))
    orders = first["orders", "order_id"][2]
    assert second == first | {("orders", "currency"): (8, "string", orders)}


def test_aliases_change_only_files_that_lack_the_column(spark, data_root, scratch):
    header = ["Qty", *(n for n in HEADERS["orders"] if n != "quantity")]
    both = ["Qty", *HEADERS["orders"]]
    tables = write_feeds(scratch, [
        (1, "orders", 1, [[5, 1, 7, "2024-01-05", "pen", 1.5, "PAID", "EUR"]], header),
        (2, "orders", 2, [[9, *order(2)]], both),
        (3, "orders", 3, [[3, "", "2024-01-05", "pen", 4, 1, "", ""]], ["OrderID", *HEADERS["orders"][1:]]),
        (4, "payments", 1, [[1, 1, 2, "card", ""]]),
    ])
    spark.read.parquet(f"{data_root}/sf0.001/feed_columns.parquet").write.parquet(f"{tables}/feed_columns.parquet")
    impact = {(r.feed, r.column_name): tuple(r)[2:] for r in mart.contract_change_impact(spark, tables).collect()}
    assert impact.pop(("orders", "quantity")) == (2, 3, 1, 0, 1)
    assert all(v == ((2, 3, 1, 0, 0) if feed == "orders" else (v[0], v[0], 0, 0, 0)) for (feed, _), v in impact.items())


def test_files_without_aliases_are_conformed_once(spark, data_root, scratch, monkeypatch):
    """Order 5 and the customer without an id come in files with and without an alias."""
    conformed, silver = [], mart.silver
    monkeypatch.setattr(mart, "silver", lambda files, *args: conformed.extend(f.file_id for f in files.collect()) or silver(files, *args))
    qty = ["Qty" if n == "quantity" else n for n in HEADERS["orders"]]
    mail = ["E-Mail" if n == "email" else n for n in HEADERS["customers"]]
    # made-up orders and customers
    tables = write_feeds(scratch, [
        (1, "orders", 1, [order(5, quantity=8), order(5, quantity=8), order(6), order("")]),
        (2, "orders", 2, [order(5, quantity=7), order(7)], qty),
        (3, "customers", 1, [["", "A", "b@x.test", "IN", ""], [1, "B", "", "IN", ""]]),
        (4, "customers", 2, [["", "A", "a@x.test", "IN", ""]], mail),
    ])
    spark.read.parquet(f"{data_root}/sf0.001/feed_columns.parquet").write.parquet(f"{tables}/feed_columns.parquet")
    impact = {(r.feed, r.column_name): tuple(r)[2:] for r in mart.contract_change_impact(spark, tables).collect()}
    assert sorted(conformed) == [1, 2, 2, 3, 4, 4]
    # without the alias the quantity 8 comes before the missing one, with it 7 comes before 8; order 7 gains its quantity
    assert impact.pop(("orders", "quantity")) == (3, 3, 0, 0, 2) and impact.pop(("customers", "email")) == (2, 2, 0, 0, 1)
    counts = {"orders": 3, "customers": 2, "payments": 0}
    assert all(v == (counts[feed], counts[feed], 0, 0, 0) for (feed, _), v in impact.items())


def test_two_releases_of_a_run_conform_each_feed_once(spark, scratch, monkeypatch):
    conformed = []
    monkeypatch.setattr(mart, "silver_rows", lambda s, d, contract: conformed.append(contract.feed) or retail.silver_rows(s, d, contract))
    monkeypatch.setattr(mart, "declared_contracts", lambda *_: {c.feed: c for c in mart.FEEDS})
    # made-up customer
    tables = write_feeds(scratch, [(1, "customers", 1, [[7, "A", "", "IN", ""]])])
    found = {(r.release, r.table_name): r.table_rows for r in mart.publish_silver_release(spark, tables).collect()}
    assert found[1, "customers"] == found[2, "customers"] == 1
    assert sorted(conformed) == ["customers", "orders", "payments"]
