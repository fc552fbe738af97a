"""Orders refreshed from complete folders only, restated revenue, and proposed contracts, on small made-up feeds."""

import datetime as dt
import os

import pyarrow.parquet as pq
from feedline.operators.proposal import propose_contract
from feedline.plans import retail
from tests.feeds import  write_feeds


def order(key, customer=1, day="2024-01-05", quantity=1, price="10.00"):
    return [str(key), str(customer), day, "lamp", str(quantity), price, "paid", "EUR"]


def in_folders(folder, paths):
    """Give landed files paths of their own."""
    files = pq.read_table(os.path.join(folder, "feed_files.parquet")).to_pylist()
    schema = pq.read_schema(os.path.join(folder, "feed_files.parquet"))
    renamed = [row | {"path": paths[row["file_id"]]} for row in files]
    pq.write_table(type(pq.read_table(os.path.join(folder, "feed_files.parquet"))).from_pylist(renamed, schema), os.path.join(folder, "feed_files.parquet"))


def test_revenue_is_restated_month_by_month(spark, scratch):
    at = lambda month, day=10: dt.datetime(2024, month, day)
    folder = write_feeds(
        scratch,
        [
            (1, "orders", at(1), [order(1), order(2, price="5.00"), order(3, price="?")]),
            (2, "orders", at(2), [order(1)]),  # resent as it stands
            (3, "orders", at(4), [order(2, day="2023-12-31", price="7.00"), order(4, price="1.005"), order("", price="9.00")]),
            (4, "orders", at(4, 20), [order(4, price="2.00")]),
            (5, "orders", at(5), []),
            (6, "orders", at(6), [order(5, day="soon", price="?")]),
        ],
    )
    rows = {(str(r.report_month)[:7], r.order_month and str(r.order_month)[:7]): (r.orders, r.total_revenue, r.change) for r in retail.revenue_restatements(spark, folder).collect()}
    january = {("2024-01", "2024-01"): (3, 15.0, 15.0), ("2024-02", "2024-01"): (3, 15.0, 0.0), ("2024-03", "2024-01"): (3, 15.0, 0.0)}
    spring = {("2024-04", "2024-01"): (3, 12.0, -3.0), ("2024-05", "2024-01"): (3, 12.0, 0.0), ("2024-06", "2024-01"): (3, 12.0, 0.0)}
    moved = {("2024-04", "2023-12"): (1, 7.0, 7.0), ("2024-05", "2023-12"): (1, 7.0, 0.0), ("2024-06", "2023-12"): (1, 7.0, 0.0)}
    assert rows == january | spring | moved | {("2024-06", None): (1, None, None)}


def test_a_proposed_contract_names_columns_and_types(spark):
    files = spark.createDataFrame(
        [(1, "a", ["Id", "When", "Day", "Amount", "Note", "Id"]), (2, "a", ["amount", "New", "Even"]), (3, "b", ["only"])],
        "file_id long, feed string, header array<string>",
    )
    first = [
        ["1", "2024-01-02 10:00:00", "2024-01-02", "1.5", "x", "text"],
        ["+2", "2024-01-02T10:00:00Z", "2024-1-2", "7", "", "text"],
        ["99999999999", " ", "2024-02-30", "n/a", "3", "text"],
    ]
    second = [["2e3", "", "1"], ["4", None, "one"]]
    rows = [(1, i, r) for i, r in enumerate(first)] + [(2, i, r) for i, r in enumerate(second)] + [(1, 0, first[0]), (9, 0, ["stray"])]
    proposed = propose_contract(files, spark.createDataFrame(rows, "file_id long, row_no int, fields array<string>"))
    assert {tuple(r) for r in proposed.collect()} == {
        ("a", "id", 1, 3, "int", 2), ("a", "when", 1, 2, "timestamp", 2), ("a", "day", 1, 3, "date", 2), ("a", "amount", 2, 5, "double", 4),
        ("a", "note", 1, 2, "string", 2), ("a", "new", 1, 0, "string", 0), ("a", "even", 1, 2, "string", 2), ("b", "only", 1, 0, "string", 0),
    }
