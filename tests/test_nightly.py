"""Daily merges, arrival checks and withdrawn files, on feeds worked out by hand and on the sample tables."""

import datetime as dt
import os

import pandas as pd
import pytest

from feedline.contracts import ORDERS
from feedline.operators.arrival import ordered_md5
from feedline.plans import nightly
from tests.feeds import HEADERS, announced, csv_bytes, write_feeds


def order(order_id, customer_id=1, quantity=1, price=2.5):
    return [order_id, customer_id, "2024-01-05", "pen", quantity, price, "PAID", "EUR"]


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


def day(n):
    return dt.date(2024, 1, n)


def test_every_status_of_a_landed_file(spark, scratch):
    records = [["1", "a,b", "é@x", "IN", ""], ["2", "", "y", "US", "2024-01-01"]]
    whole = csv_bytes(HEADERS["customers"], records)
    landed = [(i, "customers", i, records) for i in (1, 2, 3, 4, 5)] + [(7, "orders", 7, [])]
    path = "landing/customers_{}.csv".format
    empty = csv_bytes(HEADERS["orders"], [])
    sent = [
        announced(path(1), "customers", whole, 2),
        announced(path(2), "customers", whole + b"x", 2),
        announced(path(3), "customers", whole, 2, digest=False),
        announced(path(4), "customers", whole[:-1] + b"\r", 2),
        announced(path(6), "customers", whole, 2),
        announced("landing/orders_7.csv", "orders", empty, 0),
    ]
    tables = write_feeds(scratch, landed, sent)
    report = nightly.verify_landing(spark, tables)
    size = len(whole)
    assert rows(report) == sorted([
        (path(1), "customers", size, size, 2, 2, "OK"),
        (path(2), "customers", size + 1, size, 2, 2, "SIZE_MISMATCH"),
        (path(3), "customers", size, size, 2, 2, "UNVERIFIED"),
        (path(4), "customers", size, size, 2, 2, "CONTENT_MISMATCH"),
        (path(5), "customers", None, size, None, 2, "UNANNOUNCED"),
        (path(6), "customers", size, None, 2, None, "MISSING"),
        ("landing/orders_7.csv", "orders", len(empty), len(empty), 0, 0, "OK"),
    ], key=repr)
    with pytest.raises(nightly.LandingFailed, match="3 announced"):
        nightly.require_landed(report)
    nightly.require_landed(report.where("status IN ('OK', 'UNANNOUNCED', 'UNVERIFIED')"))


def test_digest_does_not_depend_on_batches():
    lines = [(1, -1, "h\n"), (1, 1, "a\n"), (1, 1, "a\n"), (1, 2, "a\n"), (2, -1, "h\n"), (3, -1, "k\n"), (3, 1, "b\n")]
    frame = pd.DataFrame(lines, columns=["file_id", "row_no", "line"])
    found = []
    for size in range(1, 8):
        parts = (frame[i : i + size].reset_index(drop=True) for i in range(0, 7, size))
        found.append([tuple(r) for part in ordered_md5(parts) for r in part.itertuples(index=False)])
    whole = [(f, announced("", "", content, 0)[4].lower()) for f, content in ((1, b"h\na\na\n"), (2, b"h\n"), (3, b"k\nb\n"))]
    assert found == [whole] * 7


@pytest.fixture()
def three_days(scratch):
    """Order 1 changes on day 2 and again within day 4; order 2 is sent again as it was; one record has no key."""
    return write_feeds(os.path.join(scratch, "tables"), [
        (1, "orders", 1, [order(1), order(2), order("")]),
        (2, "orders", 2, [order(1, quantity=9), order(2)]),
        (3, "orders", 4, [order(1, quantity=5), order(3)]),
        (4, "orders", dt.datetime(2024, 1, 4, 13), [order(1, quantity=9), order(3), order(3, quantity=2)]),
        (5, "customers", 2, [["", "nobody", "", "", ""], [1, "A", "", "IN", ""]]),
        (6, "customers", 4, [["x", "no one", "", "", ""]]),
    ])


def test_run_log_worked_out_by_hand(spark, three_days, scratch):
    want = [
        ("customers", day(2), 1, 2, 2, 0, 2), ("customers", day(4), 1, 1, 0, 1, 2),
        ("orders", day(1), 1, 3, 2, 0, 2), ("orders", day(2), 1, 2, 0, 1, 2), ("orders", day(4), 2, 5, 1, 0, 3),
    ]
    state = os.path.join(scratch, "nights")
    assert rows(nightly.daily_incremental_refresh(spark, three_days)) == want
    for night in (1, 2, 3, 4):
        log = nightly.daily_incremental_refresh(spark, three_days, state, until=day(night))
        assert rows(log) == [r for r in want if r[1] <= day(night)]
    assert rows(nightly.daily_incremental_refresh(spark, three_days, state)) == want


def test_copies_of_a_record_count_once_without_a_shuffle_of_records(spark, three_days, monkeypatch):
    # every made-up order record is stored twice
    path = os.path.join(three_days, "order_rows.parquet")
    records = pd.read_parquet(path)
    pd.concat([records, records]).to_parquet(path, index=False)
    plans, typed = [], nightly.typed_records
    monkeypatch.setattr(nightly, "typed_records", lambda *args, **named: plans.append(typed(*args, **named)) or plans[-1])
    log = rows(nightly.daily_incremental_refresh(spark, three_days))
    assert [r for r in log if r[0] == "orders"] == [("orders", day(1), 1, 3, 2, 0, 2), ("orders", day(2), 1, 2, 0, 1, 2), ("orders", day(4), 2, 5, 1, 0, 3)]
    assert plans and not any("row_no" in line for p in plans for line in p._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line)


def test_a_run_reads_only_its_own_days(spark, three_days, scratch):
    folder = os.path.join(scratch, "laid-out")
    own = nightly.new_records(spark, three_days, ORDERS, folder, day(2), day(4))
    scan = own._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(landed_day" in scan and own.count() == 5
    # a file that lands later goes to a folder of its own, the only one that its night's run opens
    pen = [(9, "orders", 9, [order(77)])]
    late = nightly.new_records(spark, write_feeds(os.path.join(scratch, "late"), pen), ORDERS, folder, day(4), day(9))
    assert [r.order_id for r in late.collect()] == [77]
    assert all("landed_day=2024-01-09" in file for file in late.inputFiles())


def test_history_changes_day_by_day(spark, scratch):
    person = lambda name: [7, name, "", "IN", ""]
    tables = write_feeds(os.path.join(scratch, "t"), [
        (1, "customers", 1, [person("A")]), (2, "customers", 2, [person("A")]),
        (3, "customers", 3, [person("B"), person("C")]), (4, "customers", 5, [person("C"), [8, "Z", "", "", ""]]),
    ])
    want = [(1, 7, 1, "A", None), (3, 7, 1, "A", 3), (3, 7, 2, "B", 3), (3, 7, 3, "C", None), (5, 8, 1, "Z", None)]
    short = lambda table: sorted((r.batch_day.day, r.customer_id, r.version, r.name, r.valid_to and r.valid_to.day) for r in table.collect() if r.is_current == (r.valid_to is None))
    assert short(nightly.customers_history_incremental(spark, tables)) == want
    for night in range(1, 6):
        changes = nightly.customers_history_incremental(spark, tables, os.path.join(scratch, "h"), until=day(night))
        assert short(changes) == [r for r in want if r[0] <= night]
