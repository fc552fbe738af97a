"""Landing CSV folders whose files have different headers, and record-level copies."""

import os

from pyspark.sql import Row
from feedline.sources import csv_landing


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_each_file_binds_by_its_own_header(spark, scratch):
    write(scratch, "landing/t/d1/f1.csv", "a,b\n1,2\n")
    write(scratch, "landing/t/d2/f2.csv", "b,a\n3,4\n")
    out = csv_landing.land_csv_folder(spark, scratch, "landing/t", ["a", "b"])
    assert sorted(out.collect()) == sorted(
        [Row(source_path="landing/t/d1/f1.csv", a="1", b="2"), Row(source_path="landing/t/d2/f2.csv", a="4", b="3")]
    )


def test_ragged_rows_empty_fields_and_quotes(spark, scratch):
    # made-up feed rows: a short row, a long row, an empty field, a quoted comma,
    # padding and a control character, under a header with a byte-order mark
    write(scratch, "landing/t/d/f.csv", '﻿Order ID,Unit Price!!,notes\n1\n2,"1,234.50",x,EXTRA\n3,,  pad \x01\n')
    out = csv_landing.land_csv_folder(spark, scratch, "landing/t", ["order_id", "unit_price", "notes", "status"])
    got = sorted(out.drop("source_path").collect(), key=lambda r: r.order_id)
    assert got == [
        Row(order_id="1", unit_price=None, notes=None, status=None),
        Row(order_id="2", unit_price="1,234.50", notes="x", status=None),
        Row(order_id="3", unit_price=None, notes="  pad \x01", status=None),
    ]


def test_reader_options_reach_header_and_records(spark, scratch):
    write(scratch, "landing/t/d/f.csv", "a;b\n'x;y';2\n")
    options = {"sep": ";", "quote": "'", "multiLine": "false"}
    out = csv_landing.land_csv_folder(spark, scratch, "landing/t", ["b", "a"], options=options)
    assert out.first() == Row(source_path="landing/t/d/f.csv", b="2", a="x;y")


def test_first_of_two_alike_names_wins(spark, scratch):
    write(scratch, "landing/t/d/f.csv", "Notes,notes!\nfirst,second\n")
    out = csv_landing.land_csv_folder(spark, scratch, "landing/t", ["notes"])
    assert out.first().notes == "first"


def test_header_only_file_lands_no_rows(spark, scratch):
    write(scratch, "landing/t/d/empty.csv", "a,b\n")
    write(scratch, "landing/t/d/one.csv", "a,b\n1,2\n")
    assert csv_landing.land_csv_folder(spark, scratch, "landing/t", ["a"]).count() == 1
