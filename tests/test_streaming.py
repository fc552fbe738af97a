"""Streaming ingestion appends each landed file exactly once across restarts."""

import os
import time

from feedline.streaming import ingest


def write(root, rel, text, stamp):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    os.utime(path, (stamp, stamp))


def test_bronze_stream_restart_neither_skips_nor_repeats(spark, scratch):
    root, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    now = time.time() - 1000
    write(root, "landing/orders/d1/a.csv", "order_id,Qty\n1,2\n2,3\n", now)
    write(root, "landing/orders/d1/b.csv", "Qty,order_id\n4,3\n", now + 1)
    first = ingest.bronze_stream(spark, root, "landing/orders", ["order_id", "qty"], state, files_per_batch=1)
    assert sorted((r.order_id, r.qty) for r in first.collect()) == [("1", "2"), ("2", "3"), ("3", "4")]
    write(root, "landing/orders/d2/c.csv", "order_id\n5\n", now + 2)
    second = ingest.bronze_stream(spark, root, "landing/orders", ["order_id", "qty"], state, files_per_batch=1)
    assert sorted((r.order_id, r.qty) for r in second.collect()) == [("1", "2"), ("2", "3"), ("3", "4"), ("5", None)]


def test_daily_watermark_does_not_depend_on_batch_size(spark, scratch):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    header = ["order_id", "order_date"]
    files = spark.createDataFrame(
        [(i, "orders", f"f{i}.csv", header, dt.datetime(2024, 3, i)) for i in (1, 2, 3)],
        "file_id long, feed string, path string, header array<string>, landed_at timestamp",
    )
    # made-up order records: the second file is dated well past the first file's dates,
    # so the third file's old dates fall behind the watermark
    records = {
        1: [["1", "2024-02-01"], ["2", "2024-02-02"]],
        2: [["3", "2024-02-20"], ["3", "2024-02-20"]],
        3: [["4", "2024-02-16"], ["5", "2024-02-18"], ["", "2024-02-01"]],
    }
    results = []
    for size in (1, 3):
        folder = os.path.join(scratch, f"in{size}")
        os.makedirs(folder)
        now = time.time() - 1000
        for file_id, rows in records.items():
            path = os.path.join(folder, f"r{file_id}.parquet")
            pq.write_table(pa.table({"file_id": [file_id] * len(rows), "row_no": list(range(1, len(rows) + 1)), "fields": rows}), path)
            os.utime(path, (now + file_id, now + file_id))
        out = ingest.daily_watermarked_stream(spark, folder, files, os.path.join(scratch, f"state{size}"), files_per_batch=size)
        results.append(sorted((r.order_date.isoformat(), r.records, r.orders, r.late_records) for r in out.collect()))
    # watermark for file 3 is 2024-02-20 minus 3 days = 2024-02-17
    expected = [
        ("2024-02-01", 1, 1, 1), ("2024-02-02", 1, 1, 0), ("2024-02-16", 0, 0, 1),
        ("2024-02-18", 1, 1, 0), ("2024-02-20", 2, 1, 0),
    ]
    assert results[0] == results[1] == expected


def test_bronze_stream_refuses_to_cut_wide_files(spark, scratch):
    import pytest

    root, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    write(root, "landing/orders/d1/w.csv", "a,b,c\n1,2,3\n", time.time() - 100)
    with pytest.raises(Exception, match="max_fields"):
        ingest.bronze_stream(spark, root, "landing/orders", ["a", "c"], state, max_fields=2)


def test_a_backlog_of_small_files_is_one_batch(spark, scratch):
    # 60 made-up files with one order each
    root, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    for i in range(60):
        write(root, f"landing/orders/d1/{i}.csv", f"order_id\n{i}\n", time.time() - 1000 + i)
    landed = ingest.bronze_stream(spark, root, "landing/orders", ["order_id"], state)
    assert sorted(int(r.order_id) for r in landed.collect()) == list(range(60))
    assert spark.read.parquet(os.path.join(state, "bronze", "commits")).count() == 1
