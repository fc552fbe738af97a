"""Upserts by landing position and versioned history: batch size, re-merges and
restarts do not change the result."""

import datetime as dt
import os
from feedline.operators import incremental


def test_latest_landing_position_wins(spark):
    t = dt.datetime
    rows = spark.createDataFrame(
        [(1, t(2024, 1, 1), 1, 1, "a"), (1, t(2024, 1, 2), 2, 1, "b"), (1, t(2024, 1, 2), 2, 2, "c"), (None, t(2024, 1, 1), 1, 3, "n")],
        "k int, landed_at timestamp, file_id long, row_no long, v string",
    )
    got = {r.k: r.v for r in incremental.latest_per_key(rows, "k", ["v"]).collect()}
    assert got == {1: "c", None: "n"}


def history_records(spark, values):
    # made-up customer versions: (customer_id, day, file_id, row_no, name)
    return spark.createDataFrame(
        [(k, dt.datetime(2024, 1, d), f, r, n, None, "IN", None) for k, d, f, r, n in values],
        "customer_id int, landed_at timestamp, file_id long, row_no long, name string, email string, country string, signup_date date",
    )


ATTRS = ["name", "email", "country", "signup_date"]


def test_history_versions_and_return_to_old_values(spark):
    recs = history_records(spark, [(7, 1, 1, 1, "A"), (7, 2, 2, 1, "A"), (7, 3, 3, 1, "B"), (7, 4, 4, 1, "A"), (8, 1, 1, 2, None)])
    got = sorted((r.customer_id, r.version, r.name, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
                 for r in incremental.versions(recs, "customer_id", ATTRS).collect())
    assert got == [(7, 1, "A", 1, 3, False), (7, 2, "B", 3, 4, False), (7, 3, "A", 4, None, True), (8, 1, None, 1, None, True)]


def test_history_merge_equals_full_rebuild(spark):
    early = [(7, 1, 1, 1, "A"), (7, 3, 3, 1, "B"), (9, 2, 2, 1, "Z")]
    late = [(7, 5, 5, 1, "B"), (7, 6, 6, 1, "C"), (8, 6, 6, 2, "Q")]
    stored = incremental.merge_history(None, history_records(spark, early), "customer_id", ATTRS)
    merged = incremental.merge_history(stored, history_records(spark, late), "customer_id", ATTRS)
    full = incremental.versions(history_records(spark, early + late), "customer_id", ATTRS)
    cols = ["customer_id", "version", *ATTRS, "valid_from", "valid_to", "is_current"]
    assert sorted(map(repr, merged.select(*cols).collect())) == sorted(map(repr, full.select(*cols).collect()))
