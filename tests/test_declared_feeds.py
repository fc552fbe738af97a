"""A feed declared only in the contract table conforms with no new code."""

import datetime as dt
import os

import pytest

from feedline.plans import audit, insight


def test_new_feed_from_declaration_alone(spark, tables_dir, scratch):
    folder = os.path.join(scratch, "tables")
    for name in ("feed_files", "order_rows", "customer_rows", "payment_rows"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    declared = spark.read.parquet(f"{tables_dir}/feed_columns.parquet").unionByName(
        spark.createDataFrame(
            [("returns", 1, "return_id", "int", True, False), ("returns", 2, "amount", "double", False, False),
             ("returns", 3, "returned_on", "date", False, False)],
            "feed string, col_no int, column_name string, data_type string, is_key boolean, drop_null_key boolean",
        )
    )
    declared.write.parquet(f"{folder}/feed_columns.parquet")
    # made-up landed file and records of the new feed
    spark.createDataFrame(
        [(9000001, "returns", "landing/returns/2024-01-02/returns_9000001.csv", ["Return ID", "Amount", "Returned On"], dt.datetime(2024, 1, 2))],
        "file_id long, feed string, path string, header array<string>, landed_at timestamp",
    ).write.mode("append").parquet(f"{folder}/feed_files.parquet")
    spark.createDataFrame(
        [(9000001, 1, ["5", "12.50", "2024-01-02"]), (9000001, 2, ["05", " 3 ", "2024-1-3"]), (9000001, 3, ["x", "1", ""])],
        "file_id long, row_no long, fields array<string>",
    ).write.parquet(f"{folder}/return_rows.parquet")
    rows = {r.key_value: r["values"] for r in insight.contract_driven_conform(spark, folder).where("feed = 'returns'").collect()}
    assert rows == {"5": {"return_id": "5", "amount": "3.00", "returned_on": "2024-01-03"},
                    None: {"return_id": None, "amount": "1.00", "returned_on": None}}
    profile = {r.column_name: r for r in audit.column_profile(spark, folder).where("feed = 'returns'").collect()}
    assert profile["amount"].row_count == 2


def test_declared_feed_without_records_is_an_error(spark, tables_dir, scratch):
    for name in ("feed_files", "order_rows", "customer_rows", "feed_columns"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    for job in (audit.cast_failure_report, audit.column_profile, insight.contract_driven_conform):
        with pytest.raises(ValueError, match="payments"):
            job(spark, scratch)
