"""Test-data jobs.  Sizes follow the landed tables, so generated volume grows with the
data: as many customers as landed customer records, as many orders as landed order
records.  Column names and order come from the ``feed_columns`` declaration."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.contracts import ORDERS
from feedline.operators import synthetic
from feedline.operators.conform import conform
from feedline.plans.audit import declared_contracts
from feedline.plans.retail import silver_rows
from feedline.sources.landed import feed_records
from feedline.sources.tables import new_run_dir

DEFAULT_SEED = 42


def _declared_order(spark: SparkSession, tables_dir: str, feed: str, df: DataFrame, skip=()) -> DataFrame:
    contract = declared_contracts(spark, tables_dir)[feed]
    return df.select(*[F.col(n).cast(t if t != "timestamp" else "timestamp").alias(n) for n, t in contract.columns if n not in skip])


def _sizes(spark: SparkSession, tables_dir: str) -> tuple[int, int]:
    customers = feed_records(spark, tables_dir, "customers").select("file_id", "row_no").distinct().count()
    orders = feed_records(spark, tables_dir, "orders").select("file_id", "row_no").distinct().count()
    return max(customers, 1), max(orders, 1)


def generate_customers(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Seeded customers feed, as many rows as landed customer records, also written as headed CSV."""
    n, _ = _sizes(spark, tables_dir)
    rows = _declared_order(spark, tables_dir, "customers", synthetic.generate_customers(spark, n, seed))
    synthetic.write_headed_csv(rows, out or new_run_dir(spark, "generated_customers"))
    return rows


def generate_orders(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Seeded orders feed pointing into the generated customers, as many rows as landed order records, also written as headed CSV."""
    c, n = _sizes(spark, tables_dir)
    rows = _declared_order(spark, tables_dir, "orders", synthetic.generate_orders(spark, n, c, seed), skip=("currency",))
    synthetic.write_headed_csv(rows, out or new_run_dir(spark, "generated_orders"))
    return rows


def generate_payments(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Seeded payments for about four in five generated orders, gap-free ids, also written as headed CSV."""
    c, n = _sizes(spark, tables_dir)
    orders = synthetic.generate_orders(spark, n, c, seed)
    rows = _declared_order(spark, tables_dir, "payments", synthetic.generate_payments(orders, seed))
    synthetic.write_headed_csv(rows, out or new_run_dir(spark, "generated_payments"))
    return rows


def inject_drift(
    spark: SparkSession, tables_dir: str, out: str | None = None, silver: DataFrame | None = None
) -> DataFrame:
    """Drift the conformed orders and write them as a headed CSV folder; returns the
    drifted rows.  ``silver`` reuses already conformed orders."""
    if silver is None:
        silver = silver_rows(spark, tables_dir, ORDERS).checkpoint()
    drifted = synthetic.inject_drift(silver).checkpoint()
    synthetic.write_headed_csv(synthetic.drifted_csv_frame(drifted), out or new_run_dir(spark, "drifted_orders"))
    return drifted


def drift_absorption_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the drifted CSV exactly as silver does and list every (order, column)
    whose text differs from clean silver, status excepted."""
    folder = posixpath.join(new_run_dir(spark, "drift_check"), "drifted")
    silver = silver_rows(spark, tables_dir, ORDERS).checkpoint()
    inject_drift(spark, tables_dir, folder, silver)
    raw = spark.read.option("header", "true").option("escape", '"').csv(folder)
    drifted_silver = conform(raw, ORDERS)
    clean = synthetic.silver_as_text(silver)
    back = synthetic.silver_as_text(drifted_silver)
    columns = [c for c in ORDERS.names if c not in ("order_id", "status")]
    return synthetic.drift_differences(clean, back, ["order_id", *columns]).where(F.col("column_name") != "order_id")
