"""Retail jobs over a folder of landed tables (``feed_files``, ``order_rows``,
``customer_rows``, ``payment_rows`` as Parquet).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that store a table write it to a fresh folder
in the shared checkpoint folder, or replace the one of that name under ``output``, and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.contracts import CUSTOMERS, ORDERS, PAYMENTS, Contract
from feedline.operators import integrity, quality, revenue
from feedline.operators.silver import silver, typed_records
from feedline.sources.landed import feed_files, feed_records
from feedline.sources.releases import replace_table
from feedline.sources.tables import new_run_dir


def silver_rows(spark: SparkSession, tables_dir: str, contract: Contract) -> DataFrame:
    """Lazy silver rows of one feed (not stored)."""
    files = feed_files(spark, tables_dir, contract.feed)
    return silver(files, feed_records(spark, tables_dir, contract.feed), contract)


def typed_feed_records(
    spark: SparkSession, tables_dir: str, contract: Contract, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every record of a feed bound, cleansed and cast, a stored-twice record once."""
    files = feed_files(spark, tables_dir, contract.feed)
    return typed_records(files, feed_records(spark, tables_dir, contract.feed), contract, keep=keep)


def store_silver(spark: SparkSession, tables_dir: str, contract: Contract, output: str | None) -> DataFrame:
    """Conform a feed and store its silver table."""
    return replace_table(silver_rows(spark, tables_dir, contract), f"{contract.feed}_silver", output)


def orders_silver(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Conform landed orders and store the silver orders table."""
    return store_silver(spark, tables_dir, ORDERS, output)


def customers_silver(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Conform landed customers (the NULL id kept as one row) and store the table."""
    return store_silver(spark, tables_dir, CUSTOMERS, output)


def payments_silver(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Conform landed payments (the NULL id kept as one row) and store the table."""
    return store_silver(spark, tables_dir, PAYMENTS, output)


def revenue_by_customer(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Gold: revenue and distinct orders per customer, stored, returned sorted."""
    gold = revenue.revenue_by_customer(silver_rows(spark, tables_dir, ORDERS))
    return replace_table(gold, "revenue_by_customer", output).orderBy(F.col("customer_id").asc_nulls_first())


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return revenue.top_customers(revenue.revenue_by_customer(silver_rows(spark, tables_dir, ORDERS)))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and buying customers per customer country."""
    return revenue.revenue_by_country(silver_rows(spark, tables_dir, ORDERS), silver_rows(spark, tables_dir, CUSTOMERS))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per order month and currency."""
    return revenue.revenue_by_month(silver_rows(spark, tables_dir, ORDERS))


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and orders per product."""
    return revenue.revenue_by_product(silver_rows(spark, tables_dir, ORDERS))


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per order status."""
    return revenue.order_status_summary(silver_rows(spark, tables_dir, ORDERS))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per known customer with order count, revenue and first and last order dates."""
    return revenue.customer_order_summary(
        silver_rows(spark, tables_dir, ORDERS), silver_rows(spark, tables_dir, CUSTOMERS)
    )


def payments_by_method_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payment count and amount per payment method."""
    return revenue.payments_by_method_day(silver_rows(spark, tables_dir, PAYMENTS))


def order_payment_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paid order: order value, sum of payments, payment count and the balance."""
    return revenue.order_payment_balance(silver_rows(spark, tables_dir, ORDERS), silver_rows(spark, tables_dir, PAYMENTS))


def hot_customer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least 1% of all order records (before deduplication)."""
    records = typed_feed_records(spark, tables_dir, ORDERS).select("customer_id")
    return revenue.key_share(records, "customer_id", 0.01)


def unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed orders that no conformed payment refers to."""
    return integrity.unpaid_orders(silver_rows(spark, tables_dir, ORDERS), silver_rows(spark, tables_dir, PAYMENTS))


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed payments that point at no conformed order."""
    return integrity.orphan_payments(silver_rows(spark, tables_dir, PAYMENTS), silver_rows(spark, tables_dir, ORDERS))


def orders_unknown_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed orders whose customer is missing from conformed customers."""
    return integrity.orders_unknown_customer(
        silver_rows(spark, tables_dir, ORDERS), silver_rows(spark, tables_dir, CUSTOMERS)
    )


def referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken links between conformed feeds: orders to customers and payments to orders."""
    return integrity.referential_integrity_report(
        silver_rows(spark, tables_dir, ORDERS),
        silver_rows(spark, tables_dir, CUSTOMERS),
        silver_rows(spark, tables_dir, PAYMENTS),
    )


MONEY_COLUMN = {"orders": "unit_price", "customers": None, "payments": "amount"}


def silver_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key completeness, key uniqueness and non-negative money for all three feeds."""
    reports = []
    for contract in (ORDERS, CUSTOMERS, PAYMENTS):
        rules = quality.silver_rules(contract.key, MONEY_COLUMN[contract.feed])
        reports.append(
            quality.report(silver_rows(spark, tables_dir, contract), rules).select(
                F.lit(contract.feed).alias("feed"), "*"
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def orders_quality_gate(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Check conformed orders before storing them; a failing rule leaves the stored
    silver table as it was.  Returns the report.

    The silver rows are checkpointed once (a reliable checkpoint in the shared folder),
    so the rules and the write read the same rows without recomputing them.
    """
    rows = silver_rows(spark, tables_dir, ORDERS).checkpoint()
    rules = [
        quality.not_null("order_id"),
        quality.unique("order_id"),
        quality.non_negative("unit_price"),
    ]
    result = quality.report(rows, rules).checkpoint()
    if result.where(~F.col("passed")).isEmpty():
        replace_table(rows, "orders_silver", output)
    return result


def export_revenue_csv(spark: SparkSession, tables_dir: str, sink: str | None = None) -> DataFrame:
    """Publish the gold revenue table as headed CSV in a new sink folder; returns the
    folder read back as text."""
    from feedline.plans.landing import export_revenue_csv as export

    gold = revenue.revenue_by_customer(silver_rows(spark, tables_dir, ORDERS))
    return export(gold, sink or new_run_dir(spark, "revenue_export"))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the revenue reported for each order month changed in later months, as late, corrected and moved orders landed."""
    records = typed_records(
        feed_files(spark, tables_dir, ORDERS.feed), feed_records(spark, tables_dir, ORDERS.feed), ORDERS, keep=("landed_at",), distinct=False
    )
    return revenue.revenue_restatements(records, feed_files(spark, tables_dir, ORDERS.feed))
