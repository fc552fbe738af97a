"""Referential integrity between conformed feeds: orders -> customers, payments -> orders.

Each check is an anti join (or a left join counted in one aggregate).  Parents are
reduced to their distinct non-NULL keys first, so the join side never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.money import line_total, round_money


def parent_keys(parent: DataFrame, key: str, alias: str) -> DataFrame:
    """The distinct non-NULL keys of a parent table, under a new column name."""
    return parent.where(F.col(key).isNotNull()).select(F.col(key).alias(alias)).distinct()


def unmatched_children(child: DataFrame, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose reference is NULL or matches no parent key."""
    keys = parent_keys(parent, parent_key, "_parent_key")
    return child.join(keys, child[ref] == keys["_parent_key"], "left_anti")


def unpaid_orders(orders_silver: DataFrame, payments_silver: DataFrame) -> DataFrame:
    """Orders whose order_id appears on no payment (every status counts)."""
    paid = parent_keys(payments_silver, "order_id", "_paid_order")
    unpaid = orders_silver.join(paid, orders_silver["order_id"] == paid["_paid_order"], "left_anti")
    return unpaid.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        round_money(line_total(F.col("quantity"), F.col("unit_price"))).alias("order_value"),
    )


def orphan_payments(payments_silver: DataFrame, orders_silver: DataFrame) -> DataFrame:
    """Payments whose order_id is NULL or matches no conformed order."""
    return unmatched_children(payments_silver, "order_id", orders_silver, "order_id").select(
        "payment_id", "order_id", "amount", "paid_at"
    )


def orders_unknown_customer(orders_silver: DataFrame, customers_silver: DataFrame) -> DataFrame:
    """Orders whose customer_id is NULL or matches no conformed customer."""
    return unmatched_children(orders_silver, "customer_id", customers_silver, "customer_id").select(
        "order_id", "customer_id", "order_date"
    )


def link_report(relation: str, child: DataFrame, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows, NULL references, unmatched references, passed.

    Child rows are first counted per reference value, so a hot reference is one row by
    the time it reaches the join."""
    keys = parent_keys(parent, parent_key, "_parent_key").withColumn("_found", F.lit(True))
    refs = child.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    joined = refs.join(keys, F.col("_ref") == F.col("_parent_key"), "left")
    zero = F.lit(0).cast("long")
    return joined.agg(
        F.coalesce(F.sum("_n"), zero).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), zero).cast("long").alias("null_refs"),
        F.coalesce(
            F.sum(F.when(F.col("_ref").isNotNull() & F.col("_found").isNull(), F.col("_n"))), zero
        ).cast("long").alias("unmatched"),
    ).select(
        F.lit(relation).alias("relation"),
        "child_rows",
        "null_refs",
        "unmatched",
        ((F.col("null_refs") == 0) & (F.col("unmatched") == 0)).alias("passed"),
    )


def referential_integrity_report(
    orders_silver: DataFrame, customers_silver: DataFrame, payments_silver: DataFrame
) -> DataFrame:
    """Two link reports: orders to customers and payments to orders."""
    return link_report("order_customer", orders_silver, "customer_id", customers_silver, "customer_id").unionByName(
        link_report("payment_order", payments_silver, "order_id", orders_silver, "order_id")
    )
