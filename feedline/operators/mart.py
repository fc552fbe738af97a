"""The sales fact table: every order with the version of its customer at the time, and its payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.money import line_total, round_money
from feedline.operators.conform import ordering_struct


def month_number(at) -> F.Column:
    """Months since the year 0; any time zone will do, as long as both sides of a join use the same."""
    return (F.year(at) * 12 + F.month(at)).cast("int")


def version_at(orders: DataFrame, history: DataFrame) -> DataFrame:
    """``order_id, customer_version, country``: the customer's version valid when the order landed, or the first one
    if that landed later.

    A version is listed under each month of its validity, so an order meets only the few versions of its own month,
    however many its customer has had.  Both sides are spread by customer and month, and a customer with very many
    orders in a month has few versions there, which a skewed join can repeat."""
    bounds = orders.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    start = F.when(F.col("version") > 1, F.col("valid_from"))
    months = F.sequence(
        month_number(F.greatest(F.coalesce(start, "first"), F.col("first"))), month_number(F.least(F.coalesce("valid_to", "last"), F.col("last")))
    )
    reached = (F.coalesce(start, "first") <= F.col("last")) & (F.coalesce("valid_to", "last") >= F.col("first"))
    # ``bounds`` is a single row
    listed = history.join(F.broadcast(bounds), on=reached).select(
        "customer_id", F.explode(months).alias("month"), F.col("version").alias("customer_version"), "country", start.alias("start"), F.col("valid_to").alias("end")
    )
    placed = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "landed_at", month_number(F.col("landed_at")).alias("month"))
    valid = (F.col("start").isNull() | (F.col("start") <= F.col("landed_at"))) & (F.col("end").isNull() | (F.col("end") > F.col("landed_at")))
    return placed.join(listed, ["customer_id", "month"]).where(valid).select("order_id", "customer_version", "country")


def sales_facts(orders: DataFrame, payments: DataFrame, history: DataFrame) -> DataFrame:
    """One row for each order.  Payments are summed per order before they meet it."""
    paid = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count("*").alias("payments"), round_money(F.sum("amount")).alias("paid"))
    return (
        orders.join(version_at(orders, history), "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id", "customer_id", "customer_version", "country", "order_date", "landed_at",
            round_money(line_total(F.col("quantity"), F.col("unit_price"))).alias("order_value"),
            F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), "paid",
        )
    )


def changed_values(
    shared: DataFrame, before: DataFrame, after: DataFrame, key: str, columns: list[str], tasks: int | None = None
) -> DataFrame:
    """One row for each column: how two versions of a table with one row per key (NULL one key) differ.

    The old version is made of ``shared`` and ``before``, the new one of ``shared`` and ``after``; a key in both parts has
    the first of its rows by ``columns``, ascending, NULLs last.  All rows are grouped by key once; no key is compared
    with another.  The keys are spread over ``tasks``, which bounds what a task sorts, or over Spark's default number."""
    part = lambda rows, old, new: rows.select(*columns, F.lit(old).alias("in_old"), F.lit(new).alias("in_new"))
    rows = part(shared, True, True).unionByName(part(before, True, False)).unionByName(part(after, False, True))
    if tasks:
        rows = rows.repartition(tasks, key)
    first = lambda flag: F.min(F.when(F.col(flag), ordering_struct(columns)))
    keys = rows.groupBy(key).agg(first("in_old").alias("old"), first("in_new").alias("new"))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differs = [F.count_if(both & ~F.col("old")[c]["v"].eqNullSafe(F.col("new")[c]["v"])).alias(f"changed_{i}") for i, c in enumerate(columns)]
    totals = keys.agg(
        F.count("old").alias("rows_before"), F.count("new").alias("rows_after"),
        F.count_if(F.col("old").isNull()).alias("added_keys"), F.count_if(F.col("new").isNull()).alias("removed_keys"), *differs,
    )
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"changed_{i}").alias("changed_values")) for i, c in enumerate(columns))))
    return totals.withColumn("each", each).select("each.column_name", "rows_before", "rows_after", "added_keys", "removed_keys", "each.changed_values")
