"""Gold aggregates over conformed (silver) orders, customers and payments.

Joins are always preceded by an aggregation to the join key where the contract allows
it: orders are summed per customer before they meet customers, and payments per order
before they meet orders.  The map-side partial aggregate absorbs hot keys (one customer
may hold a large share of all orders), and the join then sees one row per key on each
side.  Silver orders hold one row per ``order_id``, so counting orders per group is a
plain ``count`` rather than a two-level distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.functions.money import line_total, round_money


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def revenue_by_customer(orders_silver: DataFrame) -> DataFrame:
    """``customer_id, total_revenue, order_count`` per customer (NULL its own group),
    sorted by customer, NULL first.  Every status counts; currency is ignored."""
    return (
        orders_silver.groupBy("customer_id")
        .agg(
            round_money(F.sum(line_total(F.col("quantity"), F.col("unit_price")))).alias("total_revenue"),
            F.count("order_id").alias("order_count"),
        )
        .orderBy(F.col("customer_id").asc_nulls_first())
    )


def top_customers(gold: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue (ties by customer id).  The limit
    is the feature here: ``orderBy().limit()`` plans as a per-partition top-k."""
    top = (
        gold.where(F.col("customer_id").isNotNull() & F.col("total_revenue").isNotNull())
        .orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank_no"), "customer_id", "total_revenue", "order_count")


def per_customer_totals(orders_silver: DataFrame) -> DataFrame:
    """Unrounded line-total sums and order counts per customer, for reuse by joins."""
    return orders_silver.groupBy("customer_id").agg(
        F.sum(line_total(F.col("quantity"), F.col("unit_price"))).alias("revenue_raw"),
        F.count("order_id").alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def revenue_by_country(orders_silver: DataFrame, customers_silver: DataFrame) -> DataFrame:
    """Revenue, orders and buying customers per customer country (NULL one group:
    orders of a NULL or unknown customer)."""
    per_customer = per_customer_totals(orders_silver)
    countries = customers_silver.where(F.col("customer_id").isNotNull()).select("customer_id", "country")
    joined = per_customer.join(countries, "customer_id", "left")
    return joined.groupBy("country").agg(
        round_money(F.sum("revenue_raw")).alias("total_revenue"),
        F.sum("orders").cast("long").alias("orders"),
        F.count("customer_id").alias("customers"),
    )


def month_of(day: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(day, "month")


def revenue_by_month(orders_silver: DataFrame) -> DataFrame:
    """Revenue and orders per order month and currency (NULL one group each)."""
    return orders_silver.groupBy(month_of(F.col("order_date")).alias("month"), "currency").agg(
        round_money(F.sum(line_total(F.col("quantity"), F.col("unit_price")))).alias("total_revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def revenue_by_product(orders_silver: DataFrame) -> DataFrame:
    """Revenue, units and orders per product text, compared exactly."""
    return orders_silver.groupBy("product").agg(
        round_money(F.sum(line_total(F.col("quantity"), F.col("unit_price")))).alias("total_revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def order_status_summary(orders_silver: DataFrame) -> DataFrame:
    """Orders and revenue per status text, compared exactly."""
    return orders_silver.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        round_money(F.sum(line_total(F.col("quantity"), F.col("unit_price")))).alias("total_revenue"),
    )


def customer_order_summary(orders_silver: DataFrame, customers_silver: DataFrame) -> DataFrame:
    """One row per known customer, those without orders included (zero orders)."""
    per_customer = per_customer_totals(orders_silver).where(F.col("customer_id").isNotNull())
    customers = customers_silver.where(F.col("customer_id").isNotNull()).select("customer_id", "name", "country")
    joined = customers.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        "name",
        "country",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        round_money(F.col("revenue_raw")).alias("total_revenue"),
        "first_order",
        "last_order",
    )


def payments_by_method_day(payments_silver: DataFrame) -> DataFrame:
    """Payments and amount per UTC day of paid_at and payment method."""
    return payments_silver.groupBy(utc_date(F.col("paid_at")).alias("day"), "method").agg(
        F.count(F.lit(1)).alias("payments"),
        round_money(F.sum("amount")).alias("total_amount"),
    )


def order_payment_balance(orders_silver: DataFrame, payments_silver: DataFrame) -> DataFrame:
    """Per paid order: order value, sum of payments, payment count, and the balance.
    Payments are summed per order before the join, so the join is one-to-one."""
    paid = (
        payments_silver.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid_raw"), F.count(F.lit(1)).alias("payments"))
    )
    joined = orders_silver.join(paid, "order_id")
    value = round_money(line_total(F.col("quantity"), F.col("unit_price")))
    paid_rounded = round_money(F.col("paid_raw"))
    return joined.select(
        "order_id",
        "customer_id",
        value.alias("order_value"),
        paid_rounded.alias("paid"),
        "payments",
        round_money(paid_rounded - value).alias("balance"),
    )


def key_share(typed_records: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Records per key value (NULL one group) and its share of all records; only keys
    holding at least ``min_share`` are returned.

    The per-key counts are checkpointed (one row per key) and the grand total is summed
    from them, so the records are read once and no per-key rows are gathered in one
    place."""
    counts = typed_records.groupBy(key).agg(F.count(F.lit(1)).alias("records")).checkpoint()
    total = counts.agg(F.sum("records")).first()[0] or 0
    if total == 0:
        return counts.where(F.lit(False)).withColumn("share", F.lit(None).cast("double"))
    return counts.where(F.col("records") >= F.lit(min_share * total)).select(
        key, "records", (F.col("records") / F.lit(float(total))).alias("share")
    ).where(F.col("share") >= F.lit(min_share))


def revenue_restatements(order_records: DataFrame, files: DataFrame) -> DataFrame:
    """How the revenue of each order month looked at the end of every month since, and what had changed.

    ``order_records`` are typed records with ``landed_at``, ``files`` the feed's register, which sets the last
    ``report_month``.  An order counts with its latest landed record.  Each record that closed a month stands until the
    order's next one, so orders are summed by that span of months first, and only these few sums are repeated for
    each month within it."""
    position = F.struct("landed_at", "file_id", "row_no", month_of(F.col("order_date")).alias("order_month"), line_total(F.col("quantity"), F.col("unit_price")).alias("revenue"))
    landed_month = month_of(utc_date(F.col("landed_at")))
    closing = order_records.where("order_id IS NOT NULL").groupBy("order_id", landed_month.alias("since")).agg(F.max(position).alias("last"))
    following = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    spans = closing.select("since", following.alias("until"), "last.order_month", "last.revenue").groupBy("since", "until", "order_month").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    last_month = files.agg(month_of(utc_date(F.max("landed_at")))).first()[0]
    end = F.coalesce(F.add_months("until", -1), F.lit(last_month).cast("date"))
    months = F.explode(F.sequence("since", end, F.expr("INTERVAL 1 MONTH"))).alias("report_month")
    reported = (
        spans.select(months, "order_month", "orders", "revenue")
        .groupBy("report_month", "order_month")
        .agg(F.sum("orders").alias("orders"), round_money(F.sum("revenue")).alias("total_revenue"))
    )
    by_month = Window.partitionBy("order_month").orderBy("report_month")
    is_previous = F.lag("report_month").over(by_month) == F.add_months("report_month", -1)
    before = F.coalesce(F.when(is_previous, F.lag("total_revenue").over(by_month)), F.lit(0.0))
    return reported.withColumn("change", round_money(F.col("total_revenue") - before))
