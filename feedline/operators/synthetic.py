"""Seeded test-data generation and drift injection, as DataFrame jobs of any size.

Every random draw is a hash of ``(seed, column, row id)`` (``xxhash64``), so a row's
values depend only on its id and the seed -- never on partitioning, task order or
cluster size -- and any number of rows can be produced from ``spark.range``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Value domains of the project's sample feeds.
COUNTRIES = ["IN", "US", "UK", "DE", "AU"]
PRODUCTS = ["Widget", "Gadget", "Sprocket", "Cog", "Bolt", "Washer"]
ORDER_STATUSES = ["PAID", "PENDING", "CANCELLED", "REFUNDED"]
PAYMENT_METHODS = ["card", "upi", "netbanking", "wallet"]
SIGNUP_START = "2023-01-01"  # plus 0..365 days
ORDER_START = "2024-01-01"  # plus 0..300 days
PAID_AT_START_SECONDS = 1704103200  # 2024-01-01 10:00:00 UTC, plus 0..300 whole days
PAYMENT_PROBABILITY = 0.8


def draw(seed: int, column: str, row_id: Column, size: int) -> Column:
    """A uniform integer in ``[0, size)`` from the seed, the column name and the id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(column), row_id), F.lit(size)).cast("int")


def pick(values: list[str], seed: int, column: str, row_id: Column) -> Column:
    """A value drawn uniformly from ``values``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), draw(seed, column, row_id, len(values)) + 1)


def ids(spark: SparkSession, n: int) -> DataFrame:
    """Row ids 1..n as ``row_id``."""
    return spark.range(1, n + 1).withColumnRenamed("id", "row_id")


def generate_customers(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Customers 1..n: fixed name and e-mail, drawn country and signup date."""
    rid = F.col("row_id")
    return ids(spark, n).select(
        rid.cast("int").alias("customer_id"),
        F.concat(F.lit("Customer "), rid.cast("string")).alias("name"),
        F.concat(F.lit("customer"), rid.cast("string"), F.lit("@example.com")).alias("email"),
        pick(COUNTRIES, seed, "country", rid).alias("country"),
        F.date_add(F.lit(SIGNUP_START).cast("date"), draw(seed, "signup_date", rid, 366)).alias("signup_date"),
    )


def generate_orders(spark: SparkSession, n: int, customers: int, seed: int) -> DataFrame:
    """Orders 1..n with customers drawn from 1..customers and the sample's value domains."""
    rid = F.col("row_id")
    return ids(spark, n).select(
        rid.cast("int").alias("order_id"),
        (draw(seed, "customer_id", rid, customers) + 1).alias("customer_id"),
        F.date_add(F.lit(ORDER_START).cast("date"), draw(seed, "order_date", rid, 301)).alias("order_date"),
        pick(PRODUCTS, seed, "product", rid).alias("product"),
        (draw(seed, "quantity", rid, 5) + 1).alias("quantity"),
        ((draw(seed, "unit_price", rid, 19501) + 500) / F.lit(100.0)).alias("unit_price"),
        pick(ORDER_STATUSES, seed, "status", rid).alias("status"),
    )


def generate_payments(orders: DataFrame, seed: int, bucket_size: int = 1 << 20) -> DataFrame:
    """One payment for each order whose draw falls under the payment probability.

    Payment ids are gap-free and increase with ``order_id`` without a global window:
    paid orders are counted per id bucket, bucket offsets are a running sum over the
    (small) bucket table, and ids within a bucket are a ``row_number`` in that bucket.
    """
    oid = F.col("order_id")
    paid = orders.select("order_id").where(
        draw(seed, "paid", oid, 1_000_000) < F.lit(int(PAYMENT_PROBABILITY * 1_000_000))
    ).withColumn("bucket", F.floor((oid - 1) / bucket_size))
    counts = paid.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        "bucket",
        (F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).fillna(0, ["offset"])
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("order_id"))
    numbered = paid.join(offsets, "bucket").select("order_id", (F.col("offset") + within).cast("int").alias("payment_id"))
    return numbered.select(
        "payment_id",
        oid.alias("order_id"),
        ((draw(seed, "amount", oid, 49501) + 500) / F.lit(100.0)).alias("amount"),
        pick(PAYMENT_METHODS, seed, "method", oid).alias("method"),
        F.timestamp_seconds(F.lit(PAID_AT_START_SECONDS) + draw(seed, "paid_at", oid, 301).cast("long") * 86400).alias("paid_at"),
    )


def write_headed_csv(df: DataFrame, folder: str) -> None:
    """Headed comma-separated text, whitespace kept, NULL as an empty field."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(folder)
    )


# The drifted orders feed: header text of the price column, and the note text.
DRIFTED_PRICE_HEADER = "Unit Price!!"
DRIFT_NOTE = "free-text note"
DRIFT_CONTROLS = "\u0000\u001f"


def silver_as_text(orders_silver: DataFrame) -> DataFrame:
    """Silver orders written as text: integers as digits, dates yyyy-mm-dd, prices with
    exactly two decimals, NULL as ''."""
    from feedline.functions.casts import format_money

    def text(c: str) -> Column:
        col = F.col(c)
        value = format_money(col) if c == "unit_price" else col.cast("string")
        return F.coalesce(value, F.lit(""))

    return orders_silver.select(
        *[text(c).alias(c) for c in ["order_id", "customer_id", "order_date", "product", "quantity", "unit_price", "status", "currency"]],
        F.col("order_id").alias("_order_id"),
    )


def inject_drift(orders_silver: DataFrame) -> DataFrame:
    """Apply the five kinds of drift: control characters and a type change on the row
    with the smallest order id, a renamed price column, an extra ``notes`` column, and
    the ``status`` column dropped.  The smallest id is one scalar aggregate."""
    smallest = orders_silver.agg(F.min("order_id")).first()[0]
    text = silver_as_text(orders_silver)
    first = F.col("_order_id") == F.lit(smallest)
    return text.select(
        "order_id",
        "customer_id",
        "order_date",
        F.when(first, F.concat(F.col("product"), F.lit(DRIFT_CONTROLS))).otherwise(F.col("product")).alias("product"),
        "quantity",
        F.when(first, F.lit("1")).otherwise(F.col("unit_price")).alias("unit_price_raw"),
        "currency",
        F.lit(DRIFT_NOTE).alias("notes"),
    )


def drifted_csv_frame(drifted: DataFrame) -> DataFrame:
    """The drifted rows with the price column under its drifted header."""
    return drifted.withColumnRenamed("unit_price_raw", DRIFTED_PRICE_HEADER)


def drift_differences(clean_text: DataFrame, drifted_text: DataFrame, columns: list[str]) -> DataFrame:
    """Per order id and column, values that differ between two text renderings of the
    same orders ('' equal to NULL)."""
    a = clean_text.select("_order_id", *[F.col(c).alias(f"e_{c}") for c in columns])
    b = drifted_text.select("_order_id", *[F.col(c).alias(f"a_{c}") for c in columns])
    joined = a.join(b, "_order_id", "full")
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.coalesce(F.col(f"e_{c}"), F.lit("")).alias("expected"),
                    F.coalesce(F.col(f"a_{c}"), F.lit("")).alias("actual"),
                )
                for c in columns
            ]
        )
    )
    return (
        joined.select(F.col("_order_id").cast("int").alias("order_id"), pairs.alias("p"))
        .select("order_id", "p.*")
        .where(F.col("expected") != F.col("actual"))
    )
