"""Header reports and column profiles (exact and approximate).

Approximate profiles use Spark's sketches: HyperLogLog++ (``approx_count_distinct``)
for distinct counts and the Greenwald-Khanna summary (``percentile_approx``) for
quantiles.  Both merge map-side, so one pass over the data suffices and no group is
ever materialised whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.contracts import Contract
from feedline.functions.casts import format_money
from feedline.functions.money import line_total
from feedline.functions.text import normalize_header
from feedline.operators.revenue import month_of, utc_date


def contract_names(feed_columns: DataFrame) -> DataFrame:
    """``feed, contract_names`` with each feed's contract columns in ``col_no`` order."""
    return (
        feed_columns.dropDuplicates(["feed", "col_no"])
        .groupBy("feed")
        .agg(F.array_sort(F.collect_list(F.struct("col_no", "column_name"))).alias("_cols"))
        .select("feed", F.transform("_cols", lambda c: c["column_name"]).alias("contract_names"))
    )


def file_header_report(files: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """Per landed file: normalised names, and how they differ from the feed's contract."""
    named = files.select("file_id", "feed", normalize_header(F.col("header")).alias("names"))
    joined = named.join(contract_names(feed_columns), "feed", "left").withColumn(
        "contract_names", F.coalesce(F.col("contract_names"), F.array().cast("array<string>"))
    )
    names = F.col("names")
    contract = F.col("contract_names")
    missing = F.filter(contract, lambda c: ~F.array_contains(names, c))
    extra = F.array_distinct(F.filter(names, lambda n: ~F.array_contains(contract, n)))
    duplicates = F.filter(F.array_distinct(names), lambda n: F.size(F.filter(names, lambda m: m == n)) > 1)
    return joined.select(
        "file_id",
        "feed",
        "names",
        missing.alias("missing"),
        extra.alias("extra"),
        duplicates.alias("duplicates"),
        ((F.size(missing) == 0) & (F.size(duplicates) == 0)).alias("conforms"),
    )


def header_variants(files: DataFrame) -> DataFrame:
    """Each distinct raw header per feed: how many files used it, first and last seen."""
    return files.groupBy("feed", "header").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ).select("feed", "header", "files", "first_landed", "last_landed", normalize_header(F.col("header")).alias("normalized"))


def utc_text(ts: Column) -> Column:
    """An instant as 'yyyy-mm-dd hh:mm:ss' in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    of_day = F.pmod(seconds, F.lit(86400))
    text = F.format_string(
        "%s %02d:%02d:%02d",
        utc_date(ts).cast("string"),
        (of_day / 3600).cast("int"),
        (F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(of_day, F.lit(60)).cast("int"),
    )
    return F.when(ts.isNotNull(), text)


def as_text(value: Column, data_type: str) -> Column:
    """A typed value as text: money with two decimals, instants in UTC, the rest as cast."""
    if data_type == "double":
        return format_money(value)
    if data_type == "timestamp":
        return utc_text(value)
    return value.cast("string")


def column_profile(silver: DataFrame, contract: Contract) -> DataFrame:
    """Per contract column: rows, NULLs, distinct non-NULL values, min and max (in the
    column's own order) written as text.

    Every value is counted once per column first.  A task holds the distinct values of its
    partition, each by itself and not with the row's other columns."""
    types = list(dict.fromkeys(t for _, t in contract.columns))
    held = {t: f"value_{i}" for i, t in enumerate(types)}
    entry = lambda i, name, own: F.struct(
        F.lit(i).alias("column_no"), *((F.col(name) if t == own else F.lit(None)).cast(t).alias(held[t]) for t in types)
    )
    entries = silver.select(F.explode(F.array(*(entry(i, n, t) for i, (n, t) in enumerate(contract.columns)))).alias("e")).select("e.*")
    values = entries.groupBy("column_no", *held.values()).agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    aggs = [F.coalesce(F.sum(F.when(F.col("column_no") == 0, F.col("n"))), zero).alias("_rows")]
    for i, (name, data_type) in enumerate(contract.columns):
        value = F.when(F.col("column_no") == i, F.col(held[data_type]))
        aggs += [
            F.coalesce(F.sum(F.when(value.isNotNull(), F.col("n"))), zero).alias(f"{name}__nn"),
            F.count(value).alias(f"{name}__d"),
            F.min(value).alias(f"{name}__min"),
            F.max(value).alias(f"{name}__max"),
        ]
    row = values.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.col("_rows").cast("long").alias("row_count"),
                    (F.col("_rows") - F.col(f"{n}__nn")).cast("long").alias("null_count"),
                    F.col(f"{n}__d").cast("long").alias("distinct_count"),
                    as_text(F.col(f"{n}__min"), t).alias("min_value"),
                    as_text(F.col(f"{n}__max"), t).alias("max_value"),
                )
                for n, t in contract.columns
            ]
        )
    )
    return row.select(stacked.alias("s")).select(F.lit(contract.feed).alias("feed"), "s.*")


def distinct_customers_by_month(orders_silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and approximate distinct buying customers per order month."""
    return orders_silver.groupBy(month_of(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
    )


def order_value_quantiles(orders_silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and approximate p50/p90/p99 line value per order month."""
    lines = orders_silver.where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("order_date").isNotNull()
    ).select(month_of(F.col("order_date")).alias("month"), line_total(F.col("quantity"), F.col("unit_price")).alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("month").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "month", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def top_products(orders_silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products ordered in at least ``min_share`` of all rows.

    Counting per product is a single aggregation pass whose partial counts merge
    map-side; the counts are exact, which satisfies any error bound an approximate
    heavy-hitter summary would promise, and they cost the same shuffle of one row per
    product and partition.  The counts are checkpointed and the total (NULL products
    included) is summed from them, so the orders are read once.
    """
    counts = orders_silver.groupBy("product").agg(F.count(F.lit(1)).alias("estimated_orders")).checkpoint()
    total = counts.agg(F.sum("estimated_orders")).first()[0] or 0
    return counts.where(F.col("product").isNotNull() & (F.col("estimated_orders") >= F.lit(min_share * total)))


def named_values(records: DataFrame, files: DataFrame) -> DataFrame:
    """Every (record, normalised name, value) of a feed, the first of two alike names
    winning: one row per record and distinct name of its file."""
    positions = files.select(
        "file_id",
        F.transform(normalize_header(F.col("header")), lambda n, i: F.struct(n.alias("name"), (i + 1).alias("pos"))).alias(
            "_named"
        ),
    ).select(
        "file_id",
        F.filter(
            "_named", lambda p: F.array_position(F.transform(F.col("_named"), lambda q: q["name"]), p["name"]) == p["pos"]
        ).alias("slots"),
    )
    distinct = records.dropDuplicates(["file_id", "row_no"])
    joined = distinct.join(positions, "file_id")
    exploded = joined.select("file_id", "row_no", "fields", F.explode("slots").alias("slot"))
    value = F.try_element_at(F.col("fields"), F.col("slot.pos"))
    return exploded.select(
        "file_id",
        "row_no",
        F.col("slot.name").alias("column_name"),
        F.when(value != "", value).alias("value"),
        F.col("slot.pos").alias("pos"),
    )


def approx_column_profile(records: DataFrame, files: DataFrame, feed: str, rsd: float = 0.01) -> DataFrame:
    """Per normalised name of a feed: records from files having it, non-NULL values,
    longest value in characters (exact), approximate distinct values."""
    values = named_values(records, files)
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("value").alias("non_null"),
        F.max(F.length("value")).cast("int").alias("max_chars"),
        F.approx_count_distinct("value", rsd).alias("distinct_estimate"),
    ).select(F.lit(feed).alias("feed"), "*")
