"""Audit and profiling jobs over a folder of landed tables.  Each takes
``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.contracts import BUILT_IN, CUSTOMERS, ORDERS, PAYMENTS, contracts_from_table
from feedline.operators import audit, profile
from feedline.operators.conform import conform_typed
from feedline.plans.retail import silver_rows, typed_feed_records
from feedline.sources.landed import bind_records, feed_files, feed_records, read_table, tasks_by_records
from feedline.sources.tables import new_run_dir, store_table

FEEDS = (ORDERS, CUSTOMERS, PAYMENTS)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union DataFrames of one schema by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines stored more than once in the record tables."""
    files = feed_files(spark, tables_dir)
    return union_all([audit.replayed_records(feed_records(spark, tables_dir, c.feed), files) for c in FEEDS])


def ragged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose field count differs from their file's header."""
    files = feed_files(spark, tables_dir)
    return union_all([audit.ragged_records(feed_records(spark, tables_dir, c.feed), files) for c in FEEDS])


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records sent more than once unchanged within one feed, with copy and file counts."""
    return union_all([audit.exact_duplicate_records(feed_records(spark, tables_dir, c.feed), c.feed) for c in FEEDS])


def late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records that landed more than seven days after their order date, with the delay in days."""
    return audit.late_orders(typed_feed_records(spark, tables_dir, ORDERS, keep=("landed_at",)))


def file_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: records, records without a usable key, and distinct keys."""
    return union_all(
        [
            audit.file_record_counts(
                typed_feed_records(spark, tables_dir, c).select("file_id", c.key), feed_files(spark, tables_dir, c.feed), c.key
            )
            for c in FEEDS
        ]
    )


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: files, distinct records, records without a key, silver rows, and the
    records removed as duplicates."""
    metrics = ["files", "records", "null_key_records", "silver_rows"]

    def part(df: DataFrame, feed: str, **values) -> DataFrame:
        return df.agg(*[values.get(m, F.lit(None).cast("long")).cast("long").alias(m) for m in metrics]).select(
            F.lit(feed).alias("feed"), *metrics
        )

    parts = []
    for c in FEEDS:
        typed = typed_feed_records(spark, tables_dir, c)
        parts += [
            part(feed_files(spark, tables_dir, c.feed), c.feed, files=F.count(F.lit(1))),
            part(typed, c.feed, records=F.count(F.lit(1)), null_key_records=F.count_if(F.col(c.key).isNull())),
            part(conform_typed(typed, c), c.feed, silver_rows=F.count(F.lit(1))),
        ]
    totals = union_all(parts).groupBy("feed").agg(*[F.max(m).alias(m) for m in metrics])
    removed = F.col("records") - F.col("silver_rows") - F.when(
        F.col("feed").isin(*[c.feed for c in FEEDS if c.drop_null_key]), F.col("null_key_records")
    ).otherwise(F.lit(0))
    return totals.select("feed", *metrics, removed.cast("long").alias("removed_duplicates"))


def conflicting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys sent with different contents, per feed, with how many versions, records and files they span."""
    return union_all([audit.conflicting_versions(typed_feed_records(spark, tables_dir, c), c) for c in FEEDS])


def declared_contracts(spark: SparkSession, tables_dir: str) -> dict:
    """The contracts declared in the folder's ``feed_columns`` table."""
    return contracts_from_table(read_table(spark, tables_dir, "feed_columns"))


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that become NULL when cast to their declared type, per feed and column."""
    frames = []
    for feed, contract in declared_contracts(spark, tables_dir).items():
        bound = bind_records(feed_records(spark, tables_dir, feed), feed_files(spark, tables_dir, feed), contract.names)
        frames.append(audit.cast_failures(audit.cleansed_text(bound, contract), contract))
    return union_all(frames)


# Typed columns whose failed cast quarantines a record, per feed (the key always does).
QUARANTINE_CHECKED = {
    "orders": ["customer_id", "order_date", "quantity", "unit_price"],
    "customers": ["signup_date"],
    "payments": ["order_id", "amount", "paid_at"],
}


def quarantine(
    spark: SparkSession,
    tables_dir: str,
    contract,
    quarantine_output: str | None = None,
    silver_output: str | None = None,
) -> DataFrame:
    """Split a feed's records into a quarantine table (no usable key, or a present value
    lost to a failed cast, with the reasons) and silver built from the other records."""
    feed = contract.feed
    bound = bind_records(
        feed_records(spark, tables_dir, feed), feed_files(spark, tables_dir, feed), contract.names, carry=("fields",)
    )
    text = audit.cleansed_text(bound, contract, keep=("file_id", "row_no", "fields"))
    classified = text.withColumn("reasons", audit.quarantine_reasons(text, contract, QUARANTINE_CHECKED[feed]))
    quarantined = classified.where(F.size("reasons") > 0).select("file_id", "row_no", "reasons", "fields")
    clean = audit.typed_from_cleansed(classified.where(F.size("reasons") == 0), contract)
    store_table(conform_typed(clean, contract), silver_output or new_run_dir(spark, f"{feed}_silver_clean"))
    return store_table(quarantined, quarantine_output or new_run_dir(spark, f"{feed}_quarantine"))


def orders_quarantine(
    spark: SparkSession, tables_dir: str, quarantine_output: str | None = None, silver_output: str | None = None
) -> DataFrame:
    """Order records without a usable key or with a present value lost to a failed cast, with the reasons; silver is built from the rest."""
    return quarantine(spark, tables_dir, ORDERS, quarantine_output, silver_output)


def customers_quarantine(
    spark: SparkSession, tables_dir: str, quarantine_output: str | None = None, silver_output: str | None = None
) -> DataFrame:
    """Customer records without a usable key or with a signup date lost to a failed cast, with the reasons; silver is built from the rest."""
    return quarantine(spark, tables_dir, CUSTOMERS, quarantine_output, silver_output)


def payments_quarantine(
    spark: SparkSession, tables_dir: str, quarantine_output: str | None = None, silver_output: str | None = None
) -> DataFrame:
    """Payment records without a usable key or with a present value lost to a failed cast, with the reasons; silver is built from the rest."""
    return quarantine(spark, tables_dir, PAYMENTS, quarantine_output, silver_output)


def file_header_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: normalised header names and their differences from the feed's declared columns."""
    return profile.file_header_report(feed_files(spark, tables_dir), read_table(spark, tables_dir, "feed_columns"))


def header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw header per feed with how many files used it and when it was first and last seen."""
    return profile.header_variants(feed_files(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every contract column: rows, NULLs, distinct values, minimum and maximum as text."""
    frames = []
    for feed, contract in declared_contracts(spark, tables_dir).items():
        rows = silver_rows(spark, tables_dir, contract).repartition(tasks_by_records(spark, tables_dir, feed), contract.key)
        frames.append(profile.column_profile(rows, contract))
    return union_all(frames)


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact orders and approximate distinct buying customers per order month."""
    return profile.distinct_customers_by_month(silver_rows(spark, tables_dir, ORDERS))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month: exact line count and approximate p50, p90 and p99 of order line value."""
    return profile.order_value_quantiles(silver_rows(spark, tables_dir, ORDERS))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ordered in at least 1% of conformed orders, with their order counts."""
    return profile.top_products(silver_rows(spark, tables_dir, ORDERS))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and landed column name: records, filled values, longest value and approximate distinct values (HyperLogLog++)."""
    return union_all(
        [
            profile.approx_column_profile(feed_records(spark, tables_dir, c.feed), feed_files(spark, tables_dir, c.feed), c.feed)
            for c in FEEDS
        ]
    )
