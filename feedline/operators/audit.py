"""Audits of landed records: replays, ragged rows, exact duplicates, late arrivals,
per-file counts, conflicting versions, cast failures and quarantine.

All are group-bys or joins keyed by file or record, so each is one or two shuffles with
map-side partial aggregation; none needs the driver beyond a few tiny declarations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.contracts import Contract
from feedline.operators.conform import cleansed
from feedline.functions.casts import cast_to
from feedline.operators.revenue import utc_date


def replayed_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """``(file_id, row_no)`` pairs stored more than once, with the file's feed."""
    repeats = (
        records.groupBy("file_id", "row_no")
        .agg(F.count(F.lit(1)).alias("times"))
        .where(F.col("times") > 1)
    )
    return repeats.join(files.select("file_id", "feed"), "file_id", "left").select(
        "file_id", "row_no", "feed", "times"
    )


def ragged_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records whose field count differs from their file's header length."""
    widths = files.select("file_id", "feed", F.size("header").alias("header_fields"))
    distinct = records.select("file_id", "row_no", F.size("fields").alias("record_fields")).dropDuplicates(
        ["file_id", "row_no"]
    )
    return (
        distinct.join(widths, "file_id")
        .where(F.col("record_fields") != F.col("header_fields"))
        .select("file_id", "row_no", "feed", F.col("header_fields").cast("int"), F.col("record_fields").cast("int"))
    )


def exact_duplicate_records(records: DataFrame, feed: str) -> DataFrame:
    """Raw ``fields`` arrays held by two or more records of one feed."""
    distinct = records.dropDuplicates(["file_id", "row_no"])
    return (
        distinct.groupBy("fields")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_id").alias("files"))
        .where(F.col("copies") >= 2)
        .select(F.lit(feed).alias("feed"), "fields", "copies", "files")
    )


def late_orders(typed_orders: DataFrame, min_days: int = 7) -> DataFrame:
    """Order records landed more than ``min_days`` after their order date.

    ``typed_orders`` carries ``landed_at`` from the file register."""
    days_late = F.datediff(utc_date(F.col("landed_at")), F.col("order_date"))
    return typed_orders.where(F.col("order_date").isNotNull()).select(
        "file_id", "row_no", "order_id", "order_date", "landed_at", days_late.alias("days_late")
    ).where(F.col("days_late") > min_days)


def file_record_counts(typed: DataFrame, files: DataFrame, key: str) -> DataFrame:
    """Per register row (files without records included): records, NULL keys and
    distinct non-NULL keys."""
    per_file = typed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(key).alias("distinct_keys"),
    )
    zero = F.lit(0).cast("long")
    return files.select("file_id", "feed", "landed_at").join(per_file, "file_id", "left").select(
        "file_id",
        "feed",
        "landed_at",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("null_keys", zero).alias("null_keys"),
        F.coalesce("distinct_keys", zero).alias("distinct_keys"),
    )


def conflicting_versions(typed: DataFrame, contract: Contract) -> DataFrame:
    """Keys whose records disagree: two or more distinct tuples of all contract columns
    (NULL equal to NULL), with record and file counts."""
    version = F.struct(*[F.col(c) for c in contract.names])
    return (
        typed.where(F.col(contract.key).isNotNull())
        .groupBy(F.col(contract.key).alias("key_value"))
        .agg(
            F.count_distinct(version).alias("versions"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("file_id").alias("files"),
        )
        .where(F.col("versions") >= 2)
        .select(F.lit(contract.feed).alias("feed"), F.col("key_value").cast("int"), "versions", "records", "files")
    )


def cast_failures(cleansed_records: DataFrame, contract: Contract) -> DataFrame:
    """Per typed contract column: values checked (cleansed text present), values whose
    cast fails (``''`` fails), and the smallest failing text by code point.

    One aggregate over the feed computes every column; the result is stacked to one row
    per column, columns without failures included."""
    aggs = []
    for name in contract.typed_columns:
        text = F.col(name)
        failed = text.isNotNull() & cast_to(text, contract.type_of(name)).isNull()
        aggs += [
            F.count(text).alias(f"{name}__checked"),
            F.count_if(failed).alias(f"{name}__failed"),
            F.min(F.when(failed, text)).alias(f"{name}__example"),
        ]
    row = cleansed_records.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.col(f"{n}__checked").cast("long").alias("checked"),
                    F.col(f"{n}__failed").cast("long").alias("failed"),
                    F.col(f"{n}__example").alias("example"),
                )
                for n in contract.typed_columns
            ]
        )
    )
    return row.select(stacked.alias("s")).select(F.lit(contract.feed).alias("feed"), "s.*")


def quarantine_reasons(cleansed_records: DataFrame, contract: Contract, checked: list[str]) -> Column:
    """Failing columns in contract order: the key when it casts to NULL, and each checked
    column whose present value fails its cast."""
    reasons = []
    for name, data_type in contract.columns:
        text = F.col(name)
        typed = cast_to(text, data_type)
        if name == contract.key:
            reasons.append(F.when(typed.isNull(), F.lit(name)))
        elif name in checked:
            reasons.append(F.when(text.isNotNull() & typed.isNull(), F.lit(name)))
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def typed_from_cleansed(cleansed_records: DataFrame, contract: Contract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast cleansed text columns to their contract types."""
    return cleansed_records.select(
        *keep, *[cast_to(F.col(n), t).alias(n) for n, t in contract.columns]
    )


def cleansed_text(bound: DataFrame, contract: Contract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bound records with every contract column cleansed but still text."""
    return bound.select(*keep, *[cleansed(F.col(n)).alias(n) for n in contract.names])
