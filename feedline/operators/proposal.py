"""Propose a contract for feeds that nobody has declared, from what their files carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions.casts import to_date, to_double, to_int, to_timestamp_utc
from feedline.functions.text import normalize_header
from feedline.operators.conform import cleansed
from feedline.operators.profile import named_values


def type_tests(text: Column) -> dict[str, Column]:
    """Whether a text fits each contract type, the narrowest type first."""
    return {
        "int": text.rlike(r"^[+-]?[0-9]+\z") & to_int(text).isNotNull(),
        "double": to_double(text).isNotNull(),
        "date": text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z") & to_date(text).isNotNull(),
        "timestamp": F.contains(text, F.lit(":")) & to_timestamp_utc(text).isNotNull(),
    }


def propose_contract(files: DataFrame, records: DataFrame) -> DataFrame:
    """Each feed's columns with the type that more than half of their values fit, else ``string``.

    ``files`` is the register of one or more feeds whose records are in ``records``.  Returns ``feed, column_name,
    files`` (those with the column), ``value_count`` (values that are not blank), ``data_type`` and ``fitting`` (values
    that fit it).  Values are counted per file before they meet the register, so no feed is gathered."""
    names = files.select("feed", "file_id", F.explode(F.array_distinct(normalize_header(F.col("header")))).alias("column_name"))
    values = named_values(records, files).select("file_id", "column_name", cleansed(F.col("value")).alias("text"))
    tests = type_tests(F.col("text"))
    counts = values.where("trim(text) != ''").groupBy("file_id", "column_name").agg(
        F.count("*").alias("value_count"), *[F.count_if(fits).alias(name) for name, fits in tests.items()]
    )
    totals = names.join(counts, ["file_id", "column_name"], "left").groupBy("feed", "column_name").agg(
        F.count("*").alias("files"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("value_count", *tests)]
    )
    chosen = F.coalesce(
        *[F.when(F.col(name) * 2 > F.col("value_count"), F.struct(F.lit(name).alias("name"), F.col(name).alias("fitting"))) for name in tests],
        F.struct(F.lit("string").alias("name"), F.col("value_count").alias("fitting")),
    )
    return totals.withColumn("chosen", chosen).select(
        "feed", "column_name", "files", "value_count", F.col("chosen.name").alias("data_type"), "chosen.fitting"
    )
