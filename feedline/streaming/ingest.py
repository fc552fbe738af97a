"""Structured Streaming jobs over landing folders.

Both read a folder as a stream of new files (the file source records every file
it has handed out in its checkpoint, so a restarted query neither skips nor re-reads a
file) and process each micro-batch in ``foreachBatch``.  Every batch writes its output once and
commits it in a log (``feedline.streaming.batches``): a batch replayed after a failure
finds its commit and is not written twice, and nothing is ever overwritten.  Runs
use ``availableNow``: process everything present, in file-modification order, then stop.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.contracts import ORDERS
from feedline.functions.text import empty_as_null, normalize_header
from feedline.operators.silver import typed_records
from feedline.sources import csv_landing
from feedline.streaming.batches import batch_limit, read_committed, write_once

RECORD_SCHEMA = "file_id long, row_no long, fields array<string>"
# Landing folders keep files for a long time; the file source must not skip a file for
# being older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def bronze_stream(
    spark: SparkSession,
    root: str,
    subfolder: str,
    columns: Sequence[str],
    state: str,
    max_fields: int = 64,
    files_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append every record of each newly landed CSV file to a bronze table, bound by its
    own file's header (as ``land_csv_folder`` binds them); returns the table.

    A stream needs its width up front: records are read as ``max_fields`` text fields,
    and a batch holding a file with a wider header stops the stream with an error rather
    than cut fields.  ``options`` are Spark's CSV reader options."""
    folder = root.rstrip("/") + "/" + subfolder.strip("/")
    table = posixpath.join(state, "bronze")
    reader = spark.readStream.options(**batch_limit(files_per_batch)).option("maxFileAge", MAX_FILE_AGE)
    stream = csv_landing.scan_records(reader, folder, max_fields, "*.csv", options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        headers = csv_landing.read_headers(batch.select("file_path").distinct(), root, options).checkpoint()
        widest = headers.agg(F.max(F.size("header"))).first()[0] or 0
        if widest > max_fields:
            raise ValueError(
                f"a landed file has {widest} columns but the stream reads {max_fields}; "
                f"restart with max_fields >= {widest} so no field is cut"
            )
        positions = headers.select(
            "file_path",
            "relative_path",
            *[F.array_position(normalize_header(F.col("header")), F.lit(c)).cast("int").alias(f"_p{i}") for i, c in enumerate(columns)],
        )
        bound = batch.join(positions, "file_path").select(
            F.col("relative_path").alias("source_path"),
            *[
                empty_as_null(F.when(F.col(f"_p{i}") > 0, F.try_element_at("fields", F.col(f"_p{i}")))).alias(c)
                for i, c in enumerate(columns)
            ],
        )
        write_once(bound, table, batch_id)

    _run(stream, handle, posixpath.join(state, "checkpoint"))
    out = read_committed(spark, table)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ["source_path", *columns]))
    return out.drop("batch_id")


def record_stream(spark: SparkSession, folder: str, files_per_batch: int | None) -> DataFrame:
    """Landed records (``file_id, row_no, fields``) as a stream of Parquet files."""
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .options(**batch_limit(files_per_batch))
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(folder)
    )


def daily_watermarked_stream(
    spark: SparkSession, records_folder: str, files: DataFrame, state: str, delay_days: int = 3, files_per_batch: int | None = None
) -> DataFrame:
    """Daily order counts by order date with a per-file watermark: a file's watermark is
    the latest order date of all earlier files' records minus ``delay_days``; records
    dated before it are late and go to a side table.  Within a batch, each file's
    watermark is a running max over the batch's files in landing order, seeded with the
    max carried from earlier batches, so the result does not depend on batch size."""
    on_time_path = posixpath.join(state, "on_time")
    late_path = posixpath.join(state, "late")
    max_path = posixpath.join(state, "max_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_files = files.join(batch.select("file_id").distinct(), "file_id", "left_semi")
        typed = typed_records(batch_files, batch, ORDERS, keep=("landed_at",)).where(F.col("order_date").isNotNull())
        typed = typed.checkpoint()
        carried = read_committed(spark, max_path)
        prior = None
        if carried is not None:
            prior = carried.where(F.col("batch_id") < batch_id).agg(F.max("max_date")).first()[0]
        per_file = typed.groupBy("file_id", "landed_at").agg(F.max("order_date").alias("file_max"))
        order = Window.orderBy("landed_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.max("file_max").over(order)
        if prior is not None:
            earlier = F.greatest(earlier, F.lit(prior).cast("date"))
        marks = per_file.select("file_id", F.date_sub(earlier, delay_days).alias("watermark"))
        flagged = typed.join(marks, "file_id").withColumn(
            "late", F.coalesce(F.col("order_date") < F.col("watermark"), F.lit(False))
        )
        write_once(flagged.where(~F.col("late")).select("order_date", "order_id"), on_time_path, batch_id)
        write_once(flagged.where(F.col("late")).select("file_id", "row_no", "order_id", "order_date", "watermark"), late_path, batch_id)
        write_once(typed.agg(F.max("order_date").alias("max_date")), max_path, batch_id)

    _run(record_stream(spark, records_folder, files_per_batch), handle, posixpath.join(state, "checkpoint"))
    on_time = read_committed(spark, on_time_path)
    late = read_committed(spark, late_path)
    if on_time is None:
        return spark.createDataFrame([], "order_date date, records bigint, orders bigint, late_records bigint")
    counts = on_time.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("order_id").alias("orders")
    )
    late_counts = late.groupBy("order_date").agg(F.count(F.lit(1)).alias("late_records"))
    zero = F.lit(0).cast("long")
    return counts.join(late_counts, "order_date", "full").select(
        "order_date",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("late_records", zero).alias("late_records"),
    )
