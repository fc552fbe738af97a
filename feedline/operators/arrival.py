"""Compare landed files with what their senders announced.

A landed file is its header line and its records in order.  Sizes are summed record by record, so they need no
order and no file is ever gathered.  Only a file whose size is right, and for which the sender gave a digest, is
read in order: its lines are sorted on disk and stream through one MD5, which keeps a few bytes of state however
large the file is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_ROW = -1


def csv_line(fields: Column) -> Column:
    """The line of a record as senders write it: a field that holds a comma is quoted, and a line feed ends it."""
    quoted = F.transform(fields, lambda f: F.when(F.contains(f, F.lit(",")), F.concat(F.lit('"'), f, F.lit('"'))).otherwise(F.coalesce(f, F.lit(""))))
    return F.concat(F.array_join(quoted, ","), F.lit("\n"))


def ordered_md5(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The MD5 of each file from its lines, which arrive in order of file and row; a row that is stored twice
    counts once."""
    current, digest, last = None, None, None
    for batch in batches:
        done = []
        new = batch.file_id.ne(batch.file_id.shift()) | batch.row_no.ne(batch.row_no.shift())
        if current is not None:
            new.iloc[0] = (batch.file_id.iloc[0], batch.row_no.iloc[0]) != (current, last)
        for file_id, lines in batch[new].groupby("file_id", sort=False).line:
            if file_id != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = file_id, hashlib.md5(usedforsecurity=False)
            digest.update("".join(lines).encode())
        last = batch.row_no.iloc[-1]
        yield pd.DataFrame(done, columns=["file_id", "landed_md5"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["file_id", "landed_md5"])


def verify_arrival(sent: DataFrame, files: DataFrame, records: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each path that was announced or that landed, with sizes, record counts and a ``status``.

    ``records`` holds the record table of each feed.  The status is MISSING, UNANNOUNCED, SIZE_MISMATCH,
    UNVERIFIED (no digest was given), CONTENT_MISMATCH or OK."""
    lines = None
    for feed, rows in records.items():
        part = rows.join(files.where(F.col("feed") == feed).select("file_id"), "file_id", "left_semi").select("file_id", "row_no", csv_line(F.col("fields")).alias("line"))
        lines = part if lines is None else lines.unionByName(part)
    headers = files.select("file_id", F.lit(HEADER_ROW).cast("long").alias("row_no"), csv_line(F.col("header")).alias("line"))

    size = F.octet_length("line").cast("long")
    sizes = (
        lines.groupBy("file_id", "row_no").agg(F.max(size).alias("bytes"))
        .groupBy("file_id").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("records"))
    )
    landed = files.join(sizes, "file_id", "left").select(
        "path", "file_id", F.col("feed").alias("landed_feed"),
        (F.octet_length(csv_line(F.col("header"))) + F.coalesce("bytes", F.lit(0))).cast("long").alias("landed_bytes"),
        F.coalesce("records", F.lit(0)).cast("long").alias("landed_records"),
    )
    sent = sent.select("path", "feed", F.col("size_bytes").alias("sent_bytes"), F.col("records").alias("sent_records"), F.lower("content_md5").alias("sent_md5"))
    both = sent.join(landed, "path", "full").checkpoint()

    wanted = both.where("sent_bytes = landed_bytes AND sent_md5 IS NOT NULL").select("file_id")
    in_order = lines.unionByName(headers).join(wanted, "file_id", "left_semi").repartition("file_id").sortWithinPartitions("file_id", "row_no")
    digests = in_order.mapInPandas(ordered_md5, "file_id long, landed_md5 string")
    status = (
        F.when(F.col("landed_bytes").isNull(), "MISSING")
        .when(F.col("sent_bytes").isNull(), "UNANNOUNCED")
        .when(F.col("sent_bytes") != F.col("landed_bytes"), "SIZE_MISMATCH")
        .when(F.col("sent_md5").isNull(), "UNVERIFIED")
        .when(F.col("sent_md5") != F.col("landed_md5"), "CONTENT_MISMATCH")
        .otherwise("OK")
    )
    return both.join(digests, "file_id", "left").select(
        "path", F.coalesce("landed_feed", "feed").alias("feed"), "sent_bytes", "landed_bytes", "sent_records", "landed_records", status.alias("status")
    )


def folder_of(path: Column) -> Column:
    """A path up to its last ``/``."""
    return F.regexp_replace(path, "/[^/]*$", "")


def held_files(sent: DataFrame, files: DataFrame, records: DataFrame, feed: str) -> DataFrame:
    """The files that keep their landing folder from being complete: ``folder, path, sent_bytes, landed_bytes, status``.

    A folder is complete when something was announced for it and every announced file landed with its size.  Digests
    are not compared.  Where nothing was announced, every landed file of the folder is listed."""
    announced = sent.where(F.col("feed") == feed).withColumn("content_md5", F.lit(None).cast("string"))
    report = verify_arrival(announced, files.where(F.col("feed") == feed), {feed: records}).withColumn("folder", folder_of(F.col("path")))
    expected = announced.select(folder_of(F.col("path")).alias("folder")).distinct()
    unexpected = report.join(expected, "folder", "left_anti")
    columns = ["folder", "path", "sent_bytes", "landed_bytes", "status"]
    return report.where("status IN ('MISSING', 'SIZE_MISMATCH')").select(*columns).unionByName(unexpected.select(*columns))
