"""Content-addressed web archive: WARC records whose payload bytes are stored once.

An archive is two Parquet tables under one folder.  ``payloads`` holds every distinct payload
under its SHA-256 digest; ``records`` holds the exact header block of every WARC record and the
digest of its payload.  Joining the two gives the original records back, byte for byte.

Of the records with one payload, that with the smallest ``page_id`` is a ``response`` and the
others are ``revisit`` records that refer to it.  Null ``html`` is an empty payload.  Repeated
rows stay repeated records; if one page is captured twice with one payload, both are responses.
Rows with a null ``page_id`` keep an empty record id, revisit a page that has an id where
there is one, and are responses otherwise.  Other columns are ignored.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.sources.landed import read_table
from feedline.sources.tables import new_run_dir

CRLF = "\r\n"
RECORD_END = b"\r\n\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of bytes as upper-case base 32, from its hex digits five at a time."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def header_block(captured_at: str) -> Column:
    """The WARC header lines, the blank line and the HTTP head of one record."""
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    url = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20]", "")
    length = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_sha1"))),
        F.when(revisit, line("WARC-Refers-To", record_id(F.col("first_id")))).otherwise(""),
        F.when(revisit, line("WARC-Profile", F.lit(REVISIT_PROFILE))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", length.cast("string")),
        F.lit(CRLF + HTTP_HEAD),
    )


def write_archive(pages: DataFrame, location: str, captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Archive ``page_id, url, html`` under ``location``, a folder that must not exist yet."""
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    captured = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (
        captured.groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.first("payload").alias("payload"))
        .write.option("compression", "zstd")
        .parquet(posixpath.join(location, "payloads"))
    )
    firsts = spark.read.parquet(posixpath.join(location, "payloads")).select("digest", "first_id")
    (
        captured.select(
            "page_id", "url", "digest", F.length("payload").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_sha1"),
        )
        .join(firsts, "digest")
        .select("digest", header_block(captured_at).alias("head"))
        .write.option("compression", "zstd")
        .parquet(posixpath.join(location, "records"))
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Every archived record: its exact ``head``, its full ``payload`` (also of revisits), the
    payload's length and SHA-1, and what the head says of page, type and referred page.

    Stored bytes that no longer match their digest stop the read."""
    payloads = spark.read.parquet(posixpath.join(location, "payloads")).select(
        "digest",
        "payload",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.length("payload").cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("long"))
        .alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    said = lambda pattern: F.regexp_extract("head", pattern, 1)
    return (
        spark.read.parquet(posixpath.join(location, "records"))
        .join(payloads, "digest")
        .select(
            said(r"\nWARC-Record-ID: <urn:page:([^>]*)>").try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            said(r"\nWARC-Type: (\w+)").alias("record_type"),
            said(r"\nWARC-Refers-To: <urn:page:([^>]*)>").try_cast("long").alias("refers_to"),
            "head",
            "payload",
        )
    )


def record_bytes(records: DataFrame) -> DataFrame:
    """``page_id`` and ``record``: the bytes each record has in a WARC file."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat(F.encode("head", "UTF-8"), body, F.lit(RECORD_END)).alias("record"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all of ``pages`` and list what the archive holds for each page."""
    location = new_run_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), location)
    return read_archive(spark, location).drop("head", "payload")
