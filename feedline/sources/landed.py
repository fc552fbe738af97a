"""Landed feed records: the file register plus one record table per feed.

``feed_files`` (one row per landed CSV file, with its raw header) and a record table
(``file_id, row_no, fields``) together describe every CSV record as received.  Binding
attaches each record's fields to its *own* file's normalised header names, by position,
so files with reordered, renamed, added or dropped columns never mix up values.

The header work is done once per file on the small file register; the large record
table only does ``element_at`` lookups after a join on ``file_id``.  The join is left
to Catalyst and adaptive execution: the register is broadcast when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffled-joined otherwise.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.contracts import record_table
from feedline.functions.text import empty_as_null, normalize_header
from feedline.sources.tables import shared_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<tables_dir>/<name>.parquet``.

    Jobs start here, so this also makes sure the session has its shared checkpoint
    folder (see ``feedline.sources.tables.shared_dir``)."""
    shared_dir(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer input splits than there are
    task slots (a table stored as one large row group reads in one task).

    Record binding and casting are CPU-bound per row, so a round-robin exchange of the
    raw rows pays for itself there.  Large inputs already split into at least as many
    partitions as slots and are left as they are, without an extra shuffle."""
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # sessions without a local SparkContext (Spark Connect) leave the scan as it is
        return df
    if splits < slots:
        return df.repartition(slots)
    return df


def feed_files(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    """The landed-file register, optionally of one feed."""
    files = read_table(spark, tables_dir, "feed_files")
    if feed is not None:
        files = files.where(F.col("feed") == feed)
    return files


def feed_records(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """A feed's landed records (``file_id, row_no, fields``), spread over task slots.

    A feed without a record table is an error, never an empty result."""
    try:
        records = read_table(spark, tables_dir, record_table(feed))
    except AnalysisException as missing:
        raise ValueError(f"feed {feed!r} has no readable record table {record_table(feed)!r}") from missing
    return spread(records)


#: Records of a feed for each task of a step that holds or sorts the rows of its partition.
RECORDS_PER_TASK = 200_000


def tasks_by_records(spark: SparkSession, tables_dir: str, feed: str) -> int:
    """Tasks for a step whose memory follows the rows of a partition: as many as the feed's records ask for, so that a
    task needs no more memory when the feed grows.  Spark counts them in the table's footers."""
    return -(-read_table(spark, tables_dir, record_table(feed)).count() // RECORDS_PER_TASK) or 1


def position_column(name: str) -> str:
    """Name of the column holding a header name's position."""
    return f"_pos_{name}"


def with_name_positions(files: DataFrame, names: list[str]) -> DataFrame:
    """Add the normalised header and, per wanted name, the 1-based position of its
    first occurrence (0 when the file lacks it): when two raw names normalise alike,
    the first one wins."""
    files = files.withColumn("names", normalize_header(F.col("header")))
    return files.withColumns(
        {position_column(n): F.array_position(F.col("names"), F.lit(n)).cast("int") for n in names}
    )


def with_aliases(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """The register with other names for contract columns resolved.  ``aliases`` maps a normalised header name to the
    column it stands for; it counts in files whose header lacks that column, and its first occurrence is taken."""
    for alias, column in aliases.items():
        names = normalize_header(F.col("header"))
        at = F.when(~F.array_contains(names, column), F.array_position(names, F.lit(alias)))
        renamed = F.transform("header", lambda name, i: F.when(i + 1 == at, F.lit(column)).otherwise(name))
        files = files.withColumn("header", F.when(at > 0, renamed).otherwise(F.col("header")))
    return files


def has_alias(header: Column, aliases: Mapping[str, str]) -> Column:
    """Whether :func:`with_aliases` changes a header: it lacks a column that one of its names stands for."""
    names = normalize_header(header)
    counts = [F.array_contains(names, alias) & ~F.array_contains(names, column) for alias, column in aliases.items()]
    return F.coalesce(reduce(Column.__or__, counts, F.lit(False)), F.lit(False))


def field_at(fields: Column, position: Column) -> Column:
    """The field at a 1-based position; NULL when the position is 0 (name absent), past
    the end of a short record, or the field is empty."""
    value = F.when(position > 0, F.try_element_at(fields, position))
    return empty_as_null(value)


def bind_records(
    records: DataFrame,
    files: DataFrame,
    names: list[str],
    keep: tuple[str, ...] = (),
    distinct_records: bool = True,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Bind each record's raw fields to its file's normalised header names.

    Returns ``file_id, row_no, *keep, *names`` with every named value a string (NULL
    when the file lacks the name, the record is short, or the field is empty).  ``keep``
    lists register columns to carry (``landed_at``, ``path``, ...) and ``carry`` record
    columns (``fields``).

    ``distinct_records`` collapses a ``(file_id, row_no)`` stored more than once; such
    copies are identical, so callers that pick one row per key anyway may skip it.
    """
    positioned = with_name_positions(files, names).select(
        "file_id", *keep, *[position_column(n) for n in names]
    )
    bound = records.join(positioned, "file_id").select(
        "file_id",
        "row_no",
        *keep,
        *carry,
        *[field_at(F.col("fields"), F.col(position_column(n))).alias(n) for n in names],
    )
    if distinct_records:
        bound = bound.dropDuplicates(["file_id", "row_no"])
    return bound


def distinct_records(records: DataFrame) -> DataFrame:
    """A ``(file_id, row_no)`` stored twice holds identical content: keep it once."""
    return records.dropDuplicates(["file_id", "row_no"])
