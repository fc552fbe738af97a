"""Copy-verification jobs over two storage listings (``source_objects`` and
``sink_objects`` tables in a folder).  Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.operators import reconcile
from feedline.sources.landed import read_table


def _listings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "source_objects"), read_table(spark, tables_dir, "sink_objects")


def verify_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source file OK, MISSING in the sink or of another size, sorted by folder and name."""
    return reconcile.verify_copy(*_listings(spark, tables_dir))


def missing_in_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files with no file of the same folder and name in the sink."""
    return reconcile.missing_in_sink(*_listings(spark, tables_dir))


def sink_only_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sink files with no counterpart in the source, as candidates for cleanup."""
    return reconcile.sink_only_files(*_listings(spark, tables_dir))


def copy_hash_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source file checked in the sink by size and, where both listings have one, by content digest."""
    return reconcile.copy_hash_verify(*_listings(spark, tables_dir))


def recopy_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files to copy again (missing, of another size, or with another digest) and the bytes to move."""
    return reconcile.recopy_plan(*_listings(spark, tables_dir))


def folder_copy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source folder: files and bytes, missing and mismatched files, sink-only files and the share copied."""
    return reconcile.folder_copy_summary(*_listings(spark, tables_dir))


def copy_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-folder verdict.  ``reconcile.require_all_passed`` turns it into a failing
    exit status for a scheduled run."""
    return reconcile.copy_verdict(*_listings(spark, tables_dir))


def basename_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names that occur more than once under one folder tree, with every colliding path."""
    return reconcile.basename_collisions(read_table(spark, tables_dir, "source_objects"))


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file extension: exact count, total and largest size, approximate median and 95th percentile size."""
    return reconcile.file_size_quantiles(read_table(spark, tables_dir, "source_objects"))
