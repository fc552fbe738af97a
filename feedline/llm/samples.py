"""Which rows a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def held_out() -> Column:
    """Whether a document is kept from training: one in four, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` rows of each class, spread evenly over the input by a hash of the id.

    ``rows`` should be narrow (id and label): each task keeps its first rows of a class before
    any are exchanged."""
    order = W.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).drop("rank")
