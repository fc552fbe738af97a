"""Daily merges: which keys each day's files inserted and updated, and what they did to a history.

Records are laid out by the day on which their file landed, so a run reads its own days only.  A backlog of several
days is merged in one pass; since every key has at most one state a day, the days' effects are told apart by comparing
each state with the one before, and the result is the same as that of one run a day.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.operators.incremental import POSITION, read_if_written
from feedline.operators.revenue import utc_date

DAY = "landed_day"


def between(table: DataFrame, column: str, after: dt.date | None, until: dt.date | None) -> DataFrame:
    """The rows of the days after ``after``, up to ``until``; None sets no bound."""
    if after is not None:
        table = table.where(F.col(column) > F.lit(after))
    return table if until is None else table.where(F.col(column) <= F.lit(until))


class RecordsByDay:
    """Typed records in a folder of shared storage, laid out by the UTC day on which their file landed.

    Each addition is written to a folder of its own and counts once its files are listed, so a stop midway adds
    nothing.  The list also tells which folders hold which days: a reader opens only those that it needs, and in
    these only the partitions of its days."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def files(self) -> DataFrame | None:
        return read_if_written(self.spark, posixpath.join(self.folder, "files"))

    def add(self, files: DataFrame, typed_for: Callable[[DataFrame], DataFrame]) -> None:
        """Lay out the files not listed yet; ``typed_for`` gives their records with ``landed_at``.  Large days are
        split over several files, small ones share a task."""
        listed = self.files()
        new = files if listed is None else files.join(listed, "file_id", "left_anti")
        new = new.select("file_id", utc_date(F.col("landed_at")).alias(DAY)).checkpoint()
        if new.isEmpty():
            return
        data = uuid.uuid4().hex
        rows = typed_for(new).withColumn(DAY, utc_date(F.col("landed_at")))
        rows.hint("rebalance", DAY).write.partitionBy(DAY).parquet(posixpath.join(self.folder, "data", data))
        new.withColumn("data", F.lit(data)).coalesce(1).write.mode("append").parquet(posixpath.join(self.folder, "files"))

    def read(self, schema: T.StructType, after: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
        """The records of the days after ``after``, up to ``until``."""
        schema = T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])
        listed = self.files()
        folders = [] if listed is None else between(listed, DAY, after, until).select("data").distinct().collect()
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*(posixpath.join(self.folder, "data", f.data) for f in folders))
        return between(rows, DAY, after, until)


def day_states(records: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """The state of each key (NULL one key) after each day that has records of it: its latest landed record."""
    best = records.groupBy(key, DAY).agg(F.max(F.struct(*POSITION, *payload)).alias("best"))
    return best.select(key, DAY, "best.*")


def day_changes(states: DataFrame, stored: DataFrame | None, key: str, payload: Sequence[str]) -> DataFrame:
    """``landed_day, inserted, updated``: keys that were new on a day, and known ones whose payload changed."""
    rows = states.select(key, DAY, F.struct(*payload).alias("values"))
    if stored is not None:
        touched = states.select(F.col(key).alias("touched")).distinct()
        known = stored.join(touched, F.col(key).eqNullSafe(F.col("touched")), "left_semi")
        rows = rows.unionByName(known.select(key, F.lit(None).cast("date").alias(DAY), F.struct(*payload).alias("values")))
    in_order = Window.partitionBy(key).orderBy(F.col(DAY).asc_nulls_first())
    changed = rows.withColumn("first", F.row_number().over(in_order) == 1).withColumn("before", F.lag("values").over(in_order))
    count = lambda condition: F.count_if(condition).alias
    return changed.where(F.col(DAY).isNotNull()).groupBy(DAY).agg(
        count(F.col("first"))("inserted"), count(~F.col("first") & ~F.col("before").eqNullSafe(F.col("values")))("updated")
    )


def history_changes(versions: DataFrame, since: Column) -> DataFrame:
    """What each day after ``since`` did to a history: a row for each version that the day opened, as it stood that
    evening, and one for each older version that it closed."""
    opened, closed = utc_date(F.col("valid_from")), utc_date(F.col("valid_to"))
    later = F.coalesce(closed > opened, F.lit(False))
    day = F.explode(F.array_compact(F.array(F.when(F.coalesce(opened > since, F.lit(True)), opened), F.when(later, closed))))
    rows = versions.select(day.alias("batch_day"), *versions.columns)
    still_open = later & (F.col("batch_day") == opened)
    return rows.withColumns(
        {"valid_to": F.when(~still_open, F.col("valid_to")), "is_current": F.col("is_current") | still_open}
    )
