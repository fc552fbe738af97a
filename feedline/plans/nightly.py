"""Nightly runs over all feeds: merge the files of each landing day, log what it changed, and take damaged files back.

``state`` is the folder a job owns on shared storage; by default a fresh one.  Every job resumes after its last
committed run, and a run that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.contracts import CUSTOMERS, ORDERS, PAYMENTS, Contract, record_table
from feedline.operators import arrival, daily, incremental
from feedline.operators.daily import DAY, RecordsByDay, between
from feedline.operators.incremental import POSITION, UpsertState
from feedline.operators.revenue import utc_date
from feedline.operators.silver import typed_records
from feedline.plans.incremental import HISTORY_ATTRIBUTES, upsert
from feedline.sources.landed import feed_files, feed_records, read_table
from feedline.sources.tables import new_run_dir

FEEDS = (ORDERS, CUSTOMERS, PAYMENTS)
RUN_LOG = ["feed", "day", "files", "records", "inserted", "updated", "table_rows"]


#: A failing landing; files that nobody announced, or that were announced without a digest, do not fail it.
FAILED = "status IN ('MISSING', 'SIZE_MISMATCH', 'CONTENT_MISMATCH')"


class LandingFailed(RuntimeError):
    pass


def verify_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every landed feed file with what its sender announced: missing, unannounced, cut short or damaged."""
    records = {c.feed: read_table(spark, tables_dir, record_table(c.feed)) for c in FEEDS}
    return arrival.verify_arrival(read_table(spark, tables_dir, "sent_files"), feed_files(spark, tables_dir), records)


def require_landed(report: DataFrame) -> DataFrame:
    """Raise (a failing exit status for a job) when an announced file is missing or differs."""
    failed = report.where(FAILED).count()
    if failed:
        raise LandingFailed(f"{failed} announced file(s) are missing or differ")
    return report


def new_records(
    spark: SparkSession, tables_dir: str, contract: Contract, folder: str, after: dt.date | None, until: dt.date | None, distinct: bool = True
) -> DataFrame:
    """The feed's typed records of the days after ``after``, once all landed files are laid out by day.

    ``distinct`` collapses a record stored twice; a caller that keeps one record per key anyway may skip it."""
    register, records = feed_files(spark, tables_dir, contract.feed), feed_records(spark, tables_dir, contract.feed)
    typed_for = lambda files: typed_records(register.join(files, "file_id", "left_semi"), records, contract, keep=("landed_at",), distinct=distinct)
    by_day = RecordsByDay(spark, folder)
    by_day.add(register, typed_for)
    return by_day.read(typed_for(register).schema, after, until)


def last_day(state: UpsertState) -> tuple[dt.date | None, int]:
    """The last day merged, and how many rows the table has since."""
    log = state.log()
    return (None, 0) if log is None else tuple(log.agg(F.max("day"), F.coalesce(F.max("table_rows"), F.lit(0))).first())


def merge_days(spark: SparkSession, tables_dir: str, contract: Contract, folder: str, until: dt.date | None) -> DataFrame | None:
    """Merge the days that landed since the last run; return the feed's whole run log."""
    key, payload = contract.key, contract.non_key
    state = UpsertState(spark, posixpath.join(folder, contract.feed))
    done, rows_before = last_day(state)
    files = feed_files(spark, tables_dir, contract.feed).withColumn("day", utc_date(F.col("landed_at")))
    days = between(files, "day", done, until).groupBy("day").agg(F.count("*").alias("files"))
    if days.isEmpty():
        return state.log()
    new = new_records(spark, tables_dir, contract, posixpath.join(folder, "records", contract.feed), done, until, distinct=False)
    landed = new.select(F.col(DAY).alias("day"), "file_id", "row_no").distinct()  # copies of a record count once
    kept = new.where(F.col(key).isNotNull()) if contract.drop_null_key else new
    states = daily.day_states(kept, key, payload).checkpoint()
    changes = daily.day_changes(states, incremental.upsert_view(state, key, payload), key, payload)
    running = F.sum("inserted").over(Window.orderBy("day"))  # one row for each day
    entries = (
        days.join(landed.groupBy("day").agg(F.count("*").alias("records")), "day", "left")
        .join(changes.withColumnRenamed(DAY, "day"), "day", "left")
        .fillna(0, ["records", "inserted", "updated"])
        .select(F.lit(contract.feed).alias("feed"), "*", (running + rows_before).alias("table_rows"))
        .select(*RUN_LOG)
        .checkpoint()
    )
    incremental.commit_upsert(state, incremental.latest_per_key(states, key, payload), entries, key, payload)
    return state.log()


def daily_incremental_refresh(
    spark: SparkSession, tables_dir: str, state: str | None = None, until: dt.date | None = None
) -> DataFrame:
    """Nightly run over all feeds: merge the files of each landing day into the stored tables and log what it inserted and updated.

    ``until`` is the last day to merge, which should be over; by default every day that has landed."""
    folder = state or new_run_dir(spark, "nightly")
    logs = [merge_days(spark, tables_dir, contract, folder, until) for contract in FEEDS]
    logs = [log.select(*RUN_LOG) for log in logs if log is not None]
    if not logs:
        return spark.createDataFrame([], "feed string, day date, files long, records long, inserted long, updated long, table_rows long")
    return reduce(DataFrame.unionByName, logs)


def customers_history_incremental(
    spark: SparkSession, tables_dir: str, state: str | None = None, until: dt.date | None = None
) -> DataFrame:
    """Maintain the customer history day by day, and record every version that a day's files opened or closed."""
    folder = state or new_run_dir(spark, "history")
    history = UpsertState(spark, posixpath.join(folder, "history"))
    changes_of = lambda snapshot: posixpath.join(folder, "changes", snapshot)
    log = history.log()
    done = None if log is None else log.agg(F.max("day")).first()[0]
    files = feed_files(spark, tables_dir, "customers").select(utc_date(F.col("landed_at")).alias("day"))
    days = between(files, "day", done, until).distinct().checkpoint()
    if not days.isEmpty():
        new = new_records(spark, tables_dir, CUSTOMERS, posixpath.join(folder, "records"), done, until)
        new = new.where(F.col("customer_id").isNotNull())
        rows = incremental.history_rows(incremental.history_view(history, "customer_id"), new, "customer_id", HISTORY_ATTRIBUTES)
        # the changes are kept beside the rows of the merge, so one commit makes both visible
        rows = rows.checkpoint()
        since = F.lit(done).cast("date")
        changed = daily.history_changes(rows, since).select("batch_day", *rows.columns)
        name = new_run_dir(spark, "changes").rsplit("-", 1)[1]
        changed.write.mode("errorifexists").parquet(changes_of(name))
        history.commit(rows, days.withColumn("changes", F.lit(name)), "delta" if history.layers() else "base")
    log = history.log()
    if log is None:
        return daily.history_changes(spark.createDataFrame([], "customer_id int, version int, name string, email string, country string, signup_date date, valid_from timestamp, valid_to timestamp, is_current boolean"), F.lit(None).cast("date"))
    return spark.read.parquet(*(changes_of(r.changes) for r in log.select("changes").distinct().collect()))


def withdraw_damaged_files(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Take back files that landed damaged: restore each key's latest other version, or remove the key, and report it.

    ``state`` holds the upsert tables of the three feeds, in folders of their names; landed files that are not
    merged yet are merged first."""
    folder = state or new_run_dir(spark, "upserts")
    damaged = verify_landing(spark, tables_dir).where(F.col("status").isin("SIZE_MISMATCH", "CONTENT_MISMATCH"))
    damaged = feed_files(spark, tables_dir).join(damaged.select("path"), "path", "left_semi").select("feed", "file_id").checkpoint()
    reports = [
        withdraw(spark, tables_dir, contract, posixpath.join(folder, contract.feed), damaged.where(F.col("feed") == contract.feed))
        for contract in FEEDS
    ]
    return reduce(DataFrame.unionByName, reports)


def withdraw(spark: SparkSession, tables_dir: str, contract: Contract, folder: str, damaged: DataFrame) -> DataFrame:
    """Correct one feed's stored table; return the keys whose row changed."""
    key, payload = contract.key, contract.non_key
    upsert(spark, tables_dir, contract, folder)
    state = UpsertState(spark, folder)
    table = incremental.upsert_view(state, key, payload)
    earlier = state.withdrawn()
    new = damaged if earlier is None else damaged.join(earlier, "file_id", "left_anti")
    report = "feed string, key_value int, action string, withdrawn_landed_at timestamp, restored_landed_at timestamp"
    if table is None or new.isEmpty():
        return spark.createDataFrame([], report)

    same_key = lambda rows: F.col(key).eqNullSafe(rows["hit"])
    hit = table.join(new, "file_id", "left_semi").select(F.col(key).alias("hit"), F.col("landed_at").alias("withdrawn_landed_at")).checkpoint()
    gone = new.select("file_id") if earlier is None else new.select("file_id").unionByName(earlier)
    files = feed_files(spark, tables_dir, contract.feed).join(gone, "file_id", "left_anti")
    others = typed_records(files, feed_records(spark, tables_dir, contract.feed), contract, keep=("landed_at",), distinct=False)
    others = others.join(hit.select("hit"), same_key(hit), "left_semi")
    restored = incremental.latest_per_key(others.select(key, *POSITION, *payload), key, payload).checkpoint()
    report = hit.join(restored.select(F.lit(True).alias("found"), key, F.col("landed_at").alias("restored_landed_at")), same_key(hit), "left").select(
        F.lit(contract.feed).alias("feed"),
        F.col("hit").alias("key_value"),
        F.when(F.col("found"), "RESTORED").otherwise("REMOVED").alias("action"),
        "withdrawn_landed_at",
        "restored_landed_at",
    ).checkpoint()
    # the corrected table comes first: a stop in between leaves files that a second run withdraws without effect
    corrected = table.join(hit.select("hit"), same_key(hit), "left_anti").select(*restored.columns).unionByName(restored)
    state.commit(corrected, spark.range(1).select(F.lit(None).cast("long").alias("file_id")), "base")
    state.withdraw(new)
    return report
