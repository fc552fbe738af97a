"""Incremental silver on plain Parquet: upserts by landing position, and versioned
history (slowly changing dimension, type 2).

A record's landing position is ``(landed_at, file_id, row_no)``.  An upsert keeps, per
key, the record with the greatest position: ``max(struct(position, payload))`` per key.
That aggregate is associative, commutative and idempotent, so merging files one batch
at a time, all at once, or a file twice gives the same table, and its partial
aggregate absorbs hot keys map-side.

State lives in a folder the job owns::

    <state>/snapshots/<id>/   one Parquet snapshot per merge (never overwritten)
    <state>/merged/           append-only log: file_id, batch, snapshot id, kind
    <state>/withdrawn/        files whose records count no longer, and are never merged again

A merge writes its snapshot first and appends its log entries last, so the log is the
commit: after a stop, the job resumes after the last logged merge and re-merges any file
not yet logged.  An unlogged snapshot folder left by a stop is simply never read.

Merges are merge-on-read: a snapshot is either a ``base`` (the whole table) or a
``delta`` (only the rows the merge changed), readers lay the deltas since the latest base
over it, and every few merges a compaction writes a new base.  A merge therefore costs
what its batch costs, not what the table costs.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POSITION = ["landed_at", "file_id", "row_no"]


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None where nothing was written yet.  Any other failure to read is an error: taking an
    unreadable log for an empty one would merge files twice."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # a first write that stopped midway leaves a folder without any table file
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def latest_per_key(rows: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Per key (NULL one key), the row with the greatest landing position."""
    best = rows.groupBy(key).agg(F.max(F.struct(*POSITION, *payload)).alias("_best"))
    return best.select(key, *[F.col("_best").getField(c).alias(c) for c in [*POSITION, *payload]])


class UpsertState:
    """The folder holding an incremental table's snapshots and its merge log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log_path = posixpath.join(self.folder, "merged")

    def log(self) -> DataFrame | None:
        return read_if_written(self.spark, self.log_path)

    def last_commit(self):
        log = self.log()
        if log is None:
            return None
        return log.orderBy(F.col("batch").desc()).select("batch", "snapshot").first()

    def pending(self, files: DataFrame) -> DataFrame:
        for done in (self.log(), self.withdrawn()):
            if done is not None:
                files = files.join(done.select("file_id"), "file_id", "left_anti")
        return files

    def withdrawn(self) -> DataFrame | None:
        """The files that were withdrawn, by ``file_id``."""
        return read_if_written(self.spark, posixpath.join(self.folder, "withdrawn"))

    def withdraw(self, file_ids: DataFrame) -> None:
        """Record files that later merges leave out."""
        file_ids.select("file_id").write.mode("append").parquet(posixpath.join(self.folder, "withdrawn"))

    def commit(self, merged: DataFrame, entries: DataFrame, kind: str = "base") -> DataFrame:
        """Write a snapshot (``base``: the whole table; ``delta``: rows to lay over the
        latest base) and then log what it merged (one row per file, or per day), which commits it."""
        last = self.last_commit()
        batch = 0 if last is None else last.batch + 1
        snapshot = uuid.uuid4().hex
        location = posixpath.join(self.folder, "snapshots", snapshot)
        merged.write.mode("errorifexists").parquet(location)
        entries.select(
            "*", F.lit(batch).alias("batch"), F.lit(snapshot).alias("snapshot"), F.lit(kind).alias("kind")
        ).coalesce(1).write.mode("append").parquet(self.log_path)
        return self.spark.read.parquet(location)

    def layers(self) -> list:
        """The latest base snapshot and the delta snapshots committed after it, in
        order (one small row per merge since the last compaction)."""
        log = self.log()
        if log is None:
            return []
        merges = log.select("batch", "snapshot", "kind").distinct()
        base = merges.where(F.col("kind") == "base").agg(F.max("batch")).first()[0]
        if base is None:
            return []
        return merges.where(F.col("batch") >= base).orderBy("batch").collect()

    def read(self, snapshot: str) -> DataFrame:
        return self.spark.read.parquet(posixpath.join(self.folder, "snapshots", snapshot))


def next_batch(pending: DataFrame, max_files: int | None) -> DataFrame:
    """The first ``max_files`` pending files in landing order (None: all), chosen by a boundary
    position (one small top-k), so no list of file ids passes through the driver."""
    if max_files is None:
        return pending
    boundary = pending.orderBy("landed_at", "file_id").limit(max_files).agg(
        F.max(F.struct("landed_at", "file_id")).alias("b")
    ).first().b
    if boundary is None:
        return pending.limit(0)
    at, file_id = F.lit(boundary.landed_at).cast("timestamp"), F.lit(boundary.file_id).cast("long")
    return pending.where((F.col("landed_at") < at) | ((F.col("landed_at") == at) & (F.col("file_id") <= file_id)))


def upsert_view(state: UpsertState, key: str, payload: Sequence[str]) -> DataFrame | None:
    """The upsert table: the latest base with its deltas laid over it, per key the row
    with the greatest landing position (merge on read)."""
    layers = state.layers()
    if not layers:
        return None
    frames = [state.read(layer.snapshot).select(key, *POSITION, *payload) for layer in layers]
    if len(frames) == 1:
        return frames[0]
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    return latest_per_key(stacked, key, payload)


def commit_upsert(
    state: UpsertState, delta: DataFrame, entries: DataFrame, key: str, payload: Sequence[str], compact_every: int = 8
) -> None:
    """Commit a merge's winning rows as a delta, or, after ``compact_every`` deltas, the whole table as a new base."""
    layers = state.layers()
    if layers and len(layers) > compact_every:
        delta = latest_per_key(upsert_view(state, key, payload).unionByName(delta), key, payload)
    state.commit(delta, entries, "delta" if layers and len(layers) <= compact_every else "base")


def upsert_pending(
    state: UpsertState,
    files: DataFrame,
    typed_for,
    key: str,
    payload: Sequence[str],
    max_files: int | None = None,
    compact_every: int = 8,
) -> DataFrame | None:
    """Merge pending files into an upsert table and return the table.

    All of them are merged in one pass over their records, however many have landed since the last
    merge.  ``max_files`` commits a backlog in batches of so many files in landing order, which
    loses less work at a stop but reads the feed's records once a batch.

    A merge writes only its batch's winning rows, as a delta, so its cost follows the
    batch rather than the table.  After ``compact_every`` deltas the next merge writes a
    new base (the compacted table) instead.  ``typed_for(batch_files)`` returns the
    batch's typed records with ``landed_at``."""
    while True:
        pending = state.pending(files).select("file_id", "landed_at")
        batch = next_batch(pending, max_files).checkpoint()
        if batch.isEmpty():
            return upsert_view(state, key, payload)
        delta = latest_per_key(typed_for(batch).select(key, *POSITION, *payload), key, payload)
        commit_upsert(state, delta, batch.select("file_id"), key, payload, compact_every)


def _segmented_versions(rows: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Version starts of each key from its rows in landing order, without ever putting
    all rows of one key in one task.

    ``rows`` has ``key``, the landing position, ``attributes``, ``_chunk`` (the file a
    record came in; a seed row has its own chunk) and ``_base`` (a seed's version number,
    else NULL).  Ordered windows run per (key, chunk); what crosses a chunk boundary -- the
    previous chunk's last values, the number of versions opened before a chunk, the next
    chunk's first start -- comes from a small per-chunk summary ordered per key.  A key
    with a third of all records is therefore spread over as many tasks as files hold it.
    Returns ``key, version, *attributes, valid_from, valid_to, is_current``."""
    values = F.struct(*attributes)
    position = F.struct(*POSITION)
    chunk_key = [key, "_chunk"]
    in_chunk = Window.partitionBy(*chunk_key).orderBy(*POSITION)
    key_chunks = Window.partitionBy(key).orderBy("_first_pos")

    chunks = rows.groupBy(*chunk_key).agg(
        F.min(position).alias("_first_pos"),
        F.max_by(values, position).alias("_last_values"),
        F.max("_base").alias("_seed_version"),
    )
    chunks = chunks.select(
        *chunk_key,
        "_first_pos",
        F.lag("_last_values").over(key_chunks).alias("_carried"),
        F.max("_seed_version").over(Window.partitionBy(key)).alias("_key_base"),
    ).checkpoint()

    marked = rows.join(chunks, chunk_key).withColumn(
        "_prev", F.coalesce(F.lag(values).over(in_chunk), F.col("_carried"))
    ).withColumn(
        "_new", F.when(F.col("_base").isNotNull(), F.lit(1)).otherwise(
            F.coalesce(~F.col("_prev").eqNullSafe(values), F.lit(True)).cast("int")
        )
    ).withColumn("_run", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))

    opened = marked.groupBy(*chunk_key, "_first_pos", "_key_base").agg(F.sum("_new").alias("_opened"))
    offsets = opened.select(
        *chunk_key,
        (
            F.coalesce(F.sum("_opened").over(key_chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            + F.coalesce(F.col("_key_base") - 1, F.lit(0))
        ).alias("_offset"),
    )
    starts = (
        marked.where(F.col("_new") == 1)
        .join(offsets, chunk_key)
        .select(
            key,
            "_chunk",
            "_first_pos",
            *POSITION,
            (F.col("_offset") + F.col("_run")).cast("int").alias("version"),
            *attributes,
            F.col("landed_at").alias("valid_from"),
        )
        .checkpoint()
    )
    next_in_chunk = F.lead("valid_from").over(in_chunk)
    chunk_starts = starts.groupBy(*chunk_key, "_first_pos").agg(F.min(F.struct(*POSITION, "valid_from")).alias("_s"))
    following = chunk_starts.select(
        *chunk_key,
        F.first(F.col("_s").getField("valid_from"), ignorenulls=True)
        .over(key_chunks.rowsBetween(1, Window.unboundedFollowing))
        .alias("_next_chunk_start"),
    )
    closed = starts.withColumn("_next", next_in_chunk).join(following, chunk_key, "left")
    valid_to = F.coalesce(F.col("_next"), F.col("_next_chunk_start"))
    return closed.select(
        key, "version", *attributes, "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current")
    )


def versions(records: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Versions of each key from its records in landing order.

    A record starts a new version unless all ``attributes`` equal the previous record's
    (NULL equal to NULL); returning to older values starts a new version too.  Columns:
    ``key, version, *attributes, valid_from, valid_to, is_current``."""
    rows = records.select(key, *POSITION, *attributes).withColumn("_chunk", F.col("file_id")).withColumn(
        "_base", F.lit(None).cast("int")
    )
    return _segmented_versions(rows, key, attributes)


def history_rows(stored: DataFrame | None, new_records: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Rows of every key touched by ``new_records``: its stored current version (renumbered
    nothing, re-closed) followed by the versions the new records open."""
    cols = [key, "version", *attributes, "valid_from", "valid_to", "is_current"]
    rows = new_records.select(key, *POSITION, *attributes).withColumn("_chunk", F.col("file_id")).withColumn(
        "_base", F.lit(None).cast("int")
    )
    if stored is not None:
        touched = new_records.select(key).distinct()
        seeds = stored.join(touched, key, "left_semi").where(F.col("is_current")).select(
            key,
            F.col("valid_from").alias("landed_at"),
            F.lit(-1).cast("long").alias("file_id"),
            F.lit(-1).cast("long").alias("row_no"),
            *attributes,
            F.lit(-1).cast("long").alias("_chunk"),
            F.col("version").alias("_base"),
        )
        rows = seeds.unionByName(rows)
    return _segmented_versions(rows, key, attributes).select(*cols)


def merge_history(stored: DataFrame | None, new_records: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Extend a stored history with records that land after it.

    Keys untouched by the new records keep their rows.  For a touched key, its current
    version seeds the sequence (keeping its number and start), new records open further
    versions, and the seed's ``valid_to`` closes at the next version's start."""
    cols = [key, "version", *attributes, "valid_from", "valid_to", "is_current"]
    changed = history_rows(stored, new_records, key, attributes)
    if stored is None:
        return changed
    touched = new_records.select(key).distinct()
    kept = stored.join(touched, key, "left_anti").unionByName(
        stored.join(touched, key, "left_semi").where(~F.col("is_current"))
    )
    return kept.select(*cols).unionByName(changed)


def history_view(state: UpsertState, key: str) -> DataFrame | None:
    """The stored history: the latest base with its deltas laid over it, per
    (key, version) the row of the latest merge (merge on read)."""
    layers = state.layers()
    if not layers:
        return None
    frames = [state.read(layer.snapshot).withColumn("_merge", F.lit(layer.batch)) for layer in layers]
    if len(frames) == 1:
        return frames[0].drop("_merge")
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    cols = [c for c in stacked.columns if c not in (key, "version", "_merge")]
    latest = stacked.groupBy(key, "version").agg(F.max_by(F.struct(*cols), F.col("_merge")).alias("_row"))
    return latest.select(key, "version", *[F.col("_row").getField(c).alias(c) for c in cols])


def history_pending(
    state: UpsertState,
    files: DataFrame,
    typed_for,
    key: str,
    attributes: Sequence[str],
    max_files: int | None = None,
    compact_every: int = 8,
) -> DataFrame | None:
    """Merge pending files into a versioned history, in one pass or in batches of ``max_files``
    as :func:`upsert_pending` does, and return the history.

    A merge writes only the rows of the keys its batch touches -- the re-closed current
    version and the new versions -- as a delta; readers take, per (key, version), the
    latest merge's row.  After ``compact_every`` deltas the next merge writes a new base.
    ``typed_for(batch_files)`` returns the batch's typed records with ``landed_at``."""
    while True:
        pending = state.pending(files).select("file_id", "landed_at")
        batch = next_batch(pending, max_files).checkpoint()
        if batch.isEmpty():
            view = history_view(state, key)
            return None if view is None else view.select(
                key, "version", *attributes, "valid_from", "valid_to", "is_current"
            )
        new = typed_for(batch).where(F.col(key).isNotNull())
        layers = state.layers()
        stored = history_view(state, key)
        if not layers:
            state.commit(history_rows(None, new, key, attributes), batch.select("file_id"), "base")
        elif len(layers) > compact_every:
            state.commit(merge_history(stored, new, key, attributes), batch.select("file_id"), "base")
        else:
            state.commit(history_rows(stored, new, key, attributes), batch.select("file_id"), "delta")
