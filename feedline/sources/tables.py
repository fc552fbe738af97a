"""Stored tables and the shared working folder.

Tables are Parquet folders, replaced whole on every write (rows and schema).  Jobs
that store intermediate layers or cut lineage write under the cluster's shared folder
named by ``spark.checkpoint.dir`` -- never a machine-local temporary folder, since any
executor may need to read what another wrote.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings.

    When none is set and the session runs in local mode (one machine, so every task sees
    the same disk), a fresh temporary folder is set as the checkpoint folder.  On a
    cluster the setting is required: a machine-local folder would not be shared."""
    try:
        context = spark.sparkContext
    except Exception:
        # a Spark Connect session: the server's configured folder is the only source
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            raise RuntimeError("no shared folder: set spark.checkpoint.dir on the server") from None
        return found
    found = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not context.getCheckpointDir():
            context.setCheckpointDir(found)
        return context.getCheckpointDir()
    if context.master.startswith("local"):
        import tempfile

        context.setCheckpointDir(tempfile.mkdtemp(prefix="feedline-local-"))
        return context.getCheckpointDir()
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can read and write"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return posixpath.join(shared_dir(spark), f"feedline-{label}-{uuid.uuid4().hex[:12]}")


def store_table(df: DataFrame, location: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table at ``location`` and return it read back.

    The location must not exist yet: tables are written once, to fresh folders, and a
    new version of a table is a new folder (see :func:`save_catalog_table`), so no job
    ever deletes stored data.  Reading back cuts the lineage, so later steps start from
    the stored rows.
    """
    df.write.mode("errorifexists").format(fmt).save(location)
    return df.sparkSession.read.format(fmt).load(location)


def save_catalog_table(
    df: DataFrame, catalog: str, schema: str, table: str, location: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Replace ``catalog.schema.table`` (rows and schema), creating the schema if absent.

    The rows are written once to a fresh folder (``location``, or a new folder in the
    shared checkpoint folder), then the catalog entry is pointed at it: an earlier
    version's external table entry is dropped (its files stay where they are) and the
    table is registered again.  A new schema is placed in the shared folder too, never
    in the session's default (machine-local) warehouse.  Names go through ``IDENTIFIER(...)`` so they are never
    spliced into SQL text.  A managed table of the same name is refused, since dropping
    it would delete its data.
    """
    spark = df.sparkSession
    namespace = f"{catalog}.{schema}" if catalog else schema
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:ns) LOCATION :location",
        args={"ns": namespace, "location": posixpath.join(shared_dir(spark), f"feedline-schema-{namespace}")},
    )
    name = f"{namespace}.{table}"
    target = location or new_run_dir(spark, f"{schema}_{table}")
    df.write.mode("errorifexists").format(fmt).save(target)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    spark.catalog.createTable(name, path=target, source=fmt)
    return spark.table(name)
