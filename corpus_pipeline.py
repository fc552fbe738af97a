"""Build a training corpus from web documents, stage by stage.

Each stage works on all documents that the one before kept, and its result is stored before the next
begins, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import decontaminate, line_templates, mixing, near_duplicates, quality
from feedline.sources.landed import read_table
from feedline.sources.tables import new_run_dir, store_table


def accept_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take recurring lines out of the texts.  Documents of which nothing is left go."""
    cleaned = line_templates.drop_recurring_lines(docs)
    emptied = (F.col("dropped_line_count") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    counted = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cleaned.where(~emptied).withColumns(counted).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Select documents, some more than once, so that sources meet their target weights."""
    return mixing.mix_corpus(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, tables_dir), new_run_dir(spark, name.replace(" ", "-")))
    return docs
