"""Drop lines that recur across documents, such as notices and menus, by their template.

Lines are parsed down a tree of fixed depth, as log messages are: by number of tokens, then by the
leading tokens, with tokens that hold a digit read as variable fields.  Of the tokens below, either
half may vary too: a line has two templates, which keep its even and its odd positions.  A
template found in ``MIN_DOCUMENTS`` documents is boilerplate, and its lines stay only in the
first of them, the one with the smallest ``doc_id``.

A line of fewer than ``MIN_TOKENS`` tokens has one template, all its tokens, so that no word of it
varies; if all of them are variable fields, it is the line as written.  Blank lines always stay.
Null texts stay null; a text whose lines all go becomes empty.  Documents with equal ``doc_id``
and text are one document.  A null ``doc_id`` comes last.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.columns import free_name
from feedline.sources.landed import read_table
from feedline.sources.tables import new_run_dir, store_table

MIN_DOCUMENTS = 5
MIN_TOKENS = 4
LEADING_TOKENS = 3
LAST_ID = (1 << 63) - 1
WHITE_SPACE = " \t\x0b\f\r"
FIELD = "<*>"


def template_keys(line: Column) -> Column:
    """Hashes of a line's templates; none for a blank line."""
    written = F.trim(line, F.lit(WHITE_SPACE))
    masked = F.regexp_replace(written, r"[^\s]*[0-9][^\s]*", FIELD)
    tokens = F.split(masked, r"\s+")

    def templates(words: Column) -> Column:
        branch = [F.size(words), *[F.get(words, F.lit(i)) for i in range(LEADING_TOKENS)]]
        half = lambda odd: F.xxhash64(*branch, F.lit(odd), F.filter(words, lambda _, i: i % 2 == odd))
        only_fields = F.forall(words, lambda word: word == FIELD)
        short = F.xxhash64(F.size(words), F.when(only_fields, written).otherwise(F.array_join(words, " ")))
        return F.when(F.size(words) >= MIN_TOKENS, F.array(half(0), half(1))).when(written != "", F.array(short))

    return F.get(F.transform(F.array(tokens), templates), F.lit(0))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_key`` (hash of ``doc_id`` and ``text``) and the numbers of the lines to drop."""
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("doc_key"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    lines = keyed.select("doc", "doc_key", "line_no", F.explode(template_keys(F.col("line"))).alias("template"))
    lines = store_table(lines, new_run_dir(docs.sparkSession, "lines"))
    recurring = (
        lines.groupBy("template", "doc_key").agg(F.min("doc").alias("doc"))
        .groupBy("template")
        .agg(F.count("*").alias("documents"), F.min(F.struct("doc", "doc_key")).alias("first"))
        .where(F.col("documents") >= MIN_DOCUMENTS)
        .select("template", F.col("first.doc_key").alias("first_key"))
    )
    return (
        lines.join(recurring, "template")
        .where(F.col("doc_key") != F.col("first_key"))
        .groupBy("doc_key")
        .agg(F.collect_set("line_no").alias("dropped_lines"))
    )


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with recurring lines removed from ``text``, and ``dropped_line_count``
    (in place of a column of that name).  Other columns pass through; an empty table stays empty."""
    key, lines = free_name(docs, "dropped_key"), free_name(docs, "dropped_lines")
    dropped = recurring_lines(docs).withColumnsRenamed({"doc_key": key, "dropped_lines": lines}).hint("shuffle_hash")
    text = F.array_join(
        F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(lines, i)), "\n"
    )
    return (
        docs.join(dropped, F.xxhash64("doc_id", "text") == F.col(key), "left")
        .withColumns(
            {
                "text": F.when(F.col(lines).isNull(), F.col("text")).otherwise(text),
                "dropped_line_count": F.coalesce(F.size(lines), F.lit(0)),
            }
        )
        .select(*(c for c in docs.columns if c != "dropped_line_count"), "dropped_line_count")
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without recurring lines, and how many went."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "dropped_line_count", "text")
