"""Read a folder of CSV files whose headers differ, binding every record to its own
file's header.

Spark's CSV reader applies one schema to all files by position, so files with reordered
or renamed columns would silently swap values.  Instead:

1. list the files (Spark's own parallel listing, content not read);
2. read each file's first record on the executors (one small read per file);
3. scan every file in a single CSV scan with ``header=True`` (Spark drops each file's
   first record), all fields as text, keeping ``_metadata.file_path``;
4. join records to their file's header by path and pick fields by the position of each
   normalised name, the first of two alike names winning.

There is one scan of the data and one join against a table with one row per file,
however many header layouts there are.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote, urlparse

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.text import empty_as_null, normalize_header

HEADER_SCHEMA = "file_path string, relative_path string, header array<string>"
#: A quote within a quoted field is doubled, a backslash is text, and a quoted field may hold line
#: ends.  The last makes each file one task; for huge files without such fields, pass
#: ``{"multiLine": "false"}`` so that Spark splits them.
STANDARD_CSV = {"quote": '"', "escape": '"', "multiline": "true"}


def list_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``file_path`` (the URI Spark reports as ``_metadata.file_path``) of every file
    under ``folder``, recursively.  Only metadata is read."""
    from feedline.sources.tables import shared_dir

    shared_dir(spark)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(F.col("_metadata.file_path").alias("file_path"))
    )


def local_path(uri: str) -> str:
    """The local path of a ``file:`` URI (or a plain path); other URIs unchanged."""
    parsed = urlparse(uri)
    return unquote(parsed.path) if parsed.scheme in ("", "file") else uri


def open_binary(uri: str):
    """Open a file named by a Spark file URI, locally or through pyarrow's filesystems."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return open(unquote(parsed.path), "rb")
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_stream(unquote(path), compression=None)


def csv_options(options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Spark's CSV reader options for landed files: :data:`STANDARD_CSV`, then the caller's."""
    return STANDARD_CSV | {name.lower(): str(value) for name, value in (options or {}).items()}


def read_header(uri: str, options: Mapping[str, str]) -> list[str]:
    """The names in a file's first record (a quoted name may hold separators and line ends)."""
    separator = options.get("sep", options.get("delimiter", ","))
    encoding = options.get("encoding", options.get("charset", "utf-8"))
    quoting = {"quotechar": options["quote"]} if options.get("quote", '"') else {"quoting": csv.QUOTE_NONE}
    with open_binary(uri) as handle, io.TextIOWrapper(handle, encoding, newline="") as text:
        return next(csv.reader(text, delimiter=separator, **quoting), [])


def _header_reader(root_path: str, options: Mapping[str, str]):
    prefix = root_path.rstrip("/") + "/"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = batch["file_path"].tolist()
            headers = [read_header(p, options) for p in paths]
            relative = []
            for p in paths:
                local = local_path(p)
                relative.append(local[len(prefix):] if local.startswith(prefix) else local)
            yield pd.DataFrame({"file_path": paths, "relative_path": relative, "header": headers})

    return read


def read_headers(files: DataFrame, root: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """``file_path, relative_path, header`` per file; the first record is read on the
    executors, a batch of files per task."""
    root_path = local_path(root) if "://" in root or root.startswith("file:") else root
    return files.mapInPandas(_header_reader(root_path, csv_options(options)), HEADER_SCHEMA)


def scan_records(reader, folder: str, width: int, glob: str, options: Mapping[str, str] | None) -> DataFrame:
    """``fields, file_path`` of every record below ``folder``, by a batch or stream reader."""
    return (
        reader.options(**csv_options(options))
        .option("header", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .schema(", ".join(f"_f{i} string" for i in range(width)))
        .csv(folder)
        .select(F.array(*[F.col(f"_f{i}") for i in range(width)]).alias("fields"), F.col("_metadata.file_path").alias("file_path"))
    )


def land_csv_folder(
    spark: SparkSession,
    root: str,
    subfolder: str,
    columns: Sequence[str],
    path_column: str = "source_path",
    glob: str = "*.csv",
    headers: DataFrame | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every record of every CSV file under ``root/subfolder`` as text, bound by name to
    its own file's header (``headers``, from :func:`read_headers`, when already read).

    Returns ``path_column`` (the file path relative to ``root``) then ``columns``: a name
    the file lacks, a missing field and an empty field are NULL; other text is kept as
    is.  ``options`` are Spark's CSV reader options, over :data:`STANDARD_CSV`.
    Header layouts are checkpointed as a small table so the scan width is known.
    """
    folder = root.rstrip("/") + "/" + subfolder.strip("/")
    if headers is None:
        headers = read_headers(list_files(spark, folder, glob), root, options).checkpoint()
    width = headers.agg(F.max(F.size("header"))).first()[0] or 0
    if width == 0:
        schema = ", ".join(f"`{c}` string" for c in [path_column, *columns])
        return spark.createDataFrame([], schema)
    records = scan_records(spark.read, folder, width, glob, options)
    positions = headers.select(
        "file_path",
        "relative_path",
        *[F.array_position(normalize_header(F.col("header")), F.lit(c)).cast("int").alias(f"_pos_{i}") for i, c in enumerate(columns)],
    )
    joined = records.join(positions, "file_path")
    values = [
        empty_as_null(F.when(F.col(f"_pos_{i}") > 0, F.try_element_at(F.col("fields"), F.col(f"_pos_{i}")))).alias(c)
        for i, c in enumerate(columns)
    ]
    return joined.select(F.col("relative_path").alias(path_column), *values)


def split_csv_records(spark: SparkSession, folder: str, glob: str = "*.csv", options: Mapping[str, str] | None = None) -> DataFrame:
    """``file_path, fields`` of every record below ``folder``: exactly its own fields, however many its file's header
    has, an empty one as NULL.

    Spark's reader finds where records begin and end.  It is told to expect a single column, so it hands over the
    text of every longer record, which is then split."""
    given = csv_options(options)
    records = (
        spark.read.options(**given)
        .options(header="true", recursiveFileLookup="true", pathGlobFilter=glob, mode="PERMISSIVE", columnPruning="false", columnNameOfCorruptRecord="_record")
        .schema("_only string, _record string")
        .csv(folder)
        .select(F.col("_metadata.file_path").alias("file_path"), "_only", "_record")
    )
    split = split_record(F.col("_record"), given.get("sep", given.get("delimiter", ",")), given.get("quote", '"'))
    fields = F.transform(F.when(F.col("_record").isNull(), F.array("_only")).otherwise(split), empty_as_null)
    return records.select("file_path", fields.alias("fields"))


def path_below(root: str, file_path: Column) -> Column:
    """The path relative to ``root`` of a file that Spark names by its URI."""
    base = local_path(root).rstrip("/") + "/"
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    at = F.instr(decoded, base)
    return F.when(at > 0, F.substring(decoded, at + len(base), F.length(decoded))).otherwise(decoded)


def raw_csv_records(
    spark: SparkSession, root: str, subfolder: str, glob: str = "*.csv", options: Mapping[str, str] | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """``path, header, fields`` for every record, with no names applied (see :func:`split_csv_records`).  ``headers``
    come from :func:`read_headers`, when already read."""
    folder = root.rstrip("/") + "/" + subfolder.strip("/")
    if headers is None:
        headers = read_headers(list_files(spark, folder, glob), root, options).checkpoint()
    if headers.isEmpty():
        return spark.createDataFrame([], "path string, header array<string>, fields array<string>")
    records = split_csv_records(spark, folder, glob, options)
    return records.join(headers, "file_path").select(F.col("relative_path").alias("path"), "header", "fields")


#: Stands for a separator outside quotes while a record is split: no text holds these two characters together.
CUT = "\u0000\uffff"


def split_record(record: Column, separator: str, quote: str) -> Column:
    """The fields of a record's text.  Every second piece between quotes is outside them; only there do separators count."""
    if not quote:
        return F.split(record, re.escape(separator))
    pieces = F.transform(
        F.split(record, re.escape(quote)), lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(separator), F.lit(CUT))).otherwise(piece)
    )
    fields = F.split(F.array_join(pieces, quote), CUT)
    quoted = lambda f: (F.length(f) >= 2) & f.startswith(quote) & f.endswith(quote)
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit(quote * 2), F.lit(quote))
    return F.transform(fields, lambda f: F.when(quoted(f), inner(f)).otherwise(f))
