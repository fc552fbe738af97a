"""Remove passages that were already said: words of 20-word windows that also start earlier.

1. Each window is filed under the least hash of the 8-word runs in it.  Equal windows have equal
   least hashes, so only stretches of text under a hash that occurs twice can hold a repeat.
2. Those stretches are dealt to shards by that hash.  A shard builds a compressed FM-index (a
   Burrows-Wheeler transform in a wavelet tree) of its stretches and streams them through it: backward
   search gives how far each window matches, and where.  Windows that match whole and start
   earlier elsewhere are reported.
3. The reported words are taken out of the documents.

A symbol of the index stands for five consecutive words, so a window is four symbols.  A hash under
which very many stretches lie is cut into blocks, each indexed by itself and searched for all.

Windows are ordered by ``doc_id`` (null last), then text, then position.  Repeated rows of one
id and text are one document.  Null and empty texts have no words.  An empty table gives an empty one, and
columns other than ``doc_id`` and ``text`` are neither used nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.fm_index import FMIndex
from feedline.llm.words import Words, binary_array, binary_parts, hash_filter, in_filter, list_array, slices, split_words
from feedline.sources.landed import read_table
from feedline.sources.tables import new_run_dir, shared_dir, store_table

WINDOW = 20
ANCHOR = 8
PACK = 5
SYMBOL_BYTES = 5
FILTER_BITS = 27
#: Symbols that one index holds, and stretches under one hash that are indexed together.
SHARD_SYMBOLS = 1 << 17
BLOCK_STRETCHES = 8192
LAST_ID = (1 << 63) - 1


def stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one least hash: their first window, how many, and the hash."""
    hashes, _ = words.windows(ANCHOR)
    n = len(words.hashes) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width, least = 1, hashes
    while width < WINDOW - ANCHOR + 1:
        step = min(width, WINDOW - ANCHOR + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = words.text
    whole = text[:n] == text[WINDOW - 1 :]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:n] != text[: n - 1]) | ~whole[:-1]])
    size = np.diff(np.r_[new, n])
    kept = whole[new]
    last = np.searchsorted(np.flatnonzero(~whole), new[kept])
    ends = np.r_[np.flatnonzero(~whole), n][last]
    return new[kept], np.minimum(size[kept], ends - new[kept]), least[new[kept]]


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hashes of each document's stretches, as one list.  Runs of words that come again
    within a window are listed twice more, since one stretch may repeat itself."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        at, _, key = stretches(words)
        runs, _ = words.windows(ANCHOR)
        again = [np.flatnonzero(runs[d:] == runs[:-d]) for d in range(1, min(WINDOW - ANCHOR + 2, len(runs)))]
        again = np.unique(np.concatenate(again)) if again else np.zeros(0, np.int64)
        at, key = np.r_[at, again, again], np.r_[key, runs[again], runs[again]]
        order = np.argsort(at, kind="stable")
        at, key = at[order], key[order]
        yield pa.RecordBatch.from_arrays([list_array(key, np.searchsorted(at, words.first))], ["anchors"])


def shared_stretches(batches: Iterator[pa.RecordBatch], shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The symbols of the stretches whose least hash may occur elsewhere: for each word but the last
    four, a 40-bit hash of the five words from it on."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        at, size, key = stretches(words)
        kept = in_filter(shared, key)
        at, size, key = at[kept], size[kept] + WINDOW - PACK, key[kept]
        if not len(at):
            continue
        symbols = words.windows(PACK)[0].view(np.uint8).reshape(-1, 8)[:, :SYMBOL_BYTES]
        text = words.text[at]
        ends = np.cumsum(size)
        inside = np.arange(size.sum()) + np.repeat(at - (ends - size), size)
        rows = pa.array(text)
        table = pa.RecordBatch.from_arrays(
            [
                pa.array(key.view(np.int64)), batch.column("doc").take(rows), batch.column("doc_key").take(rows),
                pa.array(at - words.first[text]), binary_array(symbols[inside].ravel(), np.r_[0, ends] * SYMBOL_BYTES),
            ],
            ["anchor", "doc", "doc_key", "start", "symbols"],
        )
        for part in range(0, table.num_rows, 1 << 13):
            yield table.slice(part, 1 << 13)


def find_repeats(table: pa.Table) -> pa.RecordBatch:
    """Index the stretches of a shard, stream them through, and report words to remove."""
    column = lambda name: table[name].to_numpy()
    doc, key, start, indexed, searched = (column(c) for c in ("doc", "doc_key", "start", "indexed", "searched"))
    data, offsets = binary_parts(table["symbols"].combine_chunks())
    value = np.zeros((len(data) // SYMBOL_BYTES, 8), np.uint8)
    value[:, :SYMBOL_BYTES] = data.reshape(-1, SYMBOL_BYTES)
    names, symbol = np.unique(value.view(np.uint64).ravel(), return_inverse=True)
    symbol = symbol + 1
    size = np.diff(offsets) // SYMBOL_BYTES
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(symbol)) - np.repeat(np.cumsum(size) - size, size)

    # every fifth position follows another: five interleaved readings of each stretch, each ended by 0
    order = np.flatnonzero(indexed[row])
    reading = row[order] * PACK + place[order] % PACK
    order = order[np.argsort(reading, kind="stable")]
    reading = np.sort(reading)
    at = np.arange(len(order)) + np.cumsum(np.r_[False, reading[1:] != reading[:-1]][: len(order)])
    text = np.zeros(at[-1] + 2 if len(at) else 1, np.int64)
    text[at] = symbol[order]
    index = FMIndex(text, len(names) + 1, WINDOW // PACK)

    window = np.flatnonzero(searched[row] & (place + WINDOW - PACK < size[row]))
    patterns = symbol[window[:, None] + np.arange(0, WINDOW, PACK)]
    matched, low, high = index.search(patterns)
    full = matched == WINDOW // PACK
    window, low, high = window[full], low[full], high[full]

    # the earliest start of what each range of suffixes stands for
    by_time = np.lexsort((start[row] + place, key[row], doc[row]))
    time = np.empty(len(row), np.int64)
    same = np.r_[False, (np.diff(doc[row][by_time]) == 0) & (np.diff(key[row][by_time]) == 0) & (np.diff((start[row] + place)[by_time]) == 0)]
    time[by_time] = np.cumsum(~same)
    found_at = np.full(len(text), len(row) + 1)
    found_at[at] = time[order]
    found_at = found_at[index.suffixes]
    ranges, of = np.unique(low, return_inverse=True)
    until = np.zeros(len(ranges), np.int64)
    until[of] = high
    earliest = np.minimum.reduceat(np.r_[found_at, len(row) + 1], np.stack([ranges, until], axis=1).ravel())[::2] if len(ranges) else ranges
    window = window[earliest[of] < time[window]]

    new = np.r_[True, (np.diff(window) > 1) | (np.diff(row[window]) > 0)] if len(window) else np.zeros(0, bool)
    first, last = window[new], window[np.r_[new[1:], True]] if len(window) else window
    begin = start[row[first]] + place[first]
    columns = [key[row[first]], begin, begin + last - first + WINDOW]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_key", "begin", "end"])


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a task's rows, which come in order of tile, into shards at changes of tile."""
    waiting, held = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile").to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(tile)) + 1, len(tile)]
        offsets = binary_parts(batch.column("symbols"))[1] // SYMBOL_BYTES
        at = 0
        for cut, to in zip(cuts[:-1], cuts[1:]):
            same = cut == 0 and waiting and waiting[-1].column("tile")[-1].as_py() == tile[0]
            if held + offsets[cut] - offsets[at] >= SHARD_SYMBOLS and not same:
                waiting.append(batch.slice(at, cut - at))
                yield find_repeats(pa.Table.from_batches(waiting))
                waiting, held, at = [], 0, cut
        waiting.append(batch.slice(at))
        held += offsets[-1] - offsets[at]
    if held:
        yield find_repeats(pa.Table.from_batches(waiting))


def kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its removed words, joined by single spaces."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        removed = np.zeros(len(words.hashes) + 1, np.int64)
        cuts = batch.column("removed")
        row = np.repeat(np.arange(len(cuts)), cuts.value_lengths().fill_null(0).to_numpy())
        spans = cuts.flatten()
        for name, sign in (("begin", 1), ("end", -1)):
            np.add.at(removed, words.first[row] + spans.field(name).to_numpy(), sign)
        kept = np.flatnonzero(np.cumsum(removed[:-1]) == 0)
        size = words.end[kept] - words.start[kept] + 1
        ends = np.cumsum(size)
        source = np.arange(size.sum()) + np.repeat(words.start[kept] - (ends - size), size)
        data = np.r_[words.data, np.uint8(32)][source]
        data[ends - 1] = 32
        edges = np.r_[0, ends][np.searchsorted(kept, words.first)]
        texts = [data[a : max(a, b - 1)].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        total = np.diff(words.first)
        left = np.diff(np.searchsorted(kept, words.first))
        columns = [pa.array(total), pa.array(total - left), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_text"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_key`` (hash of ``doc_id`` and ``text``) and the spans of words to remove."""
    spark = docs.sparkSession
    shared_dir(spark)
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), F.xxhash64("doc_id", "text").alias("doc_key"), "text"
    )
    seen = keyed.select("text").mapInArrow(anchors, "anchors array<long>").select(F.explode("anchors").alias("anchor"))
    counts = store_table(seen.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), new_run_dir(spark, "anchors"))
    shared = spark.sparkContext.broadcast(hash_filter(counts, "anchor", FILTER_BITS))
    blocks = counts.where(F.col("n") > BLOCK_STRETCHES)
    blocks = store_table(blocks.select("anchor", F.ceil(F.col("n") / BLOCK_STRETCHES).alias("blocks")), new_run_dir(spark, "blocks"))

    # a stretch is indexed in its own block and searched for in every block
    roles = "transform(sequence(0L, blocks - 1), i -> array(struct(block AS i, i AS s), struct(i AS i, block AS s)))"
    found = (
        keyed.mapInArrow(
            lambda b: shared_stretches(b, shared.value), "anchor long, doc long, doc_key long, start long, symbols binary"
        )
        .join(blocks, "anchor", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("doc_key", "start"), "blocks"))
        .withColumn("role", F.explode(F.array_distinct(F.flatten(F.expr(roles)))))
        .select(
            F.xxhash64("anchor", "role.i", "role.s").alias("tile"), "doc", "doc_key", "start", "symbols",
            (F.col("role.i") == F.col("block")).alias("indexed"), (F.col("role.s") == F.col("block")).alias("searched"),
        )
    )
    spans = found.repartition("tile").sortWithinPartitions("tile").mapInArrow(search_shards, "doc_key long, begin long, end long")
    return spans.groupBy("doc_key").agg(F.collect_set(F.struct("begin", "end")).alias("removed"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs``."""
    spans = repeated_spans(docs).withColumnRenamed("doc_key", "removed_key").hint("shuffle_hash")
    return (
        docs.select("doc_id", "text")
        .join(spans, F.xxhash64("doc_id", "text") == F.col("removed_key"), "left")
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text", "removed")
        .mapInArrow(kept_words, "doc_id long, n_words long, n_removed long, kept_text string")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document keeps, and the digest of what is left."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
