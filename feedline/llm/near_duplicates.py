"""Exact similarity join: documents whose word 5-gram sets have a Jaccard similarity of 0.8 or more.

1. Documents with equal sets are one class and go on as one.
2. Two linked sets share one of their first hashes, a fifth of each set, in an order that puts
   n-grams of many documents last.  Those of these hashes that several sets have bring candidates
   together in tiles, one for all hashes that the same sets share.  A tile holds sets in order of size,
   so each meets only the band of sizes that can reach the threshold.
3. Each set has a bitmap of the parity of hashed n-grams.  The bits in which two bitmaps differ
   bound the n-grams that only one set has from below, hence the overlap from above.  Tiles hold
   short bitmaps; the pairs they leave are tested once more by bitmaps as long as the sets.
4. What is left is decided by intersecting the sorted sets.

A first round tests, for each set, only the most similar candidate of a tile, which links most
copies; the second tests every remaining pair whose sets are not yet connected.  No link between
components can be missed, and groups of copies are never expanded into all pairs.

Texts of fewer than five words are one n-gram, texts without words link with nothing, repeated rows
are equal sets, and rows with a null ``doc_id`` take part but never name a component that has an id.
An empty table gives an empty one.  Columns other than ``doc_id`` and ``text`` are not used, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.columns import free_name
from feedline.llm.words import BASE, binary_array, hash_filter, in_filter, list_array, mix, slices, split_words
from feedline.operators.components import connected_components
from feedline.sources.landed import read_table
from feedline.sources.tables import new_run_dir, shared_dir, store_table

SHINGLE_WORDS = 5
#: The threshold as a fraction: 80 / 100.
SIMILAR, OF = 4, 5
SIGNATURE_BITS = 2048
FILTER_BITS = 27
#: Sets of one n-gram that are compared in one place; larger groups are cut into more tiles.
TILE_ROWS = 2048
#: N-grams of more documents than this are common: they come last in the order of hashes.
COMMON = 16


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and where each text's begin."""
    words = split_words(texts, lower=True)
    hashes, whole = words.windows(SHINGLE_WORDS)
    at = np.flatnonzero(whole)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    one = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        inside = counts[short] > k
        one[inside] = mix(one[inside] * np.uint64(BASE) + words.hashes[words.first[short[inside]] + k] + np.uint64(k + 1))
    owner, value = np.r_[words.text[at], short], np.r_[hashes[at], one]
    order = np.argsort(value, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    owner, value = owner[order], value[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])] if len(owner) else np.zeros(0, bool)
    owner, value = owner[new], value[new]
    return value, np.searchsorted(owner, np.arange(len(texts) + 1))


def set_ids(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each set that does not depend on order."""
    sums = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(mix(value + np.uint64(BASE)), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def prefix_sizes(n: np.ndarray) -> np.ndarray:
    """How many first hashes of a set, in any common order, every linked set shares one of."""
    return np.where(n > 0, n - -(-n * SIMILAR // OF) + 1, 0)


def first_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hashes of each set."""
    for batch in slices(batches):
        value, first = shingle_sets(batch.column("text"))
        size = prefix_sizes(np.diff(first))
        inside = np.arange(len(value)) - np.repeat(first[:-1], np.diff(first)) < np.repeat(size, np.diff(first))
        yield pa.RecordBatch.from_arrays([list_array(value[inside], np.r_[0, np.cumsum(size)])], ["smallest"])


def describe_sets(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size, identity, parity bitmap and first hashes of each document's set, common ones last.  A
    bitmap has at least as many bits as the set has n-grams, in a power of two."""
    for batch in slices(batches):
        value, first = shingle_sets(batch.column("text"))
        n = np.diff(first)
        owner = np.repeat(np.arange(len(n)), n)
        width = SIGNATURE_BITS << np.ceil(np.log2(np.maximum(n / SIGNATURE_BITS, 1))).astype(np.int64)
        ends = np.cumsum(width)
        place = (ends - width)[owner] + (value & (width[owner] - 1).astype(np.uint64)).astype(np.int64)
        bits = np.packbits((np.bincount(place, minlength=width.sum()) & 1).astype(np.uint8))
        signature = binary_array(bits, np.r_[0, ends // 8])
        identity = pa.array(set_ids(value, first))
        prefix = prefix_sizes(n)
        value = value[np.argsort(owner * 2 + in_filter(common, value), kind="stable")]
        inside = np.arange(len(value)) - first[owner] < prefix[owner]
        smallest = list_array(value[inside], np.r_[0, np.cumsum(prefix)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("doc_hash"), pa.array(n), identity, signature, smallest],
            ["doc_id", "doc_hash", "n_shingles", "set_id", "signature", "smallest"],
        )


def folded(signature: bytes, size: int) -> np.ndarray:
    """A bitmap folded to ``size`` bytes; parities add up, so it is the smaller bitmap of the set."""
    return np.bitwise_xor.reduce(np.frombuffer(signature, np.uint64).reshape(-1, size // 8), axis=0)


def shared_hashes(batches: Iterator[pa.RecordBatch], shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Keep, of each set's smallest hashes, those that another set may have, with size and short bitmap of
    the set where they are given.  Equal sets of one batch are taken once, so a large group of copies is
    thinned out before it is exchanged."""
    for batch in batches:
        batch = batch.take(pa.array(np.unique(batch.column("set_id").to_numpy(), return_index=True)[1]))
        lists = batch.column("smallest")
        value = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        kept = in_filter(shared, value)
        rows, value = pa.array(owner[kept]), value[kept].view(np.int64)
        columns = {"set_id": batch.column("set_id")}
        if "signature" in batch.schema.names:
            small = [folded(s, SIGNATURE_BITS // 8).tobytes() for s in batch.column("signature").to_pylist()]
            columns |= {"n_shingles": batch.column("n_shingles"), "signature": pa.array(small, pa.binary())}
        for at in range(0, len(rows), 1 << 13):
            part = rows.slice(at, 1 << 13)
            taken = [c.take(part) for c in columns.values()]
            yield pa.RecordBatch.from_arrays([*taken, pa.array(value[at : at + (1 << 13)])], [*columns, "hash"])


def one_hash_per_group(rows: DataFrame) -> DataFrame:
    """``hash, n`` from rows of ``set_id, hash``: of all hashes that exactly the same sets have, the smallest, and
    how many sets these are.  Hashes of a single set are left out."""
    mark = F.xxhash64("set_id")
    groups = rows.groupBy("hash").agg(
        F.count("*").alias("n"), F.min("set_id").alias("first"), F.max("set_id").alias("last"),
        F.sum(mark.bitwiseAND((1 << 31) - 1)).alias("low"), F.sum(F.shiftrightunsigned(mark, 33)).alias("high"),
    )
    return groups.where("first <> last").groupBy("n", "first", "last", "low", "high").agg(F.min("hash").alias("hash")).select("hash", "n")


def candidates(batches: Iterator[pa.RecordBatch], nearest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of one tile that may reach the threshold, from rows in order of tile and size.

    Row i is compared with rows i - 1, i - 2, ... of its tile for as long as sizes allow, for all i
    at once.  ``nearest`` keeps only each row's most similar partner."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        old = 0 if kept is None else kept.num_rows
        table = table if kept is None else pa.concat_tables([kept, table])
        column = lambda name: table[name].to_numpy()
        tile, side, n, node, label = (column(c) for c in ("tile", "side", "n_shingles", "set_id", "label"))
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(n), -1)
        rows, pairs, back = np.arange(max(old, 1), len(n)), [], 0
        while len(rows):
            back += 1
            rows = rows[rows >= back]
            other = rows - back
            near = (tile[rows] == tile[other]) & (OF * n[other] >= SIMILAR * n[rows])
            rows, other = rows[near], other[near]
            open_pair = (label[rows] != label[other]) & ((side[rows] != side[other]) | (side[rows] < 0))
            i, j = rows[open_pair], other[open_pair]
            apart = np.bitwise_count(signature[i] ^ signature[j]).sum(axis=1, dtype=np.int64)
            total = n[i] + n[j]
            fits = (OF + SIMILAR) * (total - apart) >= 2 * SIMILAR * total
            pairs.append((i[fits], j[fits], apart[fits]))
        i, j, apart = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 3
        if nearest and len(i):
            order = np.lexsort((apart, i))
            order = order[np.r_[True, np.diff(i[order]) > 0]]
            i, j = i[order], j[order]
        found = np.unique(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])
        if len(n):
            tail = np.flatnonzero((tile == tile[-1]) & (OF * n >= SIMILAR * n[-1]))
            kept = table.slice(int(tail[0])).combine_chunks()


def full_sets(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sorted sets of the wanted documents."""
    for batch in slices(batches):
        key = batch.column("doc_hash").to_numpy().view(np.uint64)
        batch = batch.filter(pa.array(in_filter(wanted, key)))
        if batch.num_rows:
            value, first = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(value, first)), list_array(value, first)], ["set_id", "shingles"])


def possible(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs that their whole bitmaps leave possible."""
    for frame in frames:
        size = np.minimum(frame.x.map(len), frame.y.map(len))
        apart = [np.bitwise_count(folded(x, s) ^ folded(y, s)).sum(dtype=np.int64) for x, y, s in zip(frame.x, frame.y, size)]
        total = frame.nx + frame.ny
        yield frame.loc[(OF + SIMILAR) * (total - np.array(apart, np.int64)) >= 2 * SIMILAR * total, ["a", "b"]]


def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs whose sets reach the threshold."""
    for frame in frames:
        both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(frame.x, frame.y)]
        total = frame.x.map(len) + frame.y.map(len)
        yield frame.loc[OF * np.array(both, int) >= SIMILAR * (total - both), ["a", "b"]]


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` and ``doc_key`` (hash of ``doc_id`` and ``text``) for
    every row of ``docs``."""
    spark = docs.sparkSession
    shared_dir(spark)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_hash"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    explode = lambda df: df.select(F.explode("smallest").alias("hash")).groupBy("hash").agg(F.count("*").alias("n"))
    often = explode(keyed.select("text").mapInArrow(first_hashes, "smallest array<long>")).where(F.col("n") > COMMON)
    send = spark.sparkContext.broadcast
    common = send(hash_filter(often, "hash", FILTER_BITS))
    described = keyed.mapInArrow(
        lambda b: describe_sets(b, common.value),
        "doc_id long, doc_hash long, n_shingles long, set_id long, signature binary, smallest array<long>",
    )
    described = store_table(described, new_run_dir(spark, "sets"))
    common.destroy()
    members = described.select("doc_id", "doc_hash", "n_shingles", "set_id")

    several = send(hash_filter(explode(described).where("n > 1"), "hash", FILTER_BITS))
    counts = described.select("set_id", "smallest").mapInArrow(lambda b: shared_hashes(b, several.value), "set_id long, hash long")
    counts = store_table(one_hash_per_group(counts), new_run_dir(spark, "hashes"))
    several.destroy()
    shared = send(hash_filter(counts, "hash", FILTER_BITS))
    blocks = counts.where(F.col("n") > TILE_ROWS).select("hash", F.ceil(F.col("n") / TILE_ROWS).alias("blocks"))
    blocks = store_table(blocks, new_run_dir(spark, "blocks"))

    block = F.pmod(F.xxhash64("set_id"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (
        described.select("set_id", "n_shingles", "signature", "smallest")
        .mapInArrow(lambda b: shared_hashes(b, shared.value), "set_id long, n_shingles long, signature binary, hash long")
        .join(blocks, "hash", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("*", block.alias("block"), other)
        .select(
            F.xxhash64("hash", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
            F.when(F.col("block") == F.col("other"), -1).otherwise((F.col("block") < F.col("other")).cast("int")).alias("side"),
            "set_id", "n_shingles", "signature",
        )
    )

    def pairs(labels: DataFrame | None) -> DataFrame:
        rows = placed.withColumn("label", F.col("set_id"))
        if labels is not None:
            rows = placed.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
            rows = rows.withColumn("label", F.coalesce("component", "set_id")).drop("component")
        rows = rows.repartition("tile").sortWithinPartitions("tile", "n_shingles")
        find = partial(candidates, nearest=labels is None)
        found = rows.mapInArrow(find, "a long, b long").distinct().checkpoint()
        bitmaps = described.join(found.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id", "left_semi")
        bitmaps = bitmaps.groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("signature").alias("bits"))
        side = lambda node, n, bits: bitmaps.select(F.col("set_id").alias(node), F.col("n").alias(n), F.col("bits").alias(bits))
        both = found.join(side("a", "nx", "x"), "a").join(side("b", "ny", "y"), "b")
        return both.mapInPandas(possible, "a long, b long").checkpoint()

    def verified(found: DataFrame) -> DataFrame:
        nodes = found.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        holders = members.join(nodes, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_hash").alias("doc_hash"))
        wanted = send(hash_filter(holders, "doc_hash"))
        sets = keyed.select("doc_hash", "text").mapInArrow(
            lambda b: full_sets(b, wanted.value), "set_id long, shingles array<long>"
        )
        left = found.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
        links = left.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b").mapInPandas(
            linked, "a long, b long"
        ).distinct().checkpoint()
        wanted.destroy()
        return links

    components = connected_components(verified(pairs(None))).checkpoint()
    links = verified(pairs(components))
    shared.destroy()
    components = connected_components(links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    classes = (
        members.groupBy("set_id").agg(F.min("doc_id").alias("smallest_id"))
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    names = classes.groupBy("component").agg(F.min("smallest_id").alias("component_id"))
    named = classes.join(names, "component").select("set_id", "component_id")
    return members.join(named, "set_id").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.col("doc_hash").alias("doc_key"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` without near duplicates: of each component, the row with the
    smallest ``doc_id`` stays, and every row without words.  A row that is repeated whole stays
    repeated, as do copies that all lack an id."""
    found = near_duplicate_components(docs).where("n_shingles > 0 AND NOT doc_id <=> component_id")
    key = free_name(docs, "dropped_key")
    dropped = found.select(F.col("doc_key").alias(key)).distinct()
    return docs.join(dropped, F.xxhash64("doc_id", "text") == F.col(key), "left_anti")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents")).drop("doc_key")
