"""Find benchmark passages in training documents, also where words were replaced.

Spaced seeds are fixed masks over consecutive words; a seed's hash ignores the words its mask
leaves out, so it still matches where those differ.  Seeds of documents and of benchmark items
are joined by hash, and around each hit the two texts are compared word by word: an overlap is
the longest aligned stretch of at least ``MIN_WORDS`` words of which four in five are equal.

Words are compared with A-Z in lower case.  Items and documents shorter than ``MIN_WORDS``,
null and empty texts have no overlaps.  Repeated rows are reported once, and a null id is
reported as null.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.columns import free_name
from feedline.llm.words import Words, hash_filter, in_filter, list_array, mix, slices, split_words
from feedline.sources.landed import read_table
from feedline.sources.tables import shared_dir

MASKS = ("1101100101", "1010111001", "1111000011", "1001101011")
SPAN = len(MASKS[0])
MIN_WORDS = 12
MIN_EQUAL = 0.8
#: Words kept on either side of a hit.  Hits whose surroundings touch share one region.
AROUND = 64


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes, one row per mask, and the positions at which all words lie in one text."""
    n = len(words.hashes) - SPAN + 1
    if n < 1:
        return np.zeros((len(MASKS), 0), np.uint64), np.zeros(0, bool)
    out = np.zeros((len(MASKS), n), np.uint64)
    for i, mask in enumerate(MASKS):
        for k in np.flatnonzero([c == "1" for c in mask]):
            out[i] += words.hashes[k : k + n] * np.uint64(2 * (i * SPAN + int(k)) + 3)
        out[i] = mix(out[i] + np.uint64(i))
    text = words.text
    return out, text[SPAN - 1 :] == text[:n]


def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's word hashes, and its seed hashes with their positions."""
    for batch in slices(batches):
        words = split_words(batch.column("text"), lower=True)
        hashes, whole = seeds(words)
        at = np.flatnonzero(whole)
        counts = np.searchsorted(at, words.first) * len(MASKS)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("item_id"), batch.column("item_key"), list_array(words.hashes, words.first),
                list_array(hashes[:, at].T.ravel(), counts),
                list_array(np.repeat(at - words.first[words.text[at]], len(MASKS)), counts),
            ],
            ["item_id", "item_key", "item_words", "seeds", "places"],
        )


def regions_with_hits(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Parts of documents around seeds that may be in the benchmark: their word hashes, and
    the seeds found in them with their positions."""
    for batch in slices(batches):
        words = split_words(batch.column("text"), lower=True)
        hashes, whole = seeds(words)
        mask, at = np.nonzero(in_filter(known, hashes.ravel()).reshape(hashes.shape) & whole)
        if not len(at):
            continue
        order = np.argsort(at, kind="stable")
        mask, at = mask[order], at[order]
        text = words.text[at]
        new = np.flatnonzero(np.r_[True, (np.diff(at) > 2 * AROUND + SPAN) | (np.diff(text) > 0)])
        last = np.r_[new[1:], len(at)]
        start = np.maximum(at[new] - AROUND, words.first[text[new]])
        end = np.minimum(at[last - 1] + SPAN + AROUND, words.first[text[new] + 1])
        sizes = end - start
        inside = np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)
        rows = pa.array(text[new])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(rows), batch.column("doc_key").take(rows),
                pa.array(start - words.first[text[new]]), list_array(words.hashes[inside], np.r_[0, np.cumsum(sizes)]),
                list_array(hashes[mask, at], np.r_[new, len(at)]),
                list_array(at - np.repeat(start, last - new), np.r_[new, len(at)]),
            ],
            ["doc_id", "doc_key", "region_start", "words", "seeds", "places"],
        )


def longest_overlap(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch that begins and ends on an equal word and in which
    ``MIN_EQUAL`` of the words are equal."""
    total = np.r_[0, np.cumsum(equal)] - MIN_EQUAL * np.arange(len(equal) + 1)
    starts = np.flatnonzero(equal)
    if not len(starts):
        return 0, 0
    ends = starts + 1
    highest = np.maximum.accumulate(total[ends][::-1])
    last = len(ends) - 1 - np.searchsorted(highest, total[starts] - 1e-9)
    best = int((ends[last] - starts).argmax())
    return int(starts[best]), int(ends[last[best]])


def aligned_overlaps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the words of candidates over all of the stretch that region and item share."""
    for frame in frames:
        found = []
        for row in frame.itertuples(index=False):
            first = max(0, row.shift)
            ours = row.words[first:]
            theirs = row.item_words[first - row.shift :]
            size = min(len(ours), len(theirs))
            equal = (ours[:size] == theirs[:size]).astype(float)
            start, end = longest_overlap(equal)
            if end - start >= MIN_WORDS:
                begin = row.region_start + first
                same = int(equal[start:end].sum())
                found.append((row.doc_id, row.doc_key, row.item_id, begin + start, begin + end, same))
        columns = ["doc_id", "doc_key", "item_id", "start_word", "end_word", "equal_words"]
        out = pd.DataFrame(found, columns=columns)
        yield out.astype({"doc_id": "Int64", "item_id": "Int64"})


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of ``docs`` (``doc_id, text``) with ``benchmark`` (``item_id, text``).

    Returns ``doc_id, doc_key, item_id, start_word, end_word, equal_words`` for the longest
    overlap of each document and item; ``doc_key`` is the hash of ``doc_id`` and ``text``."""
    spark = docs.sparkSession
    shared_dir(spark)
    long = lambda name: F.col(name).cast("long").alias(name)
    items = (
        benchmark.select(long("item_id"), F.xxhash64("item_id", "text").alias("item_key"), "text")
        .mapInArrow(item_seeds, "item_id long, item_key long, item_words array<long>, seeds array<long>, places array<long>")
        .dropDuplicates(["item_key"])
        .checkpoint()
    )
    spread = lambda df, *keep: df.select(*keep, F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        *keep, F.col("s.seeds").alias("seed"), F.col("s.places").alias("place")
    )
    wanted = spread(items, "item_key").withColumnRenamed("place", "item_place")
    known = spark.sparkContext.broadcast(hash_filter(wanted, "seed"))
    regions = (
        docs.select(long("doc_id"), F.xxhash64("doc_id", "text").alias("doc_key"), "text")
        .mapInArrow(
            lambda batches: regions_with_hits(batches, known.value),
            "doc_id long, doc_key long, region_start long, words array<long>, seeds array<long>, places array<long>",
        )
        .dropDuplicates(["doc_key", "region_start"])
        .checkpoint()
    )
    hits = spread(regions, "doc_key", "region_start").join(wanted, "seed")
    candidates = hits.select(
        "doc_key", "region_start", "item_key", (F.col("place") - F.col("item_place")).alias("shift")
    ).distinct()
    overlaps = (
        candidates.join(regions.drop("seeds", "places"), ["doc_key", "region_start"])
        .join(items.drop("seeds", "places"), "item_key")
        .mapInPandas(
            aligned_overlaps,
            "doc_id long, doc_key long, item_id long, start_word long, end_word long, equal_words long",
        )
    )
    longest = F.max_by(
        F.struct("start_word", "end_word", "equal_words"),
        F.struct(F.col("end_word") - F.col("start_word"), "equal_words", -F.col("start_word")),
    )
    return overlaps.groupBy("doc_id", "doc_key", "item_id").agg(longest.alias("o")).select("doc_id", "doc_key", "item_id", "o.*")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    key = free_name(docs, "found_key")
    found = benchmark_overlaps(docs, benchmark).select(F.col("doc_key").alias(key)).distinct()
    return docs.join(found, F.xxhash64("doc_id", "text") == F.col(key), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overlap of ``documents`` with ``benchmark``; clean documents have no row."""
    read = lambda name: read_table(spark, tables_dir, name)
    return benchmark_overlaps(read("documents"), read("benchmark")).drop("doc_key")
