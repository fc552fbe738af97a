"""Find words that stand together more often than chance would have them: collocations of each language.

1. Pairs of neighbouring words are counted, and a filter of fixed size keeps those that are frequent.  A frequent
   phrase consists of frequent pairs, so texts may be cut between all other words.
2. Each task gathers its texts into shards.  A shard is indexed in both directions by a Burrows-Wheeler transform
   over word ids.  From the interval of each word, phrases grow by one word at a time, to the right and to the left in
   turn; the two intervals of a phrase follow each other, and their length is its count.
3. Counts are summed over all shards.  Phrases are scored by their weakest cut, and those that only ever stand within
   a longer phrase are dropped.

Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; no phrase spans two pieces.  A null
language is ``und``.  Null and empty texts have no words; repeated rows count each time; an empty table gives an
empty result.  Columns other than ``text`` and ``lang`` are not used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedline.llm.fm_index import FMIndex
from feedline.llm.words import BASE, Words, binary_array, hash_filter, in_filter, mix, slices, split_words, text_bytes
from feedline.sources.landed import read_table
from feedline.sources.tables import new_run_dir, shared_dir, store_table

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"
#: Words that one index holds, about, and words whose pairs are counted before they leave a task.
SHARD_WORDS = 1 << 20
BREAK = 10
PREPARED = np.arange(256, dtype=np.uint8)
PREPARED[65:91] += 32
PREPARED[[ord(c) for c in ".,;:!?\n\v\f\r"]] = BREAK


def read_words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The lower-cased words of a batch, their hashes within their language, and whether the next word follows
    in the same piece."""
    data, offsets = text_bytes(batch.column("text"))
    data = PREPARED[data]
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)]
    words = split_words(pa.Array.from_buffers(pa.large_binary(), batch.num_rows, buffers))
    names = pc.dictionary_encode(batch.column("lang"))
    of_name = np.array([hash_of(name) for name in names.dictionary.to_pylist()], np.uint64)
    text = words.text
    symbols = mix(words.hashes + of_name[names.indices.to_numpy()[text]]) if len(text) else words.hashes
    breaks = np.cumsum(data == BREAK)[words.start] if len(text) else text
    follows = np.r_[(np.diff(breaks) == 0) & (np.diff(text) == 0), False][: len(text)]
    return words, symbols, follows


def hash_of(name: str) -> int:
    return int.from_bytes(b"\1" + name.encode()) % ((1 << 64) - 59)


def pair_hashes(symbols: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Hash of each word and the next one (of no meaning where none follows)."""
    return mix(symbols * np.uint64(BASE) + np.r_[symbols[1:], np.uint64(0)][: len(symbols)])


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of neighbouring words stands in some of a task's texts."""
    waiting, held = [], 0

    def counted() -> Iterator[pa.RecordBatch]:
        pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
        table = pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])
        yield from (table.slice(at, 1 << 16) for at in range(0, len(n), 1 << 16))

    for batch in slices(batches):
        _, symbols, follows = read_words(batch)
        waiting.append(pair_hashes(symbols, follows)[follows])
        held += len(waiting[-1])
        if held > SHARD_WORDS:
            yield from counted()
            waiting, held = [], 0
    if held:
        yield from counted()


def extend(index: FMIndex, before: np.ndarray, low: np.ndarray, other: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """All phrases that have one more word on the side of ``index``.

    ``low`` and ``other`` are the begins of the phrases' intervals in this index and in that of the other
    direction, ``n`` their length, and ``before`` the transformed text.  Returns the same three for the longer
    phrases.  In the other index they share out the interval of the shorter phrase in order of the new word."""
    ends = np.cumsum(n)
    phrase = np.repeat(np.arange(len(n)), n)
    word = before[np.arange(ends[-1] if len(n) else 0) + np.repeat(low - (ends - n), n)]
    size = len(index.smaller)
    longer, count = np.unique(phrase * size + word, return_counts=True)
    phrase, word = longer // size, longer % size
    place = np.cumsum(count) - count
    other = other[phrase] + place - (ends - n)[phrase]
    real = word > 0
    phrase, word, other, count = phrase[real], word[real], other[real], count[real]
    return index.smaller[word] + index.tree.count(word, low[phrase]), other, count


def shard_phrases(symbols: np.ndarray, linked: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of phrase: the first word of one occurrence of each phrase, and their counts.

    ``linked`` tells which words may stand in one phrase with the next."""
    _, first, symbol, n = np.unique(symbols, return_index=True, return_inverse=True, return_counts=True)
    yield 1, first, n
    # words without a link to either side are in no longer phrase
    kept = np.flatnonzero(linked | np.r_[False, linked[:-1]])
    if not len(kept):
        return
    at = np.arange(len(kept)) + np.cumsum(np.r_[0, ~linked[kept][:-1]]) + 1
    text = np.zeros(at[-1] + 2, np.int64)
    text[at] = symbol[kept] + 1
    word_at = np.zeros(len(text), np.int64)
    word_at[at] = kept
    forward, backward = (FMIndex(t, len(n) + 1, longest) for t in (text, text[::-1]))
    before, after = text[forward.suffixes - 1], text[::-1][backward.suffixes - 1]
    count = np.bincount(text, minlength=len(n) + 1)[1:]
    low = forward.smaller[1:-1]
    low, other, count = low[count > 0], backward.smaller[1:-1][count > 0], count[count > 0]
    for length in range(2, longest + 1):
        if length % 2:
            low, other, count = extend(forward, before, low, other, count)
        else:
            other, low, count = extend(backward, after, other, low, count)
        if not len(count):
            return
        yield length, word_at[forward.suffixes[low]], count


def count_phrases(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in each shard of a task's texts.  A phrase of no words stands for all words."""
    parts, held = [], 0

    def counted() -> Iterator[pa.RecordBatch]:
        shift = np.cumsum([0, *(len(p[0].data) for p in parts)])
        start, end = (np.concatenate([getattr(p[0], e) + s for p, s in zip(parts, shift)]) for e in ("start", "end"))
        data = np.concatenate([*(p[0].data for p in parts), np.array([32], np.uint8)])
        symbols, linked = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        langs = pa.concat_arrays([p[3] for p in parts])
        for length, first, n in shard_phrases(symbols, linked, longest):
            for i in range(0, len(n), 1 << 15):
                at, times = first[i : i + (1 << 15)], n[i : i + (1 << 15)]
                word = (at[:, None] + np.arange(length)).ravel()
                size = end[word] - start[word] + 1
                ends = np.cumsum(size)
                spelled = data[np.minimum(np.arange(ends[-1]) + np.repeat(start[word] - (ends - size), size), len(data) - 1)]
                spelled[ends - 1] = 32
                last = np.zeros(len(spelled), bool)
                last[ends[length - 1 :: length] - 1] = True
                phrases = binary_array(spelled[~last], np.r_[0, ends[length - 1 :: length] - np.arange(1, len(at) + 1)])
                columns = [langs.take(pa.array(at)), phrases.cast(pa.string()), pa.array([length] * len(at), pa.int32()), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])
        for total in pc.value_counts(langs):
            columns = [pa.array([total["values"].as_py()]), pa.array([""]), pa.array([0], pa.int32()), pa.array([total["counts"].as_py()])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    for batch in slices(batches):
        words, symbols, follows = read_words(batch)
        if not len(symbols):
            continue
        linked = follows.copy()
        linked[follows] = in_filter(frequent, pair_hashes(symbols, follows)[follows])
        parts.append((words, symbols, linked, batch.column("lang").take(pa.array(words.text))))
        held += len(symbols)
        if held > SHARD_WORDS:
            yield from counted()
            parts, held = [], 0
    if held:
        yield from counted()


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, words, n``: every phrase of up to ``longest`` words that occurs ``least`` times, as a stored
    table.  The phrase of no words gives the number of all words of the language."""
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    pairs = texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    pairs = store_table(pairs.select("pair"), new_run_dir(spark, "pairs"))
    frequent = spark.sparkContext.broadcast(hash_filter(pairs, "pair"))
    found = texts.mapInArrow(
        lambda batches: count_phrases(batches, frequent.value, longest), "lang string, phrase string, words int, n long"
    )
    totals = found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    totals = store_table(totals, new_run_dir(spark, "phrases"))
    frequent.destroy()
    return totals


def collocations(totals: DataFrame, top: int = TOP) -> DataFrame:
    """The phrases of each language that are most frequent in relation to their parts.

    ``a`` is the phrase's count, ``l`` and ``r`` are those of its parts at the cut that speaks least for it, ``n`` is
    the number of all words, and ``score`` is ``floor(1000 * a * n / (l * r))``."""
    phrases = totals.where("words > 1").withColumnRenamed("n", "a").withColumn("split", F.split("phrase", " "))
    parts = totals.where("words > 0").select("lang", F.col("phrase").alias("part"), "n")
    # a phrase within a longer one is also within one that is longer by one word, and that occurs as often
    inside = phrases.where("words > 2").select(
        "lang", F.col("a").alias("within"), F.explode(F.array(*(F.array_join(F.expr(f"slice(split, {i}, words - 1)"), " ") for i in (1, 2)))).alias("phrase")
    )
    inside = inside.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = (
        phrases.join(inside, ["lang", "phrase"], "left")
        .where("within is null or within < a")
        .join(totals.where("words = 0").select("lang", F.col("n").alias("all")), "lang")
        .select("lang", "phrase", "a", "all", "split", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
        .withColumn("left", F.array_join(F.expr("slice(split, 1, k)"), " "))
        .withColumn("right", F.array_join(F.expr("slice(split, k + 1, words - k)"), " "))
        .join(parts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("above", (exact("a") * exact("all")).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"))
        .withColumn("below", exact("l") * exact("r"))
        .withColumn("score", F.expr("above div below"))
    )
    weakest = cuts.groupBy("lang", "phrase", "a", "all").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        weakest.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all").alias("n"), "cut.score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the corpus."""
    return collocations(frequent_phrases(read_table(spark, tables_dir, "documents")))
