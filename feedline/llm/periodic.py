"""Find stretches of text that repeat themselves over and over, and keep one period of each.

A run is a stretch of at least ``MIN_WORDS`` consecutive words in which each word equals the one a period
before it, with at least two whole periods, and which no neighbouring word continues.  Every run of every
text is found, whatever its period:

1. For block sizes of 3, 6, 12, ... words, each text is cut into blocks.  A run whose period suits the size
   holds a whole block that occurs again one period later.
2. The sum of squared differences between a block and each place of the words after it is zero where the
   block occurs.  All these sums are one convolution, computed modulo a prime by number-theoretic transforms
   (matrix products of whole numbers small enough to be exact), for all blocks of all texts of a batch at once.
3. Each distance found that way is extended to both sides, word by word in steps that halve, to a whole run.

Words are compared by 64-bit hashes.  Null and empty texts have no words and no runs.  Repeated rows give
repeated results and an empty table gives an empty one; columns other than ``doc_id`` and ``text`` are neither
used nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.words import Words, binary_array, mix, powers, slices, split_words

MIN_WORDS = 12
FIRST_BLOCK = 3
#: A prime with roots of unity of order 3 * 2**18; sums of RADIX products of two values below it stay under 2**53.
PRIME = 786433
GENERATOR = 10
RADIX = 24
#: Values that one transform handles at a time.
CHUNK = 1 << 15
RUN = "struct<start: long, length: long, period: long>"


@cache
def roots(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of this order."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(1, np.int64)
    while len(out) < size:
        out = np.r_[out, out * pow(root, len(out), PRIME) % PRIME]
    return out[:size].astype(np.float64)


@cache
def matrix(size: int, inverse: bool) -> np.ndarray:
    at = np.arange(size)
    return roots(size, inverse)[np.outer(at, at) % size]


def reduce(values: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**53, held as doubles, less the nearest multiple of the prime."""
    quotient = values * (1 / PRIME)
    np.rint(quotient, out=quotient)
    quotient *= PRIME
    values -= quotient
    return values


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row, without the inverse's division by the row's length.

    A long row is laid out as a table: its columns are transformed by a matrix product, turned by powers of
    the root, and its rows are transformed in the same way."""
    count, size = rows.shape
    if size <= RADIX:
        return reduce(rows @ matrix(size, inverse))
    across = RADIX if size % RADIX == 0 else RADIX // 3 * 2
    while size % across:
        across //= 2
    down = size // across
    table = reduce(np.matmul(matrix(across, inverse), rows.reshape(count, across, down)))
    turns = roots(size, inverse)[np.outer(np.arange(across), np.arange(down)) % size]
    table = transform(reduce(table * turns).reshape(count * across, down), inverse)
    return table.reshape(count, across, down).transpose(0, 2, 1).reshape(count, size)


def occurrences(code: np.ndarray, begin: np.ndarray, end: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks, by their first word, and the distances from ``low`` to ``4 * block - 2`` at which they occur
    again before the end of their text."""
    low = 1 if block == FIRST_BLOCK else 2 * block - 1
    size = 4 * block
    found = []
    step = max(1, CHUNK // size)
    padded = np.r_[code, np.zeros(2 * size, np.int64)]
    squares = np.r_[0, np.cumsum(padded * padded % PRIME)]
    of_block = (size * ((squares[block:] - squares[:-block]) % PRIME)).astype(np.float64)
    padded = padded.astype(np.float64)
    for i in range(0, len(begin), step):
        at, until = begin[i : i + step], end[i : i + step]
        rows = np.zeros((len(at), size))
        rows[:, :block] = padded[at[:, None] + np.arange(block)]
        after = padded[at[:, None] + low + np.arange(size)]
        # the first transform runs backwards, which turns the convolution into a correlation
        product = reduce(transform(rows, True) * transform(after))
        products = transform(product, True)[:, : 4 * block - 1 - low]  # each times size
        distance = np.arange(low, 4 * block - 1)
        differences = reduce((of_block[at][:, None] + of_block[at[:, None] + distance]) - 2 * products)
        row, column = np.nonzero((differences == 0) & (at[:, None] + distance + block <= until[:, None]))
        found.append((at[row], distance[column]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def equal_words(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` on (or before it) equal those from ``b`` on, up to ``most``."""
    _, down = powers(len(sums))
    equal = np.zeros(len(a), np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step := step >> 1:
        longer = np.flatnonzero(equal + step <= most)
        n = equal[longer] + step
        first, second = (a[longer] - n, b[longer] - n) if back else (a[longer] + equal[longer], b[longer] + equal[longer])
        width = n if back else step
        same = (sums[first + width] - sums[first]) * down[first] == (sums[second + width] - sums[second]) * down[second]
        equal[longer[same]] += step
    return equal


def runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run of every text, in that order."""
    n = len(words.hashes)
    none = np.zeros(0, np.int64)
    found = [np.zeros((3, 0), np.int64)]
    code = (mix(words.hashes) % np.uint64(PRIME)).astype(np.int64)
    up, _ = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * up[:n], out=sums[1:])
    first, last = words.first[:-1], words.first[1:]
    block = FIRST_BLOCK
    while True:
        # a run of this scale is no shorter than twice its least period
        alive = last - first >= max(MIN_WORDS, 2 * (2 * block - 1))
        first, last = first[alive], last[alive]
        if not len(first):
            break
        count = (last - first) // block
        row = np.repeat(np.arange(len(first)), count)
        at = first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * block
        seed, distance = occurrences(code, at, last[row], block)
        if len(seed):
            text = np.searchsorted(words.first, seed, side="right") - 1
            low, high = words.first[text], words.first[text + 1]
            begin = seed - equal_words(sums, seed, seed + distance, seed - low, back=True)
            end = seed + distance + equal_words(sums, seed, seed + distance, high - seed - distance, back=False)
            long = end - begin >= np.maximum(MIN_WORDS, 2 * distance)
            found.append(np.stack([begin, end - begin, distance])[:, long])
        block *= 2
    start, length, period = np.concatenate(found, axis=1)
    if not len(start):
        return none, none, none
    # multiples of a run's period give the same stretch; the least is the period
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def join_kept(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    size = words.end[kept] - words.start[kept] + 1
    ends = np.cumsum(size)
    source = np.arange(size.sum()) + np.repeat(words.start[kept] - (ends - size), size)
    data = np.r_[words.data, np.uint8(32)][source]
    data[ends - 1] = 32
    edges = np.r_[0, ends][np.searchsorted(kept, words.first)]
    # the space after a text's last word goes
    filled = np.diff(edges) > 0
    inside = np.ones(len(data), bool)
    inside[edges[1:][filled] - 1] = False
    return binary_array(data[inside], edges - np.r_[0, np.cumsum(filled)]).cast(pa.string())


def runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        start, length, period = runs(words)
        covered = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(covered, start + period, 1)
        np.add.at(covered, start + length, -1)
        kept = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
        text = np.searchsorted(words.first, start, side="right") - 1
        values = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        found = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first), pa.int32()), values)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, join_kept(words, kept)], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, all ``runs`` (start, length, period) of the text by start, then period, and the text
    ``collapsed`` to one period of each run."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(runs_of_batches, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each text: how many runs it has, the longest one, and digests of all runs and of the
    collapsed text."""
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("a"), (-r.period).alias("b"))))
    start, length, period = -F.col("longest.a"), F.col("longest.length"), -F.col("longest.b")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
