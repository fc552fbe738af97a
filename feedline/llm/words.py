"""Words of whole texts as arrays: the shared first step of the text operators.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``.  A slice of an
Arrow text column is handled as one byte array, so splitting and hashing cost a few passes
over the bytes and no Python object per word.  Word hashes are polynomials over a table of
random 64-bit byte values; they are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


GAP = np.zeros(256, bool)
GAP[[32, 9, 10, 11, 12, 13]] = True
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
BYTE_VALUE[GAP] = 0
BYTE_VALUE_LOWER = BYTE_VALUE.copy()
BYTE_VALUE_LOWER[65:91] = BYTE_VALUE[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base, and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((BASE, INVERSE_BASE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """Words of consecutive texts: word i spans ``data[start[i]:end[i]]``; text j holds
    words ``first[j]`` to ``first[j + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the k words from each word on, and whether they all lie in one text."""
        n = len(self.hashes)
        if n < k:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        up, down = powers(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * up[:n], out=total[1:])
        text = self.text
        return mix((total[k:] - total[:-k]) * down[: n - k + 1]), text[k - 1 :] == text[: n - k + 1]

    def repeated_windows(self, k: int) -> np.ndarray:
        """First words of the k-word windows found twice or more in their text."""
        hashes, whole = self.windows(k)
        at = np.flatnonzero(whole)
        key = mix(hashes[at] + self.text[at].astype(np.uint64) * np.uint64(BASE))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        return at[order[np.r_[same, False] | np.r_[False, same]]] if len(at) else at


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts joined, and the offset of each text in them; null is empty."""
    if not pa.types.is_large_binary(texts.type):
        texts = texts.cast(pa.large_string())
        texts = texts.fill_null("") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of whole texts; ``lower`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    inside = ~GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    hashes = np.zeros(0, np.uint64)
    if len(start):
        up, down = powers(len(data))
        values = (BYTE_VALUE_LOWER if lower else BYTE_VALUE)[data]
        values *= up
        hashes = mix(np.add.reduceat(values, start) * down[start])
    return Words(data, start, end, np.searchsorted(start, offsets), hashes)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``SLICE_BYTES`` of text (a single
    longer text stays whole), which bounds a task's memory whatever the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow lists of 64-bit integers from one flat array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binary values from one byte array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of Arrow binary values joined, and the offset of each value in them."""
    return text_bytes(values.cast(pa.large_binary()))


def hash_filter(hashes: DataFrame, column: str, bits: int = 26) -> np.ndarray:
    """A membership filter of fixed size, ``2 ** bits`` bits, with two bits for each value.

    Built by distributed aggregation; its size never depends on the input, so it may be sent
    to every task.  It can only let too much through, so callers join exactly afterwards.
    """
    low = (1 << bits) - 1
    places = F.array(F.col(column).bitwiseAND(low) + 1, F.shiftrightunsigned(column, 32).bitwiseAND(low) + 1)
    parts = (
        hashes.select(F.explode(places).alias("p"))
        .withColumn("bucket", F.expr("bitmap_bucket_number(p)"))
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(p))").alias("part"))
    )
    out = np.zeros(max(1 << bits, 1 << 15) // 8, np.uint8)
    for bucket, part in parts.toLocalIterator():
        at = (bucket - 1) * 4096
        out[at : at + 4096] = np.frombuffer(part, np.uint8)
    return out[: (1 << bits) // 8]


def in_filter(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be among those that built the filter."""
    low = np.uint64(len(filter_bits) * 8 - 1)
    found = np.arange(len(hashes))
    for shift in (0, 32):
        h = (hashes[found] >> np.uint64(shift)) & low
        found = found[(filter_bits[h >> np.uint64(3)] >> (h & np.uint64(7)).astype(np.uint8)) & 1 > 0]
    out = np.zeros(len(hashes), bool)
    out[found] = True
    return out
