"""Identify the language of whole texts with a string kernel.

Two texts are as alike as the share of byte n-grams (of lengths 2, 3 and 4, letters in lower case,
everything else one gap) that occur in both: a blended-spectrum presence kernel, normalised.  A
kernel ridge regression for each language against the rest is fitted on a bounded sample, with
some of the sample as Nystroem landmarks.  Since the kernel is a product of presence vectors, the
landmarks and their weights fold into one matrix, and a batch of texts is scored by one
matrix product.

Null texts and texts without a letter are ``und`` with score 0.  Repeated rows are scored alike,
other columns are ignored, and an empty table or one without labels gives ``und`` throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.samples import held_out, sample_per_class
from feedline.llm.words import mix, slices, text_bytes
from feedline.sources.landed import read_table

#: Most documents to learn from, of each language.
SAMPLE = 250
LANDMARKS = 240
RIDGE = 1e-2
LENGTHS = (2, 3, 4)
SLOTS = 1 << 15
BLOCK = 64

SYMBOL = np.zeros(256, np.uint64)
SYMBOL[128:] = mix(np.arange(128, 256, dtype=np.uint64))
SYMBOL[97:123] = SYMBOL[65:91] = mix(np.arange(97, 123, dtype=np.uint64))


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each block of texts, a matrix of which n-gram slots occur in each text."""
    data, offsets = text_bytes(texts)
    for at in range(0, len(texts), BLOCK):
        ends = offsets[at : at + BLOCK + 1]
        symbols = SYMBOL[data[ends[0] : ends[-1]]]
        owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        found = np.zeros((len(ends) - 1, len(LENGTHS) * SLOTS), np.float32)
        for i, length in enumerate(LENGTHS):
            n = max(0, len(symbols) - length + 1)
            code = np.zeros(n, np.uint64)
            for k in range(length):
                code = code * np.uint64(0x9E3779B97F4A7C15) + symbols[k : k + n]
            slot = (code >> np.uint64(49)).astype(np.int64) + i * SLOTS
            whole = owner[:n] == owner[length - 1 : length - 1 + n]
            found[owner[:n][whole], slot[whole]] = 1
        yield found


def presence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        bits = [row.tobytes() for found in presence(batch.column("text")) for row in np.packbits(found > 0, axis=1)]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(bits, pa.binary())], ["lang", "grams"])


def normalised(grams: list[bytes]) -> np.ndarray:
    """Presence vectors of unit length from packed bits."""
    x = np.unpackbits(np.frombuffer(b"".join(grams), np.uint8).reshape(len(grams), -1), axis=1).astype(np.float32)
    return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))


def fit(grams: list[bytes], languages: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, slot weights and offsets of the one-versus-rest ridge regressions.  Only the
    landmarks' vectors are unpacked at once."""
    names = sorted(set(languages))
    y = np.where(languages[:, None] == np.array(names)[None, :], 1.0, -1.0)
    offset = y.mean(axis=0)
    chosen = np.random.default_rng(0).permutation(len(grams))[:LANDMARKS]
    landmarks = normalised([grams[i] for i in chosen])
    kernel = np.concatenate([normalised(grams[at : at + BLOCK]) @ landmarks.T for at in range(0, len(grams), BLOCK)])
    value, vector = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = value > 1e-6 * value.max()
    root = vector[:, keep] / np.sqrt(value[keep])
    mapped = kernel @ root
    weight = np.linalg.solve(mapped.T @ mapped + RIDGE * len(grams) * np.eye(keep.sum()), mapped.T @ (y - offset))
    return names, (landmarks.T @ (root @ weight)).astype(np.float32), offset.astype(np.float32)


def scorer(names: list[str], weights: np.ndarray, offset: np.ndarray) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            blocks = [
                found @ weights / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1)) + offset
                for found in presence(batch.column("text"))
            ]
            scores = np.concatenate(blocks)
            best = scores.argmax(axis=1)
            value = np.clip((scores[np.arange(len(best)), best].astype(float) + 1) / 2, 0, 1)
            known = batch.column("has_letter").to_numpy(zero_copy_only=False)
            label = np.where(known, np.array(names, object)[best], "und")
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(label, pa.string()), pa.array(np.where(known, value, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    return score


def identify(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Learn from ``docs`` (``doc_id, text, lang``) that aren't held out; predict for all.

    Returns ``doc_id, held_out, lang_pred, score``."""
    spark = docs.sparkSession
    narrow = docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", "lang")
    chosen = sample_per_class(narrow, "lang", sample).select("doc_id").distinct()
    # at most ``sample`` ids of each language
    learn = docs.where("lang IS NOT NULL").select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    rows = learn.select("lang", "text").mapInArrow(presence_rows, "lang string, grams binary").collect()
    if rows:
        model = fit([bytes(r.grams) for r in rows], np.array([r.lang for r in rows]))
    else:
        model = (["und"], np.zeros((len(LENGTHS) * SLOTS, 1), np.float32), np.full(1, -1, np.float32))
    sent = spark.sparkContext.broadcast(model)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", held_out().alias("held_out"), letters, "text").mapInArrow(
        lambda batches: scorer(*sent.value)(batches), "doc_id long, held_out boolean, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify(read_table(spark, tables_dir, "documents"))
