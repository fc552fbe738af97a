"""Score the quality of whole texts, learning from trusted positives and unlabelled text.

A linear model is fitted by non-negative positive-unlabelled learning: the risk of calling a text
bad is estimated on unlabelled text less the positives' share of it, and is held at zero
from below.  That share, the class prior, is estimated from the labelled rows.  Features describe a
text's shape, not its vocabulary: sequences of three character classes, and how often words
repeat.

Null and empty texts score 0.  Without positives every text scores 0.  Repeated rows score alike and are
learned from once.  An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.columns import free_name
from feedline.llm.samples import held_out, sample_per_class
from feedline.llm.words import slices, split_words, text_bytes
from feedline.sources.landed import read_table

#: Most documents to learn from: trusted positives, and unlabelled text.
POSITIVES = 1500
UNLABELLED = 3000
THRESHOLD = 0.7
ADDED = ("held_out", "score", "predicted")
STEPS = 600

#: Character classes: lower case and other letters, upper case, digit, space, line end, stops,
#: brackets and quotes, exclamation, bar, other signs.
CLASSES = 10
CLASS_OF = np.full(256, 9, np.int64)
CLASS_OF[97:123] = CLASS_OF[128:] = 0
CLASS_OF[65:91] = 1
CLASS_OF[48:58] = 2
CLASS_OF[[9, 11, 12, 13, 32]] = 3
CLASS_OF[10] = 4
for _class, _signs in ((5, b".,;:-"), (6, b"()[]'\""), (7, b"!?"), (8, b"|")):
    CLASS_OF[list(_signs)] = _class


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: square roots of the shares of class triples and of word statistics."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    kind = CLASS_OF[data]
    owner = np.repeat(np.arange(n), np.diff(offsets))
    out = np.zeros((n, CLASSES**3 + 4), np.float32)
    if len(data) > 2:
        whole = owner[2:] == owner[:-2]
        code = owner[:-2] * CLASSES**3 + (kind[:-2] * CLASSES + kind[1:-1]) * CLASSES + kind[2:]
        counts = np.bincount(code[whole], minlength=n * CLASSES**3).reshape(n, -1)
        out[:, :-4] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    words = split_words(texts, lower=True)
    text, total = words.text, np.maximum(np.diff(words.first), 1)
    per_text = lambda chosen: np.bincount(text[: len(chosen)], weights=chosen, minlength=n) / total
    size = words.end - words.start
    out[:, -4] = per_text((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1]))
    out[:, -3] = per_text(size <= 3)
    out[:, -2] = per_text(size > 12)
    out[:, -1] = np.bincount(text[words.repeated_windows(3)], minlength=n) / total
    return np.sqrt(np.clip(out, 0, 1))


def feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [row.tobytes() for row in features(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array(rows, pa.binary())], ["positive", "features"])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise the non-negative positive-unlabelled logistic risk."""
    x = np.concatenate([positive, unlabelled])
    mean, spread = x.mean(axis=0), x.std(axis=0) + np.float32(1e-2)
    x -= mean
    x /= spread
    n = len(positive)
    weight, offset = np.zeros(x.shape[1]), 0.0
    moment, square = np.zeros(len(weight) + 1), np.zeros(len(weight) + 1)
    for step in range(1, STEPS + 1):
        value = 1 / (1 + np.exp(-np.clip(x @ weight.astype(np.float32) + offset, -30, 30)))
        loss = -np.log(1 - value + 1e-12)
        pull = np.zeros(len(x))
        if loss[n:].mean() - prior * loss[:n].mean() >= 0:
            pull[:n] = -prior * (1 - value[:n]) / n - prior * value[:n] / n
            pull[n:] = value[n:] / (len(x) - n)
        else:
            pull[:n] = prior * value[:n] / n
            pull[n:] = -value[n:] / (len(x) - n)
        slope = np.r_[x.T @ pull.astype(np.float32) + 1e-4 * weight, pull.sum()]
        moment = 0.9 * moment + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        change = 0.02 * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        weight, offset = weight - change[:-1], offset - change[-1]
    weight = weight / spread
    return weight.astype(np.float32), float(offset - mean @ weight)


def score_quality(docs: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> DataFrame:
    """Learn from ``labels`` (``doc_id, quality``) that aren't held out; score all of ``docs``.

    Returns the columns of ``docs``, and ``held_out``, ``score`` and ``predicted`` in place of any of those names."""
    docs = docs.drop(*ADDED)
    spark = docs.sparkSession
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    share = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    trusted = sample_per_class(known.where("quality = 1").distinct(), "quality", positives).select("doc_id")
    web = docs.where(~held_out()).select("doc_id", F.lit(0).alias("class"))
    web = sample_per_class(web, "class", unlabelled).select("doc_id")
    chosen = trusted.withColumn("positive", F.lit(True)).unionByName(web.withColumn("positive", F.lit(False)))
    # at most ``positives + unlabelled`` ids, and one text of each
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    rows = rows.groupBy("doc_id", "positive").agg(F.min("text").alias("text")).select("positive", "text")
    rows = rows.mapInArrow(feature_rows, "positive boolean, features binary").collect()
    of_class = lambda positive: [np.frombuffer(r.features, np.float32) for r in rows if r.positive == positive]
    good, web = of_class(True), of_class(False)
    model = fit(np.array(good), np.array(web), min(share, 0.99)) if good and web else None
    del rows, good, web
    sent = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            value = np.zeros(batch.num_rows)
            if sent.value:
                weight, offset = sent.value
                value = 1 / (1 + np.exp(-np.clip(features(batch.column("text")) @ weight + offset, -30, 30).astype(float)))
            _, offsets = text_bytes(batch.column("text"))
            value[np.diff(offsets) == 0] = 0
            yield batch.append_column("score", pa.array(value))

    kept = docs.withColumn("held_out", held_out())
    schema = T.StructType([*[T.StructField(f.name, f.dataType) for f in kept.schema], T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    aside = {c: free_name(docs, f"{c}_given") for c in docs.columns if c.lower() in ADDED}
    good = score_quality(docs.withColumnsRenamed(aside), labels).where("predicted = 1")
    return good.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    read = lambda name: read_table(spark, tables_dir, name)
    return score_quality(read("documents").select("doc_id", "text"), read("labels")).drop("text")
