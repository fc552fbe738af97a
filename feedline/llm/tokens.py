"""Encode whole texts as byte-pair tokens, and decode them, exactly as the tokenizer's own library does.

Texts of up to ``PART_CHARS`` characters are encoded where they are read.  A longer text is cut into halves
of halves, whatever stands at the cuts.  The parts are encoded in parallel, over all tasks, and then joined
pair by pair, as a tree.  At each join a window around the cut is encoded anew and grows until both sides
agree with it exactly:

* A side agrees where the tokenizer always splits, whatever surrounds the place (before white space, and
  between a letter and a digit): what follows such a place never depends on what is before it.
* Within a piece that the tokenizer does not split, a side agrees where it shares a token with the window.
  Tokens are a piece's encoding if and only if each two neighbours are, and the shared tokens make sure that
  each pair of neighbours comes from one valid encoding.

Words come again, so a task encodes each distinct word once.  Every encoding is decoded and compared with its
text, so a clash of two words' hashes cannot pass.

A null text is an empty one; empty texts have no tokens.  Repeated rows give repeated results, an empty table
gives an empty one, and columns other than ``doc_id`` and ``text`` are neither used nor returned.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedline.llm.words import BASE, GAP, binary_array, mix, powers, slices, text_bytes
from feedline.sources.landed import read_table

PART_CHARS = 1 << 15
#: Bytes on each side of a cut that are encoded anew at first, and how far from a window's edges a shared token counts.
WINDOW_BYTES = 64
MARGIN_BYTES = 16
#: Distinct words whose tokens a task remembers, at least.
REMEMBERED = 1 << 18
ALWAYS_SPLIT = re.compile(rb"(?<=[!-~])(?=[\t-\r ])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
IDS = "doc_id long, ids array<int>"


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable Latin-1 stands for itself, and
    the other bytes, in order, are the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """A byte-level tokenizer, given by the text of its file, that encodes many texts at once."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        split, added = settings["pre_tokenizer"] or {}, settings["added_tokens"]
        if settings["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("not a byte-level tokenizer with the standard split")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s|[A-Za-z][0-9]|[0-9][A-Za-z]", t["content"]) for t in added):
            raise ValueError("an added token may span a place where texts are cut")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alphabet, special = byte_alphabet(), {t["content"] for t in added}
        tokens = [b""] * (1 + max(self.tokenizer.get_vocab().values()))
        for token, i in self.tokenizer.get_vocab().items():
            tokens[i] = token.encode() if token in special else bytes(alphabet[c] for c in token)
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.known: dict[int, bytes] = {}
        self.known_before: dict[int, bytes] = {}

    def ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.int32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens stand for."""
        size = self.size[ids]
        return self.bytes[np.arange(size.sum()) + np.repeat(self.begin[ids] - (np.cumsum(size) - size), size)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and the offset of each text in them."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        before = data[:-1]
        # after bytes of 128 or more, only where they cannot end a white-space character
        wide = np.zeros(len(before), bool)
        wide[1:] = (before[1:] >= 128) & (before[:-1] == 0xC3)
        cut[1:-1] = GAP[data[1:]] & (((before > 32) & (before < 127)) | wide)
        cut[offsets] = True
        start = np.flatnonzero(cut[:-1])
        up, down = powers(len(data))
        hashes = mix(np.add.reduceat(BYTE_HASH[data] * up, start) * down[start])
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        found = self.tokens_of(distinct.tolist(), data, start[first], np.r_[start[1:], len(data)][first])
        size = np.array([len(t) >> 2 for t in found])
        ids = np.frombuffer(b"".join(found), np.int32)
        n = size[word]
        ends = np.cumsum(n)
        ids = ids[np.arange(ends[-1]) + np.repeat((np.cumsum(size) - size)[word] - (ends - n), n)]
        if not np.array_equal(self.decode(ids), data):
            parts = [self.ids(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, np.r_[0, ends][np.searchsorted(start, offsets)]

    def tokens_of(self, words: list[int], data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """The ids, as bytes, of the words with these hashes, which stand in ``data``."""
        if len(self.known) > REMEMBERED:  # words not met since the last such moment are forgotten
            self.known, self.known_before = {}, self.known
        self.known.update((w, self.known_before[w]) for w in words if w in self.known_before)
        new = [i for i, w in enumerate(words) if w not in self.known]
        texts = [data[start[i] : end[i]].tobytes().decode() for i in new]
        for i, found in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[words[i]] = np.array(found.ids, np.int32).tobytes()
        return [self.known[w] for w in words]

    def join(self, text: bytes, start: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of ``text[start:end]`` from those of the parts before and after ``cut``."""
        left_at = start + np.cumsum(np.r_[0, self.size[left]])
        right_at = cut + np.cumsum(np.r_[0, self.size[right]])
        whole_character = lambda at: at == len(text) or text[at] & 0xC0 != 0x80
        width = WINDOW_BYTES
        while True:
            # windows begin and end with a token of their side, so that runs of one character keep step
            i = max(0, int(np.searchsorted(left_at, cut - width, side="right")) - 1)
            j = min(len(right), int(np.searchsorted(right_at, cut + width)))
            while not whole_character(left_at[i]):
                i -= 1
            while not whole_character(right_at[j]):
                j += 1
            a, b = int(left_at[i]), int(right_at[j])
            window = self.ids(text[a:b])
            at = a + np.cumsum(np.r_[0, self.size[window]])
            unsplit = len(self.tokenizer.pre_tokenizer.pre_tokenize_str(text[a:b].decode())) == 1
            splits = np.array([a + m.start() for m in ALWAYS_SPLIT.finditer(text[a:b])], np.int64)
            before = a if a == start else max(splits[splits <= cut], default=None)
            after = b if b == end else min(splits[splits >= cut], default=None)
            if before is None and unsplit:
                before = shared(left, left_at, window, at, a + MARGIN_BYTES, cut, last=True)
            if after is None and unsplit:
                after = shared(right, right_at, window, at, cut, b - MARGIN_BYTES, last=False)
            if before is not None and after is not None:
                kept = window[np.searchsorted(at, before) : np.searchsorted(at, after)]
                return np.concatenate([left[: np.searchsorted(left_at, before)], kept, right[np.searchsorted(right_at, after) :]])
            width *= 2


def shared(side: np.ndarray, side_at: np.ndarray, window: np.ndarray, at: np.ndarray, low: int, high: int, last: bool) -> int | None:
    """The begin of the last or first token between two places that stands in both encodings."""
    begins, i, j = np.intersect1d(side_at[:-1], at[:-1], return_indices=True)
    same = (side[i] == window[j]) & (begins >= low) & (side_at[i + 1] <= high)
    found = begins[same]
    return None if not len(found) else int(found[-1 if last else 0])


@cache
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def read_definition(tokenizer: str | None) -> str:
    """The text of a tokenizer's file; by default the 50k byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def ids_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Halve each text until no part has more than ``PART_CHARS`` characters."""
    for batch in slices(batches):
        for doc, key, text in zip(*(c.to_pylist() for c in batch.columns)):
            n = 1 << ((len(text) - 1) // PART_CHARS).bit_length()
            at = [len(text) * i // n for i in range(n + 1)]
            parts = [text[a:b] for a, b in zip(at[:-1], at[1:])]
            for i in range(0, n, 32):
                rows = len(parts[i : i + 32])
                columns = [pa.array([doc] * rows, pa.int64()), pa.array([key] * rows), pa.array(range(i, i + rows), pa.int32()), pa.array(parts[i : i + 32])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_key", "part", "text"])


def join_parts(parts: pa.Table, encode: Encoder) -> pa.Table:
    """Join the encoded parts of one text, each two neighbours at a time."""
    parts = parts.sort_by("part")
    texts = [t.encode() for t in parts["text"].to_pylist()]
    text = b"".join(texts)
    at = np.cumsum([0, *map(len, texts)]).tolist()
    nodes = [ids.values.to_numpy() for ids in parts["ids"]]
    while len(nodes) > 1:
        nodes = [encode.join(text, *at[2 * i : 2 * i + 3], *nodes[2 * i : 2 * i + 2]) for i in range(len(nodes) // 2)]
        at = at[::2]
    copies = parts["copies"][0].as_py()
    return pa.table([pa.array([parts["doc_id"][0].as_py()], pa.int64()), ids_array(nodes[0], [0, len(nodes[0])]), pa.array([copies])], ["doc_id", "ids", "copies"])


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and token ``ids`` of every text."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = ids_array(*encoder(definition.value).encode(batch.column("text")))
            names = [n for n in batch.schema.names if n != "text" or "part" in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), ids], [*names, "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > PART_CHARS, F.lit(False))
    parts = (
        docs.where(is_long)
        .select("doc_id", F.xxhash64("text").alias("doc_key"), "text")
        .mapInArrow(cut_parts, "doc_id long, doc_key long, part int, text string")
        .groupBy("doc_id", "doc_key", "part")
        .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
        .mapInArrow(encode, "doc_id long, doc_key long, part int, text string, copies long, ids array<int>")
    )
    joined = parts.groupBy("doc_id", "doc_key").applyInArrow(
        lambda rows: join_parts(rows, encoder(definition.value)), f"{IDS}, copies long"
    )
    joined = joined.select("doc_id", "ids", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
    return docs.where(~is_long).mapInArrow(encode, IDS).union(joined)


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they stand for; bytes that are not UTF-8 become U+FFFD."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column("ids")
                flat = ids.flatten().to_numpy()
                offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
                data = codec.decode(flat)
                offsets = np.r_[0, np.cumsum(codec.size[flat])][offsets]
                texts = binary_array(data, offsets)
                try:
                    texts = texts.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"{IDS}, text string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and digests of its ids and of the text decoded from them."""
    decoded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents")))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join("ids", ",")).alias("ids_sha256"),
        digest(F.col("text")).alias("decoded_sha256"),
    )
