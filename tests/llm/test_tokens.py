import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedline.llm import tokens

PIECES = ["a", "aa", "the", " ", "  ", "\n", "'s", "'", "don't", "é", "日本語", "5", "123", "!", "<|endoftext|>", " ", "　", "😀", "́", "'re"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.read_definition(None))


def made_up_texts(seed, count, longest):
    draw = random.Random(seed)
    for _ in range(count):
        pieces = draw.sample(PIECES, draw.choice([1, 2, 4, len(PIECES)]))
        yield "".join(draw.choice(pieces) for _ in range(draw.randint(2, longest)))


def test_batches_encode_as_the_library(encoder, library):
    texts = list(made_up_texts(1, 400, 90))
    ids, at = encoder.encode(pa.array([*texts, None, ""]))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [library.encode(t, add_special_tokens=False).ids for t in [*texts, "", ""]]


def test_words_with_one_hash_are_told_apart(library, monkeypatch):
    monkeypatch.setattr(tokens, "BYTE_HASH", tokens.BYTE_HASH * 0)
    ids, _ = tokens.Encoder(tokens.read_definition(None)).encode(pa.array(["one two", "six"]))
    assert ids.tolist() == library.encode("one two").ids + library.encode("six").ids


@pytest.mark.parametrize("window", [16, 64])
def test_joined_halves_are_the_whole(encoder, monkeypatch, window):
    monkeypatch.setattr(tokens, "WINDOW_BYTES", window)
    for text in made_up_texts(window, 1500, 300):
        cut = len(text) // 2
        left, right = text[:cut].encode(), text[cut:].encode()
        joined = encoder.join(left + right, 0, len(left), len(left + right), encoder.ids(left), encoder.ids(right))
        assert joined.tolist() == encoder.ids(left + right).tolist(), text


def test_long_odd_and_repeated_rows(spark, library, monkeypatch):
    monkeypatch.setattr(tokens, "PART_CHARS", 500)
    texts = ["x" * 7001, "ab" * 900 + " end", "日本" * 700, "to be or not " * 300, " " * 1201, None, "", "short <|endoftext|> one"]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(0, texts[0], "n"), (None, texts[3], "n"), (None, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    got = tokens.decode_documents(tokens.encode_documents(docs)).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, _ in rows]
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, want))
    assert tokens.encode_documents(docs.limit(0)).count() == 0


def test_decoding_broken_characters(spark, library):
    ids = [*library.encode("日").ids[:1], 50256]
    encoded = spark.createDataFrame([(1, ids), (2, None)], "doc_id long, ids array<int>")
    assert [r.text for r in tokens.decode_documents(encoded).orderBy("doc_id").collect()] == [library.decode(ids, skip_special_tokens=False), ""]
