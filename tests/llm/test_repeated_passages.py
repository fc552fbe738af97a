"""Texts are random words made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from feedline.llm import repeated_passages as rp
from feedline.llm.fm_index import FMIndex


def brute_force(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_search_finds_every_occurrence():
    r = np.random.default_rng(2)
    text = np.r_[r.integers(1, 4, 400), 0, r.integers(1, 4, 300), 0]
    index = FMIndex(text, 5, 4)
    patterns = r.integers(1, 5, (200, 4))
    matched, low, high = index.search(patterns)
    for p, n, a, b in zip(patterns, matched, low, high):
        where = lambda k: {i for i in range(len(text) - (k or 1) + 1) if (text[i : i + k] == p[4 - k :]).all()}
        assert set(index.suffixes[a:b]) == where(n) and (n == 4 or not where(n + 1))


@pytest.mark.parametrize("block, shard", [(2, 300), (8192, 1 << 19)])
def test_matches_brute_force(spark, monkeypatch, block, shard):
    monkeypatch.setattr(rp, "BLOCK_STRETCHES", block)
    monkeypatch.setattr(rp, "SHARD_SYMBOLS", shard)
    r = random.Random(4)
    fresh = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    passages = [fresh(n) for n in (19, 20, 21, 25, 60, 150)]
    rows = []
    for i in range(120):
        words = fresh(r.randrange(40))
        for _ in range(r.randrange(4)):
            words += r.choice(passages)[r.randrange(3) :] + fresh(r.randrange(5))
        rows.append((i, r.choice([" ", "\n", "  "]).join(words)))
    rows += [(500, None), (501, ""), (502, " \n "), (503, "a " * 70), (504, "a b " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS removed_key", "1 AS removed")
    got = {d: (n, g, hashlib.sha256(k.encode()).hexdigest()) for d, n, g, k in rp.remove_repeats(docs).collect()}
    assert got == brute_force(rows)


def test_matches_brute_force_on_documents(spark, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text").collect()
    got = {r[0]: tuple(r[1:]) for r in rp.documents_without_repeats(spark, tables_dir).collect()}
    assert got == brute_force(docs)


def test_empty_table(spark):
    assert rp.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
