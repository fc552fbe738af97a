from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedline.llm import mixing


def test_shortage_goes_to_siblings_first():
    capacity = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 3, ("a", "y"): 1}
    assert mixing.allot(capacity, weights, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    got = mixing.allot({("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 100}, weights, 100)
    assert got == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 70}
    assert sum(mixing.allot(capacity, weights, 1e9).values()) == 210


def test_prefix_of_seeded_epochs(spark):
    rows = [(i, "w " * (i % 7 + 1), "en" if i % 3 else None, "big" if i % 2 else "small", 1) for i in range(3000)]
    rows += [(5000, None, "en", "big", 1), (5001, " \n", "en", "big", 1), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens int")
    weights = {("big",): 3.0, ("small",): 1.0}
    run = lambda seed: mixing.mix(docs, [F.col("source"), F.col("lang")], weights, seed=seed).collect()
    got = run(1)
    total, taken = sum(len(r[1].split()) for r in rows if r[1]), defaultdict(int)
    epochs = defaultdict(set)
    for r in got:
        taken[r.source] += r.mix_tokens
        epochs[r.doc_id].add(r.mix_epoch)
    assert taken["big"] == pytest.approx(total * 0.75, abs=16) and taken["small"] == pytest.approx(total * 0.25, abs=16)
    assert taken["big"] <= total * 0.75
    assert all(seen == set(range(len(seen))) for seen in epochs.values())
    assert sorted(got) == sorted(run(1)) and sorted(got) != sorted(run(2))
    assert mixing.mix(docs.limit(0), [F.col("source")], weights).count() == 0
