"""Texts are random words made up for the tests."""

import os
import random
import re

import pytest

from feedline.llm import near_duplicates as nd
from tests.test_components import union_find


def brute_force(rows):
    sets = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    of = {}
    for doc, s in sets:
        for x in s:
            of.setdefault(x, []).append(doc)
    by_id = dict(sets)
    edges = {(d, d) for d, _ in sets}
    for doc, s in sets:
        near = {o for x in s for o in of[x] if o > doc}
        edges |= {(doc, o) for o in near if 5 * len(s & by_id[o]) >= 4 * len(s | by_id[o])}
    components = union_find(edges)
    return {(d, len(s), components[d]) for d, s in sets}


@pytest.mark.parametrize("tile", [3, 2048])
def test_matches_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(nd, "TILE_ROWS", tile)
    r = random.Random(5)
    vocabulary = [f"w{i}" for i in range(4000)]
    rows = []
    for _ in range(40):
        base = r.choices(vocabulary, k=r.choice([1, 3, 4, 5, 6, 12, 60, 200]))
        for _ in range(r.choice([1, 2, 9])):
            words = [r.choice(vocabulary) if r.random() < r.choice([0, 0.01, 0.02, 0.05]) else w for w in base]
            words = words[r.randrange(3) :] + ["Tail"] * r.randrange(3)
            rows.append((len(rows), r.choice([" ", "\n "]).join(words)))
    rows += [(900, ""), (901, None), (902, " \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS set_id")
    got = {(x.doc_id, x.n_shingles, x.component_id) for x in nd.near_duplicate_components(docs).collect()}
    assert got == brute_force(rows)
    if tile > 3:
        kept = nd.keep_one_of_each(docs)
        assert kept.columns == docs.columns
        assert {x.doc_id for x in kept.collect()} == {c for _, _, c in got}
        assert nd.near_duplicate_components(docs.limit(0)).count() == 0


def test_matches_brute_force_on_documents(spark, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    got = {tuple(x) for x in nd.document_components(spark, tables_dir).collect()}
    assert got == brute_force(docs.collect())
