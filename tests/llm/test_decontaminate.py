"""Texts are random words made up for the tests."""

import random

import numpy as np

from feedline.llm import decontaminate


def test_overlaps_survive_replaced_words(spark):
    r = random.Random(1)
    text = lambda n: [f"w{r.randrange(5000)}" for _ in range(n)]
    items = [(i, text(14 + 3 * i)) for i in range(20)] + [(50, text(900)), (51, text(5))]
    docs, planted = [], set()
    for item, words in items[:-1]:
        changed = [w if i % 7 != 5 else "other" for i, w in enumerate(words)]
        docs.append((100 + item, text(300) + changed + text(40)))
        docs.append((200 + item, [w.upper() for w in words]))
        docs.append((300 + item, text(20) + words[: 10] + text(300)))
        planted |= {(100 + item, item), (200 + item, item)}
    docs += [(400, text(30000)), (401, []), (402, items[-1][1])]
    rows = [(i, " ".join(w), "x") for i, w in docs] + [(403, None, "x"), (None, " ".join(items[3][1]), "x")]
    rows.append(rows[0])
    frame = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(w), 1) for i, w in items] + [(60, None, 1)], "item_id long, text string, doc_id int")
    found = decontaminate.benchmark_overlaps(frame, bench).collect()
    assert {(f.doc_id, f.item_id) for f in found} == planted | {(None, 3)}
    assert len(found) == len(planted) + 1
    whole = next(f for f in found if f.doc_id == 205)
    assert (whole.start_word, whole.end_word, whole.equal_words) == (0, 29, 29)
    kept = decontaminate.decontaminate(frame, bench)
    assert kept.columns == frame.columns
    assert {k.doc_id for k in kept.collect()} == {i for i, *_ in rows if i is not None} - {d for d, _ in planted}
    assert decontaminate.benchmark_overlaps(frame, bench.limit(0)).count() == 0
    assert decontaminate.benchmark_overlaps(frame.limit(0), bench).count() == 0


def test_long_copies_are_one_overlap(spark):
    item = [f"term{i}" for i in range(900)]
    holed = [*item[:300], *(f"other{i}" for i in range(70)), *item[370:]]
    rows = [(1, " ".join(["before", *item, "after"])), (2, " ".join(holed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = decontaminate.benchmark_overlaps(docs, benchmark).drop("doc_key").collect()
    assert sorted(map(tuple, got)) == [(1, 7, 1, 901, 900), (2, 7, 0, 900, 830)]


def test_longest_overlap_matches_its_definition():
    rng = np.random.default_rng(0)
    for _ in range(300):
        equal = (rng.random(rng.integers(1, 40)) < rng.choice([0.1, 0.6, 0.8])).astype(float)
        spans = [
            (j - i, -i) for i in range(len(equal)) for j in range(i + 1, len(equal) + 1)
            if equal[i] and equal[j - 1] and 5 * equal[i:j].sum() >= 4 * (j - i)
        ]
        length, start = max(spans, default=(0, 0))
        assert decontaminate.longest_overlap(equal) == (-start, length - start)
