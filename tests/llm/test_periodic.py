import random

import numpy as np
import pyarrow as pa

from feedline.llm import periodic
from feedline.llm.words import split_words


def runs_by_comparing_all(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(12, 2 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_transform_equals_its_definition():
    for size in (12, 48, 96, 768):
        values = np.random.default_rng(size).integers(0, periodic.PRIME, size)
        root = periodic.roots(size, False).astype(np.int64)
        want = [int((values * root[np.arange(size) * f % size] % periodic.PRIME).sum() % periodic.PRIME) for f in range(size)]
        assert (periodic.transform(values[None].astype(float))[0] % periodic.PRIME).tolist() == want


def test_all_runs_of_made_up_texts():
    draw = random.Random(5)
    for _ in range(150):
        texts = []
        for _ in range(5):
            letters, n = draw.choice([1, 2, 3, 30]), draw.choice([0, 11, 12, 40, 300])
            words = [chr(97 + draw.randrange(letters)) for _ in range(n)]
            if n and draw.random() < 0.7:
                first = draw.randrange(n)
                period = draw.randint(1, max(1, (n - first) // 2))
                words = [words[i] if i < first else words[first + (i - first) % period] for i in range(n)]
            texts.append(words)
        words = split_words(pa.array([" ".join(t) for t in texts]))
        found = np.stack(periodic.runs(words), axis=1)
        for i, text in enumerate(texts):
            first, end = words.first[i : i + 2]
            here = found[(found[:, 0] >= first) & (found[:, 0] < end)] - [first, 0, 0]
            assert [tuple(r) for r in here.tolist()] == runs_by_comparing_all(text)


def test_report_of_odd_rows(spark):
    rows = [(1, "so  on " * 6 + "end", 1), (2, None, 1), (3, "", 1), (None, "x " * 20001, 1), (5, "no run here", 1), (1, "so  on " * 6 + "end", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    got = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    assert got[1][1:6] == (1, 0, 12, 2, 6000) and got[None][1:6] == (1, 0, 20001, 1, 20001000)
    assert got[2][1:6] == got[3][1:6] == (0, None, None, None, None) and got[2][6:] == got[3][6:] == got[2][6:]
    collapsed = {r.doc_id: r.collapsed for r in periodic.periodic_runs(docs).collect()}
    assert collapsed == {1: "so on end", 2: "", 3: "", None: "x", 5: "no run here"}
    assert periodic.run_report(docs).count() == len(rows) and periodic.run_report(docs.limit(0)).count() == 0
