import re

import numpy as np
import pyarrow as pa

from feedline.llm import words as w


def test_words_and_windows_match_plain_python():
    texts = ["a bb  a\tbb\x0ba\n", None, "", " ", "bb a", "é x A", "a", "B"]
    got = w.split_words(pa.array(texts), lower=True)
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert list(np.diff(got.first)) == [len(p) for p in plain]
    flat = [x.translate({i: i + 32 for i in range(65, 91)}) for p in plain for x in p]
    assert [bytes(got.data[s:e]).decode().lower() for s, e in zip(got.start, got.end)] == [x.lower() for x in flat]
    assert len(set(zip(flat, got.hashes.tolist()))) == len(set(flat)) == len(set(got.hashes.tolist()))
    hashes, whole = got.windows(2)
    assert whole.sum() == sum(max(0, len(p) - 1) for p in plain)
    assert hashes[0] == hashes[2] and hashes[1] != hashes[0] and hashes[1] == hashes[3] == hashes[5]
    assert sorted(got.repeated_windows(2)) == [0, 1, 2, 3]


def test_slices_keep_every_row():
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * n for n in (5, 3 << 20, 0, 1 << 20, 1 << 20, 7)])], ["text"])
    parts = list(w.slices([batch, batch.slice(0, 0)]))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict() and len(parts) > 2


def test_filter_lets_members_through(spark):
    values = spark.range(3000).selectExpr("xxhash64(id) AS h")
    members = np.array([r.h for r in values.collect()], np.int64).view(np.uint64)
    found = w.hash_filter(values, "h", 20)
    assert w.in_filter(found, members).all()
    assert w.in_filter(found, w.mix(members)).mean() < 0.01
