"""Identity clusters against a brute-force union-find; volume anomaly scoring; format
drift and mapping suggestions on made-up values."""

import datetime as dt
import random

from feedline.operators import insight


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_clusters_match_union_find(spark):
    rng = random.Random(5)
    # made-up customer e-mail links, including a long chain and a shared address
    rows = [(i, f"p{rng.randrange(60)}@x") for i in range(1, 150)]
    rows += [(200 + i, f"chain{i}@x") for i in range(30)] + [(201 + i, f"chain{i}@x") for i in range(30)]
    rows += [(300, "Shared@X"), (301, "shared@x"), (302, ""), (303, "no-at-sign"), (None, "p1@x")]
    df = spark.createDataFrame(rows, "customer_id int, email string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in insight.identity_clusters(df).collect()}
    by_email = {}
    for cid, email in rows:
        if cid is None or not email or "@" not in email:
            continue
        by_email.setdefault(email.lower(), []).append(cid)
    pairs = [(ids[0], other) for ids in by_email.values() for other in ids]
    roots = union_find(pairs)
    sizes = {}
    for node, root in roots.items():
        sizes[root] = sizes.get(root, 0) + 1
    expected = {n: (r, sizes[r]) for n, r in roots.items() if sizes[r] >= 2}
    assert got == expected
    assert got[229] == (200, 31)


def test_volume_anomalies(spark):
    start = dt.date(2024, 1, 1)
    values = [10] * 28 + [10, 11, 100, 10]
    daily = spark.createDataFrame([("f", start + dt.timedelta(days=i), v) for i, v in enumerate(values)], "feed string, day date, records long")
    rows = insight.volume_anomalies(daily).orderBy("day").collect()
    assert [r.day for r in rows][0] == start + dt.timedelta(days=28)
    assert [r.anomaly for r in rows] == [False, True, True, False]
    assert rows[0].baseline_sd == 0.0 and rows[0].baseline_mean == 10.0


def test_value_shape(spark):
    df = spark.createDataFrame([("$12.50",), ("2024-3-5",), ("n/a",)], "v string")
    assert [r[0] for r in df.select(insight.value_shape(df.v)).collect()] == ["$9.9", "9-9-9", "a/a"]


def test_mapping_suggestion_prefers_value_shape(spark):
    values = spark.createDataFrame(
        [("orders", 1, "quantity", str(i % 5 + 1), 5) for i in range(50)]
        + [("orders", 1, "order_date", "2024-01-02", 3) for _ in range(50)]
        + [("orders", 2, "qty", str(i % 4 + 1), 5) for i in range(20)],
        "feed string, file_id long, column_name string, value string, pos int",
    )
    contract = spark.createDataFrame([("orders", 3, "order_date"), ("orders", 5, "quantity")], "feed string, col_no int, column_name string")
    row = insight.mapping_suggestions(values, contract).first()
    assert (row.header_name, row.suggested_column) == ("qty", "quantity") and row.confidence > 0.7
