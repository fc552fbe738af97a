"""Copy-verification jobs match their expected-result SQL, on clean and odd listings."""

import pytest

from feedline.plans import storage
from feedline.plans.storage_sql import QUERIES
from tests.compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    assert_same_rows(getattr(storage, name)(spark, tables), duckdb_over(tables), QUERIES[name])


def test_verify_copy_sorted(spark, tables_dir):
    rows = storage.verify_copy(spark, tables_dir).collect()
    keys = [(r.folder, r.name) for r in rows]
    assert keys == sorted(keys)


def test_size_quantiles_within_rank_error(spark, tables_dir):
    con = duckdb_over(tables_dir)
    got = {r.extension: r for r in storage.approx_file_size_quantiles(spark, tables_dir).collect()}
    exact = con.sql("""
        SELECT lower(CASE WHEN regexp_matches(name, '^.+\\.[^.]*$') THEN regexp_extract(name, '\\.([^.]*)$', 1) ELSE '' END) AS ext,
               list_sort(list(size_bytes)) AS sizes, count(*) AS n, sum(size_bytes) AS total, max(size_bytes) AS mx
        FROM source_objects GROUP BY 1""").fetchall()
    assert set(got) == {e[0] for e in exact}
    for ext, sizes, n, total, mx in exact:
        row = got[ext]
        assert (row.files, row.total_bytes, row.max_bytes) == (n, total, mx)
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i + 1 for i, s in enumerate(sizes) if s == value]
            assert ranks, (ext, q, value)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (ext, q)
