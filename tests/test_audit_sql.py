"""Audit jobs match their expected-result SQL on the landed sample tables, clean and odd."""

import pytest

from feedline.plans import audit
from feedline.plans.audit_sql import QUERIES
from tests.compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    assert_same_rows(getattr(audit, name)(spark, tables), duckdb_over(tables), QUERIES[name])
