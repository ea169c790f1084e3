"""Every query with a SQL statement of its result matches DuckDB on the workload tables."""

from __future__ import annotations

import pytest

from martflow.oracle import load_oracle_sql
from martflow.plans import jobs

from compare import assert_same_rows, duck_rows, is_ordered

SQL = load_oracle_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, base)
    cols, expected = duck_rows(SQL[name], base)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, is_ordered(SQL[name]))
