"""Every query with reference SQL returns what that SQL returns on DuckDB."""

from __future__ import annotations

import pytest

from dinerlake import jobs
from dinerlake.plans.oracle import statements

from support import assert_same_rows, duck

SQL = statements()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, medium_dir, name):
    result = getattr(jobs, name)(spark, medium_dir)
    expected = duck(medium_dir).execute(SQL[name])
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())
