"""Every query with reference SQL returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from tallybook import queries
from tests.support import duck, reference_sql, rows_of

SQL = reference_sql()
NAMES = sorted(n for n in SQL if hasattr(queries, n))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, con, name):
    df = getattr(queries, name)(spark, sf001)
    got = df.collect()
    rel = con.sql(SQL[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    expected = rel.fetchall()
    assert rows_of(got) == rows_of(expected)
