"""Every query with a DuckDB statement of its result returns the same rows as DuckDB."""

import pytest

from hexagone import jobs
from hexagone.plans.oracle import oracle_sql
from tests.compare import assert_same

ORACLES = oracle_sql()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb_small(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, ORACLES[name])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, ORACLES[name])
