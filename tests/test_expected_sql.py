"""Each job with expected-result SQL returns exactly the rows DuckDB computes from the raw tables."""

from __future__ import annotations

import pytest

from churnwise.plans import jobs
from churnwise.plans.sql import oracle_queries
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = sorted(oracle_queries())


@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, duck, sf001, name):
    actual = getattr(jobs, name)(spark, sf001)
    expected_sql = oracle_queries()[name]
    expected = duck.execute(expected_sql)
    assert [d[0] for d in expected.description] == actual.columns
    assert_same_rows(spark_rows(actual), duck_rows(duck, expected_sql))
