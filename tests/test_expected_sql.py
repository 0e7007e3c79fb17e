"""Every job with expected-result SQL returns what that SQL returns, on two inputs.

The odd tables add nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from scorewright.plans import customer_jobs, profile_jobs, expected_sql, request_jobs, scoring_jobs
from scorewright.streaming import feed_stream, request_stream
from tests.oracle import assert_same, run_sql

MODULES = [customer_jobs, scoring_jobs, profile_jobs, request_jobs, feed_stream, request_stream]


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(expected_sql.BY_QUERY))
def test_matches_expected_sql(spark, mid_dir, name):
    expected = run_sql(expected_sql.BY_QUERY[name], mid_dir)
    assert_same(job(name)(spark, mid_dir), expected, rel=1e-7, abs_=1e-7)


@pytest.mark.parametrize("name", sorted(expected_sql.BY_QUERY))
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    expected = run_sql(expected_sql.BY_QUERY[name], odd_dir)
    assert_same(job(name)(spark, odd_dir), expected, rel=1e-7, abs_=1e-7)
