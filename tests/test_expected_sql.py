"""Every job with expected-result SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from compare import compare
from jobs import JOBS
from moodscope.plans.expected_sql import expected_sql

SQL = expected_sql()


def test_every_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_sf001(spark, sf001, name):
    ok, msg = compare(JOBS[name](spark, sf001), SQL[name], sf001)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_odd(spark, odd, name):
    ok, msg = compare(JOBS[name](spark, odd), SQL[name], odd)
    assert ok, msg
