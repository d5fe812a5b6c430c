"""Every query with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import os

import pytest

import oracle
from ordergate.plans import reference_sql, reference_sql_names
from queries import query_function

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, small_dir, name):
    result = query_function(name)(spark, small_dir)
    problem = oracle.diff(result, reference_sql(name), small_dir)
    assert problem is None, problem


def test_every_sql_names_a_query():
    for name in NAMES:
        assert query_function(name) is not None
