"""Find the library function behind a query name."""

from __future__ import annotations

from ordergate.plans.registry import QUERIES


def query_function(name: str):
    return QUERIES[name]
