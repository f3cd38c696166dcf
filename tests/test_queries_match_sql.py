"""Every query that has a SQL statement returns the same rows as DuckDB."""

import importlib
import pkgutil
from collections.abc import Callable

import pytest

import spendsieve.queries
from spendsieve.runtime import run_in_parallel
from tests.support import assert_matches_sql

QUERY_MODULES = [
    listed.name for listed in pkgutil.iter_modules(spendsieve.queries.__path__)
]


def stated_queries(module: str) -> dict[Callable, str]:
    members = vars(importlib.import_module(f"spendsieve.queries.{module}"))
    statements = {
        name.removesuffix("_SQL").lower(): text
        for name, text in members.items()
        if name.endswith("_SQL")
    }
    return {
        members[name]: statement
        for name, statement in statements.items()
        if name in members
    }


@pytest.mark.parametrize("module", list(filter(stated_queries, QUERY_MODULES)))
def test_queries_match_their_statements(spark, data_dir, module):
    statements = stated_queries(module)

    def failure_of(query: Callable) -> Exception | None:
        try:
            assert_matches_sql(query(spark, data_dir), statements[query], data_dir)
        except Exception as error:
            error.add_note(f"in the query {query.__name__}")
            return error
        return None

    # Small queries mostly wait on job scheduling, so a module's queries run side by side.
    failures = [
        error
        for error in run_in_parallel(spark, failure_of, statements)
        if error is not None
    ]
    if failures:
        raise ExceptionGroup(
            f"{len(failures)} of {len(statements)} queries differ from their SQL",
            failures,
        )
