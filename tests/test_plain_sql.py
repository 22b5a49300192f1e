"""Test that every query with a reference SQL file returns exactly the same result as that SQL."""

from pathlib import Path

import pytest

import slotcast
from slotcast.catalog import discover_queries
from slotcast.plain_sql import load_sql
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {path.stem for path in Path(slotcast.__path__[0]).rglob("*.sql")}
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_source, name):
    assert_matches_sql(QUERIES[name](spark, any_source), any_source, load_sql(name))
