"""Every query against its DuckDB statement on the sample tables."""

from __future__ import annotations

import pytest

from hirelens.plans import incremental, published, queries, reference_sql
from hirelens.streaming import history, streams
from oracle import compare, duck_connection

BATCH = [n for n in reference_sql.names() if hasattr(queries, n)]
RUN_LEVEL = [n for n in reference_sql.names()
             if not hasattr(queries, n) and any(hasattr(m, n) for m in (published, incremental, streams, history))]


def _query(name):
    for module in (queries, published, incremental, streams, history):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(data_dir):
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = duck_connection(folder)
        return cache[folder]
    return get


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_sql(spark, data_dir, duck, name, scale):
    folder = data_dir / scale
    if not folder.exists():
        folder = data_dir.parent / scale
    if not folder.exists():
        pytest.skip(f"no {scale} tables")
    ok, message = compare(_query(name)(spark, str(folder)), duck(str(folder)),
                          reference_sql.sql_for(name))
    assert ok, message


def test_every_statement_has_a_query():
    for name in reference_sql.names():
        _query(name)
