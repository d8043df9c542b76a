"""Every query that has reference SQL returns what the SQL returns, on the
regular tables and on the small tables with nulls, repeats and odd keys."""

from __future__ import annotations

from importlib import resources

import pytest

from casaflow.plans import analytics, crawl, ingest, reporting, snapshots, streams
from tests.oracle import assert_matches_oracle

MODULES = (reporting, snapshots, ingest, crawl, analytics, streams)


def _named_queries():
    sql_dir = resources.files("casaflow.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in sql_dir.iterdir() if p.name.endswith(".sql"))
    out = []
    for name in names:
        for mod in MODULES:
            if hasattr(mod, name):
                out.append((name, getattr(mod, name)))
                break
    return out


QUERIES = _named_queries()


def test_every_sql_file_has_a_query():
    sql_dir = resources.files("casaflow.plans").joinpath("sql")
    n_files = len([p for p in sql_dir.iterdir() if p.name.endswith(".sql")])
    assert n_files == len(QUERIES)


@pytest.mark.parametrize("name,query", QUERIES, ids=[n for n, _ in QUERIES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, query, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    assert_matches_oracle(query(spark, data_dir), name, data_dir)
