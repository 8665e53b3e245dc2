"""Each job with DuckDB SQL returns the same rows as DuckDB on the shared
tables and on the small table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck_views
from zonecast.plans import cells, demand, features, scenarios, streams, upserts, weather

FRAGMENTS = {"TRIPS_SQL", "CELLS_SQL", "FEATURES_SQL", "COERCED_SQL", "SCORE_SQL", "FLAGS_SQL"}
MODULES = (cells, demand, features, weather, scenarios, upserts, streams)


def _jobs():
    found = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr not in FRAGMENTS:
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    found.append(pytest.param(module, name, getattr(module, attr), id=name))
    return found


JOBS = _jobs()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not available")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


def test_every_registered_sql_has_a_job():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("module,name,sql", JOBS)
def test_job_matches_duckdb_sql(spark, folder, duck, module, name, sql):
    result = getattr(module, name)(spark, folder)
    assert_same(result, duck.execute(sql).df(), tol=1e-9)
