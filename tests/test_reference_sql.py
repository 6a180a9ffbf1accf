"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from ledgerloom import jobs
from ledgerloom.plans.oracle import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views

QUERIES = sorted(oracle_queries())


DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, dataset, name):
    folder, duck = dataset
    job = getattr(jobs, f"run_{name}")
    result = job(spark, folder)
    expected = duck.sql(oracle_queries()[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in expected.columns]
    assert_same_rows(result.collect(), expected.fetchall(), name)
