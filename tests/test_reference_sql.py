"""Every query with a reference SQL statement returns the same rows as DuckDB running it."""

import pytest

from fleetlens import jobs
from fleetlens.oracle import oracle_queries
from tests.helpers import assert_same, data_root, duck_views

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, str(folder))
    assert_same(df, duck, oracle_queries()[name])
