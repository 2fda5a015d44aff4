"""Each job with expected-result SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from allplay import jobs
from allplay.oracles import oracle_queries
from tests.support import assert_same, duck, scale_dir

ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def con():
    return duck(scale_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_expected_sql(spark, con, name):
    base = scale_dir("sf0.01")
    df = getattr(jobs, name)(spark, base)
    assert_same(df, con, ORACLES[name])
