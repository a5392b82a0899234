"""Each query with reference SQL matches DuckDB on the sf0.01 tables and on the odd-rows tables."""

import os

import pytest

from podium.plans import jobs
from podium.plans.reference_sql import reference_queries
from tests.compare import assert_same

QUERIES = reference_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, QUERIES[name], data_dir, f"{name}@{folder}")
