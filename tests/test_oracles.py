"""Every query with reference SQL matches DuckDB on the sf0.01 study and on the odd tables."""

import os

import pytest

from foldwise.plans import queries as Q
from foldwise.plans.oracles import ORACLES

from .compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(Q, name)(spark, data_dir), data_dir, ORACLES[name])
