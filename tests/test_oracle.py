"""Every query with reference SQL returns exactly the SQL's bag of rows."""

import pytest

from conftest import data_dir
from oracle_compare import compare
from registry import job
from viewdelta.oracle import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001"])
def test_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    ok, msg = compare(job(name)(spark, d), SQL[name], d)
    assert ok, msg
