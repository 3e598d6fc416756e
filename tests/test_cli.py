"""The command-line runner finds every job."""

from viewdelta.__main__ import jobs
from viewdelta.oracle import oracle_queries


def test_every_job_with_sql_is_runnable_by_name():
    names = jobs()
    assert set(oracle_queries()) <= set(names)
    assert {"refresh_contract_view", "streaming_refresh", "row_components", "approx_closure_share"} <= set(names)
