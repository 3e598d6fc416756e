"""Plan shape: filters reach the scans, no cartesian products, no Python in the hot path."""

from conftest import data_dir
from viewdelta.plans import audit, joins, refresh
from viewdelta.plans.procurement import Procurement


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_is_pushed_into_the_log_scans(spark):
    p = plan(Procurement(spark, data_dir("sf0.001")).seeds())
    assert "PushedFilters: [IsNotNull(UpdateTimestamp), GreaterThanOrEqual(UpdateTimestamp" in p


def test_no_cartesian_products_or_python_udfs(spark):
    d = data_dir("sf0.001")
    for df in (refresh.full_view(Procurement(spark, d)), joins.chained_join(spark, d), audit.link_fanout(spark, d),
               refresh.impacted_rows(spark, d), audit.key_profile(spark, d)):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_key_projection_reads_only_two_columns(spark):
    p = plan(joins.key_projection(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<header_project_projectdocument__id:string,header_project_projectdocument__supplier_id:string>" in p


def test_closure_plan_does_not_grow_with_rounds(spark):
    out = refresh.impact_distance(spark, data_dir("sf0.001"))
    assert out.agg({"hops": "max"}).first()[0] >= 2
    p = plan(out)
    assert p.count("Scan") <= 2
