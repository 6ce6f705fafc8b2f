"""Physical plan shape: pruning, pushdown and join strategies."""

from __future__ import annotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_scan(spark, root):
    from trailmark.plans import reports, warehouse
    plan = _plan(warehouse.wash_app_log(spark, root, "2026-03-05"))
    assert "EqualTo(dt,2026-03-05)" in plan.split("PushedFilters")[1]
    top = _plan(reports.top_pages_daily(spark, root))
    scan = [line for line in top.splitlines() if "FileScan parquet" in line][0]
    columns = scan.split("FileScan parquet [")[1].split("]")[0]
    # Only the columns washing tests and the report reads reach the scan.
    assert "properties" in columns and "latitude" not in columns and "account" not in columns


def test_location_lookups_are_broadcast_hash_joins(spark, root):
    from trailmark.plans import warehouse
    df = warehouse.enrich_location(spark, root)
    df.count()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in final and "CartesianProduct" not in final
    assert final.count("BroadcastHashJoin") >= 2


def test_no_python_udf_in_the_chain(spark, root):
    from trailmark.plans import warehouse
    plan = _plan(warehouse.resolve_identity(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
