"""Physical plans: pushdown, pruning, and where shuffles may and may not occur."""

from oracle import data_dir
from landfall.plans import json_loads, object_loads, table_loads
from landfall.sources import objects


def _plan(df) -> str:
    """The final physical plan, after adaptive execution has run the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_flattening_needs_no_shuffle_and_no_python(spark):
    docs = json_loads.documents(spark, data_dir())
    for df in (json_loads.flatten_simple(docs), json_loads.flatten_nested(docs), json_loads.flatten_deeper(docs)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("parseJson") == 1, "each body is parsed once"


def test_high_water_mark_reaches_the_scan(spark):
    plan = _plan(table_loads.high_water_filter(spark, data_dir()))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "GreaterThan(updated_at," in scan


def test_bucket_state_reads_no_bodies(spark):
    events = object_loads.bucket_events(spark, data_dir())
    plan = _plan(objects.bucket_state(events, object_loads.LISTING_TIME, object_loads.PREFIX))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "body" not in scan and "StartsWith(object_key,organization/sales/)" in scan


def test_bucket_changes_need_a_single_shuffle(spark):
    events = object_loads.bucket_events(spark, data_dir())
    plan = _plan(objects.bucket_changes(events, object_loads.T1, object_loads.T2, object_loads.PREFIX))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan
