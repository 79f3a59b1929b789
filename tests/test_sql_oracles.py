"""Every job that has reference SQL returns what DuckDB computes over the same tables."""

import pytest

from oracle import data_dir
from oracle import assert_matches_sql
from landfall.plans import customer_sales, export_reports, exports, feed_loads, json_loads, object_loads, order_loads, sheet_loads, table_loads
from landfall.streaming import object_events, order_changes, school_json

CASES = [
    (table_loads, "table_initial_load"),
    (table_loads, "high_water_mark"),
    (table_loads, "high_water_filter"),
    (table_loads, "table_incremental_load"),
    (table_loads, "table_incremental_load_keyed"),
    (table_loads, "incremental_load_entry"),
    (table_loads, "incremental_gap_report"),
    (table_loads, "daily_incremental_replay"),
    (table_loads, "table_dated_full_load"),
    (exports, "config_driven_export"),
    (exports, "metadata_driven_export"),
    (exports, "export_config_validation"),
    (exports, "sqlite_table_scan"),
    (exports, "jdbc_table_scan"),
    (exports, "customer_contact_projection"),
    (exports, "catalog_table_columns"),
    (exports, "catalog_filter"),
    (exports, "dated_csv_export"),
    (exports, "csv_export"),
    (json_loads, "json_simple_to_csv"),
    (json_loads, "json_multilevel_to_csv"),
    (json_loads, "json_nested_meta_to_csv"),
    (json_loads, "json_nested_cross_join_to_csv"),
    (json_loads, "json_deeper_to_csv"),
    (json_loads, "json_header_flatten"),
    (json_loads, "json_document_validation"),
    (json_loads, "json_schema_drift_report"),
    (feed_loads, "feed_latest_version"),
    (feed_loads, "last_n_versions"),
    (feed_loads, "feed_fetch_latest"),
    (feed_loads, "feed_fetch_versions"),
    (object_loads, "object_listing"),
    (object_loads, "object_read"),
    (object_loads, "snapshot_full_load"),
    (object_loads, "dated_full_load"),
    (object_loads, "object_change_report"),
    (sheet_loads, "sheet_to_csv_typed"),
    (sheet_loads, "sheet_conversion_rejects"),
    (sheet_loads, "liquidator_register"),
    (json_loads, "school_subject_report"),
    (order_loads, "order_merge_load"),
    (order_loads, "store_daily_sales"),
    (export_reports, "export_run_report"),
    (customer_sales, "customer_sales_report"),
    (order_changes, "order_changes_stream_append"),
    (school_json, "school_json_stream_flatten"),
    (object_events, "object_events_stream_landing"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, module, name, scale):
    import os

    source = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(module, name)(spark, source)
    assert_matches_sql(df, getattr(module, name.upper() + "_SQL"), source)
