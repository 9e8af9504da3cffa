"""Tests for physical plan properties that query results on small tables would not reveal."""

import pytest

from tests.support import NO_BROADCAST, get_executed_plan, session_settings
from vitrine.operators.selections import held_points
from vitrine.plans import (
    charts,
    chat,
    launches,
    logs,
    pickups,
    plots,
    relay,
    search,
    uploads,
)
from vitrine.sources.tables import read_table

JVM_ONLY_REPORTS = [
    charts.auto_histogram,
    charts.density_histogram_sweep,
    chat.chat_history,
    launches.glob_lookup,
    logs.log_error_hotspots,
    pickups.pickup_map_grid,
    plots.cross_filter,
    plots.density_histogram,
    plots.distinct_values,
    relay.log_until_fatal,
    relay.relay_failure_report,
    uploads.csv_schema_inference,
]


@pytest.mark.parametrize(
    "report",
    [launches.url_domains, pickups.hour_filter, plots.box_select, plots.lasso_select],
)
def test_row_level_operations_do_not_shuffle(spark, small_data_dir, report):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        report(spark, small_data_dir)
    )


def test_points_are_shuffled_once_for_all_selection_kinds(spark, small_data_dir):
    with session_settings(spark, NO_BROADCAST):
        selected_df = held_points(
            *(
                read_table(spark, small_data_dir, name)
                for name in ("selections", "points")
            )
        )
        plan = get_executed_plan(selected_df)
    assert plan.count("SortMergeJoin") == plan.count("FileScan parquet [point_id") == 1


@pytest.mark.parametrize("report", [pickups.head_rows, pickups.approx_distinct_values])
def test_scan_partitions_are_not_coalesced(spark, small_data_dir, report):
    assert "Coalesce" not in get_executed_plan(report(spark, small_data_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data_dir):
    assert "EqualNullSafe(o_orderpriority,1-URGENT)" in get_executed_plan(
        charts.series_for_key(spark, small_data_dir)
    )
    assert "ReadSchema: struct<ts:timestamp_ntz>" in get_executed_plan(
        charts.hourly_histogram(spark, small_data_dir)
    )


def test_filtering_does_not_duplicate_timestamp_parsing(spark, small_data_dir):
    assert (
        get_executed_plan(pickups.hour_filter(spark, small_data_dir)).count(
            "regexp_replace"
        )
        == 1
    )


def test_sample_limit_is_applied_before_shuffle(spark, small_data_dir):
    assert "row_number(), 200, Partial" in get_executed_plan(
        plots.scatter_sample(spark, small_data_dir)
    )


def test_only_top_k_hot_keys_are_broadcast_above_threshold(spark, small_data_dir):
    with session_settings(spark, NO_BROADCAST):
        plan_lines = get_executed_plan(
            relay.log_sanitize(spark, small_data_dir)
        ).splitlines()
    broadcast_inputs = [
        child
        for parent, child in zip(plan_lines, plan_lines[1:])
        if "BroadcastExchange" in parent
    ]
    assert broadcast_inputs and all(
        "TakeOrderedAndProject(limit=" in line for line in broadcast_inputs
    )
