"""Compare every report that is expressible in SQL with its reference query on the shared tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import NO_BROADCAST, assert_matches_sql, session_settings
from vitrine.plans import (
    charts,
    charts_sql,
    chat,
    chat_sql,
    feedback,
    feedback_sql,
    launches,
    launches_sql,
    logs,
    logs_sql,
    pickups,
    pickups_sql,
    plots,
    plots_sql,
    relay,
    relay_sql,
    search,
    search_sql,
    uploads,
    uploads_sql,
)

REPORTS = [
    (charts.hourly_histogram, charts_sql.EVENTS_BY_HOUR),
    (charts.auto_histogram, charts_sql.MEASURE_HISTOGRAMS),
    (charts.density_histogram_sweep, charts_sql.DENSITY_SWEEP),
    (charts.series_for_key, charts_sql.URGENT_ORDER_SERIES),
    (pickups.head_rows, pickups_sql.FIRST_PICKUPS),
    (pickups.parse_timestamps, pickups_sql.PICKUP_TIMES),
    (pickups.hour_filter, pickups_sql.EVENING_PICKUPS),
    (pickups.pickup_map_grid, pickups_sql.MAP_CELLS),
    (plots.box_select, plots_sql.POINTS_IN_BOXES),
    (plots.point_store_select, plots_sql.CURRENTLY_SELECTED),
    (plots.lasso_select, plots_sql.POINTS_IN_LASSOS),
    (plots.selection_split, plots_sql.SELECTION_FLAGS),
    (plots.selection_count, plots_sql.SELECTION_COVERAGE),
    (plots.cross_filter, plots_sql.CROSS_FILTERED),
    (plots.selection_download, plots_sql.EXPORTED_SELECTIONS),
    (plots.csv_export, plots_sql.EXPORTED_FILTERED_POINTS),
    (plots.linked_histograms, plots_sql.SPLIT_HISTOGRAMS),
    (plots.density_histogram, plots_sql.PLOT_DENSITIES),
    (plots.distinct_values, plots_sql.PLOT_COLORS),
    (plots.scatter_frame, plots_sql.PLOTTED_POINTS),
    (uploads.csv_scan, uploads_sql.CELLS),
    (uploads.csv_schema_inference, uploads_sql.COLUMN_TYPES),
    (uploads.lowercase_columns, uploads_sql.RENAMED_COLUMNS),
    (uploads.union_populations, uploads_sql.ALL_COUNTRIES),
    (uploads.country_series_dashboard, uploads_sql.CANADA_SERIES),
    (uploads.upload_scatter_dashboard, uploads_sql.PLOTTED_RECORDS),
    (uploads.upload_selection_download, uploads_sql.SELECTED_RECORDS),
    (feedback.trips_feedback_app, feedback_sql.STORED_FEEDBACK),
    (feedback.feedback_append, feedback_sql.STORED_FEEDBACK),
    (feedback.table_ensure, feedback_sql.STORED_FEEDBACK),
    (feedback.table_scan, feedback_sql.ALL_PICKUPS),
    (feedback.table_snapshot, feedback_sql.ORDERS_SNAPSHOT),
    (feedback.format_timestamps, feedback_sql.SUBMISSION_TIMES),
    (feedback.combine_text, feedback_sql.COMBINED_TEXTS),
    (launches.validate_names, launches_sql.VALIDATED_NAMES),
    (launches.address_conflicts, launches_sql.ADDRESS_CONFLICTS),
    (launches.normalize_urls, launches_sql.NORMALIZED_URLS),
    (launches.url_domains, launches_sql.WORKSPACE_DOMAINS),
    (launches.slugify_users, launches_sql.USER_SLUGS),
    (relay.log_sanitize, relay_sql.CLEAN_LINES),
    (relay.log_classify, relay_sql.LINE_FLAGS),
    (relay.log_until_fatal, relay_sql.LINES_UNTIL_FATAL),
    (relay.relay_run_outcomes, relay_sql.RUN_OUTCOMES),
    (relay.relay_log_rotation, relay_sql.ROTATED_RECORDS),
    (relay.relay_failure_report, relay_sql.DAILY_OUTCOMES),
    (logs.log_scan, logs_sql.STRIPPED_LINES),
    (logs.log_parse, logs_sql.RECORDS),
    (logs.log_level_filter, logs_sql.RECORDS_ABOVE_THRESHOLD),
    (logs.log_retention, logs_sql.LIVE_RECORDS),
    (logs.log_error_hotspots, logs_sql.ERROR_HOTSPOTS),
    (logs.app_log_archive, logs_sql.ARCHIVE_SUMMARY),
    (logs.custom_log_archive, logs_sql.PIPE_FORMAT_RECORDS),
    (chat.chat_history, chat_sql.HISTORIES),
    (chat.chat_session_summary, chat_sql.SESSION_SIZES),
    (chat.render_prompts, chat_sql.INSTRUCTION_PROMPTS),
    (chat.build_messages, chat_sql.REQUEST_MESSAGES),
    (search.bm25_index, search_sql.POSTINGS),
    (search.bm25_topk, search_sql.LEXICAL_HITS),
    (search.dense_topk, search_sql.NEAREST_PASSAGES),
    (search.mmr_rerank, search_sql.DIVERSE_HITS),
    (search.merge_ranked, search_sql.MERGED_HITS),
    (search.redundancy_filter, search_sql.DISTINCT_HITS),
    (search.retriever_contribution, search_sql.CONTRIBUTIONS),
    (search.context_reorder, search_sql.REORDERED_HITS),
    (search.context_concat, search_sql.LEXICAL_CONTEXTS),
    (search.rag_prompts, search_sql.PROMPTS),
]
# Together, these reports cover every join that switches strategy above the broadcast threshold.
REPORTS_WITH_JOINS = {
    plots.selection_split,
    plots.selection_count,
    plots.cross_filter,
    plots.selection_download,
    plots.linked_histograms,
    plots.density_histogram,
    plots.scatter_frame,
    relay.relay_run_outcomes,
    relay.relay_log_rotation,
    relay.relay_failure_report,
    logs.app_log_archive,
    search.bm25_index,
    search.rag_prompts,
}
CASES = [
    *(pytest.param((report, sql, {}), id=report.__name__) for report, sql in REPORTS),
    *(
        pytest.param(
            (report, sql, NO_BROADCAST), id=f"{report.__name__} without broadcasts"
        )
        for report, sql in REPORTS
        if report in REPORTS_WITH_JOINS
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Yield futures for the selected cases by test ID, run concurrently since each small job leaves most cores idle."""

    def run_comparison(report, sql, settings):
        session = spark.newSession()
        with session_settings(session, settings):
            assert_matches_sql(report(session, data_dir), sql, data_dir)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(run_comparison, *item.callspec.params["case"])
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
def test_report_matches_sql(request, comparisons, case):
    comparisons[request.node.nodeid].result()
