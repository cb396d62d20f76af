"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from pulseboard.plans import dashboard, dashboard_sql, telemetry, telemetry_sql, weblogs, weblogs_sql
from tests.compare import assert_same, duck

CASES = [
    (telemetry.parse_readings, telemetry_sql.PARSE_READINGS, ()),
    (telemetry.message_rejects, telemetry_sql.MESSAGE_REJECTS, ()),
    (telemetry.parse_envelopes, telemetry_sql.PARSE_ENVELOPES, ()),
    (telemetry.filter_notification_type, telemetry_sql.FILTER_NOTIFICATION_TYPE, ()),
    (telemetry.reading_time_of_day, telemetry_sql.READING_TIME_OF_DAY, ()),
    (telemetry.state_totals, telemetry_sql.STATE_TOTALS, ()),
    (telemetry.sliding_state_totals, telemetry_sql.SLIDING_STATE_TOTALS, ()),
    (telemetry.sliding_readings_replay, telemetry_sql.SLIDING_READINGS_REPLAY, ()),
    (telemetry.state_names, telemetry_sql.STATE_NAMES, ()),
    (telemetry.unknown_region_codes, telemetry_sql.UNKNOWN_REGION_CODES, ()),
    (telemetry.ingest_audit, telemetry_sql.INGEST_AUDIT, ()),
    (telemetry.duplicate_deliveries, telemetry_sql.DUPLICATE_DELIVERIES, ()),
    (telemetry.encode_messages, telemetry_sql.ENCODE_MESSAGES, ("value",)),
    (telemetry.state_monitor_batch, telemetry_sql.STATE_MONITOR, ("value",)),
    (telemetry.readings_feed_batch, telemetry_sql.READINGS_FEED, ("value",)),
    (telemetry.event_time_state_totals, telemetry_sql.EVENT_TIME_STATE_TOTALS, ()),
    (telemetry.state_window_metrics, telemetry_sql.STATE_WINDOW_METRICS, ()),
    (telemetry.window_heat_map, telemetry_sql.WINDOW_HEAT_MAP, ()),
    (telemetry.monitor_board, telemetry_sql.MONITOR_BOARD, ()),
    (telemetry.monitor_detail, telemetry_sql.MONITOR_DETAIL, ()),
    (telemetry.reject_summary, telemetry_sql.REJECT_SUMMARY, ()),
    (telemetry.device_clock_skew, telemetry_sql.DEVICE_CLOCK_SKEW, ()),
    (dashboard.state_detail_partial_feed, dashboard_sql.STATE_DETAIL_PARTIAL_FEED, ()),
    (dashboard.aggregate_source, dashboard_sql.AGGREGATE_SOURCE, ()),
    (dashboard.aggregate_rejects, dashboard_sql.AGGREGATE_REJECTS, ()),
    (dashboard.state_averages, dashboard_sql.STATE_AVERAGES, ()),
    (dashboard.latest_per_state, dashboard_sql.LATEST_PER_STATE, ()),
    (dashboard.filter_state, dashboard_sql.FILTER_STATE, ()),
    (dashboard.decimate_feed, dashboard_sql.DECIMATE_FEED, ()),
    (dashboard.feed_fanout, dashboard_sql.FEED_FANOUT, ()),
    (dashboard.decimate_feed_per_state, dashboard_sql.DECIMATE_FEED_PER_STATE, ()),
    (dashboard.valid_metrics, dashboard_sql.VALID_METRICS, ()),
    (dashboard.temperature_fahrenheit, dashboard_sql.TEMPERATURE_FAHRENHEIT, ()),
    (dashboard.dew_point, dashboard_sql.DEW_POINT, ()),
    (dashboard.rounded_averages, dashboard_sql.ROUNDED_AVERAGES, ()),
    (dashboard.heat_scale, dashboard_sql.HEAT_SCALE, ()),
    (dashboard.metric_labels, dashboard_sql.METRIC_LABELS, ()),
    (dashboard.state_board, dashboard_sql.STATE_BOARD, ()),
    (dashboard.sample_and_hold, dashboard_sql.SAMPLE_AND_HOLD, ()),
    (dashboard.state_detail, dashboard_sql.STATE_DETAIL, ()),
    (dashboard.paced_series, dashboard_sql.PACED_SERIES, ()),
    (weblogs.parse_visits, weblogs_sql.PARSE_VISITS, ()),
    (weblogs.rejected_visits, weblogs_sql.REJECTED_VISITS, ()),
    (weblogs.page_popularity, weblogs_sql.PAGE_POPULARITY, ()),
    (weblogs.page_count, weblogs_sql.PAGE_COUNT, ()),
    (weblogs.top_pages_by_revenue, weblogs_sql.TOP_PAGES_BY_REVENUE, ()),
    (weblogs.top_pages_by_visits, weblogs_sql.TOP_PAGES_BY_VISITS, ()),
    (weblogs.top_pages_report, weblogs_sql.TOP_PAGES_REPORT, ()),
    (weblogs.top_pages, weblogs_sql.TOP_PAGES, ()),
    (weblogs.page_ranking, weblogs_sql.PAGE_RANKING, ()),
    (weblogs.input_manifest, weblogs_sql.INPUT_MANIFEST, ()),
    (weblogs.visit_log_scan, weblogs_sql.VISIT_LOG_SCAN, ()),
    (weblogs.union_visit_logs, weblogs_sql.UNION_VISIT_LOGS, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, json_cols):
    base = request.getfixturevalue(which)
    n = assert_same(job(spark, base), duck(base), sql, json_cols)
    assert n >= 0
