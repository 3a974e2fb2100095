"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

import os

import pytest

from roomcast.plans import reports, reports_sql, requests, requests_sql, scoring, scoring_sql
from tests.sql_check import assert_same

CASES = [
    (reports.ingested_activations, reports_sql.INGEST_ACTIVATIONS_SQL),
    (reports.activation_value_counts, reports_sql.VALUE_COUNTS_SQL),
    (reports.activation_profile, reports_sql.PROFILE_ACTIVATIONS_SQL),
    (reports.invalid_rows_by_reason, reports_sql.INVALID_ACTIVATION_REPORT_SQL),
    (reports.deduplicated_activations, reports_sql.DEDUPE_ACTIVATIONS_SQL),
    (reports.arrival_delays, reports_sql.ARRIVAL_DELAY_PROFILE_SQL),
    (reports.calendar_of_events, reports_sql.EVENT_CALENDAR_SQL),
    (reports.grid_bounds_by_rule, reports_sql.TIME_BOUNDS_SQL),
    (reports.rollup_of_hours, reports_sql.HOURLY_ROLLUP_SQL),
    (reports.dense_hourly_panel, reports_sql.HOURLY_PANEL_SQL),
    (reports.panel_head, reports_sql.PREVIEW_PANEL_HEAD_SQL),
    (reports.history_feature_table, reports_sql.FEATURE_TABLE_SQL),
    (reports.feature_warmup_profile, reports_sql.FEATURE_NULL_PROFILE_SQL),
    (reports.device_daily_rates, reports_sql.DAILY_DEVICE_RATES_SQL),
    (reports.fleet_daily_rates, reports_sql.DAILY_FLEET_RATES_SQL),
    (reports.hour_of_week_heatmap, reports_sql.HEATMAP_BY_WEEK_SQL),
    (reports.building_day_occupancy, reports_sql.BUILDING_DAILY_OCCUPANCY_SQL),
    (reports.room_hour_occupancy, reports_sql.ROOM_HOURLY_OCCUPANCY_SQL),
    (reports.fleet_hour_occupancy, reports_sql.FLEET_HOURLY_OCCUPANCY_SQL),
    (reports.hour_of_day_occupancy, reports_sql.OCCUPANCY_BY_HOUR_OF_DAY_SQL),
    (reports.weekday_hour_occupancy, reports_sql.OCCUPANCY_BY_WEEKDAY_HOUR_SQL),
    (reports.busiest_hours_of_week, reports_sql.PEAK_HOURS_OF_WEEK_SQL),
    (reports.occupied_and_idle_runs, reports_sql.OCCUPANCY_RUNS_SQL),
    (reports.daily_activity_span, reports_sql.DEVICE_DAILY_SPAN_SQL),
    (reports.devices_overview, reports_sql.DEVICE_SUMMARY_SQL),
    (reports.train_and_predict_panel, reports_sql.TAGGED_PANEL_SQL),
    (reports.next_day_occupancy_outlook, reports_sql.WEEKLY_OCCUPANCY_OUTLOOK_SQL),
    (requests.request_horizon_starts, requests_sql.HORIZON_START_SQL),
    (requests.request_horizon_grid, requests_sql.HORIZON_GRID_SQL),
    (requests.repeated_requests, requests_sql.REQUEST_RETRIES_SQL),
    (scoring.submission_checks, scoring_sql.VALIDATE_SUBMISSIONS_SQL),
    (scoring.submission_scores, scoring_sql.SCORE_FORECAST_SQL),
    (scoring.accuracy_by_lead_hour, scoring_sql.FORECAST_ACCURACY_BY_LEAD_HOUR_SQL),
    (scoring.leaderboard, scoring_sql.SUBMISSION_LEADERBOARD_SQL),
    (scoring.room_type_accuracy, scoring_sql.ACCURACY_BY_ROOM_TYPE_SQL),
    (scoring.submitted_forecast_documents, scoring_sql.FORECAST_JSON_SQL),
    (scoring.run_roc_curves, scoring_sql.ROC_CURVE_SQL),
    (scoring.run_auc, scoring_sql.ROC_AUC_SQL),
    (scoring.run_device_auc, scoring_sql.ROC_AUC_BY_DEVICE_SQL),
    (scoring.run_threshold_metrics, scoring_sql.THRESHOLD_METRICS_SQL),
    (scoring.submission_quarantine, scoring_sql.SUBMISSION_QUARANTINE_SQL),
    (reports.room_day_occupancy, reports_sql.ROOM_DAILY_OCCUPANCY_SQL),
    (reports.silent_device_days, reports_sql.DEVICE_SILENT_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    base = os.path.join(data_root, "sf0.001")
    assert_same(job(spark, base), base, sql)
