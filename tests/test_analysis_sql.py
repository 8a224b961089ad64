"""Breakdown and quality jobs give the same rows as their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from ridelake.plans import analysis_jobs as aj
from tests.conftest import duckdb_rows, rows_as_bag

TRIP_TABLES = ["trip_log", "trip_exports", "landing_files", "landing_lines", "run_requests"]

CASES = {
    "daily_report_by_origin": (aj.daily_report_by_origin_job, aj.DAILY_REPORT_BY_ORIGIN_SQL),
    "route_counts": (aj.route_counts_job, aj.ROUTE_COUNTS_SQL),
    "top_routes_per_day": (aj.top_routes_per_day_job, aj.TOP_ROUTES_PER_DAY_SQL),
    "category_purpose_matrix": (aj.category_purpose_matrix_job, aj.CATEGORY_PURPOSE_MATRIX_SQL),
    "hourly_trip_counts": (aj.hourly_trip_counts_job, aj.HOURLY_TRIP_COUNTS_SQL),
    "monthly_report": (aj.monthly_report_job, aj.MONTHLY_REPORT_SQL),
    "moving_average_trips": (aj.moving_average_trips_job, aj.MOVING_AVERAGE_TRIPS_SQL),
    "end_day_check": (aj.end_day_check_job, aj.END_DAY_CHECK_SQL),
    "year_window_audit": (aj.year_window_audit_job, aj.YEAR_WINDOW_AUDIT_SQL),
    "report_code_vs_readme": (aj.report_code_vs_readme_job, aj.REPORT_CODE_VS_README_SQL),
    "report_change_log": (aj.report_change_log_job, aj.REPORT_CHANGE_LOG_SQL),
    "late_arrivals": (aj.late_arrivals_job, aj.LATE_ARRIVALS_SQL),
    "rejected_trips_quarantine": (aj.rejected_trips_quarantine_job, aj.REJECTED_TRIPS_QUARANTINE_SQL),
    "column_quality_profile": (aj.column_quality_profile_job, aj.COLUMN_QUALITY_PROFILE_SQL),
    "file_quality_profile": (aj.file_quality_profile_job, aj.FILE_QUALITY_PROFILE_SQL),
    "duplicate_trip_rows": (aj.duplicate_trip_rows_job, aj.DUPLICATE_TRIP_ROWS_SQL),
    "weekly_report": (aj.weekly_report_job, aj.WEEKLY_REPORT_SQL),
    "origin_share_by_day": (aj.origin_share_by_day_job, aj.ORIGIN_SHARE_BY_DAY_SQL),
    "deduplicated_daily_report": (aj.deduplicated_daily_report_job, aj.DEDUPLICATED_DAILY_REPORT_SQL),
    "peak_trips_under_way": (aj.peak_trips_under_way_job, aj.PEAK_TRIPS_UNDER_WAY_SQL),
    "route_distance_outliers": (aj.route_distance_outliers_job, aj.ROUTE_DISTANCE_OUTLIERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    job, sql = CASES[name]
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(sql, data_dir, TRIP_TABLES)
    assert df.columns == cols
    assert rows_as_bag(df.collect()) == rows_as_bag(expected)
