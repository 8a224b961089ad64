"""Every job that has reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ridelake.plans import report_jobs as rj
from tests.conftest import duckdb_rows, rows_as_bag

TRIP_TABLES = ["trip_log", "landing_files", "landing_lines", "run_requests"]

CASES = {
    "parse_trip_day": (rj.parse_trip_day_job, rj.PARSE_TRIP_DAY_SQL),
    "format_trip_day": (rj.format_trip_day_job, rj.FORMAT_TRIP_DAY_SQL),
    "whole_distance": (rj.whole_distance_job, rj.WHOLE_DISTANCE_SQL),
    "fill_purpose": (rj.fill_purpose_job, rj.FILL_PURPOSE_SQL),
    "trip_flags": (rj.trip_flags_job, rj.TRIP_FLAGS_SQL),
    "select_trip_columns": (rj.select_trip_columns_job, rj.SELECT_TRIP_COLUMNS_SQL),
    "drop_undated": (rj.drop_undated_job, rj.DROP_UNDATED_SQL),
    "date_window": (rj.date_window_job, rj.DATE_WINDOW_SQL),
    "month_first_window": (rj.month_first_window_job, rj.MONTH_FIRST_WINDOW_SQL),
    "bronze_trips": (rj.bronze_trips_job, rj.BRONZE_TRIPS_SQL),
    "silver_trips": (rj.silver_trips_job, rj.SILVER_TRIPS_SQL),
    "gold_daily_report": (rj.gold_daily_report_job, rj.GOLD_DAILY_REPORT_SQL),
    "daily_trip_count": (rj.daily_trip_count_job, rj.DAILY_TRIP_COUNT_SQL),
    "daily_business_count": (rj.daily_business_count_job, rj.DAILY_BUSINESS_COUNT_SQL),
    "daily_personal_count": (rj.daily_personal_count_job, rj.DAILY_PERSONAL_COUNT_SQL),
    "daily_max_distance": (rj.daily_max_distance_job, rj.DAILY_MAX_DISTANCE_SQL),
    "daily_min_distance": (rj.daily_min_distance_job, rj.DAILY_MIN_DISTANCE_SQL),
    "daily_avg_distance": (rj.daily_avg_distance_job, rj.DAILY_AVG_DISTANCE_SQL),
    "daily_meeting_count": (rj.daily_meeting_count_job, rj.DAILY_MEETING_COUNT_SQL),
    "daily_non_meeting_count": (rj.daily_non_meeting_count_job, rj.DAILY_NON_MEETING_COUNT_SQL),
    "documented_daily_report": (rj.documented_daily_report_job, rj.DOCUMENTED_DAILY_REPORT_SQL),
    "raw_to_bronze": (rj.raw_to_bronze_job, rj.RAW_TO_BRONZE_SQL),
    "bronze_to_silver": (rj.bronze_to_silver_job, rj.BRONZE_TO_SILVER_SQL),
    "silver_to_gold": (rj.silver_to_gold_job, rj.SILVER_TO_GOLD_SQL),
    "run_all_layers": (rj.run_all_layers_job, rj.RUN_ALL_LAYERS_SQL),
    "layer_row_counts": (rj.layer_row_counts_job, rj.LAYER_ROW_COUNTS_SQL),
    "parquet_scan": (rj.parquet_scan_job, rj.PARQUET_SCAN_SQL),
    "partitioned_overwrite": (rj.partitioned_overwrite_job, rj.PARTITIONED_OVERWRITE_SQL),
    "date_range_replace": (rj.date_range_replace_job, rj.DATE_RANGE_REPLACE_SQL),
    "backfill_window": (rj.backfill_window_job, rj.BACKFILL_WINDOW_SQL),
    "rerun_after_stop": (rj.rerun_after_stop_job, rj.RERUN_AFTER_STOP_SQL),
    "affected_days_refresh": (rj.affected_days_refresh_job, rj.AFFECTED_DAYS_REFRESH_SQL),
    "incremental_file_ingest": (rj.incremental_file_ingest_job, rj.INCREMENTAL_FILE_INGEST_SQL),
    "report_invariant_check": (rj.report_invariant_check_job, rj.REPORT_INVARIANT_CHECK_SQL),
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
