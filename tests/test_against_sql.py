"""Every job with a SQL statement of its result agrees with DuckDB on the test tables."""

import os

import pytest

from slotwise import jobs
from slotwise.plans import duckdb_sql
from tests.compare import differences, duck, spark_rows, sql_rows

CHECKED = [
    "forecast_summary",
    "forecast_summary_by_station",
    "forecast_detail",
    "summary_all_candidates",
    "summary_as_of",
    "summary_local_label",
    "summary_enriched",
    "forecast_ingest",
    "forecast_rejects",
    "typed_cast",
    "quantize_speed",
    "ordered_record_id",
    "observation_ingest",
    "expand_intervals",
    "expand_intervals_half_open",
    "flatten_cloud_layers",
    "latest_per_slot",
    "latest_id_per_slot",
    "direction_counts",
    "rank_directions",
    "mode_per_slot",
    "station_hour_candidates",
    "revision_churn",
    "winner_lead_time",
    "winners_issued_after_hour",
    "coverage_gaps",
    "winner_runs",
    "slots_per_month",
    "earliest_forecasts",
    "station_daily_summary",
    "station_monthly_summary",
    "wind_rose_by_station",
    "unknown_station_forecasts",
    "duplicate_deliveries",
    "late_arrivals",
    "forecast_verification",
    "verification_by_lead_time",
    "verification_by_station",
    "published_dedupe",
    "summary_changes_vs_published",
    "schema_ingest",
    "labelled_summary",
    "latest_across_stations",
    "sorted_summary",
    "station_monthly_coverage",
    "issue_groups",
    "forecast_version_history",
    "base_and_temporary_conditions",
    "nearest_station_fill",
    "forecast_skill_vs_persistence",
    "feed_field_quality",
    "best_known_hours",
    "forecast_accuracy_ahead",
    "strong_wind_notice",
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, folder, con, name):
    cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    want_cols, want = sql_rows(con, getattr(duckdb_sql, name.upper() + "_SQL"))
    assert cols == want_cols
    only_spark, only_sql = differences(got, want)
    assert got == want, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
