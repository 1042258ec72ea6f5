"""Plan shapes that matter at scale."""

import os

import pytest
from pyspark.sql import functions as F

from slotwise import jobs
from slotwise.plans import ingest, reports, summary
from slotwise.sources import read_forecasts
from tests.rows import forecast, raw_frame


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_summary_has_one_exchange_no_join_no_python(spark, folder):
    raw = spark.read.schema(read_forecasts(spark, folder).schema).parquet(os.path.join(folder, "forecasts.parquet"))
    plan = physical(summary.summary(ingest.forecast_records(raw, deduplicate=False)))
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = physical(jobs.duplicate_deliveries(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and "ReadSchema: struct<seq:bigint>" in scan[0]


def test_filters_reach_the_scan(spark, folder):
    df = jobs.summary_as_of(spark, folder)
    plan = physical(df)
    assert "PushedFilters: [IsNotNull(receivedAt), LessThanOrEqual(receivedAt" in plan


def test_verification_joins_without_broadcasting_growing_sides(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(jobs.forecast_verification(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_mean_over_all_candidates_is_rounded_once(spark):
    one = raw_frame(spark, [forecast(0, start="2024-01-01T01:00:00Z", end="2024-01-01T01:10:00Z")])
    speed = F.when(F.col("id") < 10_000, "0.1").otherwise("0.0")
    many = one.crossJoin(spark.range(20_001)).withColumn("seq", F.col("id")).withColumn("windSpeed", speed).drop("id")
    (row,) = summary.all_candidates_summary(ingest.forecast_records(many)).collect()
    assert (row.candidates, str(row.avg_wind_speed)) == (20_001, "0.0")  # 0.04999750...


@pytest.mark.parametrize("job", ["ordered_record_id", "earliest_forecasts", "late_arrivals", "latest_id_per_slot", "station_hour_candidates"])
def test_jobs_without_clouds_leave_them_unread(spark, folder, job):
    plan = physical(getattr(jobs, job)(spark, folder))
    assert "cloudCoverage" not in plan and "SortAggregate" not in plan


def test_cloud_text_is_parsed_once(spark, folder):
    assert physical(jobs.summary_all_candidates(spark, folder)).count("from_json") == 1


def test_local_labels_take_one_scan(spark, folder):
    plan = physical(jobs.summary_local_label(spark, folder))
    assert plan.count("Scan parquet") == 1 and "Join" not in plan


def test_competition_with_and_without_issue_times(spark):
    hour = {"start": "2024-01-01T01:00:00Z", "end": "2024-01-01T01:30:00Z"}
    rows = [
        forecast(9, issue=None, **hour),
        forecast(3, issue="2024-01-01T00:40:00Z", **hour),
        forecast(2, issue="2024-01-01T00:40:00Z", **hour),
        forecast(5, issue="2024-01-01T00:20:00Z", **hour),
        forecast(7, issue=None, station="WXYZ", **hour),
        forecast(8, issue=None, station="WXYZ", **hour),
    ]
    found = reports.slot_competition(ingest.forecast_records(raw_frame(spark, rows))).collect()
    assert sorted((r.stationId, r.candidates, r.issues, r.winner_seq) for r in found) == [("ABCD", 4, 2, 3), ("WXYZ", 2, 0, 8)]


def test_sorted_summary_is_in_order(spark, folder):
    keys = [(r.stationId is not None, r.stationId or "", r.Hour) for r in jobs.sorted_summary(spark, folder).select("stationId", "Hour").collect()]
    assert keys and keys == sorted(keys)


@pytest.mark.parametrize("job", ["mode_per_slot", "rank_directions"])
def test_records_are_shuffled_once_and_not_their_slots(spark, folder, job):
    assert physical(getattr(jobs, job)(spark, folder)).count("Exchange") == 1


def test_more_records_get_more_tasks_to_expand_them(spark, monkeypatch):
    rows = [forecast(i, station=f"S{i % 50}") for i in range(400)]
    records = ingest.forecast_records(raw_frame(spark, rows))
    monkeypatch.setattr(summary, "RECORDS_PER_TASK", 10)
    expanded = summary.candidates_by_day(records)
    assert expanded.count() == 1200
    assert expanded.select(F.spark_partition_id()).distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
