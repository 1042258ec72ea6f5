"""Decisions on tricky input, one test each, on small rows built here (all values made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from slotwise.plans import ingest, publish, reports, summary
from slotwise.sources import PUBLISHED_SCHEMA
from tests.rows import forecast, raw_frame


def hourly(spark, rows, keys=summary.STATION_KEYS):
    records = ingest.forecast_records(raw_frame(spark, rows))
    return {tuple(r) for r in summary.summary(records, keys).collect()}


def test_stations_compete_only_when_keys_are_empty(spark):
    rows = [
        forecast(1, station="AAAA", start="2024-01-01T01:00:00Z", end="2024-01-01T01:00:00Z", speed="1.0"),
        forecast(2, station="BBBB", start="2024-01-01T01:00:00Z", end="2024-01-01T01:00:00Z", speed="2.0"),
    ]
    assert len(hourly(spark, rows)) == 2
    overall = hourly(spark, rows, summary.ALL_STATIONS)
    assert [r[1] for r in overall] == [Decimal("2.0")]


def test_issue_time_is_compared_as_an_instant(spark):
    rows = [
        forecast(1, issue="2024-01-01T09:00:00Z", speed="1.0"),
        forecast(2, issue="2024-01-01T10:00:00+02:00", speed="2.0"),  # 08:00Z, earlier despite its text
    ]
    assert {r[2] for r in hourly(spark, rows)} == {Decimal("1.0")}


def test_null_issue_time_loses_and_equal_times_go_to_higher_seq(spark):
    rows = [
        forecast(5, issue=None, speed="9.0"),
        forecast(3, speed="3.0"),
        forecast(4, speed="4.0"),
    ]
    assert {r[2] for r in hourly(spark, rows)} == {Decimal("4.0")}


def test_newer_null_values_are_not_filled_from_older_records(spark):
    rows = [
        forecast(1, issue="2024-01-01T00:10:00Z", speed="5.0", direction="090"),
        forecast(2, issue="2024-01-01T00:20:00Z", speed=None, direction="VRB", layers="oops"),
    ]
    got = hourly(spark, rows)
    assert {(r[2], r[3], r[4], r[5]) for r in got} == {(None, None, None, None)}


def test_slots_are_utc_regardless_of_clock_changes(spark):
    rows = [forecast(1, start="2022-11-06T08:00:00Z", end="2022-11-06T09:00:00Z")]
    assert sorted(r[1] for r in hourly(spark, rows)) == ["2022-11-06 08:00:00", "2022-11-06 09:00:00"]


def test_local_labels_merge_when_clocks_go_back(spark):
    rows = [forecast(1, start="2022-11-06T08:00:00Z", end="2022-11-06T09:00:00Z")]
    records = ingest.forecast_records(raw_frame(spark, rows))
    got = reports.local_label_summary(records, "America/Vancouver").collect()
    assert [(r.Hour, r.merged_slots) for r in got] == [("2022-11-06 01:00:00", 2)]


def test_no_records_gives_no_rows_with_the_full_schema(spark):
    df = summary.summary(ingest.forecast_records(raw_frame(spark, [])))
    assert df.count() == 0
    assert df.columns == ["stationId", *summary.SUMMARY_COLUMNS]


def test_rejects_carry_their_reason_and_equal_bounds_are_valid(spark):
    rows = [
        forecast(1, start=None),
        forecast(2, end="2024-02-30T01:00:00Z"),
        forecast(3, start="2024-01-01T05:00:00Z", end="2024-01-01T04:00:00Z"),
        forecast(4, start="2024-01-01T05:00:00Z", end="2024-01-01T05:00:00Z"),
        forecast(4, start="2024-01-01T05:00:00Z", end="2024-01-01T05:00:00Z"),  # a repeated delivery
    ]
    raw = raw_frame(spark, rows)
    reasons = {r.seq: r.reason for r in ingest.forecast_rejects(raw).collect()}
    assert reasons == {1: "missing_bound", 2: "missing_bound", 3: "end_before_start"}
    assert [r.seq for r in ingest.forecast_records(raw).collect()] == [4]


def test_all_candidates_count_each_record_once(spark):
    three = '[{"cover":10,"baseHeight":100},{"cover":20,"baseHeight":200},{"cover":30,"baseHeight":301}]'
    rows = [
        forecast(1, speed="2.0", layers=three, direction="010", start="2024-01-01T01:00:00Z", end="2024-01-01T01:00:00Z"),
        forecast(2, speed="4.0", layers="[]", direction="020", start="2024-01-01T01:00:00Z", end="2024-01-01T01:00:00Z"),
        forecast(2, speed="4.0", layers="[]", direction="020", start="2024-01-01T01:00:00Z", end="2024-01-01T01:00:00Z"),
    ]
    records = ingest.forecast_records(raw_frame(spark, rows))
    row = summary.all_candidates_summary(records).collect()[0]
    assert row.avg_wind_speed == Decimal("3.0")
    assert row.mode_wind_direction == 10
    assert row.max_cloud_cover == 30
    assert row.avg_cloud_base == 200
    assert row.candidates == 2


def test_candidate_mean_rounds_half_away_from_zero(spark):
    rows = [
        forecast(1, speed="7.2", start="2024-01-01T01:00:00Z", end="2024-01-01T01:00:00Z"),
        forecast(2, speed="7.3", start="2024-01-01T01:00:00Z", end="2024-01-01T01:00:00Z"),
    ]
    records = ingest.forecast_records(raw_frame(spark, rows))
    assert summary.all_candidates_summary(records).collect()[0].avg_wind_speed == Decimal("7.3")


def test_changes_against_published_rows(spark):
    published = spark.createDataFrame(
        [
            ("2024-01-01 01:00:00", Decimal("1.0"), 10, None, None),
            ("2024-01-01 01:00:00", Decimal("1.0"), 10, None, None),
            ("2024-01-01 02:00:00", Decimal("1.0"), 10, 5.0, 100),
            ("2024-01-01 02:00:00", Decimal("9.0"), 10, 5.0, 100),
        ],
        PUBLISHED_SCHEMA,
    )
    new = spark.createDataFrame(
        [
            ("2024-01-01 01:00:00", Decimal("1.0"), 10, None, None),
            ("2024-01-01 02:00:00", Decimal("2.0"), 10, 5.0, 100),
            ("2024-01-01 03:00:00", Decimal("2.0"), 10, 5.0, 100),
        ],
        PUBLISHED_SCHEMA,
    )
    got = {(r.Hour, r.status, r.published_versions) for r in publish.changes_vs_published(new, published).collect()}
    assert got == {
        ("2024-01-01 01:00:00", "same", 1),
        ("2024-01-01 02:00:00", "changed", 2),
        ("2024-01-01 03:00:00", "new", 0),
    }


def test_winner_runs_split_when_another_record_wins_between(spark):
    rows = [
        forecast(1, issue="2024-01-01T00:10:00Z", start="2024-01-01T01:00:00Z", end="2024-01-01T05:00:00Z"),
        forecast(2, issue="2024-01-01T00:20:00Z", start="2024-01-01T03:00:00Z", end="2024-01-01T03:00:00Z"),
        forecast(3, issue="2024-01-01T00:30:00Z", start="2024-01-01T07:30:00Z", end="2024-01-01T08:30:00Z"),
    ]
    records = ingest.forecast_records(raw_frame(spark, rows))
    runs = {(r.seq, r.run_start.hour, r.run_end.hour, r.hours) for r in reports.winner_runs(reports.latest_records(records)).collect()}
    assert runs == {(1, 1, 2, 2), (2, 3, 3, 1), (1, 4, 5, 2)}
    gaps = [(r.gap_start.hour, r.gap_end.hour, r.hours) for r in reports.coverage_gaps(records).collect()]
    assert gaps == []  # half-hour slots cover no whole hour, so 06:00 onwards is outside the covered span


def test_late_arrivals_measure_hours_after_validity(spark):
    rows = [
        forecast(1, end="2024-01-01T03:00:00Z", received=dt.datetime(2024, 1, 1, 4, 30)),
        forecast(2, end="2024-01-01T03:00:00Z", received=dt.datetime(2024, 1, 1, 2, 0)),
    ]
    typed = ingest.typed_forecasts(raw_frame(spark, rows))
    got = [(r.seq, r.hours_late) for r in reports.late_arrivals(typed).collect()]
    assert got == [(1, 1.5)]


def test_wind_rose_sectors_and_bands(spark):
    hourly_rows = spark.createDataFrame(
        [("A", "h", Decimal(s), d, None, None) for d, s in [(345, "4.9"), (14, "5.0"), (360, "19.9"), (15, "20.0")]],
        "stationId string, Hour string, Average_wind_speed decimal(3,1), Most_common_wind_direction int, "
        "Maximum_cloud_coverage float, Average_cloud_base_height int",
    )
    got = {(r.sector, r.speed_band, r.hours) for r in reports.wind_rose(hourly_rows).collect()}
    assert got == {(0, "0-5", 1), (0, "5-10", 1), (0, "10-20", 1), (30, "20+", 1)}


def test_revision_churn_counts_changes_in_issue_order(spark):
    rows = [
        forecast(1, issue=None, speed="5.0"),
        forecast(2, issue="2024-01-01T00:10:00Z", speed="6.0"),
        forecast(3, issue="2024-01-01T00:20:00Z", speed=None),
        forecast(4, issue="2024-01-01T00:30:00Z", speed="6.0"),
        forecast(5, issue="2024-01-01T00:40:00Z", speed="5.5"),
    ]
    records = ingest.forecast_records(raw_frame(spark, rows))
    got = reports.revision_churn(records).where(F.col("slot") == F.lit("2024-01-01 01:00:00").cast("timestamp"))
    r = got.collect()[0]
    assert (r.speeds, r.speed_spread, r.changes) == (3, Decimal("1.0"), 2)
