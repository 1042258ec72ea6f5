"""Streaming and incremental jobs on small feeds built here (all rows made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slotwise.plans import ingest, summary
from slotwise.session import fresh_dir
from slotwise.sources import OBSERVATION_SCHEMA
from slotwise.streaming import monitor
from slotwise.streaming import observations as ostream
from slotwise.streaming.feed import exists
from tests.rows import forecast, raw_frame


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def expected_summary(spark, rows):
    records = ingest.forecast_records(raw_frame(spark, rows))
    return rows_of(summary.summary(records, summary.STATION_KEYS))


def files_of(spark, path):
    return {r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct().collect()}


def observation(obs_id, received, speed, correction=False, obs_time="2024-01-01T05:10:00Z"):
    return (obs_id, "ABCD", obs_time, "270", speed, '[{"cover":30}]', correction, received)


def test_observation_corrections_replace_in_later_batches(spark):
    store = ostream.ObservationStore(fresh_dir(spark, "obs-store"))
    first = spark.createDataFrame([observation(1, dt.datetime(2024, 1, 1, 5, 12), "5.0")], OBSERVATION_SCHEMA)
    ostream.apply_reports(spark, first, store)
    ostream.apply_reports(spark, first, store)
    correction = spark.createDataFrame(
        [observation(2, dt.datetime(2024, 1, 3, 0, 0), "6.0", True), observation(1, dt.datetime(2024, 1, 1, 5, 12), "5.0")],
        OBSERVATION_SCHEMA,
    )
    ostream.apply_reports(spark, correction, store)
    got = ostream.read_final(spark, store).collect()
    assert [(r.obsId, r.wind_speed, r.is_correction, r.max_cloud_cover) for r in got] == [(2, Decimal("6.0"), True, 30)]


def test_monitors_count_late_files_and_keep_the_newest_issue(spark):
    feed = fresh_dir(spark, "monitor-feed")
    t0 = dt.datetime(2024, 1, 1, 10, 5)
    batches = [
        [
            forecast(1, issue="2024-01-01T10:00:00Z", received=t0),
            forecast(1, issue="2024-01-01T10:00:00Z", received=t0),  # a copy
            forecast(2, issue="2024-01-01T10:00:00Z", received=t0 + dt.timedelta(minutes=5)),
            forecast(7, issue=None, station=None, received=t0),
        ],
        [
            forecast(3, issue="2024-01-01T09:00:00Z", received=t0 + dt.timedelta(hours=9)),  # older issue
            forecast(2, issue="2024-01-01T10:00:00Z", received=t0 + dt.timedelta(minutes=5)),  # a late copy
        ],
        # lands after files that were received many hours later
        [forecast(4, issue="2024-01-01T10:00:00Z", received=t0), forecast(5, issue="2024-01-01T08:00:00Z", received=t0 - dt.timedelta(hours=5))],
    ]
    arrivals, latest = fresh_dir(spark, "arrivals"), fresh_dir(spark, "latest")
    marks = fresh_dir(spark, "cp"), fresh_dir(spark, "cp")
    for rows in batches:  # every start after the first one resumes
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(feed)
        monitor.start_arrival_counts(spark, feed, arrivals, marks[0]).awaitTermination()
        monitor.start_latest_issue(spark, feed, latest, marks[1]).awaitTermination()
    counts = {(r.stationId, r.window_start.hour, r.records) for r in monitor.read_arrivals(spark, arrivals).collect()}
    assert counts == {("ABCD", 10, 3), (None, 10, 1), ("ABCD", 19, 1), ("ABCD", 5, 1)}
    newest = monitor.read_newest_issue(spark, latest).collect()
    assert [(r.issue_time.hour, r.groups, r.last_seq) for r in newest] == [(10, 3, 4)]
    monitor.keep_newest_issue(raw_frame(spark, batches[2]), latest, 2)  # a replay
    assert monitor.read_newest_issue(spark, latest).collect() == newest
