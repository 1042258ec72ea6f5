"""Jobs whose result is approximate or learned, checked against exact answers."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from slotwise import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_speed_model_beats_raw_forecast(spark, folder):
    verified = jobs.forecast_verification(spark, folder)
    predicted = jobs.speed_bias_model(spark, folder)
    rows = predicted.join(verified, ["stationId", "slot"]).collect()
    assert rows, "no pairs to predict"
    assert all(r.predicted_speed >= 0 for r in rows)
    model = sum(abs(r.predicted_speed - float(r.observed_speed)) for r in rows) / len(rows)
    raw = sum(abs(float(r.forecast_speed) - float(r.observed_speed)) for r in rows) / len(rows)
    assert model <= 0.9 * raw
    expected = verified.where(
        F.col("forecast_speed").isNotNull() & F.col("observed_speed").isNotNull() & F.col("lead_hours").isNotNull()
        & (F.col("slot") >= F.lit("2024-10-01").cast("timestamp"))
    ).count()
    assert predicted.count() == expected


def test_distinct_station_hours_within_two_percent(spark, folder):
    exact = jobs.expand_intervals(spark, folder).select("stationId", "slot").distinct().count()
    estimate = jobs.approx_distinct_station_hours(spark, folder).collect()[0].station_slots
    assert abs(estimate - exact) <= 0.02 * exact


def test_speed_quantiles_within_rank_error(spark, folder):
    hourly = jobs.forecast_summary_by_station(spark, folder)
    values = defaultdict(list)
    for r in hourly.where(F.col("Average_wind_speed").isNotNull()).collect():
        values[r.stationId].append(float(r.Average_wind_speed))
    got = {r.stationId: r for r in jobs.approx_speed_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for station, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[station]
        assert row.speeds == n
        for q, v in ((0.5, float(row.p50)), (0.9, float(row.p90))):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_top_directions_counts(spark, folder):
    hourly = jobs.forecast_summary_by_station(spark, folder)
    counts = defaultdict(Counter)
    for r in hourly.where(F.col("Most_common_wind_direction").isNotNull()).collect():
        counts[r.stationId][r.Most_common_wind_direction] += 1
    got = defaultdict(list)
    for r in jobs.approx_top_directions(spark, folder).collect():
        got[r.stationId].append((r["rank"], r.wind_direction, r.hours))
    for station, c in counts.items():
        rows = sorted(got[station])
        n = sum(c.values())
        assert [k for k, _, _ in rows] == list(range(1, min(3, len(c)) + 1))
        for _, d, hours in rows:
            assert abs(hours - c[d]) <= 0.005 * n
        third = sorted(c.values(), reverse=True)[:3][-1]
        listed = {d for _, d, _ in rows}
        assert all(d in listed for d, k in c.items() if k > third + 0.01 * n)
