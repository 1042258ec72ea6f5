"""Histories, companions, fills and persistence on small made-up feeds, worked out by hand."""

import datetime as dt
import random
from decimal import Decimal

from slotwise.plans import ingest, nearest, verification, versions
from slotwise.plans.reports import latest_records
from tests.rows import forecast, raw_frame

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 1, 1, 1)


def records(spark, rows):
    return ingest.forecast_records(raw_frame(spark, rows))


def test_version_history_by_arrival(spark):
    one_hour = {"start": "2024-01-01T01:00:00Z", "end": "2024-01-01T01:00:00Z"}
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [
        forecast(1, issue="2024-01-01T00:00:00Z", received=day(2), **one_hour),
        forecast(1, issue="2024-01-01T00:00:00Z", received=day(2), **one_hour),
        forecast(2, issue="2023-12-31T00:00:00Z", received=day(3), **one_hour),  # arrives late and loses
        forecast(3, issue="2024-01-01T00:30:00Z", received=day(4), **one_hour),
        forecast(4, issue="2024-01-01T00:40:00Z", received=day(4), **one_hour),  # same moment, later issue
        forecast(5, issue=None, received=day(1), **one_hour),
    ]
    got = sorted((r.known_from, r.seq, r.known_to) for r in versions.version_history(records(spark, rows)).collect())
    assert got == [(day(1), 5, day(2)), (day(2), 1, day(4)), (day(4), 4, None)]


def test_version_history_gives_every_earlier_state(spark):
    rng = random.Random(3)
    issue = lambda: rng.choice([None, *(f"2024-01-01T{h:02}:00:00Z" for h in range(6))])
    rows = [
        forecast(seq, issue=issue(), end=f"2024-01-01T{rng.randint(1, 5):02}:00:00Z", station=rng.choice(["A", "B", None]),
                 speed=f"{seq}.5", received=dt.datetime(2024, 1, 1, 0, rng.randint(0, 20)))
        for seq in range(80)
    ]
    history = versions.version_history(records(spark, rows)).collect()
    slots = {}
    for r in history:
        slots.setdefault((r.stationId, r.slot), []).append(r)
    for periods in slots.values():
        periods.sort(key=lambda r: r.known_from)
        assert [p.known_to for p in periods] == [p.known_from for p in periods[1:]] + [None]
    for minute in (0, 7, 20):
        moment = dt.datetime(2024, 1, 1, 0, minute)
        known = [r for r in rows if r[-1] <= moment]
        winners = {(r.stationId, r.slot, r.seq) for r in latest_records(records(spark, known)).collect()}
        in_force = {(r.stationId, r.slot, r.seq) for r in history if r.known_from <= moment and (r.known_to is None or r.known_to > moment)}
        assert winners == in_force


def test_temporary_groups_of_the_same_issue_count(spark):
    layers = lambda base: f'[{{"cover":50,"baseHeight":{base}}}]'
    new, old, unknown = "2024-01-01T00:40:00Z", "2024-01-01T00:10:00Z", "N/A"
    one = {"end": "2024-01-01T01:00:00Z"}
    rows = [
        forecast(1, issue=new, speed="5.0", layers=layers(3000), **one),
        forecast(2, issue=new, speed="25.0", layers=layers(800), kind="tempo", **one),
        forecast(3, issue=new, speed=None, layers="[]", kind="TEMPO", **one),
        forecast(4, issue=old, speed="60.0", layers=layers(100), kind="TEMPO", **one),
        forecast(5, issue="2024-01-01T00:50:00Z", speed="70.0", kind="TEMPO", **one),  # later, but has no base of its own
        forecast(6, issue=unknown, station="B", kind=None, speed="n/a", layers=None, **one),
        forecast(7, issue=unknown, station="B", kind="TEMPO", **one),
        forecast(8, station="C", kind="TEMPO", **one),
    ]
    got = {r.stationId: r for r in versions.base_and_temporary(records(spark, rows)).collect()}
    assert set(got) == {"ABCD", "B"}
    a, b = got["ABCD"], got["B"]
    assert (a.seq, a.wind_speed, a.tempo_groups, a.worst_wind_speed, a.lowest_cloud_base) == (1, Decimal("5.0"), 2, Decimal("25.0"), 800)
    assert (b.seq, b.issue_time, b.tempo_groups, b.worst_wind_speed, b.lowest_cloud_base) == (6, None, 0, None, None)


STATIONS = "stationId string, latitude double, longitude double"


def fill(spark, gaps, hours, stations):
    hourly = spark.createDataFrame(
        [(s, (START + h * HOUR).strftime("%Y-%m-%d %H:%M:%S"), Decimal("1.0"), None, None, None) for s, h in hours],
        "stationId string, Hour string, Average_wind_speed decimal(3,1), Most_common_wind_direction int, Maximum_cloud_coverage float, Average_cloud_base_height int",
    )
    missing = spark.createDataFrame([(s, START + a * HOUR, START + b * HOUR) for s, a, b in gaps], "stationId string, gap_start timestamp, gap_end timestamp")
    found = nearest.nearest_station_fill(missing, hourly, spark.createDataFrame(stations, STATIONS)).collect()
    return {(r.stationId, int(r.Hour[11:13]) - 1): r.source_station for r in found}, found


def test_nearest_source_has_the_hour(spark):
    metre = 360 / (2 * 3.14159265 * 6371000)
    stations = [
        ("A", 60.0, 179.9), ("near", 60.0, -179.9), ("far", -60.0, 0.0), ("B", 89.9, 0.0), ("pole", 89.9, 180.0),
        ("C", 0.0, 10.0), ("tie2", 0.0, 11.0), ("tie1", 0.0, 11.0 + 0.5 * metre), ("tie0", 0.0, 11.0 + 3 * metre),
        ("lost", 91.0, 0.0), ("nan", float("nan"), 0.0),
    ]
    hours = [("near", 0), ("far", 0), ("far", 1), ("pole", 2), ("tie0", 3), ("tie1", 3), ("tie2", 3), ("lost", 4), ("nan", 4), ("unlisted", 4)]
    gaps = [("A", 0, 1), ("B", 2, 2), ("C", 3, 4), ("lost", 0, 0), ("unlisted", 0, 0)]
    got, rows = fill(spark, gaps, hours, stations)
    assert got == {("A", 0): "near", ("A", 1): "far", ("B", 2): "pole", ("C", 3): "tie1", ("C", 4): None}
    unfilled = next(r for r in rows if r.source_station is None)
    assert unfilled.distance_km is None and unfilled.Average_wind_speed is None
    assert fill(spark, [], hours, stations)[1] == []


def test_persistence_takes_the_last_speed_before_the_issue(spark):
    observed = spark.createDataFrame(
        [("A", START, Decimal("10.0")), ("A", START + HOUR, None), ("A", START + 5 * HOUR, Decimal("4.0")), ("A", START + 9 * HOUR, None)],
        "stationId string, obs_hour timestamp, wind_speed decimal(3,1)",
    )
    hours = {r.obs_hour: r.last_speed for r in verification.last_observed(observed).collect()}
    assert hours == {START + i * HOUR: Decimal("10.0") if i < 5 else Decimal("4.0") for i in range(10)}
    minute = dt.timedelta(minutes=1)
    pairs = [
        ("A", START + 5 * HOUR - minute, 1.5, Decimal("6.0"), Decimal("2.0")),  # guess 10
        ("A", START + 6 * HOUR, 2.0, Decimal("5.0"), Decimal("-1.0")),  # guess 4: its hour has just ended
        ("A", START + 6 * HOUR - minute, 7.0, Decimal("10.0"), Decimal("3.0")),  # guess 10, without error
        ("A", START, 1.0, Decimal("5.0"), Decimal("9.0")),  # nothing observed yet
        ("A", START + 7 * HOUR, 0.0, Decimal("5.0"), Decimal("9.0")),
        ("A", START + 7 * HOUR, 3.0, None, None),
    ]
    verified = spark.createDataFrame(pairs, "stationId string, issue_time timestamp, lead_hours double, observed_speed decimal(3,1), speed_error decimal(4,1)")
    got = sorted(tuple(r) for r in verification.skill_vs_persistence(verified, observed).collect())
    assert got == [(0, 2, 1.5, 2.5, 1 - 1.5 / 2.5), (6, 1, 3.0, 0.0, None)]


def test_missing_and_unreadable_fields(spark):
    rows = [
        forecast(1, issue="N/A", start=" ", end=None, direction=" VRB ", speed="120", layers="[] x", station=None),
        forecast(1, issue="N/A", start=" ", end=None, direction=" VRB ", speed="120", layers="[] x", station=None),
        forecast(2, direction="12.7", speed="5KT", layers="[]", station=None),
    ]
    got = {r.field: (r.records, r.missing, r.unreadable) for r in ingest.field_quality(raw_frame(spark, rows)).collect()}
    assert got == {
        "issueTime": (2, 0, 1), "forecastValidFrom": (2, 1, 0), "forecastValidTo": (2, 1, 0),
        "windDirection": (2, 0, 1), "windSpeed": (2, 0, 2), "cloudCoverage": (2, 0, 1),
    }
