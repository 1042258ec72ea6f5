"""What was known beforehand, on small made-up histories worked out by hand."""

import datetime as dt
from decimal import Decimal

from slotwise.plans import foresight

START = dt.datetime(2024, 1, 2)
HISTORY = "stationId string, slot timestamp, known_from timestamp, known_to timestamp, wind_speed decimal(3,1)"
REPORTS = "stationId string, obs_hour timestamp, wind_speed decimal(3,1)"


def at(hours):
    return None if hours is None else START + dt.timedelta(hours=hours)


def knots(speed):
    return None if speed is None else Decimal(speed).quantize(Decimal("0.1"))


def history(spark, rows):
    return spark.createDataFrame([(s, at(slot), at(a), at(b), knots(v)) for s, slot, a, b, v in rows], HISTORY)


def reports(spark, rows):
    return spark.createDataFrame([(s, at(h), knots(v)) for s, h, v in rows], REPORTS)


def test_only_what_was_held_counts(spark):
    held = history(spark, [
        ("A", 0, -10, -6, 8), ("A", 0, -6, -1, None), ("A", 0, -1, 1, 12), ("A", 0, 1, None, 10),
        ("A", 1, -5, None, 7), ("A", 2, -30, None, 9),
    ])
    observed = reports(spark, [("A", 0, 10), ("A", 1, 10), ("A", 2, None), ("B", 0, 5)])
    got = {(r.stationId, r.horizon): tuple(r)[2:] for r in foresight.accuracy_ahead(held, observed, [1, 6, 7, 24]).collect()}
    assert got == {
        ("A", 1): (2, 2, -0.5, 2.5),  # held exactly from then on
        ("A", 6): (2, 1, -3.0, 3.0),  # the empty record isn't filled from an older one
        ("A", 7): (2, 1, -2.0, 2.0),
        ("A", 24): (2, 0, None, None),
        **{("B", h): (1, 0, None, None) for h in (1, 6, 7, 24)},
    }


def test_spells_end_with_a_weak_report_or_a_long_gap(spark):
    observed = reports(spark, [("A", 0, 20), ("A", 1, None), ("A", 6, 31), ("A", 13, 25), ("A", 14, 19), ("A", 15, 22), ("B", 15, 22), ("C", 0, 5)])
    got = sorted(tuple(r) for r in foresight.strong_wind_spells(observed).collect())
    assert got == [("A", at(0), at(6), knots(31)), ("A", at(13), at(13), knots(25)), ("A", at(15), at(15), knots(22)), ("B", at(15), at(15), knots(22))]


def test_notice_runs_from_the_unbroken_series_of_warnings(spark):
    versions = history(spark, [
        ("broken", 0, -20, -10, 25), ("broken", 0, -10, -4, None), ("broken", 0, -4, -2, 20), ("broken", 0, -2, 3, 30), ("broken", 0, 3, None, 5),
        ("always", 0, -9, None, 40),
        ("taken back", 0, -9, 0, 40), ("taken back", 0, 0, None, 10),
        ("afterwards", 0, 1, None, 40),
    ])
    stations = ["broken", "always", "taken back", "afterwards", "unknown"]
    got = {r.stationId: (r.warned, r.notice_hours) for r in foresight.strong_wind_notice(versions, reports(spark, [(s, 0, 21) for s in stations])).collect()}
    assert got == {"broken": (True, 4.0), "always": (True, 9.0), "taken back": (False, None), "afterwards": (False, None), "unknown": (False, None)}


def test_a_report_replaces_the_forecast_as_a_whole(spark):
    won = spark.createDataFrame(
        [("A", at(0), 1, 90, knots(5), 50), ("A", at(0.5), 2, 90, knots(5), 50), ("A", at(1), 3, 90, knots(5), None), (None, at(0), 4, None, None, None)],
        "stationId string, slot timestamp, seq bigint, wind_direction int, wind_speed decimal(3,1), max_cover bigint",
    )
    final = spark.createDataFrame(
        [("A", at(0), 7, None, None, None), ("B", at(0), 8, 10, knots(3), 25)],
        "stationId string, obs_hour timestamp, obsId bigint, wind_direction int, wind_speed decimal(3,1), max_cloud_cover bigint",
    )
    got = {tuple(r) for r in foresight.best_known(won, final).collect()}
    assert got == {
        ("A", at(0), "observed", 7, None, None, None), ("A", at(1), "forecast", 3, 90, knots(5), None),
        (None, at(0), "forecast", 4, None, None, None), ("B", at(0), "observed", 8, 10, knots(3), 25),
    }
