"""Five sample forecasts for one station and the 28 hours they produce."""

import datetime as dt
from decimal import Decimal

from slotwise.plans import ingest, summary
from tests.rows import raw_frame

L = '[{{"cover":{},"baseHeight":{},"type":"NC"}},{{"cover":{},"baseHeight":{},"type":"NC"}}]'
SAMPLE = [
    (0, "CYVR", "2022-03-30T20:40:00Z", "2022-03-30T21:00:00Z", "2022-03-31T09:00:00Z", "300", "4.1",
     L.format(20, 600, 75, 1200), "INITIAL"),
    (1, "CYVR", "2022-03-30T20:40:00Z", "2022-03-30T21:00:00Z", "2022-03-31T05:00:00Z", "300", "4.1",
     L.format(45, 600, 90, 1800), "TEMPO"),
    (2, "CYVR", "2022-03-30T20:40:00Z", "2022-03-31T09:00:00Z", "2022-03-31T18:00:00Z", "290", "5.1",
     L.format(45, 450, 100, 900), "FM"),
    (3, "CYVR", "2022-03-30T20:40:00Z", "2022-03-31T18:00:00Z", "2022-04-01T00:00:00Z", "270", "5.1",
     L.format(20, 450, 85, 1500), "FM"),
    (4, "CYVR", "2022-03-30T23:40:00Z", "2022-03-31T00:00:00Z", "2022-03-31T09:00:00Z", "270", "4.1",
     L.format(20, 750, 90, 1600), "INITIAL"),
]
EXPECTED_BLOCKS = [
    (dt.datetime(2022, 3, 30, 21), 3, ("4.1", 300, 90.0, 1200)),
    (dt.datetime(2022, 3, 31, 0), 10, ("4.1", 270, 90.0, 1175)),
    (dt.datetime(2022, 3, 31, 10), 8, ("5.1", 290, 100.0, 675)),
    (dt.datetime(2022, 3, 31, 18), 7, ("5.1", 270, 85.0, 975)),
]


def expected_rows():
    rows = set()
    for start, n, (speed, direction, cover, base) in EXPECTED_BLOCKS:
        for i in range(n):
            hour = (start + dt.timedelta(hours=i)).strftime("%Y-%m-%d %H:%M:%S")
            rows.add((hour, Decimal(speed), direction, cover, base))
    return rows


def sample(spark):
    return raw_frame(spark, [r + (dt.datetime(2022, 3, 30, 23, 50),) for r in SAMPLE])


def test_sample_summary_matches_hand_derived_rows(spark):
    records = ingest.forecast_records(sample(spark))
    got = summary.summary(records, summary.ALL_STATIONS).collect()
    assert len(got) == 28
    assert {tuple(r) for r in got} == expected_rows()


def test_sample_is_independent_of_input_order(spark):
    shuffled = sample(spark).orderBy("forecastValidTo").repartition(3)
    got = summary.summary(ingest.forecast_records(shuffled), summary.ALL_STATIONS).collect()
    assert {tuple(r) for r in got} == expected_rows()


def test_sample_detail_has_two_layers_per_winner(spark):
    rows = summary.detail(ingest.forecast_records(sample(spark))).collect()
    assert len(rows) == 56
    last = [r for r in rows if r.hourly_timestamps == "2022-04-01 00:00:00"]
    assert {r.yearMonth for r in last} == {"2022-04"}
    assert {r.seq for r in last} == {3}


def test_display_labels(spark):
    records = ingest.forecast_records(sample(spark))
    labelled = summary.with_display_labels(summary.summary(records, summary.ALL_STATIONS))
    assert labelled.columns == [
        "Hour",
        "Average wind speed (knots)",
        "Most common wind direction (degree)",
        "Maximum cloud coverage (%)",
        "Average cloud base height (feet)",
    ]
