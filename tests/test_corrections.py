"""Misspelt station codes on a small made-up feed, worked out by hand."""

import uuid

from slotwise.plans import corrections, ingest, publish, summary
from slotwise.session import fresh_dir
from tests.rows import forecast, raw_frame


def test_misspelt_codes_compete_under_the_right_one(spark):
    hours = lambda a, b: {"start": f"2024-01-01T{a:02}:00:00Z", "end": f"2024-01-01T{b:02}:00:00Z"}
    early, late = "2024-01-01T00:10:00Z", "2024-01-01T00:40:00Z"
    raw = raw_frame(spark, [
        forecast(1, station="ABCD", issue=early, **hours(1, 2)),
        forecast(2, station="abcd ", issue=late, speed="7.0", **hours(2, 3)),
        forecast(3, station="Abcd", issue=early, **hours(5, 5)),
        forecast(4, station="ABCD", issue=late, **hours(5, 5)),
        forecast(5, station="twin", **hours(1, 1)),  # could be either of two stations
        forecast(6, station="none", **hours(1, 1)),
        forecast(7, station=None, **hours(1, 1)),
    ])
    stations = spark.createDataFrame([("ABCD",), ("TWIN",), ("Twin",)], "stationId string")
    codes = corrections.misspelt_codes(raw, stations)
    assert sorted(map(tuple, codes.collect())) == [("Abcd", "ABCD"), ("abcd ", "ABCD")]

    records = ingest.forecast_records(raw)
    table = f"corrected_{uuid.uuid4().hex[:8]}.hourly"
    publish.publish_summary(spark, summary.summary(records), table, fresh_dir(spark, "tables"))
    for _ in range(2):  # a second time changes nothing
        found = corrections.correct_summary(corrections.corrected_hours(records, codes), codes, table)
        assert sorted((r.stationId, r.Hour[11:13], r.filed_as, r.seq, r.previous_seq) for r in found.collect()) == [
            ("ABCD", "02", "abcd ", 2, 1), ("ABCD", "03", "abcd ", 2, None),
        ]
        rows = sorted((r.stationId or "", r.Hour[11:13]) for r in spark.table(table).collect())
        assert rows == [("", "01"), ("ABCD", "01"), ("ABCD", "02"), ("ABCD", "03"), ("ABCD", "05"), ("none", "01"), ("twin", "01")]
