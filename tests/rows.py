"""Small raw forecast rows built by the tests; station codes and values are made up."""

from __future__ import annotations

import datetime as dt

from slotwise.sources import RAW_FORECAST_SCHEMA

LAYERS_2 = '[{"cover":25,"baseHeight":1200,"type":"SCT"},{"cover":80,"baseHeight":2700,"type":"OVC"}]'
RECEIVED = dt.datetime(2024, 1, 1)


def forecast(
    seq,
    issue="2024-01-01T00:40:00Z",
    start="2024-01-01T01:00:00Z",
    end="2024-01-01T03:00:00Z",
    direction="270",
    speed="5.1",
    layers=LAYERS_2,
    station="ABCD",
    kind="INITIAL",
    received=RECEIVED,
):
    return (seq, station, issue, start, end, direction, speed, layers, kind, received)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_FORECAST_SCHEMA)
