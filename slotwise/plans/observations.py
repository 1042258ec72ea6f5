"""Observation reports: typing and keeping the final report per station hour.

A report made at hh:mm describes hour hh:00. Corrections arrive later with a
new id, so the final report of an hour is the one received last (ties to the
higher id); exact repeated deliveries resolve to the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import layer_max_cover, parse_direction, parse_instant, parse_layers, quantize_speed
from slotwise.operators import latest_per_slot

def final_order() -> list:
    """The report received last wins; equal arrival times go to the higher id."""
    return [F.col("receivedAt").desc(), F.col("obsId").desc()]

OBSERVATION_COLUMNS = [
    "stationId",
    "obs_hour",
    "obsId",
    "wind_direction",
    "wind_speed",
    "max_cloud_cover",
    "is_correction",
]


def typed_reports(raw: DataFrame) -> DataFrame:
    """Reports with a parseable time, typed, with their hour; receivedAt kept."""
    t = parse_instant("obsTime")
    rows = raw.where(t.isNotNull())
    return rows.select(
        "stationId",
        F.date_trunc("hour", t).alias("obs_hour"),
        "obsId",
        parse_direction("windDirection").alias("wind_direction"),
        quantize_speed("windSpeed").alias("wind_speed"),
        layer_max_cover(parse_layers("cloudCoverage")).alias("max_cloud_cover"),
        F.col("isCorrection").alias("is_correction"),
        "receivedAt",
    )


def final_reports(reports: DataFrame) -> DataFrame:
    """One row per (station, hour): the report received last, then highest id."""
    return latest_per_slot(reports, ["stationId"], "obs_hour", final_order()).select(*OBSERVATION_COLUMNS)


def final_observations(raw: DataFrame) -> DataFrame:
    return final_reports(typed_reports(raw))
