"""Declared schemas, readers for the project's tables, and table sinks."""

from slotwise.sources.feeds import (
    OBSERVATION_SCHEMA,
    PUBLISHED_SCHEMA,
    RAW_FORECAST_SCHEMA,
    STATION_SCHEMA,
    read_forecasts,
    read_observations,
    read_published,
    read_stations,
    table_path,
)

__all__ = [
    "OBSERVATION_SCHEMA",
    "PUBLISHED_SCHEMA",
    "RAW_FORECAST_SCHEMA",
    "STATION_SCHEMA",
    "read_forecasts",
    "read_observations",
    "read_published",
    "read_stations",
    "table_path",
]
