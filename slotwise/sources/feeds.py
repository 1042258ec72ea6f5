"""Readers for the forecast feed and its companion tables.

Every reader applies a declared schema, so no job pays for schema inference
and a change upstream fails loudly instead of silently retyping a column.
Raw feed fields stay text; typing happens in the ingest plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

# One forecast group as received: all feed fields are raw text.
RAW_FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("stationId", S),
        T.StructField("issueTime", S),
        T.StructField("forecastValidFrom", S),
        T.StructField("forecastValidTo", S),
        T.StructField("windDirection", S),
        T.StructField("windSpeed", S),
        T.StructField("cloudCoverage", S),
        T.StructField("type", S),
        T.StructField("receivedAt", T.TimestampType()),
    ]
)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("obsId", T.LongType()),
        T.StructField("stationId", S),
        T.StructField("obsTime", S),
        T.StructField("windDirection", S),
        T.StructField("windSpeed", S),
        T.StructField("cloudCoverage", S),
        T.StructField("isCorrection", T.BooleanType()),
        T.StructField("receivedAt", T.TimestampType()),
    ]
)

STATION_SCHEMA = T.StructType(
    [
        T.StructField("stationId", S),
        T.StructField("stationName", S),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevationFt", T.IntegerType()),
        T.StructField("timeZone", S),
    ]
)

# The hourly summary table as earlier runs published it.
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("Hour", S),
        T.StructField("Average_wind_speed", T.DecimalType(3, 1)),
        T.StructField("Most_common_wind_direction", T.IntegerType()),
        T.StructField("Maximum_cloud_coverage", T.FloatType()),
        T.StructField("Average_cloud_base_height", T.IntegerType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, table_path(folder, "forecasts"), RAW_FORECAST_SCHEMA)


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, table_path(folder, "observations"), OBSERVATION_SCHEMA)


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, table_path(folder, "stations"), STATION_SCHEMA)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, table_path(folder, "published_hours"), PUBLISHED_SCHEMA)
