"""The hourly forecast summary and the detail table behind it.

Plan shape: typed records -> per-record layer statistics (before any shuffle)
-> one shuffle of the records by station and day -> interval expansion ->
rank-1 per (station, slot) in place -> projection. There is no join and no
Python in the plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import (
    hour_text,
    layer_base_count,
    layer_base_sum,
    layer_max_cover,
    mean_base_height,
    month_text,
)
from slotwise.operators import expand_intervals, flatten_array, latest_per_slot

HOUR_MICROS = 3_600_000_000
STATION_KEYS = ("stationId",)
ALL_STATIONS: tuple[str, ...] = ()
#: What groups the rows of ``candidates_by_day`` by slot where they are, without another shuffle.
DAY_SLOT_KEYS = ["stationId", "day", "slot"]
#: Records that a task is meant to expand. Each becomes a row for every slot it covers.
RECORDS_PER_TASK = 100_000

# Later issue wins, equal issue times go to the later feed sequence, and a
# record without an issue time loses to any record with one.
def winner_order() -> list:
    return [F.col("issue_time").desc_nulls_last(), F.col("seq").desc()]

# Display labels of the summary metrics, as the published report shows them.
DISPLAY_LABELS = {
    "Hour": "Hour",
    "Average_wind_speed": "Average wind speed (knots)",
    "Most_common_wind_direction": "Most common wind direction (degree)",
    "Maximum_cloud_coverage": "Maximum cloud coverage (%)",
    "Average_cloud_base_height": "Average cloud base height (feet)",
}
SUMMARY_COLUMNS = list(DISPLAY_LABELS)


def with_layer_stats(records: DataFrame) -> DataFrame:
    """Add max_cover, base_sum and base_count computed from cloud_layers.

    Records that already carry the statistics are returned as they are.
    """
    if {"max_cover", "base_sum", "base_count"} <= set(records.columns):
        return records
    return records.withColumns(
        {
            "max_cover": layer_max_cover("cloud_layers"),
            "base_sum": layer_base_sum("cloud_layers"),
            "base_count": layer_base_count("cloud_layers"),
        }
    )


def candidates(records: DataFrame, columns: Sequence[str] = (), closed: str = "both") -> DataFrame:
    """One row per (record, slot) it covers, with ``columns`` carried along.

    Only the listed columns are kept before the expansion, since each one is
    repeated for every slot of the record.
    """
    keep = list(dict.fromkeys(["seq", "stationId", "issue_time", "valid_from", "valid_to", *columns]))
    expanded = expand_intervals(records.select(*keep), "valid_from", "valid_to", "slot", closed=closed)
    return expanded.drop(*[c for c in ("valid_from", "valid_to") if c not in columns])


def candidates_by_day(records: DataFrame, columns: Sequence[str] = (), deduplicate: bool = False) -> DataFrame:
    """The rows of ``candidates``, gathered by station and ``day`` (UTC) of the slot.

    A record is shuffled once for each day it is valid on, and expanded after that, so what is
    shuffled and sorted follows the records and not their slots. Group the rows by
    ``DAY_SLOT_KEYS`` to use that. The records are counted first, so that more of them get
    more tasks and not larger ones. Records that have a ``day`` are only expanded on it. With
    ``deduplicate``, repeated deliveries are dropped on the way.
    """
    keep = list(dict.fromkeys(["seq", "stationId", "issue_time", "valid_from", "valid_to", *columns]))
    days = F.explode(F.sequence(F.to_date("valid_from"), F.to_date("valid_to"))).alias("day")
    by_day = records.select(*keep, "day" if "day" in records.columns else days)
    # partitions merged by their size before the expansion would be too large after it, so their number is given
    parts = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(records.count() / RECORDS_PER_TASK))
    gathered = by_day.repartition(parts, "stationId", "day")
    if deduplicate:
        gathered = gathered.distinct()
    midnight, past_hour = F.unix_micros(F.col("day").cast("timestamp")), F.pmod(F.unix_micros("valid_from"), F.lit(HOUR_MICROS))
    bounds = {
        "_first": F.greatest("valid_from", F.timestamp_micros(midnight + past_hour)),
        "_last": F.least("valid_to", F.timestamp_micros(midnight + F.lit(24 * HOUR_MICROS - 1))),
    }
    on_day = gathered.withColumns(bounds).drop(*[c for c in ("valid_from", "valid_to") if c not in columns])
    return expand_intervals(on_day, "_first", "_last", "slot").drop("_first", "_last")


def winners(records: DataFrame, keys: Sequence[str] = STATION_KEYS, columns: Sequence[str] = ()) -> DataFrame:
    """The latest record for every (keys, slot), with ``columns`` carried along.

    Each station's latest is found first; the latest of those is the latest of all.
    """
    of_stations = latest_per_slot(candidates_by_day(records, columns), ["stationId", "day"], "slot", winner_order()).drop("day")
    return of_stations if "stationId" in keys else latest_per_slot(of_stations, list(keys), "slot", winner_order())


#: What ``metrics`` is computed from, apart from the hour.
METRIC_SOURCES = ["wind_speed", "wind_direction", "max_cover", "base_sum", "base_count"]


def metrics() -> list:
    """The four metrics of the summary, from a winning record with its layer statistics."""
    return [
        F.col("wind_speed").alias("Average_wind_speed"),
        F.col("wind_direction").alias("Most_common_wind_direction"),
        F.col("max_cover").cast("float").alias("Maximum_cloud_coverage"),
        mean_base_height("base_sum", "base_count").alias("Average_cloud_base_height"),
    ]


def summary(records: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """One row per (keys, slot): the winning record's wind and cloud metrics.

    ``keys=()`` resolves every slot across all stations together (one
    series for the whole feed); ``keys=("stationId",)`` gives one series per
    station.
    """
    stats = with_layer_stats(records)
    won = winners(stats, keys, METRIC_SOURCES)
    return won.select(*keys, hour_text("slot").alias("Hour"), *metrics())


def with_display_labels(df: DataFrame) -> DataFrame:
    """Rename the summary columns to their display labels."""
    return df.withColumnsRenamed({k: v for k, v in DISPLAY_LABELS.items() if k in df.columns})


def detail(records: DataFrame) -> DataFrame:
    """Each station's winning record per slot, one row per cloud layer.

    A winner with null or empty layers keeps one row with the layer columns
    null; two equal layers give two equal rows.
    """
    won = winners(records, STATION_KEYS, ["wind_direction", "wind_speed", "type", "cloud_layers"])
    flat = flatten_array(won, "cloud_layers", prefix="cloudCoverage_")
    return flat.select(
        "seq",
        "stationId",
        F.col("issue_time").alias("issueTime"),
        hour_text("slot").alias("hourly_timestamps"),
        month_text("slot").alias("yearMonth"),
        F.col("wind_direction").alias("windDirection"),
        F.col("wind_speed").alias("windSpeed"),
        "cloudCoverage_cover",
        "cloudCoverage_baseHeight",
        "cloudCoverage_type",
        "type",
    )


def all_candidates_summary(records: DataFrame) -> DataFrame:
    """Per (station, slot) summary over every covering record, not only the latest.

    Each record counts once: its layer statistics are reduced before the
    expansion, so wind values are not weighted by layer count.
    """
    stats = with_layer_stats(records)
    rows = candidates_by_day(stats, METRIC_SOURCES, deduplicate=True)
    agg = rows.groupBy(*DAY_SLOT_KEYS).agg(
        # avg would round to five places first, and then once more
        F.round(F.sum("wind_speed") / F.count("wind_speed"), 1).cast("decimal(4,1)").alias("avg_wind_speed"),
        F.mode("wind_direction", deterministic=True).alias("mode_wind_direction"),
        F.max("max_cover").alias("max_cloud_cover"),
        F.sum("base_sum").alias("_base_sum"),
        F.sum("base_count").alias("_base_count"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return agg.select(
        "stationId",
        hour_text("slot").alias("Hour"),
        "avg_wind_speed",
        "mode_wind_direction",
        "max_cloud_cover",
        mean_base_height("_base_sum", "_base_count").alias("avg_cloud_base"),
        "candidates",
    )
