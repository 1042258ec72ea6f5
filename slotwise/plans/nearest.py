"""Filling a station's missing hours from the nearest station that has them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import hour_text
from slotwise.plans.publish import stage
from slotwise.plans.summary import SUMMARY_COLUMNS

EARTH_KM = 6371.0
#: Sources this much farther than the nearest one (in km) count as equally near.
SAME_KM = 0.001
#: Distances (in km) up to which sources are sought, one after the other; the last reaches round the globe.
REACHES = (250.0, 1000.0, 4000.0, 21000.0)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere, from degrees."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    half += F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def station_pairs(stations: DataFrame, others: DataFrame, beyond: float, reach: float) -> DataFrame:
    """Pairs of different stations between ``beyond`` and ``reach`` km apart: stationId, other, distance_km.

    Positions are points in space, in cubes with edges as long as the straight line between
    places ``reach`` apart. Stations only meet those in their own and the neighbouring cubes,
    which works the same at the poles and the date line.
    """
    edge = 2 * math.sin(min(reach / EARTH_KM / 2, math.pi / 2)) * 1.001
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = {axis: F.floor(value / edge) for axis, value in point.items()}
    around = stations
    for axis, cube in cubes.items():
        around = around.withColumn(axis, F.explode(F.array(cube - 1, cube, cube + 1)))
    there = others.withColumns(cubes).select(*point, F.col("stationId").alias("other"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    apart = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    pairs = around.join(there, list(point)).where("stationId != other").select("stationId", "other", apart.alias("distance_km"))
    return pairs.where((F.col("distance_km") > beyond) & (F.col("distance_km") <= reach + SAME_KM))


def nearest_station_fill(gaps: DataFrame, hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per missing station hour, with the summary of the nearest station that has the hour.

    ``gaps`` has stationId, gap_start and gap_end (whole hours, both missing), ``hourly`` the
    per-station summary. Only ``stations`` with a valid position are filled or used. Of
    sources at most a metre farther than the nearest, the smallest stationId is taken. Hours that no
    other station has are returned with nulls.

    Sources are sought in widening rings. Pairs of stations are found first, and they meet the
    hours by station and hour, so no hour's stations are ever compared all with all. Only hours
    that a ring leaves unfilled go on to the next.
    """
    metrics = [c for c in SUMMARY_COLUMNS if c != "Hour"]
    placed = stations.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select("stationId", "latitude", "longitude")
    hours = F.explode(F.sequence("gap_start", "gap_end", F.expr("INTERVAL 1 HOUR"))).alias("slot")
    missing = gaps.join(placed.select("stationId"), "stationId").select("stationId", hours)
    open_hours = stage(missing.select("stationId", hour_text("slot").alias("Hour")), "missing-hours")
    sources = stage(hourly.join(placed.select("stationId"), "stationId").select(F.col("stationId").alias("other"), "Hour", *metrics), "sources")
    filled, beyond = [], -1.0
    for reach in REACHES:
        if open_hours.isEmpty():
            break
        pairs = station_pairs(placed.join(open_hours.select("stationId").distinct(), "stationId"), placed, beyond, reach)
        found = open_hours.join(pairs, "stationId").join(sources.select("other", "Hour"), ["other", "Hour"])
        nearest = found.groupBy("stationId", "Hour").agg(F.min("distance_km").alias("_nearest")).where(F.col("_nearest") <= reach)
        chosen = (
            found.join(nearest, ["stationId", "Hour"])
            .where(F.col("distance_km") <= F.col("_nearest") + SAME_KM)
            .groupBy("stationId", "Hour")
            .agg(F.min("other").alias("other"))
        )
        filled.append(stage(chosen.join(pairs, ["stationId", "other"]), "filled"))
        open_hours = stage(open_hours.join(filled[-1], ["stationId", "Hour"], "left_anti"), "missing-hours")
        beyond = reach
    rest = open_hours.select("stationId", F.lit(None).cast("string").alias("other"), "Hour", F.lit(None).cast("double").alias("distance_km"))
    for part in filled:
        rest = rest.unionByName(part)
    return rest.join(sources, ["other", "Hour"], "left").select(
        "stationId", "Hour", F.col("other").alias("source_station"), "distance_km", *metrics
    )
