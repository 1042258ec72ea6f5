"""Forecast versions of one hour side by side: their history, and base beside temporary conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.plans.summary import DAY_SLOT_KEYS, candidates_by_day, winner_order

SLOT_KEYS = ["stationId", "slot"]


def version_history(records: DataFrame) -> DataFrame:
    """Which record was in force for each station and slot from when to when.

    A record is known from its arrival on. It comes into force if it then beats everything that
    has arrived, by the same precedence as in the summary, and stays until another one does. Records
    that arrive too late to win have no row. ``known_to`` is null for what is still in force, so

    * ``known_to IS NULL`` gives the current winners, and
    * ``known_from <= t AND (known_to IS NULL OR known_to > t)`` those of any earlier moment.

    The best record so far is a running maximum over arrival time, so each
    slot's versions are read once, in order, and never compared in pairs.
    """
    rows = candidates_by_day(records, ["receivedAt", "wind_direction", "wind_speed"], deduplicate=True)
    by_arrival = Window.partitionBy(*DAY_SLOT_KEYS).orderBy("receivedAt")
    # a null issue time is the smallest; rows that arrive at the same moment are in each other's range
    rank = F.struct("issue_time", "seq")
    best = F.max(rank).over(by_arrival.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    in_force = rows.withColumn("_best", best).where(F.col("_best")["seq"] == F.col("seq"))
    return in_force.select(
        *SLOT_KEYS,
        "seq",
        F.col("receivedAt").alias("known_from"),
        F.lead("receivedAt").over(by_arrival).alias("known_to"),
        "wind_direction",
        "wind_speed",
    )


def base_and_temporary(records: DataFrame) -> DataFrame:
    """Per station and slot, the latest base conditions and the worst that its temporary groups allow.

    Temporary groups (TEMPO) describe passing changes to the base conditions of the same issue. The
    latest base record is chosen among base records alone, and only temporary
    groups with its issue time count: ``tempo_groups`` is their number, ``worst_wind_speed`` and
    ``lowest_cloud_base`` are taken over them and the base record.

    One shuffle by station and slot serves both the choice and the aggregation.
    """
    lowest = F.array_min(F.transform("cloud_layers", lambda l: l["baseHeight"]))
    temporary = F.coalesce(F.upper("type") == "TEMPO", F.lit(False))
    typed = records.withColumns({"_temporary": temporary, "_lowest": lowest})
    rows = candidates_by_day(typed, ["wind_direction", "wind_speed", "_temporary", "_lowest"], deduplicate=True)
    base_first = Window.partitionBy(*DAY_SLOT_KEYS).orderBy("_temporary", *winner_order())
    marked = rows.withColumns({
        "_base": (F.row_number().over(base_first) == 1) & ~F.col("_temporary"),
        "_issue": F.first("issue_time").over(base_first),
        "_has_base": ~F.first("_temporary").over(base_first),
    })
    companions = marked.where("_has_base AND (_base OR (_temporary AND issue_time = _issue))")
    of_base = lambda column: F.max(F.when(F.col("_base"), F.col(column))).alias(column)
    return companions.groupBy(*DAY_SLOT_KEYS).agg(
        of_base("seq"),
        of_base("issue_time"),
        of_base("wind_direction"),
        of_base("wind_speed"),
        F.count_if("_temporary").alias("tempo_groups"),
        F.max("wind_speed").alias("worst_wind_speed"),
        F.min("_lowest").alias("lowest_cloud_base"),
    ).drop("day")
