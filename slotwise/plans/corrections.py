"""Forecasts filed under a misspelt station code: whose hours they change, and mending the summary table."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import hour_text, trim_space
from slotwise.plans.publish import MONTH, stage, with_year_month
from slotwise.plans.summary import METRIC_SOURCES, candidates, metrics, winner_order, with_layer_stats
from slotwise.sources import tables


def _tidy(code: str) -> Column:
    """A station code without outer white space, with a to z as capitals."""
    return F.translate(trim_space(code), string.ascii_lowercase, string.ascii_uppercase)


def misspelt_codes(forecasts: DataFrame, stations: DataFrame) -> DataFrame:
    """Codes of the feed that stand for a listed station but aren't spelt like it: filed_as, right_code.

    Codes that could stand for several stations are left out, as are unknown ones and nulls.
    """
    listed = stations.select("stationId").distinct()
    single = listed.groupBy(_tidy("stationId").alias("tidy")).agg(F.count(F.lit(1)).alias("n"), F.max("stationId").alias("right_code"))
    codes = forecasts.select("stationId").distinct().join(listed, "stationId", "left_anti")
    found = codes.select(F.col("stationId").alias("filed_as"), _tidy("stationId").alias("tidy"))
    return found.join(single.where("n = 1"), "tidy").select("filed_as", "right_code")


def corrected_hours(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Station hours that a record filed under a misspelt code wins, once it competes under the right one.

    ``previous_seq`` is the record that holds the hour without the correction. Only records of the
    stations concerned are expanded, and one window per slot gives both winners.
    """
    own = codes.select(F.col("right_code").alias("filed_as"), "right_code").distinct()
    filed = with_layer_stats(records).withColumnRenamed("stationId", "filed_as").join(codes.unionByName(own), "filed_as")
    rows = candidates(filed.withColumnRenamed("right_code", "stationId"), ["filed_as", *METRIC_SOURCES])
    by_precedence = Window.partitionBy("stationId", "slot").orderBy(*winner_order())
    whole = by_precedence.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    misspelt = F.col("filed_as") != F.col("stationId")
    ranked = rows.withColumns({
        "_rank": F.row_number().over(by_precedence),
        "previous_seq": F.first(F.when(~misspelt, F.col("seq")), ignorenulls=True).over(whole),
    })
    won = ranked.where((F.col("_rank") == 1) & misspelt)
    return won.select("stationId", hour_text("slot").alias("Hour"), "filed_as", "seq", "previous_seq", *metrics())


def correct_summary(corrected: DataFrame, codes: DataFrame, table: str) -> DataFrame:
    """Put corrected hours into the per-station summary ``table`` and remove the rows of misspelt codes.

    The table is partitioned by month, and only months with such rows are written again. Doing it
    twice gives the same table. Returns the corrected hours, staged.
    """
    spark = corrected.sparkSession
    corrected = stage(corrected, "corrected-hours")
    codes = stage(codes.select(F.col("filed_as").alias("stationId")), "misspelt-codes")
    new = with_year_month(corrected.drop("filed_as", "seq", "previous_seq"))
    current = spark.table(table)
    touched = new.select(MONTH).unionByName(current.join(codes, "stationId", "left_semi").select(MONTH)).distinct()
    months = [row[0] for row in touched.collect()]  # bounded by the calendar
    if months:
        kept = current.where(F.col(MONTH).isin(months)).join(codes, "stationId", "left_anti").join(new, ["stationId", "Hour"], "left_anti")
        tables.overwrite_partitions(stage(kept.unionByName(new), "corrected-months"), table, [MONTH])
    return corrected
