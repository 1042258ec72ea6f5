"""What forecasts said at a given time beforehand, set against what was observed later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.plans.reports import exact_mean
from slotwise.plans.verification import HOUR_MICROS


def _in_force(moment: F.Column) -> F.Column:
    """Whether a version of ``versions.version_history`` was in force at ``moment``."""
    return (F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment))


def accuracy_ahead(history: DataFrame, observations: DataFrame, horizons: Sequence[int] = (1, 6, 12, 24)) -> DataFrame:
    """Per station and horizon, the speed error of the forecasts that were held that many hours ahead.

    ``history`` tells which record was in force when, so a record that arrived later has no
    effect on what was held. ``hours`` counts the observed speeds, ``forecasts`` those for which a speed was
    held. A record without a speed isn't replaced by an older one. Every version
    meets the one observation of its hour, and at most one version is held per horizon.
    """
    observed = observations.where("wind_speed IS NOT NULL").select("stationId", F.col("obs_hour").alias("slot"), F.col("wind_speed").alias("_observed"))
    horizon = F.explode(F.array(*[F.lit(h).cast("int") for h in horizons])).alias("horizon")
    moment = F.timestamp_micros(F.unix_micros("slot") - F.col("horizon") * F.lit(HOUR_MICROS))
    held = history.join(observed, ["stationId", "slot"]).select("*", horizon).where(_in_force(moment))
    error = F.col("wind_speed") - F.col("_observed")
    errors = held.groupBy("stationId", "horizon").agg(
        F.count("wind_speed").alias("forecasts"), exact_mean(error).alias("bias"), exact_mean(F.abs(error)).alias("mean_abs_error")
    )
    hours = observed.groupBy("stationId").agg(F.count(F.lit(1)).alias("hours")).select("*", horizon)
    joined = hours.join(errors, ["stationId", "horizon"], "left")
    return joined.select("stationId", "horizon", "hours", F.coalesce("forecasts", F.lit(0)).alias("forecasts"), "bias", "mean_abs_error")


def strong_wind_spells(observations: DataFrame, min_speed: float = 20, max_gap: int = 6) -> DataFrame:
    """Runs of successive reports of at least ``min_speed`` knots: stationId, spell_start, spell_end, peak_speed.

    Reports without a speed are passed over. A gap of more than ``max_gap`` hours ends a spell.
    """
    in_order = Window.partitionBy("stationId").orderBy("obs_hour")
    strong = F.col("wind_speed") >= min_speed
    gap = F.unix_micros("obs_hour") - F.unix_micros(F.lag("obs_hour").over(in_order))
    goes_on = F.coalesce(F.lag(strong).over(in_order) & (gap <= max_gap * HOUR_MICROS), F.lit(False))
    reports = observations.where("wind_speed IS NOT NULL").select("stationId", "obs_hour", "wind_speed", (~goes_on).cast("int").alias("_starts"))
    spells = reports.where(strong).withColumn("_spell", F.sum("_starts").over(in_order))
    return spells.groupBy("stationId", "_spell").agg(
        F.min("obs_hour").alias("spell_start"), F.max("obs_hour").alias("spell_end"), F.max("wind_speed").alias("peak_speed")
    ).drop("_spell")


def strong_wind_notice(history: DataFrame, observations: DataFrame, min_speed: float = 20, max_gap: int = 6) -> DataFrame:
    """For each spell of strong wind, whether the forecast in force at its start warned of it, and since when.

    A version warns if it gives at least ``min_speed`` for the first hour. The notice runs from the
    first of the unbroken series of warning versions that leads up to the start: from the
    end of the last version that didn't warn, or from the first version of all.
    """
    spells = strong_wind_spells(observations, min_speed, max_gap)
    warns = F.coalesce(F.col("wind_speed") >= min_speed, F.lit(False))
    versions = history.select("stationId", F.col("slot").alias("spell_start"), "known_from", "known_to", warns.alias("_warns"))
    known = versions.where("known_from <= spell_start")
    found = spells.join(known, ["stationId", "spell_start"], "left").groupBy("stationId", "spell_start", "spell_end", "peak_speed").agg(
        F.coalesce(F.bool_or(F.col("_warns") & _in_force(F.col("spell_start"))), F.lit(False)).alias("warned"),
        F.coalesce(F.max(F.when(~F.col("_warns"), F.col("known_to"))), F.min("known_from")).alias("_since"),
    )
    notice = (F.unix_micros("spell_start") - F.unix_micros("_since")) / F.lit(HOUR_MICROS)
    return found.withColumn("notice_hours", F.when(F.col("warned"), notice)).drop("_since")


def best_known(won: DataFrame, observations: DataFrame) -> DataFrame:
    """One series of hours per station: the report where there is one, otherwise the latest forecast.

    ``won`` has the winning record of every slot with its ``max_cover``. A report replaces the forecast as
    a whole, so its nulls stay: a missing direction can mean variable wind.
    """
    values = ["record_id", "wind_direction", "wind_speed", "max_cloud_cover"]
    f = won.where(F.date_trunc("hour", "slot") == F.col("slot")).select(
        "stationId", F.col("slot").alias("hour"), F.struct(F.col("seq").alias(values[0]), *values[1:3], F.col("max_cover").alias(values[3])).alias("forecast")
    )
    o = observations.select(
        F.col("stationId").alias("_station"), F.col("obs_hour").alias("_hour"), F.struct(F.col("obsId").alias(values[0]), *values[1:]).alias("report")
    )
    both = f.join(o, F.col("stationId").eqNullSafe(F.col("_station")) & (F.col("hour") == F.col("_hour")), "full")
    observed = F.col("report").isNotNull()
    return both.select(
        F.when(observed, F.col("_station")).otherwise(F.col("stationId")).alias("stationId"),
        F.coalesce("_hour", "hour").alias("hour"),
        F.when(observed, "observed").otherwise("forecast").alias("source"),
        F.coalesce("report", "forecast").alias("_best"),
    ).select("stationId", "hour", "source", "_best.*")
