"""Verifying forecasts against observations, and learning speed corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import layer_max_cover
from slotwise.plans.reports import exact_mean
from slotwise.plans.summary import STATION_KEYS, winners
from slotwise.session import shared_dir

HOUR_MICROS = 3_600_000_000


def direction_difference(a: F.Column, b: F.Column) -> F.Column:
    """Smaller angle between two directions in degrees, 0 to 180."""
    d = F.pmod(a - b, F.lit(360))
    return F.least(d, 360 - d).cast("int")


def pairs(records: DataFrame, observations: DataFrame) -> DataFrame:
    """Each station's winning forecast at whole hours matched to the final observation.

    Both sides are keyed by (station, hour), so the join shuffles each side
    once on that key; neither side is broadcast because both grow with the data.
    """
    cols = ["wind_speed", "wind_direction", "max_cover"]
    reduced = records.withColumn("max_cover", layer_max_cover("cloud_layers"))
    won = winners(reduced, STATION_KEYS, cols).where(F.date_trunc("hour", "slot") == F.col("slot"))
    f = won.select(
        "stationId",
        "slot",
        "seq",
        "issue_time",
        F.col("wind_speed").alias("forecast_speed"),
        F.col("wind_direction").alias("forecast_direction"),
        F.col("max_cover").alias("forecast_cover"),
    )
    o = observations.select(
        "stationId",
        F.col("obs_hour").alias("slot"),
        "obsId",
        F.col("wind_speed").alias("observed_speed"),
        F.col("wind_direction").alias("observed_direction"),
        F.col("max_cloud_cover").alias("observed_cover"),
    )
    matched = f.join(o, ["stationId", "slot"])
    lead = (F.unix_micros("slot") - F.unix_micros("issue_time")) / F.lit(HOUR_MICROS)
    return matched.select(
        "stationId",
        "slot",
        "seq",
        "obsId",
        lead.alias("lead_hours"),
        "forecast_speed",
        "observed_speed",
        (F.col("forecast_speed") - F.col("observed_speed")).cast("decimal(4,1)").alias("speed_error"),
        direction_difference(F.col("forecast_direction"), F.col("observed_direction")).alias("direction_error"),
        (F.col("forecast_cover") - F.col("observed_cover")).alias("cover_error"),
        "issue_time",
    )


def by_lead_time(verified: DataFrame, bucket_hours: int = 6) -> DataFrame:
    rows = verified.where(F.col("speed_error").isNotNull() & F.col("lead_hours").isNotNull())
    bucket = (F.floor(F.col("lead_hours") / bucket_hours) * bucket_hours).cast("int")
    err = F.col("speed_error")
    return rows.groupBy(bucket.alias("lead_bucket")).agg(
        F.count(F.lit(1)).alias("pairs"),
        exact_mean(F.abs(err)).alias("mean_abs_error"),
        exact_mean(err).alias("bias"),
    )


def by_station(verified: DataFrame) -> DataFrame:
    err = F.col("speed_error")
    return verified.groupBy("stationId").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(err).alias("speed_pairs"),
        exact_mean(err).alias("bias"),
        exact_mean(F.abs(err)).alias("mean_abs_error"),
        F.avg(F.col("direction_error").cast("double")).alias("mean_direction_error"),
    )


def last_observed(observations: DataFrame) -> DataFrame:
    """For every hour of a station, the last speed observed in it or before: stationId, obs_hour, last_speed.

    Hours without a speed take the one before them, however old. They run from the
    first observed speed to the station's last report, so there are as many rows as hours, not reports.
    """
    in_order = Window.partitionBy("stationId").orderBy("obs_hour")
    final = observations.select("stationId", "obs_hour", "wind_speed")
    last = final.groupBy("stationId").agg(F.max("obs_hour").alias("_last"))
    known = final.where("wind_speed IS NOT NULL").withColumn("_next", F.lead("obs_hour").over(in_order))
    until = F.coalesce(F.col("_next") - F.expr("INTERVAL 1 HOUR"), "_last")
    hours = F.explode(F.sequence("obs_hour", until, F.expr("INTERVAL 1 HOUR")))
    return known.join(last, "stationId").select("stationId", hours.alias("obs_hour"), F.col("wind_speed").alias("last_speed"))


def skill_vs_persistence(verified: DataFrame, observations: DataFrame, bucket_hours: int = 6) -> DataFrame:
    """Forecast error by lead time, against the guess that the last observed speed persists.

    The guess is the last speed whose hour had ended when the forecast was issued. It is
    looked up by station and hour, so no forecast meets more than one observation. ``skill`` is above 0
    where the forecast is better, and null where the guess is never wrong.
    """
    rows = verified.where("speed_error IS NOT NULL AND lead_hours > 0")
    ended = F.date_trunc("hour", F.col("issue_time") - F.expr("INTERVAL 1 HOUR"))
    guessed = rows.withColumn("obs_hour", ended).join(last_observed(observations), ["stationId", "obs_hour"])
    bucket = (F.floor(F.col("lead_hours") / bucket_hours) * bucket_hours).cast("int")
    errors = guessed.groupBy(bucket.alias("lead_bucket")).agg(
        F.count(F.lit(1)).alias("pairs"),
        exact_mean(F.abs("speed_error")).alias("forecast_error"),
        exact_mean(F.abs(F.col("last_speed") - F.col("observed_speed"))).alias("persistence_error"),
    )
    return errors.withColumn("skill", 1 - F.try_divide("forecast_error", "persistence_error"))


TRAIN_UNTIL = "2024-10-01T00:00:00Z"
# A station with this many training pairs counts as much as the line of all stations.
PRIOR_PAIRS = 10


def _fit(rows: DataFrame, by: list[str]) -> DataFrame:
    """Least-squares line observed = a + b * forecast per group, in closed form."""
    x, y = F.col("forecast_speed").cast("double"), F.col("observed_speed").cast("double")
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(1.0))
    return agg.select(*by, "n", (F.col("my") - slope * F.col("mx")).alias("a"), slope.alias("b"))


def speed_bias_model(verified: DataFrame, train_until: str = TRAIN_UNTIL) -> DataFrame:
    """Corrected forecast speeds for pairs from ``train_until`` on, learned from earlier pairs.

    Each station gets its own line fitted to the pairs before ``train_until``
    (observed speed as the label), blended with the line fitted to all stations:
    the more training pairs a station has, the more its own line counts. Predictions use only the station, the forecast speed and the
    slot, and are clipped at zero. The fit is a handful of sums per station,
    so training is one aggregation and prediction one join.
    """
    shared_dir(verified.sparkSession)
    usable = verified.where(
        F.col("forecast_speed").isNotNull() & F.col("observed_speed").isNotNull() & F.col("lead_hours").isNotNull()
    ).checkpoint(eager=True)
    cutoff = F.to_timestamp(F.lit(train_until))
    train = usable.where(F.col("slot") < cutoff)
    test = usable.where(F.col("slot") >= cutoff)
    per_station = _fit(train, ["stationId"])
    # the all-station line is two numbers from a one-row aggregate
    overall = _fit(train.withColumn("_all", F.lit(1)), ["_all"]).first()
    ga, gb = (overall["a"], overall["b"]) if overall else (0.0, 1.0)
    scored = test.join(per_station.select("stationId", "n", "a", "b"), "stationId", "left")
    own = F.coalesce(F.col("n") / (F.col("n") + PRIOR_PAIRS), F.lit(0.0))
    a = own * F.coalesce(F.col("a"), F.lit(0.0)) + (1 - own) * ga
    b = own * F.coalesce(F.col("b"), F.lit(0.0)) + (1 - own) * gb
    predicted = F.greatest(a + b * F.col("forecast_speed").cast("double"), F.lit(0.0))
    return scored.select("stationId", "slot", predicted.alias("predicted_speed"))
