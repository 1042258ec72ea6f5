"""Reports over the forecast candidates and the hourly winners.

"Candidates" are the rows of the interval expansion, one per (record, slot);
"winners" are the latest record per (station, slot). Every report here is a
grouping, a window over a bounded group, or a join of two keyed sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import mean_base_height, month_text
from slotwise.operators import (
    consecutive_ids,
    consecutive_runs,
    flatten_array,
    missing_runs,
    mode_with_count,
    rank_values,
    value_counts,
)
from slotwise.plans.summary import (
    ALL_STATIONS,
    DAY_SLOT_KEYS,
    HOUR_MICROS,
    STATION_KEYS,
    candidates,
    candidates_by_day,
    summary,
    winner_order,
    winners,
    with_layer_stats,
)

SLOT_KEYS = ["stationId", "slot"]


def hours_between(later: str | F.Column, earlier: str | F.Column) -> F.Column:
    """``later - earlier`` in hours, with fractions."""
    l = F.col(later) if isinstance(later, str) else later
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(l) - F.unix_micros(e)) / F.lit(HOUR_MICROS)


def exact_mean(values: F.Column) -> F.Column:
    """Mean of decimal values as a double: the sum is exact, then one division.

    Summing doubles gives results that depend on the order of the rows; an
    exact decimal sum makes the mean the same however the rows are split.
    """
    return F.try_divide(F.sum(values).cast("double"), F.count(values).cast("double"))


def is_whole_hour(slot: str = "slot") -> F.Column:
    return F.date_trunc("hour", F.col(slot)) == F.col(slot)


# --- interval expansion and resolution --------------------------------------


def expanded(records: DataFrame) -> DataFrame:
    """Hourly candidates, both ends included, with the typed wind fields."""
    rows = candidates(records, ["wind_direction", "wind_speed"])
    return rows.select("seq", "stationId", "issue_time", "slot", "wind_direction", "wind_speed")


def expanded_half_open(records: DataFrame) -> DataFrame:
    """Hourly candidates that exclude the end of each interval."""
    return candidates(records, closed="left").select("seq", "stationId", "slot")


def cloud_layers(typed: DataFrame) -> DataFrame:
    """One typed row per cloud layer of every record, with its 0-based index."""
    flat = flatten_array(typed.select("seq", "cloud_layers"), "cloud_layers", index="layer_index")
    return flat.select("seq", "layer_index", "cover", "baseHeight", "type")


def latest_records(records: DataFrame) -> DataFrame:
    """The whole latest typed record per (station, slot)."""
    cols = ["valid_from", "valid_to", "wind_direction", "wind_speed", "type"]
    return winners(records, STATION_KEYS, cols).select(
        "stationId", "slot", "seq", "issue_time", *cols
    )


def record_ids(typed: DataFrame) -> DataFrame:
    """Consecutive ids in (issue_time nulls first, seq) order: seq, record_id."""
    order = [F.col("issue_time").asc_nulls_first(), F.col("seq").asc()]
    return consecutive_ids(typed.select("seq", "issue_time"), order, "record_id").select("seq", "record_id")


def latest_ids(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Per slot across all stations: the latest covering record and its id.

    Slots are resolved first, so ids are only joined to one record per slot.
    """
    return winners(records, ALL_STATIONS).join(ids, "seq").select("slot", "seq", "record_id")


# --- wind direction counts ---------------------------------------------------


def _daily_direction_counts(records: DataFrame) -> DataFrame:
    rows = candidates_by_day(records, ["wind_direction", "wind_speed"], deduplicate=True)
    return value_counts(rows, DAY_SLOT_KEYS, "wind_direction", "records")


def direction_counts(records: DataFrame) -> DataFrame:
    return _daily_direction_counts(records).drop("day")


def ranked_directions(records: DataFrame) -> DataFrame:
    ranked = rank_values(_daily_direction_counts(records), DAY_SLOT_KEYS, "wind_direction", "records", "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).drop("day")


def direction_mode(records: DataFrame) -> DataFrame:
    rows = candidates_by_day(records, ["wind_direction", "wind_speed"], deduplicate=True)
    return mode_with_count(rows, DAY_SLOT_KEYS, "wind_direction", "records").drop("day")


# --- overlap and revisions ---------------------------------------------------


def slot_competition(records: DataFrame) -> DataFrame:
    """Per (station, slot): candidate records, distinct issues and the winner's seq.

    Candidates are first combined per issue, which leaves numbers that hash
    aggregations can hold. Records without an issue time lose to any issued one.
    """
    issues = candidates_by_day(records, deduplicate=True).groupBy(*DAY_SLOT_KEYS, "issue_time").agg(
        F.count(F.lit(1)).alias("_n"), F.max("seq").alias("_seq")
    )
    return issues.groupBy(*DAY_SLOT_KEYS).agg(
        F.sum("_n").alias("candidates"),
        F.count("issue_time").alias("issues"),
        F.coalesce(F.max_by("_seq", "issue_time"), F.max("_seq")).alias("winner_seq"),
    ).drop("day")


def revision_churn(records: DataFrame) -> DataFrame:
    """How far the versions of one station slot disagree on wind speed.

    The window runs per (station, slot), whose size is the number of
    overlapping versions, and the aggregation reuses its partitioning.
    """
    rows = candidates_by_day(records, ["wind_direction", "wind_speed"], deduplicate=True).where(F.col("wind_speed").isNotNull())
    w = Window.partitionBy(*DAY_SLOT_KEYS).orderBy(F.col("issue_time").asc_nulls_first(), F.col("seq").asc())
    changed = F.when(F.lag("wind_speed").over(w) != F.col("wind_speed"), 1).otherwise(0)
    flagged = rows.withColumn("_changed", changed)
    return flagged.groupBy(*DAY_SLOT_KEYS).agg(
        F.count_distinct("wind_speed").alias("speeds"),
        (F.max("wind_speed") - F.min("wind_speed")).cast("decimal(4,1)").alias("speed_spread"),
        F.sum("_changed").cast("bigint").alias("changes"),
    ).drop("day")


def winner_lead_time(latest: DataFrame) -> DataFrame:
    return latest.select(*SLOT_KEYS, "seq", hours_between("slot", "issue_time").alias("lead_hours"))


def winners_issued_after_hour(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("issue_time") > F.col("slot")).select(*SLOT_KEYS, "seq", "issue_time")


# --- coverage ------------------------------------------------------------------


def coverage_gaps(records: DataFrame) -> DataFrame:
    """Runs of whole hours without any valid forecast, per station.

    The covered hours are made distinct first, so each station's window holds
    at most one row per hour of the time span, however many records cover it.
    """
    rows = candidates_by_day(records).where(is_whole_hour() & F.col("stationId").isNotNull())
    covered = rows.select(*DAY_SLOT_KEYS).distinct()
    return missing_runs(covered, ["stationId"], "slot")


def winner_runs(latest: DataFrame) -> DataFrame:
    """Runs of consecutive whole hours won by the same record, per station.

    Grouping by (station, record) keeps every window as small as one record's
    interval, so a busy station spreads over many tasks.
    """
    hours = latest.where(is_whole_hour() & F.col("stationId").isNotNull()).select("stationId", "seq", "slot")
    runs = consecutive_runs(hours, ["stationId", "seq"], "slot", length="hours")
    return runs.select("stationId", "run_start", "run_end", "seq", "hours")


def slots_per_month(records: DataFrame) -> DataFrame:
    """Candidates, station slots and stations per month of the slot.

    Candidates are first counted per (station, slot), which also makes the
    station slots distinct; the monthly aggregation then runs on that smaller set.
    """
    per_slot = candidates_by_day(records, deduplicate=True).groupBy(*DAY_SLOT_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    return per_slot.groupBy(month_text("slot").alias("yearMonth")).agg(
        F.sum("_n").cast("bigint").alias("candidates"),
        F.count(F.lit(1)).alias("station_slots"),
        F.count_distinct("stationId").alias("stations"),
    )


def earliest(typed: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records by issue time, then seq; a top-k per task, then merged."""
    first = typed.where(F.col("issue_time").isNotNull()).orderBy("issue_time", "seq").limit(n)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy("issue_time", "seq")).cast("int"))
    return ranked.select("rank", "seq", "stationId", "issue_time")


# --- reports from the per-station hourly summary ------------------------------


def station_period_summary(hourly: DataFrame, period: F.Column, name: str) -> DataFrame:
    """Per station and period: slots, mean and peak speed, prevailing direction, peak cover."""
    return hourly.groupBy("stationId", period.alias(name)).agg(
        F.count(F.lit(1)).alias("slots"),
        exact_mean(F.col("Average_wind_speed")).alias("mean_wind_speed"),
        F.max("Average_wind_speed").alias("max_wind_speed"),
        F.mode("Most_common_wind_direction", deterministic=True).alias("prevailing_direction"),
        F.max("Maximum_cloud_coverage").alias("max_cloud_cover"),
    )


def station_daily_summary(hourly: DataFrame) -> DataFrame:
    return station_period_summary(hourly, F.to_date(F.substring("Hour", 1, 10)), "day")


def station_monthly_summary(hourly: DataFrame) -> DataFrame:
    return station_period_summary(hourly, F.substring("Hour", 1, 7), "yearMonth")


def speed_band(speed: F.Column) -> F.Column:
    return (
        F.when(speed < 5, "0-5").when(speed < 10, "5-10").when(speed < 20, "10-20").otherwise("20+")
    )


def wind_rose(hourly: DataFrame) -> DataFrame:
    """Winning hours per station, 30-degree direction sector and speed band."""
    d, s = F.col("Most_common_wind_direction"), F.col("Average_wind_speed")
    rows = hourly.where(d.isNotNull() & s.isNotNull())
    sector = (F.floor(F.pmod(d + 15, F.lit(360)) / 30) * 30).cast("int")
    return rows.groupBy("stationId", sector.alias("sector"), speed_band(s).alias("speed_band")).agg(
        F.count(F.lit(1)).alias("hours")
    )


def approx_station_slots(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct (station, slot) pairs; 2% is four standard errors."""
    rows = candidates(records)
    return rows.agg(F.approx_count_distinct(F.struct("stationId", "slot"), rsd).cast("double").alias("station_slots"))


def approx_speed_quantiles(hourly: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per-station median and 90th percentile of the winning speeds.

    ``percentile_approx`` keeps a mergeable sketch per station, with rank error
    at most n / accuracy, and combines partial sketches before the shuffle.
    """
    speed = F.col("Average_wind_speed")
    rows = hourly.where(speed.isNotNull())
    q = F.percentile_approx(speed, [0.5, 0.9], accuracy)
    agg = rows.groupBy("stationId").agg(F.count(speed).alias("speeds"), q.alias("_q"))
    return agg.select(
        "stationId",
        "speeds",
        F.col("_q")[0].cast("decimal(3,1)").alias("p50"),
        F.col("_q")[1].cast("decimal(3,1)").alias("p90"),
    )


def top_directions(hourly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` directions most often in force per station.

    The direction domain is bounded (whole degrees), so counting every
    direction with partial aggregation costs no more than a frequency sketch
    and the counts are exact.
    """
    d = "Most_common_wind_direction"
    rows = hourly.where(F.col(d).isNotNull())
    counts = rows.groupBy("stationId", F.col(d).alias("wind_direction")).agg(F.count(F.lit(1)).alias("hours"))
    ranked = rank_values(counts, ["stationId"], "wind_direction", "hours", "rank").where(F.col("rank") <= k)
    return ranked.select("stationId", F.col("rank").cast("int"), "wind_direction", "hours")


def enriched(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Per-station hourly summary with station name, position and local hour.

    The station list is joined without a broadcast hint; adaptive execution
    broadcasts it only when its measured size is under the broadcast limit.
    """
    st = stations.select(
        "stationId",
        F.regexp_replace("stationName", r"^\s+|\s+$", "").alias("stationName"),
        "latitude",
        "longitude",
        "timeZone",
    )
    joined = hourly.join(st, "stationId", "left")
    slot = F.to_timestamp("Hour", "yyyy-MM-dd HH:mm:ss")
    local = F.when(
        F.col("timeZone").isNotNull(),
        F.date_format(F.from_utc_timestamp(slot, F.col("timeZone")), "yyyy-MM-dd HH:mm:ss"),
    )
    return joined.select(
        "stationId",
        "Hour",
        local.alias("local_hour"),
        "stationName",
        "latitude",
        "longitude",
        "Average_wind_speed",
        "Most_common_wind_direction",
        "Maximum_cloud_coverage",
        "Average_cloud_base_height",
    )


def local_label_summary(records: DataFrame, time_zone: str = "America/Vancouver") -> DataFrame:
    """Slots grouped by their local-time text label across all stations.

    The hour label is rendered in ``time_zone``, so when clocks go back two UTC
    hours share a label and merge. Slots are resolved first; the latest of the
    winners that share a label is the latest of all its candidates, and
    ``merged_slots`` counts the UTC slots behind it.
    """
    stats = with_layer_stats(records)
    won = winners(stats, ALL_STATIONS, ["wind_speed", "wind_direction", "max_cover", "base_sum", "base_count"])
    label = F.date_format(F.from_utc_timestamp("slot", time_zone), "yyyy-MM-dd HH:mm:ss")
    hour = Window.partitionBy("Hour")
    merged = won.withColumn("Hour", label).withColumns(
        {
            "merged_slots": F.count(F.lit(1)).over(hour),
            "_r": F.row_number().over(hour.orderBy(*winner_order())),
        }
    )
    return merged.where("_r = 1").select(
        "Hour",
        F.col("wind_speed").alias("Average_wind_speed"),
        F.col("wind_direction").alias("Most_common_wind_direction"),
        F.col("max_cover").cast("float").alias("Maximum_cloud_coverage"),
        mean_base_height("base_sum", "base_count").alias("Average_cloud_base_height"),
        "merged_slots",
    )


def summary_as_of(raw: DataFrame, as_of: str, records_of) -> DataFrame:
    """The per-station summary from rows received at or before ``as_of``."""
    seen = raw.where(F.col("receivedAt") <= F.to_timestamp(F.lit(as_of)))
    return summary(records_of(seen), STATION_KEYS)


# --- feed quality ----------------------------------------------------------------


def unknown_stations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Station codes of the feed, compared exactly, that the station list lacks.

    Records are counted per code first (distinct seq, then a partial count),
    so the anti-join sees one row per code and a station holding a large
    share of the feed never lands in one join task.
    """
    per_code = raw.select("seq", "stationId").distinct().groupBy("stationId").agg(F.count(F.lit(1)).alias("records"))
    return per_code.join(stations.select("stationId"), "stationId", "left_anti")


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    return raw.groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def late_arrivals(typed: DataFrame) -> DataFrame:
    rows = typed.where(F.col("valid_to").isNotNull() & (F.col("receivedAt") > F.col("valid_to")))
    return rows.select(
        "seq", "stationId", "valid_to", "receivedAt", hours_between("receivedAt", "valid_to").alias("hours_late")
    )



def monthly_coverage(records: DataFrame) -> DataFrame:
    """Per station and month: whole hours with a valid forecast, hours in the month, and the share.

    Covered hours are made distinct per (station, hour) first, so the monthly
    count runs on at most one row per station hour.
    """
    hours = candidates(records).where(is_whole_hour() & F.col("stationId").isNotNull()).select("stationId", "slot")
    per_month = hours.distinct().groupBy("stationId", month_text("slot").alias("yearMonth")).agg(
        F.count(F.lit(1)).alias("covered_hours")
    )
    month_start = F.to_date(F.concat(F.col("yearMonth"), F.lit("-01")))
    month_hours = (F.datediff(F.add_months(month_start, 1), month_start) * 24).cast("int")
    return per_month.select(
        "stationId",
        "yearMonth",
        "covered_hours",
        month_hours.alias("month_hours"),
        (F.col("covered_hours") / month_hours).alias("coverage"),
    )


def issue_groups(records: DataFrame) -> DataFrame:
    """Per station and issue time: how many groups of each type the issue has, and its span.

    An issue is expected to hold exactly one INITIAL group plus optional FM
    and TEMPO groups; ``initial_groups`` other than 1 points at a broken issue.
    Types compare case-insensitively.
    """
    kind = F.upper(F.col("type"))
    rows = records.where(F.col("issue_time").isNotNull())
    return rows.groupBy("stationId", "issue_time").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count(F.when(kind == "INITIAL", 1)).alias("initial_groups"),
        F.count(F.when(kind == "FM", 1)).alias("fm_groups"),
        F.count(F.when(kind == "TEMPO", 1)).alias("tempo_groups"),
        F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
    )
