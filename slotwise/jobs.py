"""Jobs over a folder of the project's Parquet tables.

Each job takes a SparkSession and the folder holding ``forecasts``,
``stations``, ``observations`` and ``published_hours`` (one Parquet table
each), and returns a DataFrame. Jobs that publish also write tables in the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.plans import foresight, ingest, nearest, observations, publish, reports, summary, verification, versions
from slotwise.session import shared_dir, use_utc
from slotwise.sources import read_forecasts, read_observations, read_published, read_stations, tables

DEFAULT_AS_OF = "2024-07-01T00:00:00Z"


BOUNDS = ("seq", "stationId", "issue_time", "valid_from", "valid_to")
WIND = ("wind_direction", "wind_speed")
CLOUD_STATS = ("max_cover", "base_sum", "base_count")


def _records(spark: SparkSession, folder: str, columns=tuple(ingest.RECORD_COLUMNS)) -> DataFrame:
    """Distinct usable records with only ``columns`` typed and shuffled."""
    use_utc(spark)
    return ingest.forecast_records(read_forecasts(spark, folder), columns=columns)


def _save(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` (in the weather database) with ``df`` and return it."""
    root = f"{shared_dir(spark)}/tables"
    publish.ensure_database(spark, table, root)
    return tables.replace(df, table, root)


def _deliveries(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """Usable records for jobs that drop repeated deliveries when they gather the records by day."""
    use_utc(spark)
    return ingest.forecast_records(read_forecasts(spark, folder), deduplicate=False, columns=columns)


def _winner_records(spark: SparkSession, folder: str) -> DataFrame:
    """Usable records for jobs that keep only the latest record per slot.

    Repeated deliveries are left in: they tie with their original and resolve
    to the same winner, so no deduplication shuffle is needed.
    """
    use_utc(spark)
    return ingest.forecast_records(read_forecasts(spark, folder), deduplicate=False)


def _typed(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The given columns of all distinct records, usable or not."""
    use_utc(spark)
    return ingest.typed_forecasts(read_forecasts(spark, folder), columns)


def _hourly_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return summary.summary(_winner_records(spark, folder), summary.STATION_KEYS)


# --- the project's job ----------------------------------------------------------


def forecast_summary(spark: SparkSession, folder: str, table: str = publish.SUMMARY_TABLE) -> DataFrame:
    """Raw forecasts -> one row per hour across all stations, appended to ``table``.

    Records with a missing bound or an end before the start are set aside;
    the latest record of each slot supplies the wind and cloud metrics. The
    rows are appended (database and table created if absent, new columns
    accepted) and the table is compacted. Returns the appended rows.
    """
    rows = summary.summary(_winner_records(spark, folder), summary.ALL_STATIONS)
    return publish.publish_summary(spark, rows, table, root=f"{shared_dir(spark)}/tables")


def forecast_summary_by_station(
    spark: SparkSession, folder: str, table: str = publish.STATION_SUMMARY_TABLE
) -> DataFrame:
    """The project's job per station: one row per station and hour, appended to ``table``."""
    rows = _hourly_by_station(spark, folder)
    return publish.publish_summary(spark, rows, table, root=f"{shared_dir(spark)}/tables")


def forecast_detail(spark: SparkSession, folder: str, table: str = "weather.forecast_detail") -> DataFrame:
    """Winning record per station and hour, one row per cloud layer, written to ``table``."""
    return _save(spark, summary.detail(_winner_records(spark, folder)), table)


def summary_all_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and hour over every valid forecast: mean speed, modal direction, peak cover, mean base."""
    return summary.all_candidates_summary(_deliveries(spark, folder, BOUNDS + WIND + CLOUD_STATS))


def summary_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The per-station hourly summary from only the rows received at or before ``as_of``."""
    use_utc(spark)
    return reports.summary_as_of(
        read_forecasts(spark, folder), as_of, lambda raw: ingest.forecast_records(raw, deduplicate=False)
    )


def summary_local_label(spark: SparkSession, folder: str, time_zone: str = "America/Vancouver") -> DataFrame:
    """Hours grouped by their local-time label in ``time_zone`` across stations, merging hours when clocks go back."""
    return reports.local_label_summary(_winner_records(spark, folder), time_zone)


def summary_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The per-station hourly summary with station name, position and the hour in the station's own zone."""
    return reports.enriched(_hourly_by_station(spark, folder), read_stations(spark, folder))


# --- ingest -----------------------------------------------------------------------


def forecast_ingest(
    spark: SparkSession,
    folder: str,
    table: str = "weather.forecast_records",
    rejects_table: str = "weather.forecast_rejects",
) -> DataFrame:
    """Typed usable records written to ``table``; the rest to the quarantine table."""
    use_utc(spark)
    raw = read_forecasts(spark, folder)
    _save(spark, ingest.forecast_rejects(raw), rejects_table)
    return _save(spark, ingest.forecast_records(raw), table)


def forecast_rejects(spark: SparkSession, folder: str, table: str = "weather.forecast_rejects") -> DataFrame:
    """Records that cannot be expanded into hours, with the reason, written to ``table``."""
    use_utc(spark)
    return _save(spark, ingest.forecast_rejects(read_forecasts(spark, folder)), table)


def typed_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record's three instants and wind direction, typed."""
    use_utc(spark)
    return ingest.typed_cast(read_forecasts(spark, folder))


def quantize_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct wind speed text of forecasts and observations with its quantized knots."""
    use_utc(spark)
    return ingest.speed_texts(read_forecasts(spark, folder), read_observations(spark, folder))


def ordered_record_id(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive record ids in issue-time order (no issue time first, then seq)."""
    return reports.record_ids(_typed(spark, folder, "seq", "issue_time"))


def observation_ingest(spark: SparkSession, folder: str, table: str = "weather.observations") -> DataFrame:
    """Final observation per station and hour, written to ``table``."""
    use_utc(spark)
    return _save(spark, observations.final_observations(read_observations(spark, folder)), table)


# --- expansion and resolution -------------------------------------------------------


def expand_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable record and hourly slot, both ends of the validity included."""
    return reports.expanded(_records(spark, folder, BOUNDS + WIND))


def expand_intervals_half_open(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable record and hourly slot, the end of the validity excluded."""
    return reports.expanded_half_open(_records(spark, folder, BOUNDS))


def flatten_cloud_layers(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per cloud layer of every record, with the layer's position."""
    return reports.cloud_layers(_typed(spark, folder, "seq", "cloud_layers"))


def latest_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """The whole latest record for every station and slot."""
    return reports.latest_records(_winner_records(spark, folder))


def latest_id_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot across all stations: the latest covering record's seq and record id."""
    return reports.latest_ids(_winner_records(spark, folder), ordered_record_id(spark, folder))


def direction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station slot, how many candidate records give each wind direction."""
    return reports.direction_counts(_deliveries(spark, folder, BOUNDS + WIND))


def rank_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Per station slot, wind directions ranked by how many candidates give them."""
    return reports.ranked_directions(_deliveries(spark, folder, BOUNDS + WIND))


def mode_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Per station slot, the direction most candidates give, and how many."""
    return reports.direction_mode(_deliveries(spark, folder, BOUNDS + WIND))


# --- overlap, revisions, coverage -------------------------------------------------------


def station_hour_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per station slot: competing records, distinct issues and the winning seq."""
    return reports.slot_competition(_deliveries(spark, folder, BOUNDS))


def revision_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per station slot: distinct speeds among versions, their spread and how often they changed."""
    return reports.revision_churn(_deliveries(spark, folder, BOUNDS + WIND))


def winner_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """How many hours before each station slot its winning record was issued."""
    return reports.winner_lead_time(reports.latest_records(_winner_records(spark, folder)))


def winners_issued_after_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Station slots whose winning record was issued after the slot began."""
    return reports.winners_issued_after_hour(reports.latest_records(_winner_records(spark, folder)))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of whole hours without any valid forecast, per station."""
    return reports.coverage_gaps(_winner_records(spark, folder))


def winner_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive whole hours won by the same record, per station."""
    return reports.winner_runs(reports.latest_records(_winner_records(spark, folder)))


def slots_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows, station slots and stations per month of the slot."""
    return reports.slots_per_month(_deliveries(spark, folder, BOUNDS))


def earliest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The first five records by issue time, then seq."""
    return reports.earliest(_typed(spark, folder, "seq", "stationId", "issue_time"))


# --- reports from the hourly summary ------------------------------------------------------


def station_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and UTC day: hours, mean and peak speed, prevailing direction, peak cover."""
    return reports.station_daily_summary(_hourly_by_station(spark, folder))


def station_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: hours, mean and peak speed, prevailing direction, peak cover."""
    return reports.station_monthly_summary(_hourly_by_station(spark, folder))


def wind_rose_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Winning hours per station, direction sector and speed band."""
    return reports.wind_rose(_hourly_by_station(spark, folder))


def approx_distinct_station_hours(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct station hours covered."""
    return reports.approx_station_slots(_winner_records(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, approximate median and 90th percentile of the winning speeds."""
    return reports.approx_speed_quantiles(_hourly_by_station(spark, folder))


def approx_top_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the three directions most often in force in winning hours."""
    return reports.top_directions(_hourly_by_station(spark, folder))


# --- feed quality -------------------------------------------------------------------------


def unknown_station_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed station codes missing from the station list, with their record counts."""
    use_utc(spark)
    return reports.unknown_stations(read_forecasts(spark, folder), read_stations(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence numbers delivered more than once, with the number of copies."""
    use_utc(spark)
    return reports.duplicate_deliveries(read_forecasts(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrived after their validity ended, and how many hours late."""
    return reports.late_arrivals(_typed(spark, folder, "seq", "stationId", "valid_to", "receivedAt"))


# --- verification -----------------------------------------------------------------------------


def _verified(spark: SparkSession, folder: str) -> DataFrame:
    final = observations.final_observations(read_observations(spark, folder))
    return verification.pairs(_winner_records(spark, folder), final)


def forecast_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's winning forecast at whole hours paired with the final observation."""
    return _verified(spark, folder).drop("issue_time")


def verification_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Speed error and bias of the forecast-observation pairs per six-hour lead bucket."""
    return verification.by_lead_time(_verified(spark, folder))


def verification_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Speed bias and error and mean direction error per station."""
    return verification.by_station(_verified(spark, folder))


# --- published table ---------------------------------------------------------------------------


def published_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The published summary rows with exact repeats removed."""
    return publish.distinct_published(read_published(spark, folder))


def summary_changes_vs_published(spark: SparkSession, folder: str) -> DataFrame:
    """Each new hour of the all-station summary as new, same or changed against the published rows."""
    rows = summary.summary(_winner_records(spark, folder), summary.ALL_STATIONS)
    return publish.changes_vs_published(rows, read_published(spark, folder))


def speed_bias_model(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected forecast speeds for pairs from October 2024 on, learned per station from earlier pairs."""
    return verification.speed_bias_model(_verified(spark, folder))


# --- single steps of the hourly report as outputs -------------------------------------------------


def schema_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as received, read under its declared all-text schema (copies kept)."""
    use_utc(spark)
    return read_forecasts(spark, folder)


def labelled_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The all-station hourly summary under the report's display labels."""
    return summary.with_display_labels(summary.summary(_winner_records(spark, folder), summary.ALL_STATIONS))


def latest_across_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The whole latest record per slot with all stations competing for it (one series for the feed)."""
    cols = ["valid_from", "valid_to", "wind_direction", "wind_speed", "type"]
    won = summary.winners(_winner_records(spark, folder), summary.ALL_STATIONS, cols)
    return won.select("slot", "seq", "stationId", "issue_time", *cols)


def sorted_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-station hourly summary in (station, hour) order, range-partitioned for the sort."""
    return _hourly_by_station(spark, folder).orderBy("stationId", "Hour")


def station_monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: covered whole hours, hours in the month and the covered share."""
    return reports.monthly_coverage(_winner_records(spark, folder))


def issue_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and issue time: groups by type and the span they cover."""
    return reports.issue_groups(_records(spark, folder, BOUNDS + ("type",)))


# --- versions, fills and field quality --------------------------------------------------------------


def forecast_version_history(spark: SparkSession, folder: str, table: str = "weather.forecast_versions") -> DataFrame:
    """Which record was in force for each station and slot from when to when, written to ``table``."""
    return _save(spark, versions.version_history(_deliveries(spark, folder, BOUNDS + WIND + ("receivedAt",))), table)


def base_and_temporary_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and slot, the latest base conditions beside the worst its temporary groups allow."""
    return versions.base_and_temporary(_deliveries(spark, folder, BOUNDS + WIND + ("cloud_layers", "type")))


def nearest_station_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Hours a station lacks, filled with the summary of the nearest station that has them."""
    gaps, hourly = coverage_gaps(spark, folder), _hourly_by_station(spark, folder)
    return nearest.nearest_station_fill(gaps, hourly, read_stations(spark, folder))


def forecast_skill_vs_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Wind speed errors by lead time against the guess that the last observed speed persists."""
    final = observations.final_observations(read_observations(spark, folder))
    return verification.skill_vs_persistence(_verified(spark, folder), final)


def feed_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unreadable values of each feed field per station."""
    use_utc(spark)
    return ingest.field_quality(read_forecasts(spark, folder))


# --- forecasts and observations side by side ----------------------------------------------------------


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.version_history(_deliveries(spark, folder, BOUNDS + WIND + ("receivedAt",)))


def best_known_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather per station: as observed where there is a report, otherwise as last forecast."""
    use_utc(spark)
    records = ingest.forecast_records(read_forecasts(spark, folder), deduplicate=False, columns=BOUNDS + WIND + ("max_cover",))
    won = summary.winners(records, summary.STATION_KEYS, [*WIND, "max_cover"])
    return foresight.best_known(won, observations.final_observations(read_observations(spark, folder)))


def forecast_accuracy_ahead(spark: SparkSession, folder: str, horizons: tuple[int, ...] = (1, 6, 12, 24)) -> DataFrame:
    """Wind speed errors per station of the forecasts that were held so many hours ahead."""
    final = observations.final_observations(read_observations(spark, folder))
    return foresight.accuracy_ahead(_history(spark, folder), final, horizons)


def strong_wind_notice(spark: SparkSession, folder: str, min_speed: float = 20, max_gap: int = 6) -> DataFrame:
    """Spells of strong wind, whether forecasts had announced them and how long beforehand."""
    final = observations.final_observations(read_observations(spark, folder))
    return foresight.strong_wind_notice(_history(spark, folder), final, min_speed, max_gap)
